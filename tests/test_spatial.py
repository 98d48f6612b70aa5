"""Point in polygon: holes, edges, vertices, second parts, overlaps, degenerate rings."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from addrkit.operators.spatial import EDGES_SQL, first_containing, point_in_polygon

SHAPE_DDL = "shape_id long, layer string, code string, rings array<array<struct<lon:double,lat:double>>>"


def ring(*pts):
    pts = [dict(lon=float(x), lat=float(y)) for x, y in pts]
    return pts + [pts[0]]


def shapes(spark):
    square = ring((0, 0), (4, 0), (4, 4), (0, 4))
    hole = ring((1, 1), (3, 1), (3, 3), (1, 3))
    far = ring((10, 10), (11, 10), (11, 11), (10, 11))
    rows = [
        (1, "zcta", "00001", [square, hole, far]),
        (2, "zcta", "00002", [ring((3.5, 3.5), (6, 3.5), (6, 6), (3.5, 6))]),
        (3, "block", "060750001001000", [ring((0, 0), (0.5, 0), (0.5, 0.5), (0, 0.5))]),
        (4, "zcta", "00004", [[dict(lon=7.0, lat=7.0), dict(lon=8.0, lat=8.0), dict(lon=7.0, lat=7.0)]]),
    ]
    return spark.createDataFrame(rows, SHAPE_DDL)


def test_containment_cases(spark):
    pts = [(0.5, 0.5),   # inside the square, not in the hole
           (2.0, 2.0),   # in the hole
           (4.0, 2.0),   # on an edge
           (0.0, 0.0),   # on a vertex
           (10.5, 10.5),  # in the second part
           (3.75, 3.75),  # in the overlap of shapes 1 and 2
           (0.25, 0.25),  # in the square and in the block
           (7.5, 7.5),   # on a degenerate ring
           (20.0, 20.0)]  # nowhere
    df = spark.createDataFrame(pts, "lon double, lat double")
    got = sorted((r.lon, r.lat, r.shape_id) for r in point_in_polygon(df, shapes(spark)).collect())
    assert got == sorted([(0.5, 0.5, 1), (10.5, 10.5, 1), (3.75, 3.75, 1), (3.75, 3.75, 2),
                          (0.25, 0.25, 1), (0.25, 0.25, 3)])


def test_first_containing_takes_lowest_id(spark):
    df = spark.createDataFrame([(3.75, 3.75), (5.0, 5.0)], "lon double, lat double")
    zcta = shapes(spark).filter("layer = 'zcta'")
    got = {(r.lon, r.lat): r.code for r in first_containing(df, zcta).collect()}
    assert got == {(3.75, 3.75): "00001", (5.0, 5.0): "00002"}


def test_brute_force_on_random_points(spark):
    import random
    rnd = random.Random(3)
    pts = [(round(rnd.uniform(-1, 12), 3), round(rnd.uniform(-1, 12), 3)) for _ in range(2000)]
    df = spark.createDataFrame(pts, "lon double, lat double").distinct()

    def inside(px, py, rings):
        n = 0
        for r in rings:
            if len({(p["lon"], p["lat"]) for p in r}) < 3:
                continue
            for a, b in zip(r, r[1:] + r[:1]):
                x1, y1, x2, y2 = a["lon"], a["lat"], b["lon"], b["lat"]
                if (y1 > py) != (y2 > py) and px < (x2 - x1) * (py - y1) / (y2 - y1) + x1:
                    n += 1
                if ((x2 - x1) * (py - y1) - (y2 - y1) * (px - x1) == 0
                        and min(x1, x2) <= px <= max(x1, x2) and min(y1, y2) <= py <= max(y1, y2)):
                    return False
        return n % 2 == 1

    rows = shapes(spark).collect()
    want = sorted((x, y, s.shape_id) for x, y in set(pts) for s in rows
                  if inside(x, y, [[p.asDict() for p in r] for r in s.rings]))
    got = sorted((r.lon, r.lat, r.shape_id) for r in point_in_polygon(df, shapes(spark)).collect())
    assert got == want


def test_only_real_edges_are_looked_at(spark):
    """A closed ring's last vertex repeats its first, which makes no edge, nor do other repeats."""
    square = ring((0, 0), (0, 0), (4, 0), (4, 4), (0, 4))
    df = spark.createDataFrame([(1, "zcta", "1", [square]), (2, "zcta", "2", [square[:-1]])], SHAPE_DDL)
    assert [r[0] for r in df.select(F.expr(f"size({EDGES_SQL})")).collect()] == [4, 4]


def test_odd_shapes_and_points(spark):
    square = ring((0, 0), (4, 0), (4, 4), (0, 4))
    late = ring((0, 0), (0, 0), (0, 0), (4, 0), (4, 0), (0, 4))  # its third distinct vertex comes late
    unknown = [dict(lon=0.0, lat=0.0), dict(lon=4.0, lat=None), dict(lon=4.0, lat=4.0), dict(lon=0.0, lat=4.0)]
    rows = [(1, "zcta", None, [square]), (2, None, "2", [late]), (3, "zcta", "3", None), (4, "zcta", "4", []),
            (5, "zcta", "5", [unknown]), (6, "zcta", "6", [[], square]), (7, "zcta", "7", [square]),
            (7, "zcta", "7", [square]), (None, "zcta", "8", [square])]
    points = spark.createDataFrame([(1.0, 1.0), (3.0, 3.0), (0.0, 1.0), (None, 1.0), (1.0, None)], "lon double, lat double")
    got = Counter((r.lon, r.lat, r.shape_id) for r in point_in_polygon(points, spark.createDataFrame(rows, SHAPE_DDL)).collect())
    assert got == {(1.0, 1.0, 1): 1, (3.0, 3.0, 1): 1, (1.0, 1.0, 2): 1, (1.0, 1.0, 6): 1, (3.0, 3.0, 6): 1,
                   (1.0, 1.0, 7): 4, (3.0, 3.0, 7): 4}
