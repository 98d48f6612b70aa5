"""Nearest same-state centroid against a brute-force search, on both execution paths."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from addrkit.operators.nearest import attach_nearest, infer_zip, nearest_centroid


def hav(lon1, lat1, lon2, lat2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin(math.radians(lat2 - lat1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(
        math.radians(lon2 - lon1) / 2) ** 2
    a = min(a, 1.0)
    return 2 * 6371.0 * math.atan2(math.sqrt(a), math.sqrt(1 - a))


def brute(points, cents):
    out = {}
    for st, lon, lat in points:
        cands = [(hav(lon, lat, c[2], c[3]), c[1]) for c in cents if c[0] == st.upper()]
        out[(st, lon, lat)] = min(cands)[1] if cands else None
    return out


# Points and centroids are random, made up for the test.
@pytest.fixture(scope="module")
def sample():
    rnd = random.Random(5)
    cents = [("CA", f"{90000 + i:05d}", rnd.uniform(-124, -114), rnd.uniform(32, 42)) for i in range(120)]
    cents += [("NV", f"{89000 + i:05d}", rnd.uniform(-120, -114), rnd.uniform(35, 42)) for i in range(40)]
    # Two centroids at one point: the smaller ZIP must win.
    cents += [("NV", "89999", -116.0, 38.0), ("NV", "89998", -116.0, 38.0)]
    pts = [("ca", round(rnd.uniform(-124, -114), 4), round(rnd.uniform(32, 42), 4)) for _ in range(400)]
    pts += [("nv", round(rnd.uniform(-120, -114), 4), round(rnd.uniform(35, 42), 4)) for _ in range(150)]
    pts += [("nv", -116.0, 38.0), ("wy", -107.0, 43.0)]
    # A point next to a CA centroid but in NV keeps to NV's centroids.
    pts += [("nv", cents[0][2], cents[0][3])]
    return pts, cents


@pytest.mark.parametrize("bound", [2_000_000, 0])
def test_matches_brute_force(spark, sample, bound):
    pts, cents = sample
    p = spark.createDataFrame(pts + pts[:20], "State string, LON double, LAT double")
    c = spark.createDataFrame(cents, "state string, zip string, lon double, lat double")
    got = {(r.State, r.LON, r.LAT): r.zip
           for r in nearest_centroid(p, c, max_broadcast_rows=bound).collect()}
    want = brute(pts, cents)
    assert got == want
    assert got[("nv", -116.0, 38.0)] == "89998"
    assert got[("wy", -107.0, 43.0)] is None


def test_independent_of_partitioning(spark, sample):
    pts, cents = sample
    c = spark.createDataFrame(cents, "state string, zip string, lon double, lat double")
    p = spark.createDataFrame(pts, "State string, LON double, LAT double")
    a = sorted(map(tuple, nearest_centroid(p.repartition(1), c).collect()))
    b = sorted(map(tuple, nearest_centroid(p.repartition(7, "LON"), c).collect()))
    assert a == b


def test_approximate_within_one_km(spark, sample):
    pts, cents = sample
    p = spark.createDataFrame(pts, "State string, LON double, LAT double")
    c = spark.createDataFrame(cents, "state string, zip string, lon double, lat double")
    exact = {(r.State, r.LON, r.LAT): r.distance_km for r in nearest_centroid(p, c).collect()}
    for r in nearest_centroid(p, c, exact=False).collect():
        if r.zip is None:
            assert exact[(r.State, r.LON, r.LAT)] is None
        else:
            assert r.distance_km <= exact[(r.State, r.LON, r.LAT)] + 1.0


def test_infer_zip_keeps_rows_and_postcodes(spark, sample):
    pts, cents = sample
    rows = [(st, lon, lat, "12345" if i % 3 == 0 else None) for i, (st, lon, lat) in enumerate(pts)]
    df = spark.createDataFrame(rows, "State string, LON double, LAT double, POSTCODE string")
    c = spark.createDataFrame(cents, "state string, zip string, lon double, lat double")
    out = infer_zip(df, c)
    assert out.count() == len(rows)
    assert out.filter(F.col("POSTCODE").isNotNull() & (F.col("infer_zip") != F.col("POSTCODE"))).count() == 0
    want = brute(pts, cents)
    for r in out.filter(F.col("POSTCODE").isNull()).collect():
        assert r.infer_zip == want[(r.State, r.LON, r.LAT)]


def test_need_mask_leaves_other_rows_empty(spark, sample):
    pts, cents = sample
    df = spark.createDataFrame(pts[:10], "State string, LON double, LAT double")
    c = spark.createDataFrame(cents, "state string, zip string, lon double, lat double")
    out = attach_nearest(df, c, need=F.lit(False)).collect()
    assert all(r.nearest_zip is None and r.nearest_km is None for r in out)
