"""Point in polygon: which boundary shapes strictly contain each point.

Shapes are rows with ``shape_id``, ``layer``, ``code`` and ``rings``, a list of rings
of (lon, lat) vertices. Containment is planar: a point is inside when a ray from it
crosses the shape's edges, over all rings, an odd number of times (so holes and
extra parts need no special case), and a point on an edge or a vertex is not inside.
A ring with fewer than three distinct vertices contains nothing.

Execution. Each shape gets a grid level whose cell is at least as large as its
bounding box, so the box covers at most 2 x 2 cells; every (level, cell) it covers
becomes one row that carries the box. Each point is placed in its single cell at each
level in use, and candidates come from an equi-join on (level, cell x, cell y): no pair
is produced twice, and only points inside a shape's box ever meet its geometry. One
SQL higher-order function then goes through the shape's edge array once, in the JVM, and
passes over edges that lie wholly above or below the point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from addrkit.operators.geocode import join_lookup
from addrkit.session import checkpoint

# Finest grid level used for shapes with an empty bounding box (2^-30 degrees).
MIN_LEVEL = -30
# Cells with their boxes up to this many rows (under 100 bytes each) are broadcast.
MAX_BROADCAST_CELLS = 1_000_000

# A ring with fewer than three distinct vertices encloses nothing. The first three mostly
# settle it; comparing all vertices takes time that grows with the square of their number.
REAL_RINGS_SQL = """
filter(rings, r -> size(array_distinct(slice(r, 1, 3))) >= 3 OR size(array_distinct(r)) >= 3)
"""

# Edges of every ring with at least three distinct vertices, as (x1, y1, x2, y2);
# the edge after the last vertex closes the ring, so open and closed rings both work.
# A vertex that is repeated, as at the end of a closed ring, makes no edge with itself.
EDGES_SQL = f"""
filter(flatten(transform(
  {REAL_RINGS_SQL},
  r -> transform(sequence(0, size(r) - 1),
       i -> named_struct('x1', r[i].lon, 'y1', r[i].lat,
                         'x2', r[(i + 1) % size(r)].lon, 'y2', r[(i + 1) % size(r)].lat)))),
  e -> NOT (e.x1 <=> e.x2 AND e.y1 <=> e.y2))
"""

# True when (px, py) lies on the edge or one of its ends.
ON_EDGE_SQL = """
(e.x2 - e.x1) * (py - e.y1) - (e.y2 - e.y1) * (px - e.x1) = 0
AND px >= least(e.x1, e.x2) AND px <= greatest(e.x1, e.x2)
AND py >= least(e.y1, e.y2) AND py <= greatest(e.y1, e.y2)
"""

# Number of edges a rightward ray from (px, py) crosses, half-open in y; null when the
# point lies on an edge. Edges wholly above or below the point count for neither.
CROSSINGS_SQL = f"""
aggregate(edges, 0, (acc, e) -> CASE
  WHEN (e.y1 > py AND e.y2 > py) OR (e.y1 < py AND e.y2 < py) THEN acc
  WHEN NOT ({ON_EDGE_SQL}) THEN acc + CASE
    WHEN ((e.y1 > py) <> (e.y2 > py))
     AND (px < (e.x2 - e.x1) * (py - e.y1) / (e.y2 - e.y1) + e.x1) THEN 1 ELSE 0 END
  END)
"""


def shape_cells(shapes: DataFrame) -> DataFrame:
    """One row per grid cell a shape's bounding box covers: level, cx, cy, shape_id, box."""
    corners = shapes.select("shape_id", F.expr(f"flatten({REAL_RINGS_SQL})").alias("at"))
    boxes = corners.filter(F.size("at") > 0).select("shape_id", F.struct(
        F.array_min("at.lon").alias("minx"), F.array_max("at.lon").alias("maxx"),
        F.array_min("at.lat").alias("miny"), F.array_max("at.lat").alias("maxy")).alias("box"))
    box = F.col("box")
    extent = F.greatest(box.maxx - box.minx, box.maxy - box.miny)
    level = F.when(extent > 0, F.ceil(F.log2(extent))).otherwise(F.lit(MIN_LEVEL))
    boxes = boxes.withColumn("level", F.greatest(level.cast("int"), F.lit(MIN_LEVEL)))
    cell = F.pow(F.lit(2.0), F.col("level"))

    def covered(low, high):
        return F.explode(F.sequence(F.floor(low / cell).cast("long"), F.floor(high / cell).cast("long")))

    return (boxes.select("*", covered(box.minx, box.maxx).alias("cx"))
            .select("level", "cx", covered(box.miny, box.maxy).alias("cy"), "shape_id", "box"))


def point_in_polygon(points: DataFrame, shapes: DataFrame, lon: str = "lon",
                     lat: str = "lat") -> DataFrame:
    """Every (point, shape) pair with the point strictly inside the shape.

    ``points`` has distinct ``lon``/``lat`` doubles (other columns are carried
    along). Output: the point columns plus shape_id, layer and code. Points in no
    shape are absent.
    """
    cells = checkpoint(shape_cells(shapes))
    # One row per grid level in use: a handful of rows whatever the data size.
    levels = sorted(r[0] for r in cells.select("level").distinct().collect())
    if not levels:
        schema = points.schema.add("shape_id", "bigint").add("layer", "string").add("code", "string")
        return points.sparkSession.createDataFrame([], schema)
    px, py = F.col(lon), F.col(lat)
    per_level = F.array(*[
        F.struct(F.lit(v).alias("level"), F.floor(px / F.lit(2.0 ** v)).cast("long").alias("cx"),
                 F.floor(py / F.lit(2.0 ** v)).cast("long").alias("cy"))
        for v in levels])
    keyed = points.select("*", F.inline(per_level))
    box = F.col("box")
    in_box = (px > box.minx) & (px < box.maxx) & (py > box.miny) & (py < box.maxy)
    candidates = (join_lookup(keyed, cells, ["level", "cx", "cy"], "inner", MAX_BROADCAST_CELLS)
                  .filter(in_box).select(*points.columns, "shape_id"))
    geometry = shapes.select("shape_id", "layer", "code", F.expr(EDGES_SQL).alias("edges"))
    return (candidates.join(geometry, "shape_id").withColumns({"px": px, "py": py})
            .filter(F.expr(CROSSINGS_SQL) % 2 == 1)
            .select(*points.columns, "shape_id", "layer", "code"))


def first_containing(points: DataFrame, shapes: DataFrame, lon: str = "lon", lat: str = "lat",
                     out: str = "code") -> DataFrame:
    """For each point inside any shape, the code of the containing shape with the lowest id.

    Output: lon, lat, ``out``. The reduction is a grouped ``min`` of (shape_id, code),
    with a map-side partial step.
    """
    hits = point_in_polygon(points.select(lon, lat), shapes, lon, lat)
    best = hits.groupBy(lon, lat).agg(F.min(F.struct("shape_id", "code")).alias("__b"))
    return best.select(lon, lat, F.col("__b.code").alias(out))
