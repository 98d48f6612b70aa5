"""Jobs that geocode addresses against boundary polygons.

ZCTA polygons fill missing postcodes and census-block polygons give a block and
county code, both by strict point-in-polygon containment (``operators.spatial``).
Each job takes a session and the folder holding the tables and returns a lazy
DataFrame. ``*_SQL`` constants state the results in DuckDB SQL, by brute force.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from addrkit.functions import DECIMAL_PATTERN, trim_to_null
from addrkit.operators.cleaning import typed_points
from addrkit.operators.spatial import first_containing, point_in_polygon as pip
from addrkit.plans.pipeline import raw_addresses
from addrkit.plans.geocoding import infer_zipcodes, typed_clean
from addrkit.plans.sql import CENTROIDS_CTE, DECIMAL_RE, FINAL_CTE, TYPED_CTE, nearest_cte, with_
from addrkit.schemas import ZIP_COLUMNS
from addrkit.sources.tables import read_table


def address_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (lon, lat) of raw addresses whose trimmed coordinates are plain numbers."""
    raw = read_table(spark, data_dir, "addresses").select(
        trim_to_null("LON").alias("lon"), trim_to_null("LAT").alias("lat"))
    ok = F.col("lon").rlike(DECIMAL_PATTERN) & F.col("lat").rlike(DECIMAL_PATTERN)
    return (raw.filter(ok)
            .select(F.col("lon").cast("double").alias("lon"), F.col("lat").cast("double").alias("lat"))
            .distinct())


def shapes(spark: SparkSession, data_dir: str, layer: str | None = None) -> DataFrame:
    """Boundary shapes, optionally one layer ('zcta' or 'block')."""
    s = read_table(spark, data_dir, "boundary_shapes").select("shape_id", "layer", "code", "rings")
    return s if layer is None else s.filter(F.col("layer") == layer)


def point_in_polygon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every boundary shape that strictly contains each distinct address point."""
    return pip(address_points(spark, data_dir), shapes(spark, data_dir))


# Edges of a shape's rings with at least three distinct vertices, in DuckDB.
_EDGES = (
    "flatten(list_transform(list_filter(rings, lambda r: len(list_distinct(r)) >= 3), "
    "lambda r: list_transform(range(len(r)), lambda i: {'x1': r[i + 1].lon, 'y1': r[i + 1].lat, "
    "'x2': r[(i + 1) % len(r) + 1].lon, 'y2': r[(i + 1) % len(r) + 1].lat})))"
)
SHAPES_CTE = (
    f"se AS (SELECT shape_id, layer, code, {_EDGES} AS edges FROM boundary_shapes),\n"
    "sb AS (SELECT *, list_min(list_transform(edges, lambda e: e.x1)) AS minx, "
    "list_max(list_transform(edges, lambda e: e.x1)) AS maxx, "
    "list_min(list_transform(edges, lambda e: e.y1)) AS miny, "
    "list_max(list_transform(edges, lambda e: e.y1)) AS maxy FROM se WHERE len(edges) > 0)"
)


def _contains(px: str, py: str) -> str:
    cross = (f"list_sum(list_transform(edges, lambda e: CASE WHEN ((e.y1 > {py}) <> (e.y2 > {py})) "
             f"AND ({px} < (e.x2 - e.x1) * ({py} - e.y1) / (e.y2 - e.y1) + e.x1) THEN 1 ELSE 0 END))")
    on_edge = (f"list_bool_or(list_transform(edges, lambda e: (e.x2 - e.x1) * ({py} - e.y1) - "
               f"(e.y2 - e.y1) * ({px} - e.x1) = 0 AND {px} >= least(e.x1, e.x2) AND "
               f"{px} <= greatest(e.x1, e.x2) AND {py} >= least(e.y1, e.y2) AND "
               f"{py} <= greatest(e.y1, e.y2)))")
    return (f"({px} > minx AND {px} < maxx AND {py} > miny AND {py} < maxy "
            f"AND {cross} % 2 = 1 AND NOT {on_edge})")


POINT_IN_POLYGON_SQL = with_(
    SHAPES_CTE + ",\n"
    f"pts AS (SELECT DISTINCT CAST(trim(LON) AS DOUBLE) AS lon, CAST(trim(LAT) AS DOUBLE) AS lat "
    f"FROM addresses WHERE regexp_full_match(trim(LON), {DECIMAL_RE}) "
    f"AND regexp_full_match(trim(LAT), {DECIMAL_RE}))",
    "SELECT p.lon, p.lat, s.shape_id, s.layer, s.code FROM pts p JOIN sb s "
    "ON p.lon > s.minx AND p.lon < s.maxx AND p.lat > s.miny AND p.lat < s.maxy "
    f"WHERE {_contains('p.lon', 'p.lat')}",
)


def fill_from_polygons(rows: DataFrame, zcta: DataFrame, points: DataFrame | None = None) -> DataFrame:
    """``infer_zip``: the postcode, else the lowest-id containing ZCTA's code, else NULL.

    Only distinct points of rows without a postcode are geocoded (``points`` may give
    them directly, with LON and LAT columns), and only those rows are joined with the
    answers; the others are passed on as they are.
    """
    lacking = rows.filter(F.col("POSTCODE").isNull())
    pts = (lacking if points is None else points).select(
        F.col("LON").alias("lon"), F.col("LAT").alias("lat")).distinct()
    found = first_containing(pts, zcta, out="infer_zip").withColumnsRenamed({"lon": "LON", "lat": "LAT"})
    stated = rows.filter(F.col("POSTCODE").isNotNull()).withColumn("infer_zip", F.col("POSTCODE"))
    filled = lacking.join(found, ["LON", "LAT"], "left")
    return stated.select(*ZIP_COLUMNS).unionByName(filled.select(*ZIP_COLUMNS))


def polygon_zip_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing postcodes filled from the ZIP polygon containing each address point."""
    pts = typed_points(raw_addresses(spark, data_dir), missing_postcode=True)
    return fill_from_polygons(typed_clean(spark, data_dir), shapes(spark, data_dir, "zcta"), pts)


def _first_sql(layer: str, points: str) -> str:
    return (
        f"SELECT p.LON, p.LAT, min({{'id': s.shape_id, 'code': s.code}}).code AS hit FROM {points} p "
        f"JOIN sb s ON s.layer = '{layer}' AND p.LON > s.minx AND p.LON < s.maxx "
        f"AND p.LAT > s.miny AND p.LAT < s.maxy WHERE {_contains('p.LON', 'p.LAT')} GROUP BY p.LON, p.LAT"
    )


POLYGON_ZIP_FILL_SQL = with_(
    TYPED_CTE + ",\n" + SHAPES_CTE + ",\n"
    "np AS (SELECT DISTINCT LON, LAT FROM typed WHERE POSTCODE IS NULL),\n"
    f"hits AS ({_first_sql('zcta', 'np')})",
    "SELECT t.LON, t.LAT, t.Number, t.Street, t.Unit, t.City, t.District, t.POSTCODE, t.ID, "
    "t.Hash, t.State, t.null_count, coalesce(t.POSTCODE, h.hit) AS infer_zip FROM typed t "
    "LEFT JOIN hits h ON h.LON = t.LON AND h.LAT = t.LAT",
)


def fill_blocks(rows: DataFrame, blocks: DataFrame, points_from: DataFrame | None = None) -> DataFrame:
    """Add the lowest-id containing block's code and its first five characters (county).

    ``points_from`` may name a cheaper table with the same coordinates as ``rows``
    (the typed rows before ZIP inference), so the points are found without running
    the steps that only add columns.
    """
    src = rows if points_from is None else points_from
    pts = src.select(F.col("LON").alias("lon"), F.col("LAT").alias("lat")).distinct()
    found = first_containing(pts, blocks, out="block_fips").withColumnsRenamed({"lon": "LON", "lat": "LAT"})
    j = rows.join(found, ["LON", "LAT"], "left")
    return j.withColumn("block_county", F.substring("block_fips", 1, 5)).select(
        *ZIP_COLUMNS, "block_fips", "block_county")


def block_fips_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The census block and county code of the block polygon containing each address."""
    return fill_blocks(infer_zipcodes(spark, data_dir), shapes(spark, data_dir, "block"),
                       points_from=typed_points(raw_addresses(spark, data_dir)))


BLOCK_FIPS_FILL_SQL = with_(
    FINAL_CTE + ",\n" + SHAPES_CTE + ",\n"
    "ap AS (SELECT DISTINCT LON, LAT FROM zipped),\n"
    f"hits AS ({_first_sql('block', 'ap')})",
    "SELECT z.LON, z.LAT, z.Number, z.Street, z.Unit, z.City, z.District, z.POSTCODE, z.ID, "
    "z.Hash, z.State, z.null_count, z.infer_zip, h.hit AS block_fips, "
    "substr(h.hit, 1, 5) AS block_county FROM zipped z LEFT JOIN hits h ON h.LON = z.LON AND h.LAT = z.LAT",
)


def polygon_zip_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state, how the two geocoders fill points lacking a postcode.

    Over the distinct points of cleaned rows without a postcode: ``points``; how many
    the nearest centroid fills (``centroid_filled``) and a containing ZIP polygon fills
    (``polygon_filled``); and how many get the same ZIP from both (``agree``).
    """
    from addrkit.operators.nearest import nearest_centroid
    from addrkit.plans.pipeline import centroids
    pts = typed_points(raw_addresses(spark, data_dir), missing_postcode=True)
    near = nearest_centroid(pts, centroids(spark, data_dir)).select("State", "LON", "LAT", "zip")
    poly = first_containing(pts.select(F.col("LON").alias("lon"), F.col("LAT").alias("lat")).distinct(),
                            shapes(spark, data_dir, "zcta"), out="pzip")
    poly = poly.withColumnsRenamed({"lon": "LON", "lat": "LAT"})
    j = near.join(poly, ["LON", "LAT"], "left")
    return j.groupBy("State").agg(
        F.count("*").alias("points"),
        F.count("zip").alias("centroid_filled"),
        F.count("pzip").alias("polygon_filled"),
        F.count_if(F.col("zip") == F.col("pzip")).alias("agree"),
    )


POLYGON_ZIP_COVERAGE_SQL = with_(
    TYPED_CTE + ",\n" + CENTROIDS_CTE + ",\n"
    + SHAPES_CTE + ",\n"
    "pts AS (SELECT DISTINCT State, LON, LAT FROM typed WHERE POSTCODE IS NULL),\n"
    + nearest_cte("pts") + ",\n"
    "np AS (SELECT DISTINCT LON, LAT FROM pts),\n"
    f"hits AS ({_first_sql('zcta', 'np')})",
    "SELECT n.State, count(*) AS points, count(n.zip) AS centroid_filled, count(h.hit) AS polygon_filled, "
    "count(CASE WHEN n.zip = h.hit THEN 1 END) AS agree FROM nearest n LEFT JOIN hits h ON h.LON = n.LON AND h.LAT = n.LAT "
    "GROUP BY n.State",
)


def block_county_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per crosswalk county, how many addresses lie in a block polygon of another county.

    Compares the county the ZIP crosswalk gives (``fips`` of the final table) with
    the county of the block polygon containing the address. Columns: fips, rows,
    in_block, mismatched, mismatch_share (mismatched over in_block).
    """
    from addrkit.plans.pipeline import final_addresses
    final = final_addresses(spark, data_dir).filter(F.col("fips").isNotNull())
    pts = typed_points(raw_addresses(spark, data_dir)).select(
        F.col("LON").alias("lon"), F.col("LAT").alias("lat")).distinct()
    blocks = first_containing(pts, shapes(spark, data_dir, "block"), out="block_fips")
    j = final.join(blocks.withColumnsRenamed({"lon": "LON", "lat": "LAT"}), ["LON", "LAT"], "left")
    county = F.substring("block_fips", 1, 5)
    agg = j.groupBy("fips").agg(
        F.count("*").alias("rows"),
        F.count("block_fips").alias("in_block"),
        F.count_if(F.col("block_fips").isNotNull() & (county != F.col("fips"))).alias("mismatched"))
    return agg.withColumn("mismatch_share", F.try_divide(F.col("mismatched").cast("double"), F.col("in_block")))


BLOCK_COUNTY_MISMATCH_SQL = with_(
    FINAL_CTE + ",\n" + SHAPES_CTE + ",\n"
    "ap AS (SELECT DISTINCT LON, LAT FROM final),\n"
    f"hits AS ({_first_sql('block', 'ap')})",
    "SELECT f.fips, count(*) AS rows, count(h.hit) AS in_block, "
    "count(CASE WHEN h.hit IS NOT NULL AND substr(h.hit, 1, 5) <> f.fips THEN 1 END) AS mismatched, "
    "CAST(count(CASE WHEN h.hit IS NOT NULL AND substr(h.hit, 1, 5) <> f.fips THEN 1 END) AS DOUBLE) "
    "/ nullif(count(h.hit), 0) AS mismatch_share "
    "FROM final f LEFT JOIN hits h ON h.LON = f.LON AND h.LAT = f.LAT WHERE f.fips IS NOT NULL GROUP BY f.fips",
)
