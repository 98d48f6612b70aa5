"""Jobs that complete the address table: lost points, missing names, one record per place.

Each job takes a session and the folder holding the tables and returns a lazy DataFrame.
``*_SQL`` constants state the results in DuckDB SQL.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from addrkit.functions import trim_to_null
from addrkit.functions.numbers import add_constant as plus
from addrkit.functions.streets import DIRECTIONS, SUFFIXES
from addrkit.operators import linkage as L
from addrkit.operators.cleaning import dedupe_rows, filter_has_coordinates, zip_columns
from addrkit.operators.clusters import linked_components
from addrkit.operators.geocode import match_counties
from addrkit.operators.nearest import infer_zip
from addrkit.operators.spatial import point_in_polygon
from addrkit.plans import pipeline as P
from addrkit.plans.addresses import clean_addresses
from addrkit.plans.quality import ADDRESS_KEY, CLUSTERS_CTE, address_links
from addrkit.plans.spatial import SHAPES_CTE, _contains, shapes
from addrkit.plans.sql import CLEAN_CTE, DECIMAL_RE, FINAL_CTE, RAW, dec, pad, trim_null, with_
from addrkit.schemas import FINAL_COLUMNS, RAW_FIELDS, TYPED_RENAMES
from addrkit.session import saved
from addrkit.sources.tables import read_table

PLACE_FIELDS = ("State", "NUMBER", "STREET", "CITY", "DISTRICT", "POSTCODE")
# A place with more rows than this is not gathered in one task.
MANY_ROWS = 100_000
# Where the census bureau's blocks can be looked up by a point.
BLOCK_LOOKUP = "https://geo.fcc.gov/api/census/block/find?latitude={}&longitude={}&format=xml"


def with_register_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows without a usable point, with the parcel register's ``point`` where it has one."""
    return L.find_points(clean_addresses(spark, data_dir), read_table(spark, data_dir, "parcel_addresses"))


def recovered(found: DataFrame, centroid_table: DataFrame, county_table: DataFrame) -> DataFrame:
    """Rows that got a ``point`` as final addresses."""
    typed = found.filter("point IS NOT NULL").withColumns({"LON": F.col("point.lon"), "LAT": F.col("point.lat")})
    return match_counties(zip_columns(infer_zip(typed.drop("point").withColumnsRenamed(TYPED_RENAMES), centroid_table)),
                          county_table)


def recover_addresses_by_parcel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final addresses for rows without coordinates, whose point the parcel register knows."""
    return recovered(with_register_points(spark, data_dir), P.centroids(spark, data_dir), P.counties(spark, data_dir))


def _upper(c: str) -> str:
    return f"nullif(trim(regexp_replace(upper({c}), '\\s+', ' ', 'g')), '')"


_SHORT = "CASE rtrim({0}, '.') " + " ".join(
    f"WHEN '{a}' THEN '{b}'" + (f" WHEN '{b}' THEN '{b}'" if a != b else "") for a, b in SUFFIXES.items()) + " ELSE {0} END"
_DIRECTION = "|".join(DIRECTIONS)


def _street(c: str) -> str:
    """A street with its suffix in short form, by a regular expression for the words around it."""
    parts = rf"'^(([^,]* )?)([^ ,]+)(( ({_DIRECTION}))? ?(,.*)?)$'"
    named = f"regexp_extract({_upper(c)}, {parts}, ['before', 'b', 'suffix', 'after', 'd', 'e', 'f'])"
    return f"(SELECT x.before || {_SHORT.format('x.suffix')} || x.after FROM (SELECT {named} AS x))"


RECOVER_ADDRESSES_BY_PARCEL_SQL = with_(
    FINAL_CTE.replace(
        ",\ntyped AS",
        ",\nplots AS (SELECT upper(state) AS s, " + f"{_upper('number')} AS n, {_street('street')} AS st, {_upper('unit')} AS u, "
        "lon, lat FROM parcel_addresses WHERE lon IS NOT NULL AND lat IS NOT NULL),\n"
        "plot AS (SELECT s, n, st, u, any_value(lon) AS lon, any_value(lat) AS lat FROM plots "
        "GROUP BY s, n, st, u HAVING count(DISTINCT (lon, lat)) = 1),\n"
        f"lost AS (SELECT *, upper(State) AS s, {_upper('NUMBER')} AS n, {_street('STREET')} AS st, {_upper('UNIT')} AS u "
        f"FROM clean WHERE {dec('LON')} IS NULL OR {dec('LAT')} IS NULL),\n"
        "typed AS (SELECT p.lon AS LON, p.lat AS LAT, NUMBER AS Number, STREET AS Street, UNIT AS Unit, CITY AS City, "
        "DISTRICT AS District, POSTCODE, ID, HASH AS Hash, State, null_count FROM lost l JOIN plot p "
        "ON l.s = p.s AND l.n = p.n AND l.st = p.st AND l.u IS NOT DISTINCT FROM p.u),\nold_typed AS"),
    f"SELECT {', '.join(FINAL_COLUMNS)} FROM final")


def complete_final_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final addresses with postcode, city and district filled from their ZIP and county code."""
    return L.fill_names(P.final_addresses(spark, data_dir), read_table(spark, data_dir, "zip_centroids"),
                        read_table(spark, data_dir, "zip_county"))


COMPLETE_FINAL_ADDRESSES_SQL = with_(
    FINAL_CTE + ",\n"
    f"ct AS (SELECT {pad('zipcode')} AS z, upper(state) AS s, arg_min(city, record_number) AS name FROM zip_centroids "
    "WHERE location_type = 'PRIMARY' GROUP BY 1, 2),\n"
    f"cn AS (SELECT {pad('stcountyfp')} AS c, arg_min(countyname, line_no) AS name FROM zip_county GROUP BY 1)",
    "SELECT LON, LAT, Number, Street, Unit, coalesce(City, ct.name) AS City, coalesce(District, cn.name) AS District, "
    "coalesce(POSTCODE, infer_zip) AS POSTCODE, ID, Hash, State, null_count, infer_zip, fips, CAST(null_count "
    "- CAST(City IS NULL AND ct.name IS NOT NULL AS INTEGER) - CAST(District IS NULL AND cn.name IS NOT NULL AS INTEGER) "
    "- CAST(POSTCODE IS NULL AND infer_zip IS NOT NULL AS INTEGER) AS INTEGER) AS missing_after FROM final f "
    f"LEFT JOIN ct ON ct.z = {pad('f.infer_zip')} AND ct.s = upper(f.State) LEFT JOIN cn ON cn.c = f.fips")


def _place_rows(raw: DataFrame) -> DataFrame:
    """Distinct raw rows with their ``cluster`` and the trimmed fields of a place."""
    rows = dedupe_rows(raw, fields=(*RAW_FIELDS, "cluster"))
    fields = ("LON", "LAT", *PLACE_FIELDS[1:], "UNIT")
    return rows.select("cluster", F.col("state").alias("State"), *(trim_to_null(f).alias(f) for f in fields))


def _moved_hashes(raw: DataFrame, many_rows: int) -> DataFrame:
    """Hashes that share an address with another or have many rows, with their place.

    Columns: HASH, component (the place) and large, whether the place has more than
    ``many_rows`` rows, repeats included.
    """
    fields = [trim_to_null(f).alias(f) for f in ("NUMBER", "STREET", "POSTCODE")]
    links = address_links(raw.select(F.col("cluster").alias("HASH"), F.col("state").alias("State"), *fields))
    counts = raw.groupBy(F.col("cluster").alias("HASH")).agg(F.count("*").alias("n"))
    found = counts.join(linked_components(links, "HASH", ADDRESS_KEY), "HASH", "left").filter(
        F.col("component").isNotNull() | (F.col("n") > many_rows)).withColumn("component", F.coalesce("component", "HASH"))
    sizes = found.groupBy("component").agg((F.sum("n") > many_rows).alias("large"))
    return saved(found.join(sizes, "component").select("HASH", "component", "large"), "moved")


def consolidated_addresses(spark: SparkSession, data_dir: str, many_rows: int = MANY_ROWS) -> DataFrame:
    """One record per place: what its overlapping source files say most often.

    Rows are moved to their place once and settled there: those of most hashes, which are a place
    of their own, by their hash, those of linked hashes by the place they belong to. Only places
    with more than ``many_rows`` rows are counted value by value over several tasks.
    """
    raw = P.raw_addresses(spark, data_dir).drop("source_path").withColumn("cluster", trim_to_null("HASH")).filter(
        "cluster IS NOT NULL")
    moved = _moved_hashes(raw, many_rows)
    own = raw.join(moved, raw.cluster == moved.HASH, "left_anti")

    def linked(large: bool) -> DataFrame:
        places = moved.filter(F.col("large") == large).select(F.col("HASH").alias("node"), "component")
        return raw.join(places, F.col("cluster") == F.col("node")).withColumn("cluster", F.col("component"))

    return reduce(DataFrame.union, (
        L.one_record_per_cluster(_place_rows(rows), "cluster", PLACE_FIELDS, ("LON", "LAT"), "UNIT",
                                 ("NUMBER", "STREET", "POSTCODE"))
        for rows in (own.repartition("cluster"), linked(False).repartition("cluster"), linked(True))))


def _most_frequent(value: str) -> str:
    return (f"(SELECT v FROM (SELECT {value} AS v, count(*) AS n FROM r WHERE r.cluster = c.cluster GROUP BY 1) "
            "WHERE v IS NOT NULL ORDER BY n DESC, v LIMIT 1)")


CONSOLIDATED_ADDRESSES_SQL = with_(
    "RECURSIVE " + CLUSTERS_CTE + ",\n"
    "r AS (SELECT clean.*, l.cluster, CASE WHEN LON IS NOT NULL AND LAT IS NOT NULL THEN {'x': LON, 'y': LAT} END AS p "
    "FROM clean JOIN lab l ON clean.HASH = l.h),\n"
    "c AS (SELECT cluster, count(DISTINCT UNIT) AS units, count(*) AS rows FROM r GROUP BY cluster)",
    f"SELECT c.cluster, {_most_frequent('State')} AS State, {_most_frequent('p')}.x AS LON, {_most_frequent('p')}.y AS LAT, "
    + ", ".join(f"{_most_frequent(x)} AS {x}" for x in PLACE_FIELDS[1:]) + ", units, rows FROM c")


def add_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw address rows with ``LONPLUS``, the longitude plus one."""
    raw = P.raw_addresses(spark, data_dir)
    return raw.withColumn("LONPLUS", plus(trim_to_null("LON")))


ADD_CONSTANT_SQL = f"SELECT state, source_path, {RAW}, {dec(trim_null('LON'))} + 1 AS LONPLUS FROM addresses"


def block_lookup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The look-up addresses of points that lie in no census block polygon, with their rows.

    Nothing is sent.
    """
    texts = filter_has_coordinates(P.raw_addresses(spark, data_dir)).groupBy(
        trim_to_null("LON").alias("LON"), trim_to_null("LAT").alias("LAT")).agg(F.count("*").alias("rows"))
    points = texts.select(F.col("LON").cast("double").alias("lon"), F.col("LAT").cast("double").alias("lat")).distinct()
    covered = point_in_polygon(points, shapes(spark, data_dir, "block")).select(
        F.col("lon").alias("x"), F.col("lat").alias("y")).distinct()
    left = texts.join(covered, (F.col("LON").cast("double") == F.col("x")) & (F.col("LAT").cast("double") == F.col("y")),
                      "left_anti")
    before, between, after = BLOCK_LOOKUP.split("{}")
    url = F.concat(F.lit(before), "LAT", F.lit(between), "LON", F.lit(after))
    return left.select("LON", "LAT", url.alias("url"), "rows")


BLOCK_LOOKUP_REQUESTS_SQL = with_(
    SHAPES_CTE + ",\n"
    f"t AS (SELECT {trim_null('LON')} AS LON, {trim_null('LAT')} AS LAT FROM addresses),\n"
    f"u AS (SELECT LON, LAT, CAST(LON AS DOUBLE) AS px, CAST(LAT AS DOUBLE) AS py, count(*) AS rows FROM t "
    f"WHERE regexp_full_match(LON, {DECIMAL_RE}) AND regexp_full_match(LAT, {DECIMAL_RE}) GROUP BY LON, LAT)",
    f"SELECT LON, LAT, '{BLOCK_LOOKUP.split('{}')[0]}' || LAT || '{BLOCK_LOOKUP.split('{}')[1]}' || LON || "
    f"'{BLOCK_LOOKUP.split('{}')[2]}' AS url, rows FROM u WHERE NOT EXISTS (SELECT 1 FROM sb s WHERE s.layer = 'block' "
    f"AND {_contains('u.px', 'u.py')})")
