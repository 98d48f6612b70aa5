"""Jobs that build the lookups, geocode addresses and check postcodes.

Each job takes a session and the folder holding the tables and returns a lazy
DataFrame. The ``*_SQL`` constants state the same results in DuckDB SQL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from addrkit.functions import haversine_km, pad_code, ratio
from addrkit.operators import cleaning as C
from addrkit.operators.geocode import join_lookup
from addrkit.operators.lookups import pad_zip_codes as pad_crosswalk
from addrkit.operators.nearest import attach_nearest, nearest_centroid as nearest_op
from addrkit.plans import pipeline as P
from addrkit.plans.addresses import clean_addresses
from addrkit.plans.sql import (
    CENTROIDS_CTE,
    CLEAN_CTE,
    COUNTIES_CTE,
    FINAL_CTE,
    TYPED_CTE,
    hav,
    nearest_cte,
    pad,
    with_,
)
from addrkit.schemas import FINAL_COLUMNS, ZIP_COLUMNS
from addrkit.sources.tables import read_table

FINAL_SELECT = ", ".join(FINAL_COLUMNS)
ZIP_SELECT = ", ".join(ZIP_COLUMNS)


def centroid_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One usable centroid per (state, zip), later records winning."""
    return P.centroids(spark, data_dir)


CENTROID_LOOKUP_SQL = with_(CENTROIDS_CTE, "SELECT state, zip, lon, lat FROM centroids")


def county_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One county code per padded ZIP, nationwide."""
    return P.counties(spark, data_dir)


COUNTY_LOOKUP_SQL = with_(COUNTIES_CTE, "SELECT zip, fips FROM counties")


def pad_zip_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The crosswalk's codes with their five-character forms."""
    return pad_crosswalk(read_table(spark, data_dir, "zip_county"))


PAD_ZIP_CODES_SQL = (
    f"SELECT line_no, zip, {pad('zip')} AS zip5, stcountyfp, {pad('stcountyfp')} AS fips5 "
    "FROM zip_county"
)


def typed_clean(spark: SparkSession, data_dir: str,
                states: Sequence[str] | None = None) -> DataFrame:
    """Cleaned rows with double coordinates; rows lacking either are dropped."""
    return C.type_addresses(clean_addresses(spark, data_dir, states))


def missing_postcode_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (State, LON, LAT) of cleaned, typed rows without a postcode."""
    return C.typed_points(P.raw_addresses(spark, data_dir), missing_postcode=True)


def nearest_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest same-state centroid for each distinct point lacking a postcode."""
    return nearest_op(missing_postcode_points(spark, data_dir), P.centroids(spark, data_dir))


NEAREST_CENTROID_SQL = with_(
    TYPED_CTE + ",\n" + CENTROIDS_CTE + ",\n"
    + "pts AS (SELECT DISTINCT State, LON, LAT FROM typed WHERE POSTCODE IS NULL),\n"
    + nearest_cte("pts"),
    "SELECT State, LON, LAT, zip, distance_km FROM nearest",
)


def approx_nearest_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearly nearest same-state centroid for each distinct point lacking a postcode.

    Ranks centroids by a single matrix product of unit vectors and skips the exact
    re-ranking of near-ties, so the returned ZIP is well under a metre farther than the
    nearest one; the distance reported is to the returned ZIP.
    """
    return nearest_op(missing_postcode_points(spark, data_dir), P.centroids(spark, data_dir),
                      exact=False)


def infer_zipcodes(spark: SparkSession, data_dir: str,
                   states: Sequence[str] | None = None) -> DataFrame:
    """Cleaned rows typed, without rows lacking coordinates, with ``infer_zip`` filled."""
    from addrkit.operators.nearest import infer_zip
    return infer_zip(typed_clean(spark, data_dir, states), P.centroids(spark, data_dir)).select(*ZIP_COLUMNS)


INFER_ZIPCODES_SQL = with_(FINAL_CTE, f"SELECT {ZIP_SELECT} FROM zipped")


def build_final_addresses(spark: SparkSession, data_dir: str,
                          states: Sequence[str] | None = None) -> DataFrame:
    """The final fourteen-column table: cleaned, ZIP-inferred and county-coded rows."""
    return P.final_addresses(spark, data_dir, states)


BUILD_FINAL_ADDRESSES_SQL = with_(FINAL_CTE, f"SELECT {FINAL_SELECT} FROM final")


def match_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """County codes attached to the ZIP-inferred rows from the national crosswalk."""
    return P.final_addresses(spark, data_dir)


MATCH_COUNTIES_SQL = BUILD_FINAL_ADDRESSES_SQL


def fill_null_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final table with NULL strings replaced by '' for CSV export."""
    return C.fill_null_strings(P.final_addresses(spark, data_dir))


FILL_NULL_STRINGS_SQL = with_(
    FINAL_CTE,
    "SELECT LON, LAT, " + ", ".join(
        f"coalesce({c}, '') AS {c}" for c in
        ["Number", "Street", "Unit", "City", "District", "POSTCODE", "ID", "Hash", "State"])
    + ", null_count, coalesce(infer_zip, '') AS infer_zip, coalesce(fips, '') AS fips FROM final",
)


def stated_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed cleaned rows that state a postcode."""
    return typed_clean(spark, data_dir).filter(F.col("POSTCODE").isNotNull())


def address_centroid_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance from each address point to the centroid of its own stated postcode.

    Large distances point at wrong postcodes. The centroid lookup is joined by
    broadcast when its size allows, so the address rows are never shuffled for it.
    """
    pts = (stated_points(spark, data_dir)
           .select("State", "LON", "LAT", pad_code("POSTCODE").alias("zip"))
           .filter(F.col("zip").isNotNull())
           .distinct())
    cents = P.centroids(spark, data_dir).select(
        F.col("state").alias("__st"), F.col("zip"), F.col("lon").alias("__clon"),
        F.col("lat").alias("__clat"))
    j = join_lookup(pts.withColumn("__st", F.upper("State")), cents, ["__st", "zip"], "inner")
    return j.select("State", "LON", "LAT", "zip",
                    haversine_km("LON", "LAT", "__clon", "__clat").alias("distance_km"))


ADDRESS_CENTROID_DISTANCE_SQL = with_(
    TYPED_CTE + ",\n" + CENTROIDS_CTE + ",\n"
    + f"p AS (SELECT DISTINCT State, LON, LAT, {pad('POSTCODE')} AS zip FROM typed "
    + f"WHERE POSTCODE IS NOT NULL AND {pad('POSTCODE')} IS NOT NULL)",
    "SELECT p.State, p.LON, p.LAT, p.zip, "
    + hav("p.LON", "p.LAT", "c.lon", "c.lat")
    + " AS distance_km FROM p JOIN centroids c ON c.state = upper(p.State) AND c.zip = p.zip",
)


def postcode_mismatch_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state, how often a stated postcode differs from the nearest centroid's ZIP."""
    rows = stated_points(spark, data_dir)
    near = attach_nearest(rows, P.centroids(spark, data_dir), zip_out="__near", dist_out="__d")
    checked = F.col("__near").isNotNull()
    differs = checked & ~F.coalesce(pad_code("POSTCODE") == F.col("__near"), F.lit(False))
    agg = near.groupBy("State").agg(F.count_if(checked).alias("checked"),
                                    F.count_if(differs).alias("mismatched"))
    return agg.withColumn("mismatch_share", ratio("mismatched", "checked"))


POSTCODE_MISMATCH_BY_STATE_SQL = with_(
    TYPED_CTE + ",\n" + CENTROIDS_CTE + ",\n"
    + "sp AS (SELECT DISTINCT State, LON, LAT FROM typed WHERE POSTCODE IS NOT NULL),\n"
    + nearest_cte("sp", "near"),
    "SELECT t.State, count(n.zip) AS checked, "
    f"count_if(n.zip IS NOT NULL AND coalesce({pad('t.POSTCODE')} <> n.zip, true)) AS mismatched, "
    f"CAST(count_if(n.zip IS NOT NULL AND coalesce({pad('t.POSTCODE')} <> n.zip, true)) AS DOUBLE) "
    "/ nullif(count(n.zip), 0) AS mismatch_share "
    "FROM typed t LEFT JOIN near n ON n.State = t.State AND n.LON = t.LON AND n.LAT = t.LAT "
    "WHERE t.POSTCODE IS NOT NULL GROUP BY t.State",
)


def zip_centroid_from_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """ZIP centroids derived from the addresses themselves: mean point per (State, zip).

    Useful where the external centroid file lacks a state or ZIP. Partial
    aggregation keeps the shuffle at one row per (State, zip) per task.
    """
    rows = stated_points(spark, data_dir).withColumn("zip", pad_code("POSTCODE"))
    return (rows.filter(F.col("zip").isNotNull()).groupBy("State", "zip")
            .agg(F.avg("LON").alias("lon"), F.avg("LAT").alias("lat"), F.count("*").alias("rows")))


ZIP_CENTROID_FROM_ADDRESSES_SQL = with_(
    TYPED_CTE,
    f"SELECT State, {pad('POSTCODE')} AS zip, avg(LON) AS lon, avg(LAT) AS lat, count(*) AS rows "
    f"FROM typed WHERE {pad('POSTCODE')} IS NOT NULL GROUP BY State, zip",
)


def centroid_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state and ZIP: how far the external centroid lies from the addresses' own mean.

    Joins the centroids derived from the addresses (``zip_centroid_from_addresses``)
    with the centroid lookup; ``drift_km`` is the great-circle distance between the
    two points and ``rows`` the addresses behind the mean. Large drifts point at a
    wrong centroid or at postcodes used outside their area.
    """
    own = zip_centroid_from_addresses(spark, data_dir).withColumn("__st", F.upper("State"))
    ext = P.centroids(spark, data_dir).select(
        F.col("state").alias("__st"), "zip", F.col("lon").alias("__elon"), F.col("lat").alias("__elat"))
    j = join_lookup(own, ext, ["__st", "zip"], "inner")
    return j.select("State", "zip", "rows",
                    haversine_km("lon", "lat", "__elon", "__elat").alias("drift_km"))


CENTROID_DRIFT_SQL = with_(
    TYPED_CTE + ",\n" + CENTROIDS_CTE + ",\n"
    f"own AS (SELECT State, {pad('POSTCODE')} AS zip, avg(LON) AS lon, avg(LAT) AS lat, count(*) AS rows "
    f"FROM typed WHERE {pad('POSTCODE')} IS NOT NULL GROUP BY State, zip)",
    "SELECT o.State, o.zip, o.rows, " + hav("o.lon", "o.lat", "c.lon", "c.lat")
    + " AS drift_km FROM own o JOIN centroids c ON c.state = upper(o.State) AND c.zip = o.zip",
)


def city_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state, ZIP and city spelling, the addresses using it and whether the centroid file has it.

    Cities are compared in upper case. Over cleaned rows with a city and a postcode that pads to five characters. The
    centroid file's (state, ZIP, city) names are one row each, so the join is with a
    table bounded by the ZIP universe. Columns: State, zip, city, rows, known.
    """
    clean = clean_addresses(spark, data_dir)
    addr = (clean.select("State", pad_code("POSTCODE").alias("zip"), F.upper("CITY").alias("city"))
            .filter(F.col("zip").isNotNull() & F.col("city").isNotNull())
            .groupBy("State", "zip", "city").agg(F.count("*").alias("rows")))
    names = (read_table(spark, data_dir, "zip_centroids")
             .select(F.upper("state").alias("__st"), pad_code("zipcode").alias("zip"),
                     F.upper("city").alias("city"))
             .filter(F.col("zip").isNotNull()).distinct().withColumn("known", F.lit(True)))
    j = addr.withColumn("__st", F.upper("State")).join(names, ["__st", "zip", "city"], "left")
    return j.select("State", "zip", "city", "rows", F.coalesce(F.col("known"), F.lit(False)).alias("known"))


CITY_NAME_VARIANTS_SQL = with_(
    CLEAN_CTE + ",\n"
    f"a AS (SELECT State, {pad('POSTCODE')} AS zip, upper(CITY) AS city, count(*) AS rows FROM clean "
    f"WHERE {pad('POSTCODE')} IS NOT NULL AND CITY IS NOT NULL GROUP BY ALL),\n"
    f"n AS (SELECT DISTINCT upper(state) AS st, {pad('zipcode')} AS zip, upper(city) AS city "
    f"FROM zip_centroids WHERE {pad('zipcode')} IS NOT NULL)",
    "SELECT a.State, a.zip, a.city, a.rows, n.zip IS NOT NULL AS known FROM a LEFT JOIN n "
    "ON n.st = upper(a.State) AND n.zip = a.zip AND n.city = a.city",
)
