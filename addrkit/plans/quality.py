"""Data-quality jobs: duplicate clusters, distinct-address estimates, a postcode model.

Each job takes a session and the folder holding the tables and returns a lazy
DataFrame (the cluster job runs its propagation rounds eagerly, checkpointing each).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from addrkit.functions import WHITESPACE, null_safe_key, pad_code, row_digest, trim_to_null
from addrkit.operators import classifier as K
from addrkit.operators.cleaning import type_addresses
from addrkit.operators.clusters import component_sizes, connected_components
from addrkit.operators.nearest import nearest_centroid
from addrkit.plans import pipeline as P
from addrkit.plans.addresses import clean_addresses
from addrkit.plans.sql import CLEAN_CTE, pad, with_
from addrkit.schemas import RAW_FIELDS
from addrkit.sources.tables import read_table


def normalized_address(df: DataFrame) -> list:
    """(State, upper NUMBER, upper STREET with white-space runs collapsed, padded POSTCODE)."""
    street = F.regexp_replace(F.upper("STREET"), r"\s+", " ")
    post = F.coalesce(pad_code("POSTCODE"), F.col("POSTCODE"))
    return [F.col("State").alias("a_state"), F.upper("NUMBER").alias("a_number"),
            street.alias("a_street"), post.alias("a_post")]


ADDRESS_KEY = ["a_state", "a_number", "a_street", "a_post"]


def address_links(clean: DataFrame) -> DataFrame:
    """HASH and normalized address of the rows with HASH, NUMBER, STREET and POSTCODE."""
    rows = clean.filter(F.col("HASH").isNotNull() & F.col("NUMBER").isNotNull()
                        & F.col("STREET").isNotNull() & F.col("POSTCODE").isNotNull())
    return rows.select("HASH", *normalized_address(rows))


def duplicate_clusters(clean: DataFrame) -> DataFrame:
    """Clusters of hashes linked through equal normalized addresses.

    Input: cleaned rows. Only rows with HASH, NUMBER, STREET and POSTCODE count.
    Output: HASH, cluster (smallest hash of its component), cluster_size.
    """
    labels = connected_components(address_links(clean), "HASH", ADDRESS_KEY)
    out = component_sizes(labels, "HASH")
    return out.select("HASH", F.col("component").alias("cluster"),
                      F.col("component_size").alias("cluster_size"))


def address_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashes that denote the same place across sources, grouped transitively."""
    return duplicate_clusters(clean_addresses(spark, data_dir))


# Every hash with the smallest it is linked to, through any number of equal addresses.
CLUSTERS_CTE = (
    CLEAN_CTE + ",\n"
    "e AS (SELECT DISTINCT HASH AS h, State AS s, upper(NUMBER) AS n, "
    "regexp_replace(upper(STREET), '\\s+', ' ', 'g') AS st, "
    f"coalesce({pad('POSTCODE')}, POSTCODE) AS p FROM clean WHERE HASH IS NOT NULL "
    "AND NUMBER IS NOT NULL AND STREET IS NOT NULL AND POSTCODE IS NOT NULL),\n"
    "hh AS (SELECT DISTINCT a.h AS h1, b.h AS h2 FROM e a JOIN e b "
    "ON a.s = b.s AND a.n = b.n AND a.st = b.st AND a.p = b.p),\n"
    "reach(h, r) AS (SELECT h1, h2 FROM hh UNION SELECT reach.h, hh.h2 FROM reach "
    "JOIN hh ON reach.r = hh.h1),\n"
    "lab AS (SELECT h, min(r) AS cluster FROM reach GROUP BY h)"
)
ADDRESS_DUPLICATE_CLUSTERS_SQL = with_(
    "RECURSIVE " + CLUSTERS_CTE,
    "SELECT h AS HASH, cluster, count(*) OVER (PARTITION BY cluster) AS cluster_size FROM lab")


def approx_distinct_addresses_by_state(spark: SparkSession, data_dir: str,
                                       rsd: float = 0.01) -> DataFrame:
    """Estimated distinct street addresses per state, in one pass over the raw table.

    HyperLogLog++ sketches per task are merged per state, so the work is one scan
    and a shuffle of small sketches. NULL parts are taken as equal values. With a
    relative standard deviation of 1 percent, estimates fall within 5 percent of
    the exact count with overwhelming probability.
    """
    raw = read_table(spark, data_dir, "addresses").select("state", "NUMBER", "STREET", "POSTCODE")
    ws = F.lit(WHITESPACE)
    addr = null_safe_key(F.upper(F.btrim("NUMBER", ws)), F.upper(F.btrim("STREET", ws)),
                         F.btrim("POSTCODE", ws))
    return raw.groupBy("state").agg(F.approx_count_distinct(addr, rsd).cast("double")
                                    .alias("distinct_estimate"))


# Exact distinct counts, the figure the estimates are checked against.
EXACT_DISTINCT_ADDRESSES_BY_STATE_SQL = (
    "SELECT state, CAST(count(DISTINCT (upper(trim(NUMBER)), upper(trim(STREET)), trim(POSTCODE))) "
    "AS DOUBLE) AS distinct_estimate FROM addresses GROUP BY state"
)


# Rows whose md5('7:' || HASH) starts with hex 0 or 1 (about one in eight) are held out.
HOLD_OUT_SEED = "7"


def stated_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """State, LON, LAT, POSTCODE and Hash of every typed cleaned row.

    Repeated rows are told by a digest of all their fields, so the other fields are not moved.
    """
    fields = ["LON", "LAT", "POSTCODE", "HASH"]
    rows = P.raw_addresses(spark, data_dir).select("state", row_digest(*RAW_FIELDS).alias("row"), *fields).distinct()
    return type_addresses(rows.select(F.col("state").alias("State"), *(trim_to_null(f).alias(f) for f in fields)))


def labeled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """``stated_points`` with a usable postcode, as ``label``, and a ``held_out`` flag."""
    typed = stated_points(spark, data_dir)
    n = F.length("POSTCODE")
    lab = typed.filter((n >= 3) & (n <= 5)).withColumn("label", pad_code("POSTCODE"))
    head = F.substring(F.md5(F.concat(F.lit(HOLD_OUT_SEED + ":"), F.col("Hash"))), 1, 1)
    held = F.col("Hash").isNotNull() & head.isin("0", "1")
    return lab.withColumn("held_out", held)


def fit_postcode_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The grid-vote postcode model fitted on the training (not held-out) rows."""
    train = labeled_rows(spark, data_dir).filter(~F.col("held_out"))
    return K.fit_grid_vote(train)


def save_postcode_model(model: DataFrame, path: str) -> None:
    """Save a fitted model as Parquet; ``spark.read.parquet(path)`` loads it back."""
    model.write.mode("errorifexists").parquet(path)


def postcode_classifier(spark: SparkSession, data_dir: str,
                        model: DataFrame | None = None) -> DataFrame:
    """Predicted postcodes for rows lacking one, and for the held-out labeled rows.

    Columns: State, LON, LAT, HASH, held_out, predicted_zip.
    """
    model = model if model is not None else fit_postcode_model(spark, data_dir)
    typed = stated_points(spark, data_dir)
    missing = typed.filter(F.col("POSTCODE").isNull()).select(
        "State", "LON", "LAT", F.col("Hash").alias("HASH"), F.lit(False).alias("held_out"))
    held = labeled_rows(spark, data_dir).filter(F.col("held_out")).select(
        "State", "LON", "LAT", F.col("Hash").alias("HASH"), F.lit(True).alias("held_out"))
    rows = missing.unionByName(held)
    pred = K.predict_grid_vote(model, rows)
    return rows.join(pred, ["State", "LON", "LAT"], "left").select(
        "State", "LON", "LAT", "HASH", "held_out", "predicted_zip")


def postcode_classifier_report(spark: SparkSession, data_dir: str,
                               model: DataFrame | None = None) -> DataFrame:
    """Held-out accuracy of the model and of the nearest-centroid rule on the same rows."""
    model = model if model is not None else fit_postcode_model(spark, data_dir)
    held = labeled_rows(spark, data_dir).filter(F.col("held_out"))
    pred = K.predict_grid_vote(model, held)
    near = nearest_centroid(held, P.centroids(spark, data_dir)).select(
        "State", "LON", "LAT", F.col("zip").alias("baseline_zip"))
    scored = (held.select("State", "LON", "LAT", "label")
              .join(pred, ["State", "LON", "LAT"], "left")
              .join(near, ["State", "LON", "LAT"], "left"))
    return scored.agg(F.count("*").alias("held_out_rows"),
                      K.accuracy("predicted_zip").alias("accuracy"),
                      K.accuracy("baseline_zip").alias("baseline_accuracy"))


def hash_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """HASH values carried by cleaned rows with different normalized addresses.

    Normalized address as in ``address_duplicate_clusters``; rows need HASH, NUMBER,
    STREET and POSTCODE. Two aggregations (distinct (HASH, address) pairs, then per
    HASH), so no hash's rows are gathered in one place. Columns: HASH, addresses
    (distinct normalized addresses, at least 2), rows.
    """
    clean = clean_addresses(spark, data_dir)
    rows = clean.filter(F.col("HASH").isNotNull() & F.col("NUMBER").isNotNull()
                        & F.col("STREET").isNotNull() & F.col("POSTCODE").isNotNull())
    keyed = rows.select("HASH", *normalized_address(rows))
    per_addr = keyed.groupBy("HASH", "a_state", "a_number", "a_street", "a_post").agg(F.count("*").alias("n"))
    per_hash = per_addr.groupBy("HASH").agg(F.count("*").alias("addresses"), F.sum("n").alias("rows"))
    return per_hash.filter(F.col("addresses") > 1)


HASH_COLLISIONS_SQL = with_(
    CLEAN_CTE + ",\n"
    "e AS (SELECT HASH AS h, State AS s, upper(NUMBER) AS n, "
    "regexp_replace(upper(STREET), '\\s+', ' ', 'g') AS st, "
    f"coalesce({pad('POSTCODE')}, POSTCODE) AS p FROM clean WHERE HASH IS NOT NULL "
    "AND NUMBER IS NOT NULL AND STREET IS NOT NULL AND POSTCODE IS NOT NULL)",
    "SELECT h AS HASH, count(DISTINCT (s, n, st, p)) AS addresses, count(*) AS rows FROM e "
    "GROUP BY h HAVING count(DISTINCT (s, n, st, p)) > 1",
)
