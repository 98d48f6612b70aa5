"""Further batches of address lines: new rows become final addresses, each once.

``load_lines`` keeps its tables under one folder:

* ``clean``, the cleaned new rows of each batch, which later batches are compared with;
* ``final``, the final addresses, one folder per state and in it one per batch;
* ``malformed``, lines that could not be read;
* ``summaries``, renewed from the final addresses.

A batch is named by a digest of its lines. Its folders are replaced as a whole, so a batch that
is loaded again, or anew after a stop, adds no row twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from addrkit.functions import trim_to_null
from addrkit.operators.cleaning import clean_addresses, null_count_expr
from addrkit.plans import pipeline as P
from addrkit.plans.jobs import write_geography_summaries
from addrkit.plans.sql import FINAL_CTE, with_
from addrkit.schemas import CLEAN_FIELDS, CLEAN_SCHEMA, FINAL_COLUMNS, RAW_FIELDS
from addrkit.sources.files import path_exists
from addrkit.sources.lines import malformed_lines, raw_rows, read_lines
from addrkit.sources.tables import read_table

# The batch that the address table itself makes.
FIRST_BATCH = "addresses"
STORED_SCHEMA = T.StructType([*CLEAN_SCHEMA.fields, T.StructField("batch", T.StringType())])


def without_known(clean: DataFrame, known: DataFrame) -> DataFrame:
    """Cleaned rows that no row of ``known`` equals in every column; repeats stay."""
    row = F.struct(*CLEAN_SCHEMA.names)
    return clean.withColumn("__row", row).join(known.select(row.alias("__row")), "__row", "left_anti").drop("__row")


def trimmed(raw: DataFrame) -> DataFrame:
    """Raw rows as cleaning leaves them, but with all repeats: enough to tell which are known."""
    rows = raw.select(*(trim_to_null(f).alias(f) for f in CLEAN_FIELDS), F.col("state").alias("State"))
    return rows.withColumn("null_count", null_count_expr(CLEAN_FIELDS))


def incoming_lines_to_final_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final addresses for the well-formed incoming lines that the address table lacks."""
    clean = clean_addresses(raw_rows(read_lines(read_table(spark, data_dir, "address_lines"))))
    new = without_known(clean, trimmed(P.raw_addresses(spark, data_dir)))
    return P.enrich(new, P.centroids(spark, data_dir), P.counties(spark, data_dir))


_VALUE = """,("(?:[^"]|"")*"|[^",][^,]*|)"""
_TEXT = "',' || regexp_replace(line, chr(13) || '$', '')"
INCOMING_LINES_TO_FINAL_ADDRESSES_SQL = with_(
    FINAL_CTE.replace(
        "dedup AS", "known AS (SELECT DISTINCT {trimmed}, state AS State FROM addresses),\n"
        f"split AS (SELECT regexp_extract(source_path, '([^/]*)/[^/]*$', 1) AS state, list_transform("
        f"regexp_extract_all({_TEXT}, '{_VALUE}', 1), lambda v: nullif(CASE WHEN v LIKE '\"%' THEN "
        f"replace(v[2:-2], '\"\"', '\"') ELSE v END, '')) AS f FROM address_lines WHERE line_no > 1 "
        f"AND regexp_full_match({_TEXT}, '({_VALUE}){{11}}')),\n"
        "incoming AS (SELECT state, " + ", ".join(f"f[{i}] AS {x}" for i, x in enumerate(RAW_FIELDS, 1)) + " FROM split),\n"
        "dedup AS", 1).replace("FROM addresses),\ntrimmed", "FROM incoming),\ntrimmed", 1).replace(
        "{trimmed}", ", ".join(f"nullif(trim({c}, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '') AS {c}"
                               for c in CLEAN_FIELDS)).replace(
        ",\ntyped AS", ",\nfresh AS (SELECT * FROM clean c WHERE NOT EXISTS (SELECT 1 FROM known k WHERE "
        + " AND ".join(f"c.{x} IS NOT DISTINCT FROM k.{x}" for x in [*CLEAN_FIELDS, "State"]) + ")),\ntyped AS", 1).replace(
        "null_count FROM clean WHERE", "null_count FROM fresh WHERE", 1),
    f"SELECT {', '.join(FINAL_COLUMNS)} FROM final")


def _replace_batch(rows: DataFrame, path: str, batch: str, *folders: str) -> None:
    """Write a batch's rows in place of what an earlier or stopped run left of it."""
    (rows.withColumn("batch", F.lit(batch)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*folders).parquet(path))


def batch_name(lines: DataFrame) -> str:
    """A digest of the lines that does not depend on their order."""
    h = F.xxhash64("source_path", "line_no", "line")
    n, both, total = lines.agg(F.count("*"), F.bit_xor(h), F.sum(h.cast("decimal(38,0)"))).first()
    return f"{n}-{(both or 0) & (2 ** 64 - 1):016x}-{int(total or 0) & (2 ** 64 - 1):016x}"


def load_lines(lines: DataFrame, raw: DataFrame, centroid_table: DataFrame, county_table: DataFrame, out: str) -> str:
    """Add a batch of lines to the final addresses under ``out`` and return the batch's name.

    ``raw`` is the address table, which the first run turns into final addresses as well.
    """
    spark, out = lines.sparkSession, out.rstrip("/")
    batch, known = batch_name(lines), trimmed(raw)
    if not path_exists(spark, f"{out}/loaded/batch={FIRST_BATCH}"):
        _replace_batch(P.final_from_raw(raw, centroid_table, county_table), f"{out}/final", FIRST_BATCH, "State", "batch")
        _replace_batch(spark.range(1).select("id"), f"{out}/loaded", FIRST_BATCH, "batch")
    read = read_lines(lines)
    _replace_batch(malformed_lines(read), f"{out}/malformed", batch, "batch")
    if path_exists(spark, f"{out}/clean"):
        earlier = spark.read.schema(STORED_SCHEMA).parquet(f"{out}/clean")
        known = known.union(earlier.filter(F.col("batch") != batch).select(*CLEAN_SCHEMA.names))
    _replace_batch(without_known(clean_addresses(raw_rows(read)), known), f"{out}/clean", batch, "batch")
    new = spark.read.schema(STORED_SCHEMA).parquet(f"{out}/clean").filter(F.col("batch") == batch)
    _replace_batch(P.enrich(new.drop("batch"), centroid_table, county_table), f"{out}/final", batch, "State", "batch")
    write_geography_summaries(spark.read.parquet(f"{out}/final"), f"{out}/summaries")
    return batch
