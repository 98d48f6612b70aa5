"""Loading archives as they arrive, each once, with a record of every file in them.

A loaded archive is told by its path, size and time. Its rows lie in folders of its own, below
those of their states; it is entered in the record, ``_loaded``, after they are committed. So a
load that was stopped is done again and replaces what the stopped one left, and the tables that
``loaded_rows`` and ``load_report`` give never show a part of an archive. A new archive under an
old path takes the old one's place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from addrkit.functions.text import null_safe_key
from addrkit.session import saved
from addrkit.schemas import RAW_FIELDS
from addrkit.sources.archives import archive_ingest, archive_members, list_archives
from addrkit.sources.csv import relative_path
from addrkit.sources.files import path_exists, qualified_path

RECORD = "archive string, key string, member string, loaded boolean, state string, rows bigint, loaded_at timestamp"
ROWS = f"archive string, member string, {', '.join(f'{f} string' for f in RAW_FIELDS)}, state string, `load` string"


def _record(spark: SparkSession, out: str) -> DataFrame:
    """The record's entries for the newest version of each archive."""
    path = f"{out.rstrip('/')}/_loaded"
    if not path_exists(spark, path):
        return spark.createDataFrame([], RECORD)
    newest = Window.partitionBy("archive").orderBy(F.desc("loaded_at"), "key")
    record = spark.read.schema(RECORD).parquet(path)
    keys = record.select("archive", "key", "loaded_at").distinct()
    keys = keys.withColumn("n", F.row_number().over(newest)).filter("n = 1").select("archive", "key", "loaded_at")
    return record.join(keys, ["archive", "key", "loaded_at"]).select(*record.columns)


def ingest_archives(listing: DataFrame, out: str) -> list[str]:
    """Load the archives of ``listing`` that are not in the record yet; returns those that are.

    ``listing`` has ``path`` and, where known, ``length`` and ``modificationTime``; with a
    ``content`` column the archives are read from it, else by path, small members sharing a task.
    """
    spark, out = listing.sparkSession, out.rstrip("/")
    version = [c for c in ("path", "length", "modificationTime") if c in listing.columns]
    listing = listing.withColumn("key", F.hex(null_safe_key(*version)))
    seen = _record(spark, out).select("key").distinct()
    done = sorted(r.path for r in listing.select("path", "key").join(seen, "key").distinct().collect())  # archives only
    todo = listing.join(seen, "key", "left_anti")
    keys = saved(todo.select("path", "key"), "arriving")
    if keys.isEmpty():
        return done
    named = keys.select(F.col("path").alias("archive"), F.col("key").alias("load"))
    (archive_ingest(todo).join(F.broadcast(named), "archive").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("state", "load").parquet(out))
    rows = (spark.read.schema(ROWS).parquet(out).join(F.broadcast(named), ["archive", "load"])
            .groupBy("archive", "member").agg(F.count("*").alias("rows")))
    # Archives without any file are in the record as well.
    files = named.join(archive_members(todo), "archive", "left").join(rows, ["archive", "member"], "left")
    loaded = F.col("state").isNotNull()
    (files.select("archive", F.col("load").alias("key"), "member", loaded.alias("loaded"), "state",
                  F.when(loaded, F.coalesce("rows", F.lit(0))).alias("rows"), F.current_timestamp().alias("loaded_at"))
     .coalesce(1).write.mode("append").parquet(f"{out}/_loaded"))
    return done


def loaded_rows(spark: SparkSession, out: str) -> DataFrame:
    """The raw address rows of all archives in the record."""
    keys = _record(spark, out).select(F.col("key").alias("load")).distinct()
    rows = spark.read.schema(ROWS).parquet(out)
    return rows.join(keys, "load", "left_semi").select("archive", "member", "state", *RAW_FIELDS)


def load_report(spark: SparkSession, out: str) -> DataFrame:
    """A row per file in the loaded archives: whether it was loaded, its state and its rows."""
    return _record(spark, out).filter("member IS NOT NULL").select("archive", "member", "loaded", "state", "rows")


def load_folder(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Load what is new in a folder of archives; returns the report, paths counted from ``root``."""
    ingest_archives(list_archives(spark, root), out)
    return load_report(spark, out).withColumn("archive", relative_path(F.col("archive"), qualified_path(spark, root)))
