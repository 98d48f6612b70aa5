"""Jobs over the downloaded address archives.

Each job takes a session and the folder holding the tables and returns a lazy
DataFrame. The archives table is a binary file listing (path, modification_time,
length, content), as ``spark.read.format("binaryFile")`` produces it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from addrkit.operators.cleaning import clean_addresses
from addrkit.operators.sets import union_all as append_all, union_distinct as append_distinct
from addrkit.plans import pipeline as P
from addrkit.schemas import RAW_COLUMNS, RAW_FIELDS
from addrkit.sources.archives import archive_ingest as ingest
from addrkit.sources.tables import read_table


def archive_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored archive listing: path and content."""
    return read_table(spark, data_dir, "address_archives").select("path", "content")


def archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw address rows unpacked from the archives, tagged with archive, member and state."""
    return ingest(archive_listing(spark, data_dir))


def archive_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive rows in the raw address layout, the member standing in for source_path."""
    rows = archive_ingest(spark, data_dir)
    return rows.select("state", F.col("member").alias("source_path"), *RAW_FIELDS)


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Address rows from loaded files followed by rows from unpacked archives, all kept."""
    return append_all(P.raw_addresses(spark, data_dir).select(*RAW_COLUMNS),
                      archive_raw(spark, data_dir))


def union_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows of both sources appended, repeated rows removed across them."""
    a = clean_addresses(P.raw_addresses(spark, data_dir))
    b = clean_addresses(archive_raw(spark, data_dir))
    return append_distinct(a, b)


def archive_to_final_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final county-coded table built from the archives instead of the address table."""
    return P.final_from_raw(archive_raw(spark, data_dir), P.centroids(spark, data_dir),
                            P.counties(spark, data_dir))
