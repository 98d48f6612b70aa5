"""Running per-state, per-field blank counts over a stream of raw address lines.

Lines arrive as Parquet batches of (source_path, line_no, line) in any order and
size. Each line's blank positions are exploded and counted per (state, field) in a
streaming aggregation; the running counts live in the checkpointed state store, so
after a restart every line still counts once. After each micro-batch the complete
result table is written out (replacing the previous one), so readers always see the
counts of every line processed so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from addrkit.functions import folder_name, split_fields
from addrkit.schemas import PROFILE_FIELD_NAMES

LINE_SCHEMA = T.StructType([
    T.StructField("source_path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])


def line_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None
                ) -> DataFrame:
    """Raw lines arriving as Parquet files under ``root``."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(root)


def blank_cells(lines: DataFrame) -> DataFrame:
    """One row per blank field of an eleven-field line: state, field."""
    f = split_fields("line")
    names = F.array(*[F.lit(n) for n in PROFILE_FIELD_NAMES])
    df = lines.select(folder_name("source_path").alias("state"), f.alias("f"))
    df = df.filter(F.size("f") == len(PROFILE_FIELD_NAMES))
    cells = df.select("state", F.explode(F.transform(
        F.filter(F.arrays_zip(F.col("f").alias("v"), names.alias("n")), lambda x: x["v"] == ""),
        lambda x: x["n"])).alias("field"))
    return cells


def blank_profile_stream(lines: DataFrame) -> DataFrame:
    """Running blanks per (state, field): state, field, blanks."""
    return blank_cells(lines).groupBy("state", "field").agg(F.count("*").alias("blanks"))


def start_blank_profile(lines: DataFrame, out: str, checkpoint_location: str,
                        available_now: bool = True, processing_time: str | None = None
                        ) -> StreamingQuery:
    """Start the stream; after each batch the whole current table replaces ``out``."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    writer = (blank_profile_stream(lines).writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint_location).foreachBatch(publish))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()


def read_profile(spark: SparkSession, out: str) -> DataFrame:
    """The latest published profile."""
    return spark.read.parquet(out).select("state", "field", "blanks")
