"""Profiles of raw address text lines and raw tax ZIP codes.

Lines are split at every comma with quotes ignored, exactly as a quick look at raw
files does, so a quoted comma counts as an extra field and a header counts as data.
All counters come from one scan and one aggregation by state; per-field, per-state
and overall totals are read off that small result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from addrkit.functions import field_at, folder_name, split_fields
from addrkit.schemas import PROFILE_FIELD_NAMES
from addrkit.session import checkpoint

# Bucket for lines whose field count is not eleven.
EMPTY_KEY = "***empty"
# Bucket for an empty postcode, or a ZIP shorter than five characters.
BLANK_KEY = "***blank"
N_FIELDS = len(PROFILE_FIELD_NAMES)


def split_address_lines(lines: DataFrame) -> DataFrame:
    """Field count and fields of every line. Columns: source_path, line_no, n_fields, fields."""
    fields = split_fields("line")
    return lines.select("source_path", "line_no", F.size(fields).alias("n_fields"),
                        fields.alias("fields"))


def blank_counters(lines: DataFrame) -> DataFrame:
    """Per state: blanks in each field position over eleven-field lines, and line counts.

    One row per state present in the input with columns ``b0`` .. ``b10`` (blank
    fields per position), ``lines`` (all lines) and ``incomplete`` (lines without
    eleven fields). A blank is a field that is exactly ''.
    """
    f = split_fields("line")
    df = lines.select(folder_name("source_path").alias("state"), f.alias("f"))
    full = F.size("f") == N_FIELDS
    aggs = [F.count_if(full & (field_at("f", i) == "")).alias(f"b{i}") for i in range(N_FIELDS)]
    aggs += [F.count("*").alias("lines"), F.count_if(~full).alias("incomplete")]
    return df.groupBy("state").agg(*aggs)


def raw_blank_profile(counters: DataFrame) -> DataFrame:
    """Blank fields per (state, field), zero counts left out."""
    stack = ", ".join(f"'{name}', b{i}" for i, name in enumerate(PROFILE_FIELD_NAMES))
    long = counters.selectExpr("state", f"stack({N_FIELDS}, {stack}) AS (field, blanks)")
    return long.filter(F.col("blanks") > 0)


def blanks_by_state(counters: DataFrame) -> DataFrame:
    """Blank fields per state, 0 for a state whose eleven-field lines are all full."""
    total = sum((F.col(f"b{i}") for i in range(N_FIELDS)), F.lit(0))
    return counters.select("state", total.cast("bigint").alias("blanks"))


def blanks_by_field(counters: DataFrame) -> DataFrame:
    """Blank fields per field position over all states, zero counts left out."""
    return (raw_blank_profile(counters).groupBy("field")
            .agg(F.sum("blanks").alias("blanks")))


def incomplete_record_count(counters: DataFrame) -> DataFrame:
    """Lines without exactly eleven fields, and all lines."""
    return counters.agg(F.coalesce(F.sum("incomplete"), F.lit(0)).cast("bigint").alias("incomplete"),
                        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("lines"))


def completeness_summary(counters: DataFrame) -> DataFrame:
    """Blank cells, all cells (eleven per line, every line) and their share."""
    total_blanks = sum((F.col(f"b{i}") for i in range(N_FIELDS)), F.lit(0))
    agg = counters.agg(F.coalesce(F.sum(total_blanks), F.lit(0)).cast("bigint").alias("empty"),
                       (F.coalesce(F.sum("lines"), F.lit(0)) * N_FIELDS).cast("bigint").alias("total"))
    return agg.select("empty", "total", (F.col("total") - F.col("empty")).alias("filled"),
                      F.try_divide(F.col("empty").cast("double"), F.col("total")).alias("empty_share"))


def postcode_key(line) -> F.Column:
    """Profile key of a raw line: its postcode field, or a bucket."""
    f = split_fields(line)
    return (F.when(F.size(f) != N_FIELDS, F.lit(EMPTY_KEY))
            .when(field_at(f, 8) == "", F.lit(BLANK_KEY))
            .otherwise(field_at(f, 8)))


def postcode_profile(lines: DataFrame) -> DataFrame:
    """Lines per raw postcode value, with the wrong-field-count and blank buckets."""
    return lines.groupBy(postcode_key("line").alias("key")).agg(F.count("*").alias("lines"))


def state_file_inventory(lines: DataFrame) -> DataFrame:
    """Per state: files, lines (headers included) and lines per file, truncated.

    Only ``.csv`` paths count. Files are distinct source paths; a file with no lines
    has no rows and so cannot be counted.
    """
    df = lines.filter(F.col("source_path").endswith(".csv"))
    agg = df.groupBy(folder_name("source_path").alias("state")).agg(
        F.count_distinct("source_path").alias("files"), F.count("*").alias("lines"))
    return agg.withColumn("lines_per_file",
                          F.floor(F.try_divide(F.col("lines"), F.col("files"))).cast("bigint"))


def inventory_summary(inventory: DataFrame) -> DataFrame:
    """Mean files and lines per state present, extreme line counts and totals."""
    return inventory.agg(
        F.avg("files").alias("mean_files"), F.avg("lines").alias("mean_lines"),
        F.min("lines").alias("min_lines"), F.max("lines").alias("max_lines"),
        F.sum("files").alias("total_files"), F.sum("lines").alias("total_lines"))


def tax_zip_profile(tax: DataFrame) -> DataFrame:
    """Tax rows per raw ZIP value, values under five characters folded into a blank key.

    ``rank`` orders keys by row count descending, ties by key in byte order, over
    all keys (``global_rank``: a distributed sort, not one task holding every key).
    """
    key = F.when(F.length("zipcode") >= 5, F.col("zipcode")).otherwise(F.lit(BLANK_KEY))
    counts = tax.groupBy(key.alias("key")).agg(F.count("*").alias("returns_rows"))
    ranked = global_rank(counts, [F.col("returns_rows").desc(), F.col("key").cast("binary").asc()])
    return ranked.select("key", "returns_rows", "rank")


def global_rank(df: DataFrame, order, out: str = "rank") -> DataFrame:
    """Add the 1-based position of each row in a total order, computed distributedly.

    The rows are range-partitioned and sorted; one small job counts the rows of each
    sorted partition (one row per partition reaches the driver), and each row's rank
    is its partition's offset plus its position within the partition. ``order`` must
    be a total order (break ties on a unique column).
    """
    sorted_df = df.orderBy(*order)
    tagged = sorted_df.select("*", F.spark_partition_id().alias("__pid"),
                              F.monotonically_increasing_id().alias("__mid"))
    # Written once to the shared checkpoint folder, so the counts and the ranks below
    # see the same sorted partitions.
    tagged = checkpoint(tagged)
    sizes = {r["__pid"]: r["n"] for r in tagged.groupBy("__pid").agg(F.count("*").alias("n")).collect()}
    offsets, acc = {}, 0
    for pid in sorted(sizes):
        offsets[pid] = acc
        acc += sizes[pid]
    spark = df.sparkSession
    off = spark.createDataFrame([(int(k), int(v)) for k, v in offsets.items()] or [(0, 0)],
                                "__pid int, __off long")
    pos = F.col("__mid") - F.shiftleft(F.col("__pid").cast("long"), 33)
    ranked = tagged.join(F.broadcast(off), "__pid").withColumn(out, (F.col("__off") + pos + 1).cast("int"))
    return ranked.drop("__pid", "__mid", "__off")


def top_keys(counts: DataFrame, count_col: str, k: int = 10) -> DataFrame:
    """The ``k`` keys with the largest counts, ties by key in byte order, ranked 1..k.

    Spark keeps only the best ``k`` rows per task before the final sort, so this is a
    bounded top-k, not a global sort.
    """
    top = counts.orderBy(F.col(count_col).desc(), F.col("key").cast("binary").asc()).limit(k)
    from pyspark.sql import Window
    w = Window.orderBy(F.col(count_col).desc(), F.col("key").cast("binary").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "key", count_col)


def distinct_zip_count(profile: DataFrame) -> DataFrame:
    """Number of distinct profile keys, the blank key included."""
    return profile.agg(F.count_distinct("key").alias("zip_keys"))
