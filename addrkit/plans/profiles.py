"""Profiles of the raw address lines and of the raw tax ZIP codes.

The blank profile and its totals come from one scan and one aggregation by state
(``profile.blank_counters``); per-field, per-state and overall figures are read off
that small per-state table. Each job takes a session and the folder holding the
tables and returns a lazy DataFrame. ``*_SQL`` constants state the results in
DuckDB SQL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from addrkit.operators import profile as R
from addrkit.operators.sampling import random_split_parts, sample_n as sample_rows
from addrkit.schemas import PROFILE_FIELD_NAMES
from addrkit.sources.tables import read_table

# Default split of the raw lines: a 99.9 percent part and a 0.1 percent test sample, seed 1.
SAMPLE_SPLIT_WEIGHTS = (0.999, 0.001)
SAMPLE_SPLIT_SEED = 1


def address_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw address lines: source_path, line_no, line."""
    return read_table(spark, data_dir, "address_lines").select("source_path", "line_no", "line")


def _counters(spark, data_dir):
    return R.blank_counters(address_lines(spark, data_dir))


def split_address_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw line's field count and fields, split at every comma."""
    return R.split_address_lines(address_lines(spark, data_dir))


SPLIT_ADDRESS_LINES_SQL = (
    "SELECT source_path, line_no, CAST(len(string_split(line, ',')) AS INTEGER) AS n_fields, "
    "string_split(line, ',') AS fields FROM address_lines"
)

# Split lines with their state, the shared start of the profile statements.
LINES_CTE = (
    "sl AS (SELECT regexp_extract(source_path, '([^/]*)/[^/]*$', 1) AS state, "
    "string_split(line, ',') AS f FROM address_lines)"
)
BLANKS_CTE = LINES_CTE + ",\n" + (
    "bl AS (SELECT state, field, count(*) AS blanks FROM sl, "
    "(SELECT unnest(range(11)) AS i, unnest(["
    + ", ".join(f"'{n}'" for n in PROFILE_FIELD_NAMES)
    + "]) AS field) fn WHERE len(f) = 11 AND f[i + 1] = '' GROUP BY state, field)"
)


def raw_blank_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blank fields per (state, field) over eleven-field raw lines, zeros left out."""
    return R.raw_blank_profile(_counters(spark, data_dir))


RAW_BLANK_PROFILE_SQL = f"WITH {BLANKS_CTE}\nSELECT state, field, blanks FROM bl"


def blanks_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blank fields per state, 0 for states without any."""
    return R.blanks_by_state(_counters(spark, data_dir))


BLANKS_BY_STATE_SQL = (
    f"WITH {BLANKS_CTE}\nSELECT s.state, CAST(coalesce(sum(bl.blanks), 0) AS BIGINT) AS blanks "
    "FROM (SELECT DISTINCT state FROM sl) s LEFT JOIN bl ON bl.state = s.state GROUP BY s.state"
)


def blanks_by_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blank fields per field position over all states, zeros left out."""
    return R.blanks_by_field(_counters(spark, data_dir))


BLANKS_BY_FIELD_SQL = (
    f"WITH {BLANKS_CTE}\nSELECT field, CAST(sum(blanks) AS BIGINT) AS blanks FROM bl GROUP BY field"
)


def incomplete_record_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines without exactly eleven fields, and all lines."""
    return R.incomplete_record_count(_counters(spark, data_dir))


INCOMPLETE_RECORD_COUNT_SQL = (
    "SELECT count_if(len(string_split(line, ',')) <> 11) AS incomplete, count(*) AS lines "
    "FROM address_lines"
)


def completeness_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blank cells, all cells and the blank share over the raw lines."""
    return R.completeness_summary(_counters(spark, data_dir))


COMPLETENESS_SUMMARY_SQL = (
    f"WITH {BLANKS_CTE},\n"
    "e AS (SELECT CAST(coalesce(sum(blanks), 0) AS BIGINT) AS empty FROM bl),\n"
    "t AS (SELECT CAST(count(*) * 11 AS BIGINT) AS total FROM address_lines)\n"
    "SELECT empty, total, total - empty AS filled, "
    "CAST(empty AS DOUBLE) / nullif(total, 0) AS empty_share FROM e, t"
)


def postcode_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines per postcode value, with the wrong-field-count and blank buckets."""
    return R.postcode_profile(address_lines(spark, data_dir))


POSTCODE_KEY_SQL = (
    "CASE WHEN len(string_split(line, ',')) <> 11 THEN '***empty' "
    "WHEN string_split(line, ',')[9] = '' THEN '***blank' ELSE string_split(line, ',')[9] END"
)
POSTCODE_PROFILE_SQL = (
    f"SELECT {POSTCODE_KEY_SQL} AS key, count(*) AS lines FROM address_lines GROUP BY 1"
)


def state_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state: CSV files, raw lines and truncated lines per file."""
    return R.state_file_inventory(address_lines(spark, data_dir))


INVENTORY_CTE = (
    "inv AS (SELECT regexp_extract(source_path, '([^/]*)/[^/]*$', 1) AS state, "
    "count(DISTINCT source_path) AS files, count(*) AS lines FROM address_lines "
    "WHERE suffix(source_path, '.csv') GROUP BY 1)"
)
STATE_FILE_INVENTORY_SQL = (
    f"WITH {INVENTORY_CTE}\nSELECT state, files, lines, "
    "CAST(floor(lines / files) AS BIGINT) AS lines_per_file FROM inv"
)


def inventory_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean files and lines per state present, extreme line counts and totals."""
    return R.inventory_summary(state_file_inventory(spark, data_dir))


INVENTORY_SUMMARY_SQL = (
    f"WITH {INVENTORY_CTE}\nSELECT avg(files) AS mean_files, avg(lines) AS mean_lines, "
    "min(lines) AS min_lines, max(lines) AS max_lines, CAST(sum(files) AS BIGINT) AS total_files, "
    "CAST(sum(lines) AS BIGINT) AS total_lines FROM inv"
)


def random_split(spark: SparkSession, data_dir: str,
                 weights: Sequence[float] = SAMPLE_SPLIT_WEIGHTS,
                 seed: int = SAMPLE_SPLIT_SEED) -> DataFrame:
    """Each raw line's part in a seeded split, by default 99.9 / 0.1 percent."""
    lines = read_table(spark, data_dir, "address_lines").select("source_path", "line_no")
    return random_split_parts(lines, ["source_path", "line_no"], weights, seed)


# The draw u in [0, 1) of the default split: md5 of '1:<source_path>:<line_no>'.
SPLIT_DRAW_SQL = (
    "CAST(('0x' || substr(md5('1:' || source_path || ':' || CAST(line_no AS VARCHAR)), 1, 8)) "
    "AS UBIGINT) / 4294967296.0"
)
RANDOM_SPLIT_SQL = (
    f"SELECT source_path, line_no, CAST(({SPLIT_DRAW_SQL}) >= 0.999 AS INTEGER) AS part "
    "FROM address_lines"
)


def sample_n(spark: SparkSession, data_dir: str, n: int = 100, seed: int = 1) -> DataFrame:
    """Exactly ``n`` raw lines without replacement, the same ones on every run."""
    return sample_rows(address_lines(spark, data_dir), ["source_path", "line_no"], n, seed)


SAMPLE_N_SQL = (
    "SELECT source_path, line_no, line FROM address_lines "
    "ORDER BY md5('1:' || source_path || ':' || CAST(line_no AS VARCHAR)) LIMIT 100"
)


def sample_postcode_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postcode profile of the 0.1 percent test sample of the default split."""
    lines = address_lines(spark, data_dir)
    tagged = random_split_parts(lines, ["source_path", "line_no"], SAMPLE_SPLIT_WEIGHTS, SAMPLE_SPLIT_SEED)
    return R.postcode_profile(tagged.filter(F.col("part") == 1))


SAMPLE_POSTCODE_PROFILE_SQL = (
    f"SELECT {POSTCODE_KEY_SQL} AS key, count(*) AS lines FROM address_lines "
    f"WHERE ({SPLIT_DRAW_SQL}) >= 0.999 GROUP BY 1"
)


def approx_top_postcodes(spark: SparkSession, data_dir: str, n: int = 10,
                         tracked: int = 10_000) -> DataFrame:
    """The most frequent raw postcode keys, from one bounded-memory pass over the lines.

    Each task tracks at most ``tracked`` keys; estimates are off by far less than a
    thousandth of the number of lines.
    """
    keys = address_lines(spark, data_dir).select(R.postcode_key("line").alias("key"))
    top = keys.agg(F.call_function("approx_top_k", F.col("key"), F.lit(n), F.lit(tracked)).alias("top"))
    ranked = top.select(F.posexplode("top").alias("at", "x"))
    return ranked.select((F.col("at") + 1).alias("rank"), F.col("x.item").alias("key"),
                         F.col("x.count").alias("estimate"))


def tax_zip_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tax rows per raw ZIP value, short values folded into a blank key, ranked."""
    return R.tax_zip_profile(read_table(spark, data_dir, "tax_returns").select("zipcode"))


TAX_KEY_SQL = "CASE WHEN length(zipcode) >= 5 THEN zipcode ELSE '***blank' END"
TAX_ZIP_PROFILE_SQL = (
    f"SELECT key, returns_rows, CAST(row_number() OVER (ORDER BY returns_rows DESC, "
    f"CAST(key AS BLOB)) AS INTEGER) AS rank FROM (SELECT {TAX_KEY_SQL} AS key, "
    "count(*) AS returns_rows FROM tax_returns GROUP BY 1)"
)


def distinct_tax_zip_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct tax ZIP keys, the blank key included."""
    tax = read_table(spark, data_dir, "tax_returns").select("zipcode")
    key = F.when(F.length("zipcode") >= 5, F.col("zipcode")).otherwise(F.lit(R.BLANK_KEY))
    return tax.agg(F.count_distinct(key).alias("zip_keys"))


DISTINCT_TAX_ZIP_COUNT_SQL = f"SELECT count(DISTINCT {TAX_KEY_SQL}) AS zip_keys FROM tax_returns"


def top_tax_zips(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` tax ZIP keys with the most rows."""
    tax = read_table(spark, data_dir, "tax_returns").select("zipcode")
    key = F.when(F.length("zipcode") >= 5, F.col("zipcode")).otherwise(F.lit(R.BLANK_KEY))
    counts = tax.groupBy(key.alias("key")).agg(F.count("*").alias("returns_rows"))
    return R.top_keys(counts, "returns_rows", k)


TOP_TAX_ZIPS_SQL = (
    f"SELECT CAST(row_number() OVER (ORDER BY returns_rows DESC, CAST(key AS BLOB)) AS INTEGER) "
    f"AS rank, key, returns_rows FROM (SELECT {TAX_KEY_SQL} AS key, count(*) AS returns_rows "
    "FROM tax_returns GROUP BY 1) ORDER BY returns_rows DESC, CAST(key AS BLOB) LIMIT 10"
)
