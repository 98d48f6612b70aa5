"""Jobs over the raw address table: cleaning, filters, file statistics, quality.

Each job takes a session and the folder holding the tables and returns a lazy
DataFrame. The ``*_SQL`` constants state the same results in DuckDB SQL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from addrkit.functions import DECIMAL_PATTERN, folder_name, row_digest, source_name, trim_to_null
from addrkit.operators import cleaning as C
from addrkit.plans.pipeline import raw_addresses
from addrkit.plans.sql import CLEAN_CTE, DECIMAL_RE, RAW, trim_null, with_
from addrkit.schemas import CLEAN_FIELDS, RAW_FIELDS
from addrkit.sources.tables import read_table

CLEAN_COLUMNS = ", ".join(CLEAN_FIELDS) + ", State, null_count"


def clean_addresses(spark: SparkSession, data_dir: str,
                    states: Sequence[str] | None = None) -> DataFrame:
    """Raw rows tagged with their state, deduplicated per state, trimmed and scored."""
    return C.clean_addresses(raw_addresses(spark, data_dir), states)


CLEAN_ADDRESSES_SQL = with_(CLEAN_CTE, f"SELECT {CLEAN_COLUMNS} FROM clean")


def dedupe_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw rows per state across the state's files, on raw values."""
    return C.dedupe_rows(raw_addresses(spark, data_dir))


DEDUPE_ROWS_SQL = f"SELECT DISTINCT state, {RAW} FROM addresses"


def row_null_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row with the number of its NULL fields (0 to 11)."""
    return C.row_null_count(raw_addresses(spark, data_dir))


ROW_NULL_COUNT_SQL = (
    f"SELECT state, source_path, {RAW}, CAST("
    + " + ".join(f"CAST({f} IS NULL AS INTEGER)" for f in RAW_FIELDS)
    + " AS INTEGER) AS null_count FROM addresses"
)


def tag_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each source file's state, from its folder name, and its row count."""
    raw = read_table(spark, data_dir, "addresses").select("source_path")
    return (raw.groupBy("source_path").agg(F.count("*").alias("rows"))
            .select("source_path", F.lower(folder_name("source_path")).alias("State"), "rows"))


TAG_STATE_SQL = (
    "SELECT source_path, lower(regexp_extract(source_path, '([^/]*)/[^/]*$', 1)) AS State, "
    "count(*) AS rows FROM addresses GROUP BY source_path"
)


def source_county_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each source file named by its file name up to the first dot, with state and rows."""
    raw = read_table(spark, data_dir, "addresses").select("source_path")
    return (raw.groupBy("source_path").agg(F.count("*").alias("rows"))
            .select("source_path", folder_name("source_path").alias("state"),
                    source_name("source_path").alias("source_name"), "rows"))


SOURCE_COUNTY_NAMES_SQL = (
    "SELECT source_path, regexp_extract(source_path, '([^/]*)/[^/]*$', 1) AS state, "
    "split_part(regexp_extract(source_path, '[^/]*$'), '.', 1) AS source_name, "
    "count(*) AS rows FROM addresses GROUP BY source_path"
)


def source_file_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows from proper source CSV files only."""
    return C.source_file_filter(raw_addresses(spark, data_dir))


SOURCE_FILE_FILTER_SQL = (
    "SELECT * FROM (SELECT state, source_path, " + RAW + ", "
    "regexp_extract(source_path, '[^/]*$') AS fname FROM addresses) "
    "WHERE suffix(fname, '.csv') AND NOT starts_with(fname, 'city_of') "
    "AND NOT starts_with(fname, '_') AND NOT starts_with(fname, '.')"
)
SOURCE_FILE_FILTER_SQL = (
    f"SELECT state, source_path, {RAW} FROM ({SOURCE_FILE_FILTER_SQL})"
)


def filter_states(spark: SparkSession, data_dir: str,
                  states: Sequence[str] | None = ("ca",)) -> DataFrame:
    """Rows of the chosen states only (California by default)."""
    return C.filter_states(raw_addresses(spark, data_dir), states)


FILTER_STATES_SQL = f"SELECT state, source_path, {RAW} FROM addresses WHERE lower(state) IN ('ca')"


def filter_has_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose trimmed longitude and latitude are both plain decimal numbers."""
    return C.filter_has_coordinates(raw_addresses(spark, data_dir))


FILTER_HAS_COORDINATES_SQL = (
    f"SELECT state, source_path, {RAW} FROM addresses "
    f"WHERE regexp_full_match(trim(LON), {DECIMAL_RE}) AND regexp_full_match(trim(LAT), {DECIMAL_RE})"
)


def filter_missing_postcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows whose postcode is missing: the rows that need one filled in."""
    return C.filter_missing_postcode(clean_addresses(spark, data_dir))


FILTER_MISSING_POSTCODE_SQL = with_(CLEAN_CTE, f"SELECT {CLEAN_COLUMNS} FROM clean WHERE POSTCODE IS NULL")


def line_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the parsed address table and of the raw line table."""
    a = read_table(spark, data_dir, "addresses").agg(F.count("*").alias("rows"))
    b = read_table(spark, data_dir, "address_lines").agg(F.count("*").alias("rows"))
    return (a.select(F.lit("addresses").alias("table"), "rows")
            .unionByName(b.select(F.lit("address_lines").alias("table"), "rows")))


LINE_COUNT_SQL = (
    "SELECT 'addresses' AS \"table\", count(*) AS rows FROM addresses "
    "UNION ALL SELECT 'address_lines', count(*) FROM address_lines"
)


def source_quality(raw: DataFrame) -> DataFrame:
    """Per source file: rows, repeated rows, mean missing fields, missing shares.

    Two aggregations: distinct rows per file with their multiplicity (partial
    aggregation collapses copies before the shuffle), then per file. The state is the
    folder the file sits in. A field counts as missing when it is NULL or only white
    space.
    """
    kept = [f for f in RAW_FIELDS if f != "REGION"]
    counted = (raw.groupBy("source_path", *RAW_FIELDS)
               .agg(F.count("*").alias("n")))
    missing = sum((trim_to_null(f).isNull().cast("int") for f in kept), F.lit(0))
    no_post = trim_to_null("POSTCODE").isNull().cast("int")
    ok = trim_to_null("LON").rlike(DECIMAL_PATTERN) & trim_to_null("LAT").rlike(DECIMAL_PATTERN)
    no_coord = (~F.coalesce(ok, F.lit(False))).cast("int")
    per = counted.select("source_path", "n", (missing * F.col("n")).alias("m"),
                         (no_post * F.col("n")).alias("p"), (no_coord * F.col("n")).alias("c"))
    agg = per.groupBy("source_path").agg(
        F.sum("n").alias("rows"), F.count("*").alias("distinct_rows"),
        F.sum("m").alias("m"), F.sum("p").alias("p"), F.sum("c").alias("c"))
    return agg.select(
        "source_path", folder_name("source_path").alias("state"), "rows",
        (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
        (F.col("m") / F.col("rows")).alias("mean_null_count"),
        (F.col("p") / F.col("rows")).alias("no_postcode_share"),
        (F.col("c") / F.col("rows")).alias("no_coordinates_share"),
    )


def source_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source file quality figures, to rank bad sources."""
    return source_quality(raw_addresses(spark, data_dir))


_KEPT_RAW = [f for f in RAW_FIELDS if f != "REGION"]
SOURCE_QUALITY_REPORT_SQL = (
    "SELECT source_path, regexp_extract(source_path, '([^/]*)/[^/]*$', 1) AS state, count(*) AS rows, "
    f"count(*) - count(DISTINCT ({RAW})) AS repeated_rows, "
    "avg(" + " + ".join(f"CAST({trim_null(f)} IS NULL AS INTEGER)" for f in _KEPT_RAW) + ") "
    "AS mean_null_count, "
    f"avg(CAST({trim_null('POSTCODE')} IS NULL AS INTEGER)) AS no_postcode_share, "
    f"avg(CASE WHEN coalesce(regexp_full_match(trim(LON), {DECIMAL_RE}) AND "
    f"regexp_full_match(trim(LAT), {DECIMAL_RE}), false) THEN 0 ELSE 1 END) AS no_coordinates_share "
    "FROM addresses GROUP BY source_path"
)


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The coordinates of every raw address row, the projection the geocoders start from."""
    return C.select_columns(raw_addresses(spark, data_dir), ["state", "LON", "LAT"])


SELECT_COLUMNS_SQL = "SELECT state, LON, LAT FROM addresses"


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw address rows without the in-file REGION, which the state folder overrides."""
    return C.drop_columns(raw_addresses(spark, data_dir), ["REGION"])


DROP_COLUMNS_SQL = (
    "SELECT state, source_path, LON, LAT, NUMBER, STREET, UNIT, CITY, DISTRICT, POSTCODE, ID, HASH "
    "FROM addresses"
)


def preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` raw lines in (source_path, line_no) order, for a look at the files."""
    from addrkit.operators.sampling import preview as first_rows
    lines = read_table(spark, data_dir, "address_lines").select("source_path", "line_no", "line")
    return first_rows(lines, n, ["source_path", "line_no"])


PREVIEW_SQL = (
    "SELECT source_path, line_no, line FROM address_lines ORDER BY source_path, line_no LIMIT 20"
)


def source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source file, how many of its distinct rows another file of its state also has.

    Finds city extracts and partial files that repeat county files. Pair-free: each
    distinct row of a state is gathered once with the names of its files, and each file
    sums the rows that have more than one. Rows are moved as digests, not as text.

    Columns: source_path, state, distinct_rows, shared_rows, shared_share.
    """
    rows = raw_addresses(spark, data_dir).select("source_path", "state", row_digest(*RAW_FIELDS).alias("row"))
    held = rows.groupBy("state", "row").agg(F.collect_set("source_path").alias("files"))
    agg = held.select("state", F.size("files").alias("n"), F.explode("files").alias("source_path")).groupBy(
        "source_path", "state").agg(F.count("*").alias("distinct_rows"), F.count_if(F.col("n") > 1).alias("shared_rows"))
    return agg.withColumn("shared_share", F.col("shared_rows") / F.col("distinct_rows"))


SOURCE_OVERLAP_SQL = (
    f"WITH t AS (SELECT DISTINCT source_path, state, {RAW} FROM addresses),\n"
    f"r AS (SELECT state, {RAW}, count(*) AS files FROM t GROUP BY ALL)\n"
    "SELECT t.source_path, t.state, count(*) AS distinct_rows, count_if(r.files > 1) AS shared_rows, "
    "CAST(count_if(r.files > 1) AS DOUBLE) / count(*) AS shared_share FROM t JOIN r "
    "ON r.state = t.state AND " + " AND ".join(f"r.{f} IS NOT DISTINCT FROM t.{f}" for f in RAW_FIELDS)
    + " GROUP BY t.source_path, t.state"
)


# Postcodes that are five digits but mean "unknown".
PLACEHOLDER_POSTCODES = ("00000", "99999")


def state_postcode_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state, how raw postcodes are written: missing, five digits, unpadded, ZIP+4, junk.

    Over every raw row, the trimmed postcode is ``missing`` (NULL or blank),
    ``five_digit``, ``unpadded`` (three or four digits, a lost leading zero),
    ``zip_plus4`` (five digits, a dash, four digits) or ``junk`` (anything else,
    placeholders such as 00000 and 99999 included). One aggregation per state.
    """
    raw = read_table(spark, data_dir, "addresses").select("state", trim_to_null("POSTCODE").alias("p"))
    placeholder = F.col("p").isin(list(PLACEHOLDER_POSTCODES))
    five = F.col("p").rlike(r"^[0-9]{5}\z") & ~placeholder
    unpadded = F.col("p").rlike(r"^[0-9]{3,4}\z")
    plus4 = F.col("p").rlike(r"^[0-9]{5}-[0-9]{4}\z")
    missing = F.col("p").isNull()
    return raw.groupBy("state").agg(
        F.count("*").alias("rows"),
        F.count_if(missing).alias("missing"),
        F.count_if(five).alias("five_digit"),
        F.count_if(unpadded).alias("unpadded"),
        F.count_if(plus4).alias("zip_plus4"),
        F.count_if(~missing & ~five & ~unpadded & ~plus4).alias("junk"),
    )


STATE_POSTCODE_QUALITY_SQL = (
    f"WITH r AS (SELECT state, {trim_null('POSTCODE')} AS p FROM addresses),\n"
    "c AS (SELECT state, p IS NULL AS m, "
    "coalesce(regexp_full_match(p, '[0-9]{5}') AND p NOT IN ('00000', '99999'), false) AS f, "
    "coalesce(regexp_full_match(p, '[0-9]{3,4}'), false) AS u, "
    "coalesce(regexp_full_match(p, '[0-9]{5}-[0-9]{4}'), false) AS z FROM r)\n"
    "SELECT state, count(*) AS rows, count(CASE WHEN m THEN 1 END) AS missing, "
    "count(CASE WHEN f THEN 1 END) AS five_digit, count(CASE WHEN u THEN 1 END) AS unpadded, "
    "count(CASE WHEN z THEN 1 END) AS zip_plus4, "
    "count(CASE WHEN NOT m AND NOT f AND NOT u AND NOT z THEN 1 END) AS junk FROM c GROUP BY state"
)


def unit_designators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state, how unit designators are written (APT, #, STE, UNIT, ...) and how often.

    The designator is the leading run of letters of the trimmed, upper-cased UNIT,
    or '#' when it starts with one; a unit without either (such as '4') counts as
    '(none)'. Over cleaned rows with a unit. Columns: State, designator, rows.
    """
    clean = clean_addresses(spark, data_dir).filter(F.col("UNIT").isNotNull())
    lead = F.regexp_extract(F.upper("UNIT"), r"^([A-Z]+|#)", 1)
    designator = F.when(lead == "", F.lit("(none)")).otherwise(lead)
    return clean.groupBy("State", designator.alias("designator")).agg(F.count("*").alias("rows"))


UNIT_DESIGNATORS_SQL = with_(
    CLEAN_CTE,
    "SELECT State, CASE WHEN regexp_extract(upper(UNIT), '^([A-Z]+|#)', 1) = '' THEN '(none)' "
    "ELSE regexp_extract(upper(UNIT), '^([A-Z]+|#)', 1) END AS designator, count(*) AS rows "
    "FROM clean WHERE UNIT IS NOT NULL GROUP BY ALL",
)
