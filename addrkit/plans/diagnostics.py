"""Checks of the data behind the reports: spelling, geography and missing values.

Each job takes a session and the folder holding the tables and returns a lazy
DataFrame. ``*_SQL`` constants state the results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from addrkit.functions import pad_code
from addrkit.functions.streets import DIRECTIONS, SUFFIXES, standard_suffix, suffix_spelling
from addrkit.operators import profile as R
from addrkit.plans import pipeline as P
from addrkit.plans.addresses import clean_addresses
from addrkit.plans.profiles import BLANKS_CTE, address_lines
from addrkit.plans.reports import TAX_TOTALS_CTE
from addrkit.plans.sql import CLEAN_CTE, FINAL_CTE, pad, with_
from addrkit.session import checkpoint
from addrkit.sources.tables import read_table


def raw_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole missing-data profile of the raw lines, from one scan of them.

    One row per figure: blanks per state and field, per state, per field, and the
    totals. ``position`` orders the figures within their section.
    """
    counters = checkpoint(R.blank_counters(address_lines(spark, data_dir)))  # a row per state
    none = F.lit(None).cast("string")
    totals = R.incomplete_record_count(counters).crossJoin(R.completeness_summary(counters))  # one row each
    names = ("incomplete", "lines", "empty", "total", "filled")
    parts = {
        "state_field": R.raw_blank_profile(counters).select("state", "field", "blanks"),
        "state": R.blanks_by_state(counters).select("state", none, "blanks"),
        "field": R.blanks_by_field(counters).select(none, "field", "blanks"),
        "total": totals.select(none, F.expr(f"stack(5, {', '.join(f"'{n}', {n}" for n in names)})")),
    }
    figures = None
    for section, part in parts.items():
        part = part.toDF("state", "field", "value").select(F.lit(section).alias("section"), "*")
        figures = part if figures is None else figures.union(part)
    order = Window.partitionBy("section").orderBy("state", "field")  # figures per state and field only
    return figures.select("section", F.row_number().over(order).alias("position"), "state", "field",
                          F.col("value").cast("bigint").alias("value"))


RAW_PROFILE_REPORT_SQL = (
    f"WITH {BLANKS_CTE},\n"
    "t AS (SELECT count_if(len(f) <> 11) AS incomplete, count(*) AS lines, "
    "(SELECT coalesce(sum(blanks), 0) FROM bl) AS empty, count(*) * 11 AS total FROM sl),\n"
    "u AS (SELECT 'state_field' AS section, state, field, blanks AS value FROM bl\n"
    "UNION ALL SELECT 'state', s.state, NULL, (SELECT coalesce(sum(blanks), 0) FROM bl WHERE bl.state = s.state) "
    "FROM (SELECT DISTINCT state FROM sl) s\n"
    "UNION ALL SELECT 'field', NULL, field, sum(blanks) FROM bl GROUP BY field\n"
    "UNION ALL SELECT 'total', NULL, 'incomplete', incomplete FROM t\n"
    "UNION ALL SELECT 'total', NULL, 'lines', lines FROM t\n"
    "UNION ALL SELECT 'total', NULL, 'empty', empty FROM t\n"
    "UNION ALL SELECT 'total', NULL, 'total', total FROM t\n"
    "UNION ALL SELECT 'total', NULL, 'filled', total - empty FROM t)\n"
    "SELECT section, CAST(row_number() OVER (PARTITION BY section ORDER BY state, field) AS INTEGER) AS position, "
    "state, field, CAST(value AS BIGINT) AS value FROM u"
)


def out_of_state_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final addresses whose county lies in another state, by state and county.

    ``stated`` of them carry a postcode of their own, ``inferred`` got theirs from the
    nearest ZIP centroid.
    """
    final = P.final_addresses(spark, data_dir).filter("fips is not null")
    per_county = final.groupBy("State", "fips").agg(
        F.count("*").alias("addresses"), F.count("POSTCODE").alias("stated"))
    known = read_table(spark, data_dir, "zip_county").select(
        F.upper("state").alias("s"), pad_code("stcountyfp").alias("c")).distinct()
    wrong = per_county.join(known, (F.upper("State") == F.col("s")) & (F.col("fips") == F.col("c")), "left_anti")
    return wrong.withColumn("inferred", F.col("addresses") - F.col("stated"))


OUT_OF_STATE_COUNTIES_SQL = with_(
    FINAL_CTE,
    "SELECT State, fips, count(*) AS addresses, count(POSTCODE) AS stated, "
    "count(*) - count(POSTCODE) AS inferred FROM final f WHERE fips IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM zip_county z WHERE upper(z.state) = upper(f.State) AND {pad('z.stcountyfp')} = f.fips) "
    "GROUP BY State, fips")


def missingness_by_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state, how the fields missing per address go with the income of the ZIP area.

    A negative ``correlation`` means that addresses in poorer areas lack more fields. It
    is null for a single area, or where income or missing fields are the same everywhere.
    """
    areas = P.final_addresses(spark, data_dir).groupBy("State", pad_code("infer_zip").alias("zip")).agg(
        F.avg("null_count").alias("missing"), F.count("*").alias("n"))
    income = P.tax_totals(spark, data_dir).select(
        "zipcode", F.try_divide("adj_gross_income", "num_returns").alias("income")).filter("income is not null")
    both = areas.join(income, areas.zip == income.zipcode)
    varies = (F.min("income") < F.max("income")) & (F.min("missing") < F.max("missing"))
    spread = F.stddev_pop("income") * F.stddev_pop("missing")
    correlation = F.try_divide(F.covar_pop("income", "missing"), spread)
    return both.groupBy("State").agg(
        F.count("*").alias("zips"), F.sum("n").alias("addresses"),
        F.when(varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation))).alias("correlation"))


MISSINGNESS_BY_INCOME_SQL = with_(
    FINAL_CTE + ",\n" + TAX_TOTALS_CTE + ",\n"
    f"areas AS (SELECT State, {pad('infer_zip')} AS zip, avg(null_count) AS missing, count(*) AS n "
    "FROM final GROUP BY 1, 2)",
    "SELECT State, count(*) AS zips, CAST(sum(n) AS BIGINT) AS addresses, "
    "CASE WHEN min(income) < max(income) AND min(missing) < max(missing) THEN corr(income, missing) END "
    "AS correlation FROM areas JOIN (SELECT zipcode, adj_gross_income / num_returns AS income FROM totals "
    "WHERE num_returns <> 0 AND adj_gross_income IS NOT NULL) t ON t.zipcode = areas.zip GROUP BY State")


def street_suffix_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each state's address files and parcel register spell street suffixes.

    ``standard`` is the short form a spelling stands for, null where it is not known.
    """
    def spelled(rows: DataFrame, state: str, street: str, source: int) -> DataFrame:
        return rows.select(F.upper(state).alias("state"), suffix_spelling(F.col(street)).alias("spelling"),
                           F.lit(source).alias("source"))

    rows = spelled(clean_addresses(spark, data_dir), "State", "STREET", 0).union(
        spelled(read_table(spark, data_dir, "parcel_addresses"), "state", "street", 1))
    return (rows.filter("spelling is not null").groupBy("state", "spelling")
            .agg(F.count_if(F.col("source") == 0).alias("address_rows"),
                 F.count_if(F.col("source") == 1).alias("parcel_rows"))
            .select("state", "spelling", standard_suffix(F.col("spelling")).alias("standard"), "address_rows", "parcel_rows"))


_WORDS = "list_filter(regexp_split_to_array(upper(string_split({}, ',')[1]), '\\s+'), lambda w: w <> '')"
STREET_SUFFIX_VARIANTS_SQL = with_(
    CLEAN_CTE + ",\n"
    f"w AS (SELECT upper(State) AS state, {_WORDS.format('STREET')} AS w, 0 AS source FROM clean UNION ALL "
    f"SELECT upper(state), {_WORDS.format('street')}, 1 FROM parcel_addresses),\n"
    f"s AS (SELECT state, source, CASE WHEN len(w) > 1 AND w[-1] IN {DIRECTIONS} THEN w[-2] ELSE w[-1] END "
    "AS spelling FROM w)",
    "SELECT state, spelling, CASE rtrim(spelling, '.') "
    + " ".join(f"WHEN '{a}' THEN '{b}' " + (f"WHEN '{b}' THEN '{b}'" if a != b else "") for a, b in SUFFIXES.items())
    + " END AS standard, count_if(source = 0) AS address_rows, count_if(source = 1) AS parcel_rows "
    "FROM s WHERE spelling IS NOT NULL GROUP BY state, spelling")
