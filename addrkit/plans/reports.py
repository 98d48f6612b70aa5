"""Summary, map and tax-comparison jobs over the final address table.

Each job takes a session and the folder holding the tables and returns a lazy
DataFrame. The ``*_SQL`` constants state the same results in DuckDB SQL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from addrkit.operators import summaries as S
from addrkit.operators import tax as X
from addrkit.plans import pipeline as P
from addrkit.plans.sql import FINAL_CTE, pad, with_
from addrkit.schemas import TAX_MEASURES
from addrkit.sources.tables import read_table

# Default county codes dropped from county reports by ``exclude_codes``.
DEFAULT_EXCLUDED_COUNTIES = ("35013",)


def _final(spark, data_dir, states=None):
    return P.final_addresses(spark, data_dir, states)


def mean_missing_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean number of missing fields per address, by state."""
    return S.mean_missing_by_state(_final(spark, data_dir))


MEAN_MISSING_BY_STATE_SQL = with_(
    FINAL_CTE, "SELECT State, avg(null_count) AS state_null_count FROM final GROUP BY State")


def mean_missing_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean number of missing fields per address, by county, unmatched included."""
    return S.mean_missing_by_county(_final(spark, data_dir))


MEAN_MISSING_BY_COUNTY_SQL = with_(
    FINAL_CTE, "SELECT fips, avg(null_count) AS fips_null_count FROM final GROUP BY fips")


def addresses_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses per state in the final table."""
    return S.addresses_by_state(_final(spark, data_dir))


ADDRESSES_BY_STATE_SQL = with_(
    FINAL_CTE, "SELECT State, count(LON) AS num_addresses FROM final GROUP BY State")


def addresses_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses per county code, unmatched included."""
    return S.addresses_by_county(_final(spark, data_dir))


ADDRESSES_BY_COUNTY_SQL = with_(
    FINAL_CTE, "SELECT fips, count(LON) AS num_addresses FROM final GROUP BY fips")


def addresses_by_zip_county(spark: SparkSession, data_dir: str,
                            states: Sequence[str] | None = None) -> DataFrame:
    """Addresses per padded ZIP and county."""
    return S.addresses_by_zip_county(_final(spark, data_dir, states), states)


ZIP_COUNTY_COUNTS = (
    f"SELECT {pad('infer_zip')} AS zip, fips, count(LON) AS num_addresses FROM final "
    "GROUP BY ALL"
)
ADDRESSES_BY_ZIP_COUNTY_SQL = with_(FINAL_CTE, ZIP_COUNTY_COUNTS)


def geography_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean missing fields and address counts per state and per county, in one pass."""
    return S.geography_summaries(_final(spark, data_dir))


GEOGRAPHY_SUMMARIES_SQL = with_(
    FINAL_CTE,
    "SELECT 'state' AS level, State, CAST(NULL AS VARCHAR) AS fips, avg(null_count) AS mean_null_count, "
    "count(LON) AS num_addresses FROM final GROUP BY State "
    "UNION ALL SELECT 'county', NULL, fips, avg(null_count), count(LON) FROM final GROUP BY fips",
)


# The state rows of the summaries, as written to and read back from CSV.
STATE_SUMMARY_SQL = with_(
    FINAL_CTE,
    "SELECT State, avg(null_count) AS mean_null_count, count(LON) AS num_addresses FROM final GROUP BY State",
)


def county_match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state: rows, inferred ZIPs, matched counties and the unmatched share."""
    return S.county_match_coverage(_final(spark, data_dir))


COUNTY_MATCH_COVERAGE_SQL = with_(
    FINAL_CTE,
    "SELECT State, count(*) AS rows, count_if(POSTCODE IS NULL) AS inferred, "
    "count(fips) AS matched, CAST(count(*) - count(fips) AS DOUBLE) / count(*) AS unmatched_share "
    "FROM final GROUP BY State",
)


def state_map_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-state map table: upper-case state, addresses in millions, rounded mean missing."""
    return S.state_map_table(S.summary_state_rows(geography_summaries(spark, data_dir)))


STATE_MAP_TABLE_SQL = with_(
    FINAL_CTE,
    "SELECT upper(State) AS state, CAST(count(LON) AS DOUBLE) / 1000000 AS addresses_millions, "
    "CAST(round_even(avg(null_count), 0) AS DOUBLE) AS mean_missing FROM final "
    "WHERE State IS NOT NULL GROUP BY State",
)


def county_map_table(spark: SparkSession, data_dir: str,
                     exclude: Sequence[str] | None = None) -> DataFrame:
    """Per-county map table: addresses in thousands, their class, rounded mean missing."""
    return S.county_map_table(S.summary_county_rows(geography_summaries(spark, data_dir)), exclude)


COUNTY_MAP_TABLE_SQL = with_(
    FINAL_CTE + ",\nc AS (SELECT fips, round_even(CAST(count(LON) AS DOUBLE) / 100, 0) / 10 AS t, "
    "avg(null_count) AS m FROM final WHERE fips IS NOT NULL GROUP BY fips)",
    "SELECT fips, t AS addresses_thousands, "
    + "CAST(" + " + ".join(f"CAST(t > {e} AS INTEGER)" for e in S.ADDRESS_ENDPOINTS)
    + " AS INTEGER) AS address_class, CAST(round_even(m, 0) AS DOUBLE) AS mean_missing FROM c",
)


def filter_key_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-county address counts without the unmatched (NULL) county."""
    return S.filter_key_not_null(addresses_by_county(spark, data_dir))


FILTER_KEY_NOT_NULL_SQL = with_(
    FINAL_CTE, "SELECT fips, count(LON) AS num_addresses FROM final WHERE fips IS NOT NULL GROUP BY fips")


def exclude_codes(spark: SparkSession, data_dir: str,
                  codes: Sequence[str] = DEFAULT_EXCLUDED_COUNTIES) -> DataFrame:
    """Per-county address counts without the listed county codes."""
    return S.exclude_codes(addresses_by_county(spark, data_dir), codes)


EXCLUDE_CODES_SQL = with_(
    FINAL_CTE,
    "SELECT fips, count(LON) AS num_addresses FROM final "
    "WHERE fips IS NULL OR fips NOT IN ('35013') GROUP BY fips",
)


def filter_code_below(spark: SparkSession, data_dir: str, bound: int = 10000) -> DataFrame:
    """Per-county address counts of counties whose numeric code is below ``bound``."""
    return S.filter_code_below(addresses_by_county(spark, data_dir), bound)


FILTER_CODE_BELOW_SQL = with_(
    FINAL_CTE,
    "SELECT fips, count(LON) AS num_addresses FROM final "
    "WHERE regexp_full_match(fips, '[0-9]+') AND CAST(fips AS DECIMAL(38,0)) < 10000 GROUP BY fips",
)


def approx_null_count_quantiles(spark: SparkSession, data_dir: str,
                                accuracy: int = 10000) -> DataFrame:
    """Per county: exact row count and approximate median and 90th percentile of null_count.

    ``percentile_approx`` keeps a bounded quantile summary per group and merges the
    summaries across tasks, so a county holding a large share of rows never has its
    values gathered in one place. With ``accuracy`` 10000 the returned ranks are
    within 0.01 percent of the exact ones.
    """
    final = _final(spark, data_dir)
    return final.groupBy("fips").agg(
        F.count("*").alias("rows"),
        F.percentile_approx("null_count", [0.5, 0.9], accuracy).alias("q"),
    ).select("fips", "rows", F.col("q")[0].cast("int").alias("median_null_count"),
             F.col("q")[1].cast("int").alias("p90_null_count"))


# ---- tax ------------------------------------------------------------------------------

def cast_tax_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw tax rows typed: codes as strings, the five measures as whole numbers."""
    return X.cast_tax_columns(read_table(spark, data_dir, "tax_returns"))


def _lenient(c: str) -> str:
    return (f"(CASE WHEN regexp_full_match({c}, '-?[0-9]+(\\.[0-9]+)?') THEN "
            f"TRY_CAST(regexp_extract({c}, '^(-?[0-9]+)', 1) AS BIGINT) END)")


TAX_TYPED_CTE = (
    "tax AS (SELECT statefips, state, zipcode, agi_stub, "
    + ", ".join(f"{_lenient(m)} AS {m}" for m in TAX_MEASURES) + " FROM tax_returns)"
)
CAST_TAX_COLUMNS_SQL = with_(TAX_TYPED_CTE, "SELECT * FROM tax")

TAX_TOTALS_CTE = TAX_TYPED_CTE + ",\n" + (
    f"totals AS (SELECT {pad('zipcode')} AS zipcode, "
    + ", ".join(f"CAST(sum({m}) AS BIGINT) AS {m}" for m in TAX_MEASURES)
    + " FROM tax GROUP BY 1)"
)


def tax_totals_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five tax measures summed per padded ZIP over all income classes."""
    return P.tax_totals(spark, data_dir)


TAX_TOTALS_BY_ZIP_SQL = with_(TAX_TOTALS_CTE, "SELECT * FROM totals")

JOIN_CTE = FINAL_CTE + ",\n" + TAX_TOTALS_CTE + ",\n" + (
    f"counts AS ({ZIP_COUNTY_COUNTS}),\n"
    "joined AS (SELECT c.zip, c.fips, c.num_addresses, "
    + ", ".join(f"t.{m}" for m in TAX_MEASURES)
    + " FROM counts c JOIN totals t ON c.zip = t.zipcode)"
)


def address_tax_join(spark: SparkSession, data_dir: str,
                     states: Sequence[str] | None = None) -> DataFrame:
    """Address counts per (zip, county) with the ZIP's tax totals, ZIPs on both sides only."""
    return P.address_tax(spark, data_dir, states)


ADDRESS_TAX_JOIN_SQL = with_(JOIN_CTE, "SELECT * FROM joined")


def returns_per_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per county: tax returns filed per address counted."""
    return X.returns_per_address(P.address_tax(spark, data_dir))


RETURNS_PER_ADDRESS_SQL = with_(
    JOIN_CTE,
    "SELECT fips, CAST(sum(num_addresses) AS BIGINT) AS num_addresses, "
    "CAST(sum(num_returns) AS BIGINT) AS num_returns, "
    "CAST(sum(num_returns) AS DOUBLE) / nullif(sum(num_addresses), 0) AS filing_return_address_ratio "
    "FROM joined WHERE fips IS NOT NULL GROUP BY fips",
)


def loan_interest_per_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per county: student-loan interest deductions times 1000 per address counted."""
    return X.loan_interest_per_address(P.address_tax(spark, data_dir))


LOAN_INTEREST_PER_ADDRESS_SQL = with_(
    JOIN_CTE,
    "SELECT fips, CAST(sum(num_addresses) AS BIGINT) AS num_addresses, "
    "CAST(sum(student_loan_interest_deduction) AS BIGINT) AS student_loan_interest_deduction, "
    "CAST(sum(student_loan_interest_deduction) AS DOUBLE) * 1000 / nullif(sum(num_addresses), 0) "
    "AS student_loan_interest_per_household FROM joined WHERE fips IS NOT NULL GROUP BY fips",
)


def tax_map_table(spark: SparkSession, data_dir: str, states: Sequence[str] | None = None,
                  exclude: Sequence[str] | None = None, bound: int | None = None) -> DataFrame:
    """Per county: both tax ratios with their map classes, for the chosen states."""
    return X.tax_map_table(P.address_tax(spark, data_dir, states), exclude, bound)


def _classes(c: str, endpoints) -> str:
    inner = " + ".join(f"CAST({c} > {e} AS INTEGER)" for e in endpoints)
    return f"(CASE WHEN {c} IS NOT NULL THEN CAST({inner} AS INTEGER) END)"


TAX_MAP_TABLE_SQL = with_(
    JOIN_CTE + ",\n" + (
        "s AS (SELECT fips, CAST(sum(num_addresses) AS BIGINT) AS num_addresses, "
        "CAST(sum(num_returns) AS BIGINT) AS num_returns, "
        "CAST(sum(student_loan_interest_deduction) AS BIGINT) AS student_loan_interest_deduction "
        "FROM joined WHERE fips IS NOT NULL GROUP BY fips),\n"
        "r AS (SELECT *, CAST(num_returns AS DOUBLE) / nullif(num_addresses, 0) AS returns_per_address, "
        "CAST(student_loan_interest_deduction AS DOUBLE) * 1000 / nullif(num_addresses, 0) "
        "AS loan_interest_per_address FROM s)"
    ),
    "SELECT fips, num_addresses, num_returns, student_loan_interest_deduction, returns_per_address, "
    + _classes("returns_per_address", X.RETURNS_ENDPOINTS) + " AS returns_class, "
    "loan_interest_per_address, "
    + _classes("loan_interest_per_address", X.LOAN_ENDPOINTS) + " AS loan_class FROM r",
)


def county_tax_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per county, what the inner tax join leaves out.

    ``zips``: distinct padded ZIPs with addresses in the county; ``zips_without_tax``:
    those with no tax totals; ``addresses`` and ``addresses_without_tax``: addresses
    in all of them and in those left out (a ZIP that cannot be padded never has tax
    data); ``share_without_tax``: the second over the first. Both sides are
    aggregates, so the join is between two small tables.
    """
    counts = S.addresses_by_zip_county(_final(spark, data_dir))
    taxed = (P.tax_totals(spark, data_dir).filter(F.col("zipcode").isNotNull())
             .select(F.col("zipcode").alias("zip"), F.lit(True).alias("__taxed")))
    j = counts.join(taxed, "zip", "left")
    missing = F.col("__taxed").isNull()
    agg = S.filter_key_not_null(j).groupBy("fips").agg(
        F.count("zip").alias("zips"),
        F.count_if(F.col("zip").isNotNull() & missing).alias("zips_without_tax"),
        F.sum("num_addresses").alias("addresses"),
        F.coalesce(F.sum(F.when(missing, F.col("num_addresses"))), F.lit(0)).alias("addresses_without_tax"),
    )
    return agg.withColumn("share_without_tax",
                          F.try_divide(F.col("addresses_without_tax").cast("double"), F.col("addresses")))


COUNTY_TAX_GAPS_SQL = with_(
    JOIN_CTE,
    "SELECT c.fips, count(c.zip) AS zips, count_if(c.zip IS NOT NULL AND t.zipcode IS NULL) AS zips_without_tax, "
    "CAST(sum(c.num_addresses) AS BIGINT) AS addresses, "
    "CAST(coalesce(sum(CASE WHEN t.zipcode IS NULL THEN c.num_addresses END), 0) AS BIGINT) AS addresses_without_tax, "
    "CAST(coalesce(sum(CASE WHEN t.zipcode IS NULL THEN c.num_addresses END), 0) AS DOUBLE) "
    "/ nullif(sum(c.num_addresses), 0) AS share_without_tax "
    "FROM counts c LEFT JOIN totals t ON t.zipcode = c.zip WHERE c.fips IS NOT NULL GROUP BY c.fips",
)
