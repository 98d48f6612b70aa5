"""Tax statistics by ZIP and their comparison with address counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from addrkit.functions import bin_values, lenient_long, pad_code, ratio
from addrkit.operators.summaries import exclude_codes, filter_code_below, filter_key_not_null
from addrkit.schemas import TAX_CODES, TAX_MEASURES

# Map classes of tax returns per address.
RETURNS_ENDPOINTS = [0.5, 0.75, 1, 1.25, 1.5, 2, 3, 5]
# Map classes of student-loan interest (times 1000) per address.
LOAN_ENDPOINTS = [10, 25, 50, 75, 100, 150, 200, 250]


def cast_tax_columns(tax: DataFrame) -> DataFrame:
    """Codes stay strings; the five measures become 64-bit integers, leniently.

    Decimal text is truncated toward zero and anything else becomes NULL (see
    ``functions.lenient_long``).
    """
    return tax.select(*TAX_CODES, *[lenient_long(m).alias(m) for m in TAX_MEASURES])


def tax_totals_by_zip(typed_tax: DataFrame) -> DataFrame:
    """Sum of each measure per padded ZIP over all income classes.

    Padding happens before grouping so ``501`` and ``00501`` meet; codes that cannot
    be padded (such as the state-total ``0``) form one NULL group. A measure's sum
    is NULL when all its values in the group are.
    """
    return (typed_tax.groupBy(pad_code("zipcode").alias("zipcode"))
            .agg(*[F.sum(m).alias(m) for m in TAX_MEASURES]))


def address_tax_join(counts: DataFrame, totals: DataFrame) -> DataFrame:
    """Inner join of address counts per (zip, fips) with tax totals per ZIP.

    Both sides are aggregates, so the join is between two small tables whatever the
    address volume. NULL keys never match. A ZIP's whole tax totals go to each
    county group that shares the ZIP.
    """
    t = totals.filter(F.col("zipcode").isNotNull())
    j = counts.join(t, counts["zip"] == t["zipcode"], "inner")
    return j.select("zip", "fips", "num_addresses", *TAX_MEASURES)


def _county_sums(joined: DataFrame, measures: Sequence[str]) -> DataFrame:
    return (filter_key_not_null(joined).groupBy("fips")
            .agg(F.sum("num_addresses").alias("num_addresses"),
                 *[F.sum(m).alias(m) for m in measures]))


def returns_per_address(joined: DataFrame) -> DataFrame:
    """Per county: returns filed divided by addresses counted, a ratio of sums."""
    s = _county_sums(joined, ["num_returns"])
    return s.withColumn("filing_return_address_ratio", ratio("num_returns", "num_addresses"))


def loan_interest_per_address(joined: DataFrame) -> DataFrame:
    """Per county: student-loan interest deductions times 1000 per address counted."""
    s = _county_sums(joined, ["student_loan_interest_deduction"])
    return s.withColumn("student_loan_interest_per_household",
                        ratio("student_loan_interest_deduction", "num_addresses", 1000))


def tax_map_table(joined: DataFrame, exclude: Sequence[str] | None = None,
                  bound: int | None = None) -> DataFrame:
    """Both county ratios with their map classes, after the county filters."""
    s = _county_sums(joined, ["num_returns", "student_loan_interest_deduction"])
    s = filter_code_below(exclude_codes(s, exclude), bound)
    rpa = ratio("num_returns", "num_addresses")
    lpa = ratio("student_loan_interest_deduction", "num_addresses", 1000)
    s = s.withColumns({"returns_per_address": rpa, "loan_interest_per_address": lpa})
    return s.select(
        "fips", "num_addresses", "num_returns", "student_loan_interest_deduction",
        "returns_per_address",
        bin_values("returns_per_address", RETURNS_ENDPOINTS).alias("returns_class"),
        "loan_interest_per_address",
        bin_values("loan_interest_per_address", LOAN_ENDPOINTS).alias("loan_class"),
    )
