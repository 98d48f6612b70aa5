"""Summaries of the final address table by state, county and ZIP.

All of these are hash aggregations with a map-side partial step, so a state or
county holding a large share of the rows is reduced to one partial row per task
before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from addrkit.functions import bin_values, pad_code, ratio, scale_round
from addrkit.operators.cleaning import filter_states

# Map classes of addresses per county, in thousands.
ADDRESS_ENDPOINTS = [1, 2, 5, 10, 15, 25, 35, 50, 100, 250, 500]


def mean_missing_by_state(final: DataFrame) -> DataFrame:
    """Mean ``null_count`` per state, as ``state_null_count``."""
    return final.groupBy("State").agg(F.avg("null_count").alias("state_null_count"))


def mean_missing_by_county(final: DataFrame) -> DataFrame:
    """Mean ``null_count`` per county code, the unmatched (NULL) county included."""
    return final.groupBy("fips").agg(F.avg("null_count").alias("fips_null_count"))


def addresses_by_state(final: DataFrame) -> DataFrame:
    """Rows with a longitude per state, as ``num_addresses``."""
    return final.groupBy("State").agg(F.count("LON").alias("num_addresses"))


def addresses_by_county(final: DataFrame) -> DataFrame:
    """Rows with a longitude per county code, the NULL county included."""
    return final.groupBy("fips").agg(F.count("LON").alias("num_addresses"))


def geography_summaries(final: DataFrame) -> DataFrame:
    """Mean missing fields and address counts per state and per county, in one pass.

    One aggregation over grouping sets (State) and (fips): Spark expands each row
    once per set and aggregates both levels in the same shuffle. ``level`` tells a
    state row from a county row, so the NULL county stays its own group.

    Columns: level, State, fips, mean_null_count, num_addresses.
    """
    agg = final.groupingSets([["State"], ["fips"]], "State", "fips").agg(
        F.avg("null_count").alias("mean_null_count"),
        F.count("LON").alias("num_addresses"),
        F.grouping("State").alias("__g"),
    )
    level = F.when(F.col("__g") == 0, F.lit("state")).otherwise(F.lit("county"))
    return agg.select(level.alias("level"), "State", "fips", "mean_null_count", "num_addresses")


def summary_state_rows(summaries: DataFrame) -> DataFrame:
    """The state rows of ``geography_summaries``."""
    return summaries.filter(F.col("level") == "state").select("State", "mean_null_count", "num_addresses")


def summary_county_rows(summaries: DataFrame) -> DataFrame:
    """The county rows of ``geography_summaries``."""
    return summaries.filter(F.col("level") == "county").select("fips", "mean_null_count", "num_addresses")


def addresses_by_zip_county(final: DataFrame, states: Sequence[str] | None = None) -> DataFrame:
    """Addresses per padded ZIP and county: the address side of the tax comparison.

    ``zip`` is ``infer_zip`` padded to five characters (NULL when impossible); NULL
    ZIPs and counties are groups of their own.
    """
    df = filter_states(final, states, "State")
    return (df.groupBy(pad_code("infer_zip").alias("zip"), "fips")
            .agg(F.count("LON").alias("num_addresses")))


def county_match_coverage(final: DataFrame) -> DataFrame:
    """Per state: rows, rows whose ZIP was inferred, rows with a county, unmatched share."""
    agg = final.groupBy("State").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("POSTCODE").isNull()).alias("inferred"),
        F.count("fips").alias("matched"),
    )
    return agg.withColumn("unmatched_share", ratio(F.col("rows") - F.col("matched"), "rows"))


def filter_key_not_null(df: DataFrame, key: str = "fips") -> DataFrame:
    """Drop the NULL group (for example the unmatched county) before reporting."""
    return df.filter(F.col(key).isNotNull())


def exclude_codes(df: DataFrame, codes: Sequence[str] | None, key: str = "fips") -> DataFrame:
    """Remove rows whose key equals one of ``codes`` exactly; a NULL key is kept."""
    if not codes:
        return df
    return df.filter(F.col(key).isNull() | ~F.col(key).isin(list(codes)))


def filter_code_below(df: DataFrame, bound: int | None, key: str = "fips") -> DataFrame:
    """Keep rows whose key, read as an integer, is strictly below ``bound``.

    Leading zeros are allowed; NULL or non-digit codes are removed. ``None`` keeps all.
    """
    if bound is None:
        return df
    code = F.when(F.col(key).rlike(r"^[0-9]+$"), F.col(key).try_cast("decimal(38,0)"))
    return df.filter(code < F.lit(bound))


def state_map_table(state_rows: DataFrame) -> DataFrame:
    """Per-state map table: upper-case state, addresses in millions, rounded mean missing."""
    return (state_rows.filter(F.col("State").isNotNull())
            .select(F.upper("State").alias("state"),
                    scale_round("num_addresses", 1_000_000).alias("addresses_millions"),
                    F.bround(F.col("mean_null_count"), 0).cast("double").alias("mean_missing")))


def county_map_table(county_rows: DataFrame, exclude: Sequence[str] | None = None,
                     endpoints: Sequence[float] = ADDRESS_ENDPOINTS) -> DataFrame:
    """Per-county map table: addresses in thousands, their class and rounded mean missing.

    Thousands are rounded to one decimal with halves to even, and the class is
    computed on the rounded value.
    """
    df = exclude_codes(filter_key_not_null(county_rows), exclude)
    thousands = scale_round("num_addresses", 1000, 1)
    return df.select(
        "fips",
        thousands.alias("addresses_thousands"),
        bin_values(thousands, endpoints).alias("address_class"),
        F.bround(F.col("mean_null_count"), 0).cast("double").alias("mean_missing"),
    )
