"""The address pipeline as DataFrame building blocks over a data folder.

``<data_dir>`` holds the workload's tables as Parquet: ``addresses`` (raw rows with
their state folder and source path), ``zip_centroids``, ``zip_county``,
``tax_returns``, ``address_lines``, ``address_archives`` and ``boundary_shapes``.
Each function returns a lazy DataFrame; nothing runs until a caller writes or
collects, and the whole chain from raw rows to the final table is one plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from addrkit.operators.cleaning import clean_addresses, type_addresses, zip_columns
from addrkit.operators.geocode import match_counties
from addrkit.operators.lookups import centroid_lookup, county_lookup
from addrkit.operators.nearest import infer_zip
from addrkit.operators.tax import (
    address_tax_join,
    cast_tax_columns,
    tax_totals_by_zip,
)
from addrkit.operators.summaries import addresses_by_zip_county
from addrkit.schemas import RAW_COLUMNS
from addrkit.sources.tables import read_table


def raw_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw address rows: state, source_path and the eleven string fields."""
    return read_table(spark, data_dir, "addresses").select(*RAW_COLUMNS)


def centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ZIP centroid lookup built from the centroid file."""
    return centroid_lookup(read_table(spark, data_dir, "zip_centroids"))


def counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """The national ZIP-to-county lookup built from the crosswalk."""
    return county_lookup(read_table(spark, data_dir, "zip_county"))


def enrich(clean: DataFrame, centroid_table: DataFrame, county_table: DataFrame) -> DataFrame:
    """Cleaned rows to the final fourteen-column table.

    Typing drops rows without both coordinates, ``infer_zip`` fills missing
    postcodes from the nearest same-state centroid, and the county code comes from
    the national crosswalk. ``null_count`` is the score computed during cleaning.
    """
    zipped = zip_columns(infer_zip(type_addresses(clean), centroid_table))
    return match_counties(zipped, county_table)


def final_from_raw(raw: DataFrame, centroid_table: DataFrame, county_table: DataFrame,
                   states: Sequence[str] | None = None) -> DataFrame:
    """Raw rows (state plus the eleven fields) to the final table."""
    return enrich(clean_addresses(raw, states), centroid_table, county_table)


def final_addresses(spark: SparkSession, data_dir: str,
                    states: Sequence[str] | None = None) -> DataFrame:
    """The final table over the stored tables."""
    return final_from_raw(raw_addresses(spark, data_dir), centroids(spark, data_dir),
                          counties(spark, data_dir), states)


def tax_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tax measures summed per padded ZIP."""
    return tax_totals_by_zip(cast_tax_columns(read_table(spark, data_dir, "tax_returns")))


def address_tax(spark: SparkSession, data_dir: str,
                states: Sequence[str] | None = None) -> DataFrame:
    """Address counts per (zip, county) joined with the ZIP's tax totals."""
    counts = addresses_by_zip_county(final_addresses(spark, data_dir, states), states)
    return address_tax_join(counts, tax_totals(spark, data_dir))
