"""Dimension lookups: ZIP centroids and the ZIP-to-county crosswalk.

Both cover the national ZIP universe, whose size does not grow with the address
data, and both keep exactly one row per key so joins against them never multiply
address rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from addrkit.functions import pad_code


def centroid_lookup(centroids: DataFrame) -> DataFrame:
    """One usable point per (state, zip) from a ZIP centroid file.

    ``zip`` is the padded ZIP (rows whose code cannot be padded are dropped) and
    ``state`` is upper case. Rows equal in (zip, state, long, lat) collapse to the
    one with the smallest ``record_number``; then, per key, the point whose collapsed
    record number is largest wins, so a sequence A, B, A keeps B. Keys whose kept
    point has a NULL or NaN coordinate are removed afterwards.

    Columns: state, zip, lon, lat.
    """
    df = centroids.select(
        pad_code("zipcode").alias("zip"),
        F.upper("state").alias("state"),
        F.col("long").alias("lon"),
        F.col("lat"),
        F.col("record_number"),
    ).filter(F.col("zip").isNotNull())
    collapsed = df.groupBy("zip", "state", "lon", "lat").agg(F.min("record_number").alias("seq"))
    kept = collapsed.groupBy("state", "zip").agg(
        F.max_by(F.struct("lon", "lat"), "seq").alias("p"))
    out = kept.select("state", "zip", F.col("p.lon").alias("lon"), F.col("p.lat").alias("lat"))
    usable = (F.col("lon").isNotNull() & F.col("lat").isNotNull()
              & ~F.isnan("lon") & ~F.isnan("lat"))
    return out.filter(usable)


def county_lookup(crosswalk: DataFrame) -> DataFrame:
    """One county code per ZIP from the ZIP-to-county crosswalk, nationwide.

    Both codes are padded to five characters (impossible lengths give NULL). Rows
    equal in (zip, state, fips) collapse to the smallest ``line_no``; per ZIP the
    county whose collapsed line number is largest wins, across all states. Rows with
    no usable ZIP are dropped; a kept NULL county stays NULL.

    Columns: zip, fips.
    """
    df = crosswalk.select(
        pad_code("zip").alias("zip"),
        F.col("state"),
        pad_code("stcountyfp").alias("fips"),
        F.col("line_no"),
    ).filter(F.col("zip").isNotNull())
    collapsed = df.groupBy("zip", "state", "fips").agg(F.min("line_no").alias("seq"))
    return collapsed.groupBy("zip").agg(F.max_by("fips", "seq").alias("fips"))


def pad_zip_codes(crosswalk: DataFrame) -> DataFrame:
    """The crosswalk's ZIP and county codes next to their five-character forms."""
    return crosswalk.select(
        "line_no", "zip", pad_code("zip").alias("zip5"),
        "stcountyfp", pad_code("stcountyfp").alias("fips5"),
    )
