"""Linking address rows with other sources and with each other: points, names, one record a place."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from addrkit.functions import pad_code, strict_double
from addrkit.functions.streets import comparable_street, single_spaced
from addrkit.operators.geocode import join_lookup


def address_key(state: str, number: str, street: str, unit: str) -> F.Column:
    """An address to compare by, NULL without number or street; equal units include none at all.

    Case, white space and known spellings of the street's suffix do not matter.
    """
    parts = [F.upper(state).alias("state"), single_spaced(F.col(number)).alias("number"),
             comparable_street(F.col(street)).alias("street"), single_spaced(F.col(unit)).alias("unit")]
    return F.when(parts[1].isNotNull() & parts[2].isNotNull(), F.struct(*parts))


def without_point(clean: DataFrame) -> DataFrame:
    """Cleaned rows whose longitude or latitude is missing or no plain number."""
    return clean.filter(strict_double("LON").isNull() | strict_double("LAT").isNull())


def register_points(register: DataFrame) -> DataFrame:
    """``address`` and its ``point`` for addresses that the parcel register gives one point only."""
    point = F.struct(F.col("lon").cast("double").alias("lon"), F.col("lat").cast("double").alias("lat"))
    rows = register.filter("lon IS NOT NULL AND lat IS NOT NULL").select(
        address_key("state", "number", "street", "unit").alias("address"), point.alias("point"))
    return (rows.filter("address IS NOT NULL").groupBy("address")
            .agg(F.min("point").alias("point"), F.max("point").alias("other"))
            .filter("point = other").drop("other"))


def find_points(clean: DataFrame, register: DataFrame) -> DataFrame:
    """The rows of ``clean`` that lack a point, with ``point`` from the register, else NULL."""
    rows = without_point(clean).withColumn("address", address_key("State", "NUMBER", "STREET", "UNIT"))
    return rows.join(register_points(register), "address", "left").drop("address")


def fill_names(final: DataFrame, centroids: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Final rows with missing postcodes, cities and districts filled from their codes.

    The city is that of the ZIP's primary entry in the row's state, the district the name of
    the county with the row's code; the first entry of each file counts. ``missing_after`` is
    ``null_count`` less the values filled.
    """
    cities = (centroids.filter("location_type = 'PRIMARY'")
              .groupBy(pad_code("zipcode").alias("zip_key"), F.upper("state").alias("state_key"))
              .agg(F.min_by("city", "record_number").alias("zip_city")).filter("zip_key IS NOT NULL"))
    counties = (crosswalk.groupBy(pad_code("stcountyfp").alias("fips"))
                .agg(F.min_by("countyname", "line_no").alias("county_name")).filter("fips IS NOT NULL"))
    rows = final.withColumns({"zip_key": pad_code("infer_zip"), "state_key": F.upper("State")})
    rows = join_lookup(join_lookup(rows, cities, ["zip_key", "state_key"]), counties, "fips")
    filled = {"POSTCODE": "infer_zip", "City": "zip_city", "District": "county_name"}
    count = sum((F.col(x).isNull() & F.col(y).isNotNull()).cast("int") for x, y in filled.items())
    rows = rows.withColumn("missing_after", (F.col("null_count") - count).cast("int"))
    return rows.withColumns({x: F.coalesce(x, y) for x, y in filled.items()}).select(*final.columns, "missing_after")


def one_record_per_cluster(rows: DataFrame, cluster: str, fields: Sequence[str], point: tuple[str, str],
                           unit: str, required: Sequence[str] = ()) -> DataFrame:
    """Per cluster, the most frequent value of each field, the units and the rows.

    Equally frequent values go to the smallest. The two columns of ``point`` are chosen
    together, from rows that have both. A cluster without a row that has all ``required`` fields
    is left out. Values are counted in two grouped steps, so a cluster's rows never meet in one
    task, unless ``rows`` are partitioned by cluster: then nothing is moved.
    """
    none = F.lit(None).cast("string")

    def entry(field: str, value, more=none):
        return F.struct(F.lit(field).alias("field"), value.alias("value"), more.alias("more"))

    both = F.col(point[0]).isNotNull() & F.col(point[1]).isNotNull()
    entries = [entry(f, F.col(f)) for f in fields] + [
        entry("point", F.when(both, F.col(point[0])), F.when(both, F.col(point[1]))), entry("unit", F.col(unit)),
        entry("rows", F.lit("all"))]
    if required:
        whole = reduce(and_, (F.col(f).isNotNull() for f in required))
        entries.append(entry("whole", F.when(whole, F.lit("any"))))
    counted = (rows.select(cluster, F.inline(F.array(*entries))).filter("value IS NOT NULL")
               .groupBy(cluster, "field", "value", "more").agg(F.count("*").alias("n")))

    def best(field: str, column: str):
        order = F.when(F.col("field") == field, F.struct(-F.col("n"), "value", "more"))
        return F.min_by(column, order)

    records = counted.groupBy(cluster).agg(
        *(best(f, "value").alias(f) for f in fields[:1]), best("point", "value").alias(point[0]),
        best("point", "more").alias(point[1]), *(best(f, "value").alias(f) for f in fields[1:]),
        F.count_if(F.col("field") == "unit").alias("units"),
        F.sum(F.when(F.col("field") == "rows", F.col("n"))).alias("rows"),
        F.count_if(F.col("field") == "whole").alias("whole"))
    return (records.filter("whole > 0") if required else records).drop("whole")
