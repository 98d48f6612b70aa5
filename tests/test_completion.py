"""Completing the address table: cases worked out by hand. All addresses are made up."""

from __future__ import annotations

import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from addrkit.functions.streets import comparable_street
from addrkit.operators import linkage as L
from addrkit.plans import jobs as J
from addrkit.plans.completion import consolidated_addresses
from addrkit.plans.diagnostics import raw_profile_report
from addrkit.schemas import CLEAN_SCHEMA, FINAL_SCHEMA, RAW_COLUMNS, RAW_FIELDS


def clean_row(**values):
    return tuple(values.get(f, None) for f in CLEAN_SCHEMA.names)


def test_streets_compare_by_short_suffix(spark):
    cases = {
        " elm   Street ": "ELM ST", "ELM ST.": "ELM ST", "Elm Street nw": "ELM ST NW", "ELM AVENUE, REAR": "ELM AVE, REAR",
        "ELM AVENUE , REAR": "ELM AVE , REAR", "STREET ROAD": "STREET RD", "N": "N", "NORTH E": "NORTH E", "  ": None,
        None: None, ", REAR": ", REAR", "ELM STR": "ELM STR", "Way": "WAY",
    }
    rows = spark.createDataFrame([(k,) for k in cases], "street string")
    assert {r[0]: r[1] for r in rows.select("street", comparable_street(F.col("street"))).collect()} == cases


def test_points_come_from_the_register_if_it_knows_one(spark):
    rows = [
        clean_row(State="ca", NUMBER="12b", STREET="ELM STREET", ID="found"),
        clean_row(State="ca", NUMBER="12B ", STREET="elm  st.", LON="1.0", LAT="n/a", ID="bad latitude"),
        clean_row(State="ca", NUMBER="12B", STREET="ELM ST", UNIT="1", ID="other unit"),
        clean_row(State="ca", NUMBER="7", STREET="OAK RD", ID="two points"),
        clean_row(State="ca", NUMBER="8", STREET="OAK RD", ID="one point twice"),
        clean_row(State="nv", NUMBER="12B", STREET="ELM ST", ID="other state"),
        clean_row(State="ca", STREET="ELM ST", ID="no number"),
        clean_row(State="ca", NUMBER="12B", STREET="ELM ST", LON="5", LAT="6", ID="has a point"),
    ]
    plots = [("CA", "12B", "Elm Street", None, -100.5, 40.25), ("CA", "12B", "ELM ST", " ", None, None),
             ("CA", "7", "OAK ROAD", None, 1.0, 2.0), ("CA", "7", "OAK ROAD", None, 1.0, 3.0),
             ("CA", "8", "OAK ROAD", None, 1.0, 2.0), ("CA", "8", "OAK RD", None, 1.0, 2.0),
             ("CA", None, "ELM ST", None, 9.0, 9.0)]
    register = spark.createDataFrame(plots, "state string, number string, street string, unit string, lon double, lat double")
    found = L.find_points(spark.createDataFrame(rows, CLEAN_SCHEMA), register).collect()
    assert {r.ID: tuple(r.point) if r.point else None for r in found} == {
        "found": (-100.5, 40.25), "bad latitude": (-100.5, 40.25), "other unit": None, "two points": None,
        "one point twice": (1.0, 2.0), "other state": None, "no number": None}


def test_names_fill_only_what_is_missing(spark):
    def row(**values):
        return tuple(values.get(f, None) for f in FINAL_SCHEMA.names)

    final = spark.createDataFrame([
        row(ID="all", State="ca", infer_zip="2134", fips="06001", null_count=5),
        row(ID="none", State="ca", infer_zip="02134", fips="06001", null_count=1, POSTCODE="9", City="X", District="Y"),
        row(ID="other state", State="nv", infer_zip="02134", null_count=3), row(ID="no code", State="ca", null_count=4),
    ], FINAL_SCHEMA)
    centroids = spark.createDataFrame(
        [(3, "2134", "ca", "PRIMARY", "LATER"), (2, "02134", "CA", "PRIMARY", "FIRST"), (1, "02134", "CA", "ACCEPTABLE", "NO")],
        "record_number long, zipcode string, state string, location_type string, city string")
    counties = spark.createDataFrame([(2, "6001", "Later"), (1, "6001", "First"), (0, "1", "No code")],
                                     "line_no long, stcountyfp string, countyname string")
    rows = {r.ID: (r.POSTCODE, r.City, r.District, r.missing_after) for r in L.fill_names(final, centroids, counties).collect()}
    assert rows == {"all": ("2134", "FIRST", "First", 2), "none": ("9", "X", "Y", 1),
                    "other state": ("02134", None, None, 2), "no code": (None, None, None, 4)}


def test_most_frequent_values_with_ties(spark):
    rows = spark.createDataFrame([
        ("a", "X", "2", "9", "1"), ("a", "x", "10", "9", "1"), ("a", "x", "10", None, None), ("a", None, None, "8", "2"),
        ("b", None, "5", None, None)], "cluster string, name string, x string, y string, unit string")
    found = L.one_record_per_cluster(rows, "cluster", ["name"], ("x", "y"), "unit").orderBy("cluster").collect()
    assert [tuple(r) for r in found] == [("a", "x", "10", "9", 2, 4), ("b", None, None, None, 0, 1)]


def shuffles_of_whole_rows(df):
    """Number of shuffles between each scan of whole address rows and the result."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    above, found = [], []
    for indent, step in re.findall(r"^([ :]*[+:]- )(.*)", plan, re.MULTILINE):
        above = [x for x in above if x[0] < len(indent)] + [(len(indent), step)]
        if step.startswith("FileScan") and "STREET#" in step:
            found.append(sum(s.startswith("Exchange hashpartitioning") for _, s in above))
    return found


def test_places_are_the_same_however_many_rows_they_have(spark):
    def row(source, **values):
        return ("ca", f"us/ca/{source}.csv", *(values.get(f) for f in RAW_FIELDS))

    elm = {"NUMBER": "1", "STREET": "ELM ST", "POSTCODE": "90001"}
    oak = {"NUMBER": "2", "STREET": "OAK ST", "POSTCODE": "90001", "HASH": "c"}
    rows = [
        row("one", HASH="b", CITY="X", **elm), row("two", HASH=" a", CITY="Y", LON="1", LAT="2", **elm),
        row("two", HASH="a", CITY="Y", UNIT="7"), row("one", **oak), row("two", **oak), row("two", REGION="CA", **oak),
        row("two", HASH="c ", CITY="Z"), row("one", HASH="no street", NUMBER="1"), row("one", **elm),
    ]
    folder = tempfile.mkdtemp(prefix="addrkit-places-")
    spark.createDataFrame(rows, ", ".join(f"{c} string" for c in RAW_COLUMNS)).write.parquet(f"{folder}/addresses.parquet")
    for many_rows in (100, 3, 1):
        found = consolidated_addresses(spark, folder, many_rows).orderBy("cluster").collect()
        assert [tuple(r) for r in found] == [
            ("a", "ca", "1", "2", "1", "ELM ST", "Y", None, "90001", 1, 3),
            ("c", "ca", None, None, "2", "OAK ST", "Z", None, "90001", 0, 3)], many_rows


def test_rows_are_moved_once_except_for_large_places(spark, small_dir):
    assert shuffles_of_whole_rows(consolidated_addresses(spark, small_dir)) == [1, 1, 3]


def test_writers(spark, small_dir):
    out = tempfile.mkdtemp(prefix="addrkit-complete-")
    for job in ("recover", "complete", "profile"):
        J.main([job, "--data", small_dir, "--out", f"{out}/{job}"])
    lost = spark.read.parquet(f"{out}/recover/not_recovered")
    assert lost.count() > 0 and spark.read.parquet(f"{out}/recover/recovered").count() > 0
    assert spark.read.parquet(f"{out}/complete").filter("missing_after < null_count").count() > 0
    assert sorted(os.listdir(f"{out}/profile")) == ["blanks_by_field", "blanks_by_state", "blanks_by_state_field",
                                                    "completeness", "incomplete_lines"]
    share = spark.read.option("header", "true").csv(f"{out}/profile/completeness").first()
    assert float(share.empty_share) == int(share.empty) / int(share.total)


def test_profile_stops_if_totals_differ(spark, small_dir):
    report = raw_profile_report(spark, small_dir)
    wrong = report.withColumn("value", F.when(F.col("section") == "field", F.col("value") + 1).otherwise(F.col("value")))
    out = tempfile.mkdtemp(prefix="addrkit-profile-")
    with pytest.raises(ValueError, match="do not add up"):
        J.write_raw_profile(wrong, out)
    assert os.listdir(out) == []
