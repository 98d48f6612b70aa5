"""Cleaning rules and lookups on small hand-built tables, odd rows included."""

from __future__ import annotations

from pyspark.sql import functions as F

from addrkit.operators.cleaning import (
    clean_addresses,
    dedupe_rows,
    filter_has_coordinates,
    filter_states,
    source_file_filter,
)
from addrkit.operators.geocode import match_counties
from addrkit.operators.lookups import centroid_lookup, county_lookup
from addrkit.schemas import RAW_COLUMNS, ZIP_COLUMNS

RAW_DDL = ", ".join(f"{c} string" for c in RAW_COLUMNS)


def raw(spark, rows):
    return spark.createDataFrame(rows, RAW_DDL)


# Address rows here are made up for the test.
def row(state="ca", path="us/ca/a.csv", lon="-120.1", lat="35.2", number="12", street="MAIN ST",
        unit=None, city="TOWN", district=None, region="CA", post="94110", id_=None, hsh="abcd"):
    return (state, path, lon, lat, number, street, unit, city, district, region, post, id_, hsh)


def test_dedupe_within_state_across_files(spark):
    rows = [row(), row(path="us/ca/b.csv"), row(region="OTHER"), row(state="nv", path="us/nv/a.csv")]
    out = dedupe_rows(raw(spark, rows))
    assert out.count() == 3
    assert dedupe_rows(out.withColumn("source_path", F.lit("x"))).count() == 3


def test_clean_trims_scores_and_keeps_region_only_repeats(spark):
    rows = [row(), row(), row(region="OTHER"),
            row(unit=None, region=None, city=" ", id_="7", street="  MAIN ST  ")]
    out = clean_addresses(raw(spark, rows)).collect()
    assert len(out) == 3  # the exact copy collapses; the REGION-only copy stays
    scored = {r["STREET"]: r for r in out}
    odd = [r for r in out if r["ID"] == "7"][0]
    assert odd["STREET"] == "MAIN ST" and odd["CITY"] is None
    # UNIT NULL and CITY blank (now NULL); DISTRICT NULL too.
    assert odd["null_count"] == 3
    assert scored["MAIN ST"]["State"] == "ca"
    assert set(out[0].asDict()) == {"LON", "LAT", "NUMBER", "STREET", "UNIT", "CITY", "DISTRICT",
                                    "POSTCODE", "ID", "HASH", "State", "null_count"}


def test_filters(spark):
    rows = [row(), row(lon=" -1.5 ", lat="0"), row(lon="abc"), row(lat=None),
            row(state="NV", path="us/nv/city_of_x.csv"), row(path="us/ca/_part.csv"),
            row(path="us/ca/a.vrt"), row(path="us/ca/.hidden.csv")]
    df = raw(spark, rows)
    assert filter_has_coordinates(df).count() == 6
    assert source_file_filter(df).count() == 4
    assert filter_states(df, ["nv"]).count() == 1
    assert filter_states(df, []).count() == 0
    assert filter_states(df, None).count() == len(rows)


def test_centroid_lookup_later_rows_win_and_bad_points_drop(spark):
    rows = [(1, "2134", "MA", 1.0, 2.0), (2, "2134", "MA", 3.0, 4.0), (3, "02134", "MA", 1.0, 2.0),
            (4, "501", "NY", None, 5.0), (5, "12", "NY", 1.0, 1.0), (6, "777", "ny", float("nan"), 1.0)]
    df = spark.createDataFrame(rows, "record_number long, zipcode string, state string, long double, lat double")
    got = {(r.state, r.zip): (r.lon, r.lat) for r in centroid_lookup(df).collect()}
    # (1,2) collapses to record 1, (3,4) is record 2, so record 2 is the later point.
    assert got == {("MA", "02134"): (3.0, 4.0)}


def test_county_lookup_a_b_a_gives_b(spark):
    rows = [(1, "1001", "AL", "1001"), (2, "1001", "AL", "1003"), (3, "1001", "AL", "1001"),
            (4, "99", "AL", "1001"), (5, "2001", "AK", None)]
    df = spark.createDataFrame(rows, "line_no long, zip string, state string, stcountyfp string")
    got = {r.zip: r.fips for r in county_lookup(df).collect()}
    assert got == {"01001": "01003", "02001": None}


def test_match_counties_pads_and_keeps_rows(spark):
    cols = ", ".join(f"{c} string" if c not in ("LON", "LAT", "null_count") else
                     (f"{c} int" if c == "null_count" else f"{c} double") for c in ZIP_COLUMNS)
    base = [0.0, 0.0, "1", "S", None, "C", None, None, None, "h", "ca", 0]
    rows = [tuple(base + [z]) for z in ["501", "94110-1234", None, "94110", "94110"]]
    df = spark.createDataFrame(rows, cols)
    lookup = spark.createDataFrame([("00501", "36103"), ("94110", "06075")], "zip string, fips string")
    got = sorted((r.infer_zip or "", r.fips or "") for r in match_counties(df, lookup).collect())
    assert got == [("", ""), ("501", "36103"), ("94110", "06075"), ("94110", "06075"), ("94110-1234", "")]
