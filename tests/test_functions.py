"""Column functions on hand-written values, with ANSI mode on."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from addrkit.functions import (
    add_constant,
    bin_values,
    format_lookup_url,
    haversine_km,
    lenient_long,
    md5_unit_interval,
    null_safe_key,
    pad_code,
    ratio,
    scale_round,
    source_name,
    split_fields,
    strict_double,
    strict_int,
    trim_to_null,
)


def one_col(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_haversine_known_distances(spark):
    rows = [(0.0, 0.0, 0.0, 1.0), (179.5, 0.0, -179.5, 0.0), (0.0, 60.0, 1.0, 60.0),
            (0.0, 0.0, 180.0, 0.0), (None, 0.0, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    got = [r[0] for r in df.select(haversine_km("a", "b", "c", "d")).collect()]
    assert got[0] == pytest.approx(111.194927, abs=1e-6)
    assert got[1] == pytest.approx(111.194927, abs=1e-6)
    assert got[2] == pytest.approx(55.596934, abs=1e-6)
    assert got[3] == pytest.approx(20015.086796, abs=1e-6)
    assert got[4] is None


def test_pad_code(spark):
    vals = ["94110", "2134", "501", "abc", "0", "12", "", "999999", "94110-1234", None]
    assert one_col(spark, vals, pad_code) == ["94110", "02134", "00501", "00abc"] + [None] * 6


def test_scale_round_halves_to_even(spark):
    assert one_col(spark, [250, 350], lambda c: scale_round(c, 1000, 1), "long") == [0.2, 0.4]


def test_ratio(spark):
    df = spark.createDataFrame([(3, 2), (1, 0), (None, 2)], "n long, d long")
    assert [r[0] for r in df.select(ratio("n", "d")).collect()] == [1.5, None, None]


def test_bin_values_include_upper_endpoint(spark):
    got = one_col(spark, [1.0, 1.5, 2.0, 3.0, None], lambda c: bin_values(c, [1, 2]), "double")
    assert got == [0, 1, 1, 2, None]


def test_lenient_long(spark):
    vals = ["12.9", "12B", "3000000000", "-150", "-150.7", "n/a", "", None, "99999999999999999999"]
    assert one_col(spark, vals, lenient_long) == [12, None, 3000000000, -150, -150, None, None, None, None]


def test_strict_parsers(spark):
    assert one_col(spark, ["-118.5", "0", "1e5", "12B", " 3"], strict_double) == [-118.5, 0.0, None, None, None]
    assert one_col(spark, ["12", "-7", "12.0", "3000000000", "parcel-9"], strict_int) == [12, -7, None, None, None]


def test_trim_to_null(spark):
    # Street and city text made up for the test.
    vals = ["  MAIN ST  ", " ", "", "\tX\r", None, "Ñ"]
    assert one_col(spark, vals, trim_to_null) == ["MAIN ST", None, None, "X", None, "Ñ"]


def test_split_fields_keeps_trailing_empties(spark):
    got = one_col(spark, ["a,,", "", 'x,"b,c"'], split_fields)
    assert got == [["a", "", ""], [""], ["x", '"b', 'c"']]


def test_source_name(spark):
    got = one_col(spark, ["us/ca/alameda.csv", "us/ca/a.b.csv", "us/ca/noext"], source_name)
    assert got == ["alameda", "a", "noext"]


def test_md5_unit_interval_matches_python(spark):
    import hashlib
    df = spark.createDataFrame([("p", 7)], "s string, n long")
    u = df.select(md5_unit_interval(F.lit("1"), "s", "n")).first()[0]
    h = hashlib.md5(b"1:p:7").hexdigest()
    assert u == int(h[:8], 16) / 2 ** 32
    assert 0 <= u < 1 and not math.isnan(u)


def test_null_safe_key_tells_null_positions_apart(spark):
    df = spark.createDataFrame([(None, "a"), ("a", None), ("a", "a")], "x string, y string")
    keys = [r[0] for r in df.select(null_safe_key("x", "y")).collect()]
    assert len(set(keys)) == 3


def test_lookup_url_and_constant(spark):
    df = spark.createDataFrame([(33.786405, -86.9329571, "-86.93")], "lat double, lon double, t string")
    url = df.select(format_lookup_url("https://example.test/find?lat=%s&lon=%s", "lat", "lon")).first()[0]
    assert url == "https://example.test/find?lat=33.786405&lon=-86.9329571"
    assert df.select(add_constant("t", 1)).first()[0] == pytest.approx(-85.93)


def test_cast_columns(spark):
    from addrkit.operators.cleaning import cast_columns
    df = spark.createDataFrame([("12.9", "3000000000", "x", "1.5")], "a string, b string, c string, d string")
    r = cast_columns(df, {"a": "int", "b": "long", "c": "double", "d": "double"}).first()
    assert (r.a, r.b, r.c, r.d) == (12, 3000000000, None, 1.5)


def test_numbers_must_end_at_the_end(spark):
    assert one_col(spark, ["12\n", "12"], strict_double) == [None, 12.0]
    assert one_col(spark, ["7\n", "7"], lenient_long) == [None, 7]


def test_row_digest_tells_nulls_and_neighbors_apart(spark):
    from addrkit.functions import row_digest
    rows = [(None, "a"), ("a", None), ("", "a"), ("-", "a"), ("a", ""), ("1:a", None), ("a1:", ""), (None, None)]
    df = spark.createDataFrame(rows * 2, "x string, y string")
    assert df.select(row_digest("x", "y")).distinct().count() == len(rows)
