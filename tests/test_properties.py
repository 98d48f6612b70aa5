"""Property tests of the text helpers against plain Python definitions."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from addrkit.functions import pad_code, split_fields

CODES = st.one_of(st.none(), st.text(alphabet="0123456789abc-", max_size=8))
LINES = st.text(alphabet='ab ,"\r', max_size=20)


def py_pad(v):
    if v is None or not 3 <= len(v) <= 5:
        return None
    return v.rjust(5, "0")


@settings(max_examples=50, deadline=None)
@given(st.lists(CODES, min_size=50, max_size=200))
def test_pad_code_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(pad_code("v")).collect()]
    assert got == [py_pad(v) for v in values]


@settings(max_examples=50, deadline=None)
@given(st.lists(LINES, min_size=50, max_size=200))
def test_split_matches_python(spark, lines):
    df = spark.createDataFrame([(v,) for v in lines], "v string")
    got = [r[0] for r in df.select(split_fields("v")).collect()]
    assert got == [v.split(",") for v in lines]
