"""Raw-line profiles and seeded sampling."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from addrkit.operators import profile as R
from addrkit.operators.sampling import random_split_parts, sample_n

# Raw lines below are made up for the test.
HEADER = "LON,LAT,NUMBER,STREET,UNIT,CITY,DISTRICT,REGION,POSTCODE,ID,HASH"


def lines(spark, rows):
    return spark.createDataFrame(rows, "source_path string, line_no long, line string")


def test_postcode_keys(spark):
    df = lines(spark, [
        ("us/ca/a.csv", 1, HEADER),
        ("us/ca/a.csv", 2, '1,2,3,"MAIN ST, REAR",,,,,94110,,h'),  # quoted comma: 12 fields
        ("us/ca/a.csv", 3, "1,2,3,S,,,,,,,h"),
        ("us/ca/a.csv", 4, "1,2,3,S,,,,,02134,,h\r"),
        ("us/ca/a.csv", 5, ""),
    ])
    got = {r.key: r.lines for r in R.postcode_profile(df).collect()}
    assert got == {"POSTCODE": 1, "***empty": 2, "***blank": 1, "02134": 1}


def test_completeness_and_totals_reconcile(spark):
    df = lines(spark, [
        ("us/ca/a.csv", 1, HEADER),
        ("us/ca/a.csv", 2, "1,2,3,S,,,,x,9,1,h"),     # 3 blanks
        ("us/ca/a.csv", 3, "1,2,3,S,,,,x,9,1,h,extra"),  # 12 fields: not profiled
        ("us/nv/b.csv", 1, HEADER),                  # a state with no blanks
    ])
    c = R.blank_counters(df)
    s = R.completeness_summary(c).first()
    assert (s.empty, s.total, s.filled) == (3, 44, 41)
    per_state = {r.state: r.blanks for r in R.blanks_by_state(c).collect()}
    assert per_state == {"ca": 3, "nv": 0}
    per_field = {r.field: r.blanks for r in R.blanks_by_field(c).collect()}
    assert per_field == {"unit": 1, "city": 1, "district": 1}
    assert sum(r.blanks for r in R.raw_blank_profile(c).collect()) == 3
    inc = R.incomplete_record_count(c).first()
    assert (inc.incomplete, inc.lines) == (1, 4)


def test_tax_keys_and_ranks(spark):
    tax = spark.createDataFrame([("0",), ("2134",), ("94110",), ("94110",), (None,), ("10001",)],
                                "zipcode string")
    prof = {r.key: (r.returns_rows, r.rank) for r in R.tax_zip_profile(tax).collect()}
    assert prof == {"***blank": (3, 1), "94110": (2, 2), "10001": (1, 3)}


def test_random_split_is_disjoint_complete_and_layout_free(spark):
    rows = [("us/ca/a.csv", i, "x") for i in range(1, 3001)]
    df = lines(spark, rows)
    a = random_split_parts(df.repartition(1), ["source_path", "line_no"], [0.5, 0.3, 0.2], 9)
    b = random_split_parts(df.repartition(5), ["source_path", "line_no"], [0.5, 0.3, 0.2], 9)
    pa = {(r.source_path, r.line_no): r.part for r in a.collect()}
    pb = {(r.source_path, r.line_no): r.part for r in b.collect()}
    assert pa == pb and len(pa) == 3000 and set(pa.values()) == {0, 1, 2}
    for key, part in list(pa.items())[:50]:
        u = int(hashlib.md5(f"9:{key[0]}:{key[1]}".encode()).hexdigest()[:8], 16) / 2 ** 32
        assert part == (0 if u < 0.5 else 1 if u < 0.8 else 2)


def test_sample_n_exact_and_reproducible(spark):
    rows = [("us/ca/a.csv", i, "x") for i in range(1, 501)]
    df = lines(spark, rows)
    got = [r.line_no for r in sample_n(df.repartition(4), ["source_path", "line_no"], 25, 1).collect()]
    want = sorted(range(1, 501), key=lambda i: hashlib.md5(f"1:us/ca/a.csv:{i}".encode()).hexdigest())[:25]
    assert sorted(got) == sorted(want)
    assert sample_n(df, ["source_path", "line_no"], 1000, 1).count() == 500


def test_top_keys_ties_by_key(spark):
    counts = spark.createDataFrame([("b", 2), ("a", 2), ("c", 5), ("d", 1)], "key string, n long")
    got = [(r.rank, r.key) for r in R.top_keys(counts, "n", 3).collect()]
    assert got == [(1, "c"), (2, "a"), (3, "b")]
    assert R.top_keys(counts.filter(F.col("n") > 4), "n", 3).count() == 1


def test_global_rank_over_many_partitions(spark):
    rnd = random.Random(4)
    rows = [(f"k{i:05d}", rnd.randint(0, 50)) for i in range(3000)]
    df = spark.createDataFrame(rows, "key string, n long").repartition(7)
    got = {r.key: r.rank for r in R.global_rank(df, [F.col("n").desc(), F.col("key").asc()]).collect()}
    want = {k: i + 1 for i, (k, _) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))}
    assert got == want
