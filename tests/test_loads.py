"""Loading lines and archives in batches, with repeats and stops. All addresses are made up."""

from __future__ import annotations

import io
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F

from addrkit.plans import incoming as N
from addrkit.plans import loads as A
from addrkit.plans import pipeline as P
from addrkit.schemas import FINAL_COLUMNS, RAW_FIELDS
from addrkit.sources.archives import archive_lines, list_archives
from addrkit.sources.lines import malformed_lines, raw_rows, read_lines
from addrkit.sources.tables import read_table

HEADER = ",".join(RAW_FIELDS)


def test_quotes_and_malformed_lines(spark):
    good = {
        "1,2,3,ELM ST,,,,,,,h": ["1", "2", "3", "ELM ST", None, None, None, None, None, None, "h"],
        ',,,"ELM ST, REAR","",,"say ""hi""",a"b"c, x ,,"""q"""\r':
            [None, None, None, "ELM ST, REAR", None, None, 'say "hi"', 'a"b"c', " x ", None, '"q"'],
        "," * 10: [None] * 11,
    }
    bad = ["", "1,2", "," * 11, '"open,,,,,,,,,,', '"a"b,,,,,,,,,,', ",,,,,,,,,," + '"', '"a""' + "," * 10]
    long = '"' + "x" * 200_000 + '"' + "," * 10
    lines = [HEADER, *good, *bad, long]
    table = spark.createDataFrame([("us/ca/f.csv", i, t) for i, t in enumerate(lines, 1)],
                                  "source_path string, line_no long, line string")
    read = read_lines(table)
    assert sorted(r.line for r in malformed_lines(read).collect()) == sorted(bad)
    rows = [tuple(r)[2:] for r in raw_rows(read).filter("length(LON) IS NULL OR length(LON) < 9").collect()]
    assert sorted(map(str, rows)) == sorted(str(tuple(v)) for v in good.values())
    assert raw_rows(read).count() == len(good) + 1


def finals(df):
    return sorted(str(tuple(r)) for r in df.select(*FINAL_COLUMNS).collect())


def test_lines_in_batches_repeats_and_stops(spark, small_dir, monkeypatch):
    out = tempfile.mkdtemp(prefix="addrkit-lines-")
    lines, raw = read_table(spark, small_dir, "address_lines"), P.raw_addresses(spark, small_dir).filter("state < 'g'")
    lookups = P.centroids(spark, small_dir), P.counties(spark, small_dir)
    first = lines.filter(F.crc32(F.col("source_path").cast("binary")) % 2 == 0)
    name = N.load_lines(first, raw, *lookups, out)
    with monkeypatch.context() as m:  # stopped after its rows were written, before the final table
        m.setattr(P, "enrich", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            N.load_lines(lines, raw, *lookups, out)
    N.load_lines(lines, raw, *lookups, out)
    once = finals(spark.read.parquet(f"{out}/final"))
    assert N.load_lines(first.orderBy(F.desc("line_no")), raw, *lookups, out) == name
    N.load_lines(lines, raw, *lookups, out)
    assert finals(spark.read.parquet(f"{out}/final")) == once
    new = N.without_known(N.clean_addresses(raw_rows(read_lines(lines))), N.trimmed(raw))
    together = P.enrich(new, *lookups).union(P.final_from_raw(raw, *lookups))
    assert once == finals(together)
    assert spark.read.parquet(f"{out}/malformed").select("line").distinct().count() > 0
    counts = spark.read.option("header", "true").csv(f"{out}/summaries/final_state_housing_counts")
    assert counts.agg(F.sum(F.col("num_addresses").cast("int"))).first()[0] == len(once)


def archive(spark, path, members, length=1):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, hashes in members.items():
            z.writestr(name, "\n".join([HEADER, *(",".join([""] * 10 + [h]) for h in hashes)]) + "\n")
    return spark.createDataFrame([(path, length, bytearray(buf.getvalue()))], "path string, length long, content binary")


def test_archives_load_once_and_whole(spark, monkeypatch):
    out = tempfile.mkdtemp(prefix="addrkit-archives-")
    a = archive(spark, "a.zip", {"us/ca/x.csv": ["h1", "h1"], "us/nv/y.csv": [], "us/ca/": [], "LICENSE.txt": ["z"]})
    b = archive(spark, "b.zip", {"us/ca/z.csv": ["h2"], "us/nv/w.csv": ["h3"]})

    def state():
        return (sorted(r.HASH for r in A.loaded_rows(spark, out).collect()),
                sorted(map(tuple, A.load_report(spark, out).collect()), key=str))

    assert A.ingest_archives(a, out) == []
    before = state()
    assert before == (["h1", "h1"], [("a.zip", "LICENSE.txt", False, None, None), ("a.zip", "us/ca/x.csv", True, "ca", 2),
                                     ("a.zip", "us/nv/y.csv", True, "nv", 0)])
    with monkeypatch.context() as m:  # stopped between the rows and their record
        m.setattr(A, "archive_members", lambda _: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            A.ingest_archives(a.union(b), out)
    assert state() == before
    assert A.ingest_archives(a.union(b), out) == ["a.zip"]
    assert state()[0] == ["h1", "h1", "h2", "h3"]
    assert A.ingest_archives(a.union(b), out) == ["a.zip", "b.zip"]
    # A new archive under an old path takes its place.
    assert A.ingest_archives(archive(spark, "b.zip", {"us/ca/z.csv": ["h4"]}, length=2), out) == []
    assert state()[0] == ["h1", "h1", "h4"]


def test_small_members_share_a_task(spark, tmp_path):
    members = {f"us/ca/{i}.csv": [f"h{i}"] for i in range(40)}
    (tmp_path / "a.zip").write_bytes(archive(spark, "a.zip", members).first().content)
    lines = archive_lines(list_archives(spark, str(tmp_path)))
    assert lines.rdd.getNumPartitions() == 1
    assert lines.filter("line_no > 1").count() == 40
