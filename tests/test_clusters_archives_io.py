"""Duplicate clusters, archive ingest and resumable writers."""

from __future__ import annotations

import io
import os
import tempfile
import zipfile

from pyspark.sql import functions as F

from addrkit.operators.clusters import component_sizes, connected_components
from addrkit.plans.jobs import write_clean_addresses
from addrkit.schemas import RAW_COLUMNS, RAW_FIELDS
from addrkit.sources.archives import archive_ingest, list_archives


def test_connected_components_chain_and_hub(spark):
    # h1-a-h2-b-h3 is one chain; h4 shares nothing; a hub address joins h5..h9.
    edges = [("h3", "b"), ("h2", "b"), ("h2", "a"), ("h1", "a"), ("h4", "c")]
    edges += [(f"h{i}", "hub") for i in range(5, 10)] + [("h9", "d"), ("h0", "d")]
    df = spark.createDataFrame(edges, "node string, g string")
    got = {r.node: (r.component, r.component_size)
           for r in component_sizes(connected_components(df, "node", ["g"]), "node").collect()}
    assert got["h3"] == ("h1", 3) and got["h1"] == ("h1", 3)
    assert got["h4"] == ("h4", 1)
    assert got["h5"] == ("h0", 6) and got["h0"] == ("h0", 6)


def make_archive(members: dict[str, str]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for name, text in members.items():
            z.writestr(name, text)
    return buf.getvalue()


HEADER = ",".join(RAW_FIELDS) + "\n"
# Address values below are made up for the test.
MEMBERS = {
    "us/ca/alameda.csv": HEADER + '-122.1,37.7,12,"MAIN ST, REAR",,OAKLAND,,CA,94601,,h1\n'
                         + "-122.1,37.7,12,MAIN ST,, OAKLAND ,,,94601,,h1\n" * 2,
    "us/ca/alameda.vrt": "<OGRVRTDataSource/>",
    "us/ca/city_of_oakland.csv": HEADER + "1,2,3,X,,,,,,,h2\n",
    "us/ca/_partial.csv": HEADER + "1,2,3,X,,,,,,,h3\n",
    "us/nv/washoe.csv": (HEADER + '-119.8,39.5,7,"SAY ""HI"" RD",,RENO,,NV,89501,,h4\n').replace("\n", "\r\n"),
    "LICENSE.txt": "made up licence text",
}


def test_archive_ingest_from_content_and_paths(spark):
    blob = make_archive(MEMBERS)
    listing = spark.createDataFrame([("downloads/a.zip", bytearray(blob))], "path string, content binary")
    rows = archive_ingest(listing).collect()
    assert len(rows) == 4
    by_state = sorted((r.state, r.member, r.STREET, r.CITY) for r in rows)
    assert by_state == [("ca", "us/ca/alameda.csv", "MAIN ST", " OAKLAND "),
                        ("ca", "us/ca/alameda.csv", "MAIN ST", " OAKLAND "),
                        ("ca", "us/ca/alameda.csv", "MAIN ST, REAR", "OAKLAND"),
                        ("nv", "us/nv/washoe.csv", 'SAY "HI" RD', "RENO")]
    assert all(r.UNIT is None for r in rows) and {r.HASH for r in rows} == {"h1", "h4"}

    root = tempfile.mkdtemp(prefix="addrkit-zip-")
    with open(os.path.join(root, "a.zip"), "wb") as fh:
        fh.write(blob)
    by_path = archive_ingest(list_archives(spark, root)).drop("archive").collect()
    assert sorted(map(tuple, by_path), key=str) == sorted(
        (tuple(r)[1:] for r in rows), key=str)


def raw_rows(spark, n_states=3):
    rows = []
    for s in range(n_states):
        st = f"s{s}"
        for i in range(20):
            rows.append((st, f"us/{st}/f.csv", "1.0", "2.0", str(i), "ST", None, "C", None, None,
                         "12345", None, f"h{i}"))
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in RAW_COLUMNS))


def test_write_by_state_resumes_without_duplicates(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="addrkit-out-"), "clean")
    raw = raw_rows(spark)
    # A first run that only got as far as state s0.
    write_clean_addresses(raw.filter(F.col("state") == "s0"), out)
    done = write_clean_addresses(raw, out)
    assert done == ["s0"]
    back = spark.read.option("header", "true").csv(out)
    assert back.count() == 60
    assert back.groupBy("State").count().filter("count != 20").count() == 0
    # Running again finds every state finished and writes nothing new.
    assert write_clean_addresses(raw, out) == ["s0", "s1", "s2"]
    assert spark.read.option("header", "true").csv(out).count() == 60


def test_archive_fields_follow_header_names(spark):
    # A made-up member with its columns in another order and one column missing.
    header = "HASH,LAT,LON,NUMBER,STREET,CITY,POSTCODE,ID,REGION,UNIT\n"
    blob = make_archive({"us/wa/king.csv": header + 'h9,47.6,-122.3,5,"PIKE ST, REAR",SEATTLE,98101,,WA,\n'})
    listing = spark.createDataFrame([("a.zip", bytearray(blob))], "path string, content binary")
    r = archive_ingest(listing).first()
    assert (r.LON, r.LAT, r.STREET, r.CITY, r.POSTCODE, r.HASH, r.DISTRICT) == (
        "-122.3", "47.6", "PIKE ST, REAR", "SEATTLE", "98101", "h9", None)


def test_long_chain_settles(spark):
    # h0000 - a0 - h0001 - a1 - ... : one component of 401 hashes, made up for the test.
    edges = [(f"h{i:04d}", f"a{i}") for i in range(400)] + [(f"h{i + 1:04d}", f"a{i}") for i in range(400)]
    df = spark.createDataFrame(edges, "node string, g string")
    got = component_sizes(connected_components(df, "node", ["g"]), "node").collect()
    assert len(got) == 401 and {(r.component, r.component_size) for r in got} == {("h0000", 401)}
