"""Writers that take up new input, and files whose names and values need escaping."""

from __future__ import annotations

import io
import os
import tempfile
import zipfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from addrkit.plans import jobs as J
from addrkit.plans import pipeline as P
from addrkit.schemas import RAW_COLUMNS, RAW_FIELDS

HEADER = ",".join(RAW_FIELDS)
# Made-up address lines.
LINE = "-120.5,38.25,{},ELM ST,,Town,,CA,95001,,{}"


def new_folder(name):
    return os.path.join(tempfile.mkdtemp(prefix="addrkit-new-"), name)


def archive(spark, path, members):
    """A ZIP archive as a row of a binary file listing."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as z:
        for name, lines in members.items():
            z.writestr(name, "\n".join([HEADER, *lines]) + "\n")
    return spark.createDataFrame([(path, bytearray(buffer.getvalue()))], "path string, content binary")


def test_later_archives_of_a_loaded_state_are_added_once(spark):
    out = new_folder("raw")
    first = archive(spark, "a.zip", {"us/ca/x.csv": [LINE.format(1, "h1")], "old/us/ca/y.csv": [LINE.format(2, "h2")]})
    second = archive(spark, "b.zip", {"us/ca/.z.csv": [LINE.format(3, "h3")], "us/ca/_w.csv": [LINE.format(4, "h4")]})
    assert J.ingest_archives(first, out) == []
    assert J.ingest_archives(second, out) == []
    assert J.ingest_archives(first.union(second), out) == ["a.zip", "b.zip"]
    # Only files right under us/<state>/ count, and a leading dot is part of a name.
    assert sorted(r.HASH for r in spark.read.parquet(out).collect()) == ["h1", "h3"]


def test_new_rows_of_a_finished_state_are_taken_up(spark):
    out = new_folder("clean")
    row = ("ca", "us/ca/f.csv", "1.0", "2.0", "1", "ST", None, "C", None, None, "12345", None, "h1")
    schema = ", ".join(f"{c} string" for c in RAW_COLUMNS)
    raw = spark.createDataFrame([row, ("nv", *row[1:])], schema)
    more = raw.union(spark.createDataFrame([(*row[:-1], "h2")], schema))
    assert J.write_clean_addresses(raw, out) == []
    assert J.write_clean_addresses(more, out) == ["nv"]
    assert J.write_clean_addresses(more, out) == ["ca", "nv"]
    assert spark.read.option("header", "true").csv(out).count() == 3


def test_summaries_follow_the_final_table(spark, small_dir):
    out = new_folder("summaries")
    os.makedirs(f"{out}/final_state_housing_counts/_temporary")  # left by a stopped write
    final = P.final_addresses(spark, small_dir)
    states = final.select("State").distinct().count()
    for table, rows in ((final.filter("State = 'ca'"), 1), (final, states)):
        J.write_geography_summaries(table, out)
        assert spark.read.option("header", "true").csv(f"{out}/final_state_housing_counts").count() == rows


def test_zip_inference_sends_only_what_it_needs(spark, small_dir):
    """Counts per state run no Python; the final table sends state and coordinates only."""
    final = P.final_addresses(spark, small_dir)
    plan = final.groupBy("State").agg(F.count("*"))._jdf.queryExecution().optimizedPlan().toString()
    assert "ArrowEvalPython" not in plan
    assert "MapInArrow" not in final._jdf.queryExecution().optimizedPlan().toString()
