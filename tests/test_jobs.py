"""Batch applications: per-state writes, resume after a stop, the archive flow."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from addrkit.plans import jobs as J
from addrkit.plans import pipeline as P
from addrkit.plans.archives import archive_listing, archive_to_final_addresses
from addrkit.schemas import FINAL_COLUMNS


def rows_of(df):
    return sorted((tuple(r) for r in df.select(*FINAL_COLUMNS).collect()), key=str)


def test_final_table_resumes_to_the_same_result(spark, small_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="addrkit-final-"), "final")
    raw = P.raw_addresses(spark, small_dir)
    cents, counties = P.centroids(spark, small_dir), P.counties(spark, small_dir)
    # A run stopped after two states.
    J.write_final_addresses(raw.filter(F.col("state").isin("ca", "ak")), cents, counties, out)
    done = J.write_final_addresses(raw, cents, counties, out)
    assert done == ["ak", "ca"]
    assert rows_of(spark.read.parquet(out)) == rows_of(P.final_addresses(spark, small_dir))


def test_zip_inferred_writer_refuses_existing_path(spark, small_dir):
    from addrkit.plans.addresses import clean_addresses
    out = os.path.join(tempfile.mkdtemp(prefix="addrkit-zip-"), "z")
    clean = clean_addresses(spark, small_dir, ["ak"])
    J.write_zip_inferred(clean, P.centroids(spark, small_dir), out)
    assert os.path.isdir(os.path.join(out, "State=ak"))
    with pytest.raises(Exception):
        J.write_zip_inferred(clean, P.centroids(spark, small_dir), out)


def test_archive_pipeline_writes_every_step_and_resumes(spark, small_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="addrkit-arch-"), "run")
    listing = archive_listing(spark, small_dir)
    cents, counties = P.centroids(spark, small_dir), P.counties(spark, small_dir)
    J.archive_pipeline(spark, listing, cents, counties, out)
    J.archive_pipeline(spark, listing, cents, counties, out)
    assert rows_of(spark.read.parquet(f"{out}/final")) == rows_of(archive_to_final_addresses(spark, small_dir))
    for name in ["final_state_missing_counts", "final_fips_missing_counts",
                 "final_state_housing_counts", "final_fips_housing_counts"]:
        assert spark.read.option("header", "true").csv(f"{out}/summaries/{name}").count() > 0
    states = {r.state for r in spark.read.parquet(f"{out}/raw").select("state").distinct().collect()}
    assert states and all(len(s) == 2 for s in states)


def test_state_and_county_totals_agree(spark, small_dir):
    from addrkit.plans import reports as S
    by_state = sum(r.num_addresses for r in S.addresses_by_state(spark, small_dir).collect())
    by_county = sum(r.num_addresses for r in S.addresses_by_county(spark, small_dir).collect())
    assert by_state == by_county == P.final_addresses(spark, small_dir).count()


def test_unions_keep_and_remove_the_right_rows(spark, small_dir):
    from addrkit.plans import archives as Z
    from addrkit.operators.cleaning import clean_addresses
    a = P.raw_addresses(spark, small_dir).count()
    b = Z.archive_ingest(spark, small_dir).count()
    assert Z.union_all(spark, small_dir).count() == a + b
    distinct = Z.union_distinct(spark, small_dir)
    assert distinct.count() == distinct.distinct().count()
    both = clean_addresses(P.raw_addresses(spark, small_dir)).union(clean_addresses(Z.archive_raw(spark, small_dir)))
    assert distinct.subtract(both).count() == 0
    assert both.distinct().count() == distinct.count()


def test_command_line_clean_job(spark, small_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="addrkit-cli-"), "clean")
    J.main(["clean", "--data", small_dir, "--out", out])
    back = spark.read.option("header", "true").csv(out)
    from addrkit.plans.addresses import clean_addresses
    assert back.count() == clean_addresses(spark, small_dir).count()
    assert {r.State for r in back.select("State").distinct().collect()} == {
        r.state for r in P.raw_addresses(spark, small_dir).select("state").distinct().collect()}


def test_polygon_filled_rows_written_per_state(spark, small_dir):
    from addrkit.plans.spatial import polygon_zip_fill
    out = os.path.join(tempfile.mkdtemp(prefix="addrkit-poly-"), "p")
    J.write_polygon_filled(spark, small_dir, out)
    back = spark.read.parquet(out)
    assert back.count() == polygon_zip_fill(spark, small_dir).count()
    assert J.write_polygon_filled(spark, small_dir, out)  # every state already finished
    assert spark.read.parquet(out).count() == back.count()


def test_state_by_state_equals_one_pass(spark, small_dir):
    states = sorted(r.state for r in P.raw_addresses(spark, small_dir).select("state").distinct().collect())
    parts = [P.final_addresses(spark, small_dir, [s]) for s in states[:6]]
    together = P.final_addresses(spark, small_dir, states[:6])
    from functools import reduce
    assert rows_of(reduce(lambda a, b: a.union(b), parts)) == rows_of(together)
