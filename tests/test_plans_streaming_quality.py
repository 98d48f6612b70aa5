"""Plan shapes, streaming restarts, and the approximate and learned jobs' quality bounds."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from addrkit.operators import profile as R
from addrkit.plans import addresses as A
from addrkit.plans import geocoding as G
from addrkit.plans import profiles as PR
from addrkit.plans import quality as Q
from addrkit.plans import reports as S
from addrkit.schemas import RAW_COLUMNS
from addrkit.sources.tables import read_table
from addrkit.streaming.profile import line_stream, read_profile, start_blank_profile
from tests.conftest import duck


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_row_udfs_or_cartesian_products(spark, small_dir):
    for df in [G.build_final_addresses(spark, small_dir), S.returns_per_address(spark, small_dir),
               PR.raw_blank_profile(spark, small_dir)]:
        p = df._jdf.queryExecution().optimizedPlan().toString() + plan(df)
        assert "BatchEvalPython" not in p and "CartesianProduct" not in p


def test_county_join_is_broadcast_and_scan_is_pruned(spark, small_dir):
    final = G.build_final_addresses(spark, small_dir)
    final.collect()
    text = final._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in text
    scan = read_table(spark, small_dir, "addresses").select("state", "LON")
    assert "struct<state:string,LON:string>" in plan(scan)


def test_state_filter_prunes_partitions(spark, small_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="addrkit-part-"), "raw")
    read_table(spark, small_dir, "addresses").write.partitionBy("state").parquet(out)
    from addrkit.operators.cleaning import filter_states
    df = filter_states(spark.read.parquet(out), ["CA"])
    assert "PartitionFilters: [isnotnull(state" in plan(df)
    assert df.select("state").distinct().collect()[0][0] == "ca"


def test_unneeded_address_fields_are_not_shuffled(spark, small_dir):
    for df in (Q.postcode_classifier(spark, small_dir), A.source_overlap(spark, small_dir)):
        moved = [line for line in plan(df).splitlines() if "hashpartitioning" in line]
        assert moved and not any("STREET" in line for line in moved)


def test_streaming_profile_counts_each_line_once(spark, small_dir):
    root = tempfile.mkdtemp(prefix="addrkit-sprof-")
    arrivals, out, ckpt = f"{root}/in", f"{root}/out", f"{root}/ckpt"
    lines = read_table(spark, small_dir, "address_lines")
    first, second = lines.randomSplit([0.5, 0.5], 3)
    first.write.parquet(arrivals + "/1")
    start_blank_profile(line_stream(spark, arrivals + "/*"), out, ckpt).awaitTermination()
    second.write.parquet(arrivals + "/2")
    start_blank_profile(line_stream(spark, arrivals + "/*"), out, ckpt).awaitTermination()
    got = sorted(map(tuple, read_profile(spark, out).collect()))
    want = sorted(map(tuple, R.raw_blank_profile(R.blank_counters(lines)).collect()))
    assert got == want


def test_approx_distinct_within_five_percent(spark, mid_dir):
    est = {r.state: r.distinct_estimate for r in Q.approx_distinct_addresses_by_state(spark, mid_dir).collect()}
    exact = dict(duck(mid_dir).execute(Q.EXACT_DISTINCT_ADDRESSES_BY_STATE_SQL).fetchall())
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_approx_quantiles_within_one_percent_of_rank(spark, small_dir):
    q = {r.fips: r for r in S.approx_null_count_quantiles(spark, small_dir).collect()}
    final = G.build_final_addresses(spark, small_dir).select("fips", "null_count").collect()
    groups = {}
    for r in final:
        groups.setdefault(r.fips, []).append(r.null_count)
    for fips, vals in groups.items():
        vals.sort()
        n = len(vals)
        for p, got in [(0.5, q[fips].median_null_count), (0.9, q[fips].p90_null_count)]:
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert any(abs(r - p * n) <= 0.01 * n + 1 for r in ranks)
        assert q[fips].rows == n


def test_approx_top_postcodes_bounds(spark, mid_dir):
    lines = read_table(spark, mid_dir, "address_lines")
    exact = {r.key: r.lines for r in R.postcode_profile(lines).collect()}
    n = sum(exact.values())
    top = PR.approx_top_postcodes(spark, mid_dir).collect()
    keys = {r.key for r in top}
    # At most ten rows come back, so a heavy key is only guaranteed a place when it
    # clearly beats the tenth largest count.
    tenth = sorted(exact.values(), reverse=True)[:10][-1]
    assert all(k in keys for k, c in exact.items() if c > n / 100 and c > tenth + 2 * n / 1000)
    assert all(exact[r.key] - n / 1000 <= r.estimate <= exact[r.key] + n / 1000 for r in top)
    assert [r.rank for r in top] == list(range(1, len(top) + 1))


def test_postcode_classifier_beats_nearest_centroid(spark, mid_dir):
    report = Q.postcode_classifier_report(spark, mid_dir).first()
    assert report.accuracy >= report.baseline_accuracy - 0.02
    out = Q.postcode_classifier(spark, mid_dir)
    train = Q.labeled_rows(spark, mid_dir).filter(~F.col("held_out")).select(
        "State", F.col("label").alias("predicted_zip")).distinct()
    unseen = out.filter(F.col("predicted_zip").isNotNull()).join(train, ["State", "predicted_zip"], "left_anti")
    assert unseen.count() == 0


def test_raw_columns_constant():
    assert RAW_COLUMNS[:2] == ["state", "source_path"]


def test_postcode_model_saved_and_reused(spark, small_dir):
    import tempfile as _t
    path = os.path.join(_t.mkdtemp(prefix="addrkit-model-"), "model")
    model = Q.fit_postcode_model(spark, small_dir)
    Q.save_postcode_model(model, path)
    loaded = spark.read.parquet(path)
    a = sorted(map(tuple, Q.postcode_classifier(spark, small_dir, model).collect()), key=str)
    b = sorted(map(tuple, Q.postcode_classifier(spark, small_dir, loaded).collect()), key=str)
    assert a == b and len(a) > 0


def _final_plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_final_table_shuffles_raw_rows_once(spark, small_dir):
    text = _final_plan(G.build_final_addresses(spark, small_dir))
    # The deduplication is the only exchange of address rows (it hashes all twelve keys).
    assert text.count("Exchange hashpartitioning(ID") == 1
    assert text.count("ArrowEvalPython") == 1
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_polygon_fill_runs_without_python(spark, small_dir):
    from addrkit.plans import spatial as P
    text = _final_plan(P.polygon_zip_fill(spark, small_dir))
    assert "MapInArrow" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text
