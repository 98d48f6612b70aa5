"""Batch applications that write their results, resuming safely after a stop.

Every writer puts one folder per state under its output path and records what input each
state was made from. A rerun skips the states whose input is unchanged and writes the
others in one job with dynamic partition overwrite. So a state left half-written by a
stopped run is replaced rather than appended to, and new rows for a finished state are
taken up. Archives are loaded once each. Run from the command line with::

    python -m addrkit.plans.jobs final --data <tables> --out <folder>
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from addrkit.operators import summaries as S
from addrkit.operators.cleaning import clean_addresses
from addrkit.plans import pipeline as P
from addrkit.plans.loads import ingest_archives, loaded_rows
from addrkit.schemas import RAW_FIELDS
from addrkit.session import saved
from addrkit.sources.archives import list_archives
from addrkit.sources.csv import csv_sink, finished_states, input_signature, write_by_state
from addrkit.sources.tables import read_table


def _chosen(inputs: DataFrame, states: Sequence[str] | None) -> DataFrame:
    return inputs if states is None else inputs.filter(F.lower("state").isin([s.lower() for s in states]))


def write_clean_addresses(raw: DataFrame, out: str,
                          states: Sequence[str] | None = None) -> list[str]:
    """Cleaned rows as CSV, one folder per state, header in each file, NULL as ''.

    Returns the states found finished from an earlier run.
    """
    return write_by_state(clean_addresses(raw, states), out, "State", "csv",
                          inputs=_chosen(input_signature(raw, "state"), states))


def write_zip_inferred(clean: DataFrame, centroid_table: DataFrame, out: str) -> None:
    """ZIP-inferred rows, one folder per state; fails if ``out`` exists."""
    from addrkit.operators.cleaning import type_addresses, zip_columns
    from addrkit.operators.nearest import infer_zip
    df = zip_columns(infer_zip(type_addresses(clean), centroid_table))
    df.write.mode("errorifexists").partitionBy("State").parquet(out)


def write_polygon_filled(spark: SparkSession, data_dir: str, out: str) -> list[str]:
    """Rows with postcodes filled from ZIP polygons, one Parquet folder per state, resumable."""
    from addrkit.plans.spatial import polygon_zip_fill
    inputs = input_signature(P.raw_addresses(spark, data_dir), "state",
                             read_table(spark, data_dir, "boundary_shapes"))
    return write_by_state(polygon_zip_fill(spark, data_dir), out, "State", "parquet", inputs=inputs)


def write_final_addresses(raw: DataFrame, centroid_table: DataFrame, county_table: DataFrame,
                          out: str, states: Sequence[str] | None = None,
                          fmt: str = "parquet") -> list[str]:
    """The final table partitioned by State, resuming after a stop.

    Rows of finished states are filtered out before cleaning (the filter is on the
    grouping key of the deduplication, so Spark applies it at the scan).
    """
    inputs = _chosen(input_signature(raw, "state", centroid_table, county_table), states)
    done = finished_states(out, inputs)
    todo_raw = raw.filter(~raw["state"].isin(done)) if done else raw
    final = P.final_from_raw(todo_raw, centroid_table, county_table, states)
    return write_by_state(final, out, "State", fmt, inputs=inputs, done=done)


def write_geography_summaries(final: DataFrame, out: str) -> None:
    """The four summary tables: state and county mean missingness and address counts.

    They come from one pass (``geography_summaries``), cached because four writes
    read it. Each run replaces all four, so they always match the final table.
    """
    g = S.geography_summaries(final).cache()
    try:
        st = S.summary_state_rows(g)
        co = S.summary_county_rows(g)
        tables = {
            "final_state_missing_counts": st.selectExpr("State", "mean_null_count AS state_null_count"),
            "final_fips_missing_counts": co.selectExpr("fips", "mean_null_count AS fips_null_count"),
            "final_state_housing_counts": st.select("State", "num_addresses"),
            "final_fips_housing_counts": co.select("fips", "num_addresses"),
        }
        for name, df in tables.items():
            csv_sink(df.coalesce(1), f"{out.rstrip('/')}/{name}", mode="overwrite")
    finally:
        g.unpersist()


def write_completed_addresses(spark: SparkSession, data_dir: str, out: str) -> list[str]:
    """Final addresses with names filled in, one Parquet folder per state, resumable."""
    from addrkit.plans.completion import complete_final_addresses
    inputs = input_signature(P.raw_addresses(spark, data_dir), "state", read_table(spark, data_dir, "zip_centroids"),
                             read_table(spark, data_dir, "zip_county"))
    return write_by_state(complete_final_addresses(spark, data_dir), out, "State", "parquet", inputs=inputs)


def write_recovered_addresses(spark: SparkSession, data_dir: str, out: str) -> None:
    """Addresses whose point the parcel register knows, and aside those it does not help."""
    from addrkit.plans.completion import recovered, with_register_points
    found = saved(with_register_points(spark, data_dir), "register-points")
    final = recovered(found, P.centroids(spark, data_dir), P.counties(spark, data_dir))
    final.write.mode("overwrite").partitionBy("State").parquet(f"{out.rstrip('/')}/recovered")
    found.filter("point IS NULL").drop("point").write.mode("overwrite").parquet(f"{out.rstrip('/')}/not_recovered")


def write_raw_profile(report: DataFrame, out: str) -> None:
    """The missing-data profile as five CSV tables; fails before writing if its totals differ.

    ``report`` is the result of ``raw_profile_report``: a few hundred rows.
    """
    report = saved(report, "profile")
    total = {r.field: r.value for r in report.filter("section = 'total'").collect()}
    sums = {r.section: r.value for r in report.filter("section <> 'total'").groupBy("section")
            .agg(F.sum("value").alias("value")).collect()}
    if any(sums.get(section, 0) != total["empty"] for section in ("state_field", "state", "field")):
        raise ValueError(f"blank fields do not add up: {sums} against {total['empty']} in all")
    share = total["empty"] / total["total"] if total["total"] else None
    spark = report.sparkSession
    tables = {
        "blanks_by_state_field": report.filter("section = 'state_field'").orderBy("position").select("state", "field", "value"),
        "blanks_by_state": report.filter("section = 'state'").orderBy("position").select("state", "value"),
        "blanks_by_field": report.filter("section = 'field'").orderBy("position").select("field", "value"),
        "incomplete_lines": spark.createDataFrame([(total["incomplete"], total["lines"])], "incomplete long, lines long"),
        "completeness": spark.createDataFrame([(total["empty"], total["total"], total["filled"], share)],
                                              "empty long, total long, filled long, empty_share double"),
    }
    for name, table in tables.items():
        csv_sink(table.coalesce(1), f"{out.rstrip('/')}/{name}", mode="overwrite")


def archive_pipeline(spark: SparkSession, listing: DataFrame, centroid_table: DataFrame,
                     county_table: DataFrame, out: str) -> None:
    """Archives to loaded raw rows, the final table and its summaries, resumable.

    Layout under ``out``: ``raw/state=..``, ``final/State=..`` and ``summaries/<table>``.
    """
    root = out.rstrip("/")
    ingest_archives(listing, f"{root}/raw")
    raw = loaded_rows(spark, f"{root}/raw").select("state", "member", *RAW_FIELDS)
    write_final_addresses(raw.withColumnRenamed("member", "source_path"), centroid_table,
                          county_table, f"{root}/final")
    final = spark.read.parquet(f"{root}/final")
    write_geography_summaries(final, f"{root}/summaries")


def run_final(spark: SparkSession, data_dir: str, out: str) -> None:
    """The whole address flow over the stored tables, written under ``out``."""
    root = out.rstrip("/")
    write_final_addresses(P.raw_addresses(spark, data_dir), P.centroids(spark, data_dir),
                          P.counties(spark, data_dir), f"{root}/final")
    write_geography_summaries(spark.read.parquet(f"{root}/final"), f"{root}/summaries")


def main(argv: Sequence[str] | None = None) -> None:
    from addrkit.plans.archives import archive_listing
    ap = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    ap.add_argument("job", choices=["clean", "final", "archives", "polygon", "lines", "complete",
                                    "recover", "profile"])
    ap.add_argument("--data", required=True, help="folder holding the tables as Parquet")
    ap.add_argument("--out", required=True, help="output folder on shared storage")
    ap.add_argument("--archives", help="folder of ZIP archives, read in place of the stored archive table")
    args = ap.parse_args(argv)
    spark = SparkSession.builder.appName(f"addrkit-{args.job}").getOrCreate()
    if args.job == "clean":
        write_clean_addresses(P.raw_addresses(spark, args.data), args.out)
    elif args.job == "final":
        run_final(spark, args.data, args.out)
    elif args.job == "polygon":
        write_polygon_filled(spark, args.data, args.out)
    elif args.job == "complete":
        write_completed_addresses(spark, args.data, args.out)
    elif args.job == "recover":
        write_recovered_addresses(spark, args.data, args.out)
    elif args.job == "profile":
        from addrkit.plans.diagnostics import raw_profile_report
        write_raw_profile(raw_profile_report(spark, args.data), args.out)
    elif args.job == "lines":
        from addrkit.plans.incoming import load_lines
        load_lines(read_table(spark, args.data, "address_lines"), P.raw_addresses(spark, args.data),
                   P.centroids(spark, args.data), P.counties(spark, args.data), args.out)
    else:
        listing = list_archives(spark, args.archives) if args.archives else archive_listing(spark, args.data)
        archive_pipeline(spark, listing, P.centroids(spark, args.data),
                         P.counties(spark, args.data), args.out)


if __name__ == "__main__":
    main()
