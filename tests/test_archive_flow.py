"""The archive flow against DuckDB over a brute-force unpacking, and the approximate geocoder."""

from __future__ import annotations

import csv
import io
import zipfile

import duckdb
import pandas as pd

from addrkit.plans import archives as Z
from addrkit.plans import geocoding as G
from addrkit.plans import jobs
from addrkit.plans.sql import FINAL_CTE, with_
from addrkit.schemas import FINAL_COLUMNS, RAW_FIELDS
from tests.conftest import assert_same_rows, duck


def unpack(data_dir: str) -> pd.DataFrame:
    """Kept archive members read with Python's zipfile and csv modules."""
    rows = []
    con = duckdb.connect()
    for path, content in con.execute(
            f"SELECT path, content FROM read_parquet('{data_dir}/address_archives.parquet')").fetchall():
        z = zipfile.ZipFile(io.BytesIO(content))
        for name in z.namelist():
            parts = name.split("/")
            if (len(parts) == 3 and parts[0] == "us" and name.endswith(".csv")
                    and not parts[2].startswith(("city_of", "_", "."))):
                recs = list(csv.reader(io.StringIO(z.read(name).decode("utf-8"))))
                for rec in recs[1:]:
                    if rec:
                        rows.append([parts[1], name] + [v if v != "" else None for v in rec])
    return pd.DataFrame(rows, columns=["state", "source_path"] + RAW_FIELDS)


def test_archive_to_final_matches_sql_over_unpacked_rows(spark, small_dir):
    con = duck(small_dir)
    con.register("unpacked", unpack(small_dir))
    con.execute("CREATE OR REPLACE TEMP VIEW addresses AS SELECT * FROM unpacked")
    want = con.execute(with_(FINAL_CTE, "SELECT " + ", ".join(FINAL_COLUMNS) + " FROM final")).fetchall()
    got = Z.archive_to_final_addresses(spark, small_dir).collect()
    assert len(want) > 0
    assert_same_rows(got, want)


def test_approx_nearest_within_a_kilometre_of_exact(spark, small_dir):
    exact = {(r[0], r[1], r[2]): r[4] for r in duck(small_dir).execute(G.NEAREST_CENTROID_SQL).fetchall()}
    got = G.approx_nearest_zip(spark, small_dir).collect()
    assert len(got) == len(exact)
    for r in got:
        d = exact[(r.State, r.LON, r.LAT)]
        assert (r.distance_km is None) == (d is None)
        if d is not None:
            assert r.distance_km <= d + 1.0


def test_archives_job_reads_files_by_path(spark, small_dir, tmp_path):
    (tmp_path / "zips").mkdir()
    stored = Z.archive_listing(spark, small_dir).collect()
    for i, r in enumerate(stored):
        (tmp_path / "zips" / f"{i}.zip").write_bytes(r.content)
    jobs.main(["archives", "--data", small_dir, "--archives", str(tmp_path / "zips"),
               "--out", str(tmp_path / "out")])
    got = spark.read.parquet(str(tmp_path / "out" / "final")).select(*FINAL_COLUMNS)
    assert_same_rows(got.collect(), Z.archive_to_final_addresses(spark, small_dir).collect())
