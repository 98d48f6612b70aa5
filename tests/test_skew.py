"""Hot keys: one repeated row and one coordinate holding a third of all rows."""

from __future__ import annotations

import os
import shutil

import pandas as pd
import pytest

from addrkit.plans import geocoding as G
from addrkit.plans import reports as S
from addrkit.plans import spatial as P
from tests.conftest import assert_same_rows, duck


@pytest.fixture(scope="module")
def skewed_dir(small_dir, tmp_path_factory):
    d = str(tmp_path_factory.mktemp("skewed"))
    for name in ["zip_centroids", "zip_county", "tax_returns", "boundary_shapes", "address_lines"]:
        shutil.copy(os.path.join(small_dir, f"{name}.parquet"), os.path.join(d, f"{name}.parquet"))
    base = pd.read_parquet(os.path.join(small_dir, "addresses.parquet"))
    hot_row = base.iloc[[0]]
    copies = pd.concat([hot_row] * 3000, ignore_index=True)
    # Rows sharing one coordinate and no postcode, each with its own made-up hash.
    same_point = pd.concat([base.iloc[[1]]] * 2500, ignore_index=True)
    same_point["POSTCODE"] = None
    same_point["HASH"] = [f"{i:016x}" for i in range(len(same_point))]
    pd.concat([base, copies, same_point], ignore_index=True).to_parquet(os.path.join(d, "addresses.parquet"))
    return d


@pytest.mark.parametrize("job,sql", [
    (G.build_final_addresses, G.BUILD_FINAL_ADDRESSES_SQL),
    (S.geography_summaries, S.GEOGRAPHY_SUMMARIES_SQL),
    (G.nearest_centroid, G.NEAREST_CENTROID_SQL),
    (P.polygon_zip_fill, P.POLYGON_ZIP_FILL_SQL),
])
def test_hot_keys_give_exact_results(spark, skewed_dir, job, sql):
    assert_same_rows(job(spark, skewed_dir).collect(), duck(skewed_dir).execute(sql).fetchall())
