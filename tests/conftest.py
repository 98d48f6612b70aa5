"""Shared fixtures: one local Spark session and the test table folders.

``TEST_DATA_DIR`` names the folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1``
table folders (and ``odd``, a small copy with nulls, repeated rows and keys).
"""

from __future__ import annotations

import os
import sys
import tempfile

import duckdb
import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)

TABLES = ["addresses", "address_lines", "address_archives", "zip_centroids", "zip_county",
          "tax_returns", "boundary_shapes", "parcel_addresses"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from addrkit.session import build_session
    ckpt = tempfile.mkdtemp(prefix="addrkit-test-ckpt-")
    s = build_session("local[4]", "addrkit-tests", 8, {"spark.checkpoint.dir": ckpt})
    s.sparkContext.setLogLevel("ERROR")
    s.sparkContext.setCheckpointDir(ckpt)
    yield s
    s.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def mid_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def duck(data_dir: str):
    """A DuckDB connection with the tables of ``data_dir`` as views under their names."""
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if isinstance(v, (list, tuple)) or hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (bool, int, str)) or v is None or isinstance(v, float):
        return v
    if hasattr(v, "__float__"):
        return float(v)
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if a != a and b != b:
            return True
        return abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _sort_key(r):
    return tuple((x is None, str(round(x, 4)) if isinstance(x, float) else str(x)) for x in r)


def assert_same_rows(spark_rows, duck_rows):
    """Equal as multisets, floats compared with a relative tolerance of 1e-9."""
    a = sorted((tuple(_norm(x) for x in r) for r in spark_rows), key=_sort_key)
    b = sorted((tuple(_norm(x) for x in r) for r in duck_rows), key=_sort_key)
    assert len(a) == len(b), f"{len(a)} rows against {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y)]
    assert not bad, f"first differences: {bad[:3]}"
