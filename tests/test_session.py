"""The shared folder the jobs write intermediate tables to."""

from __future__ import annotations

import pytest

from addrkit.session import new_output_path, shared_dir, temporary_tables
from addrkit.sources.files import path_exists


def test_shared_dir_follows_the_session(spark):
    d = shared_dir(spark)
    assert d == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = new_output_path(spark, "t"), new_output_path(spark, "t")
    assert a != b and a.startswith(d + "/t-")


def test_temporary_tables_go_with_their_block(spark):
    def folder(table):
        return table.inputFiles()[0].rsplit("/", 2)[0]

    with temporary_tables(spark) as outer:
        first = outer(spark.range(3), "numbers")
        with pytest.raises(ValueError), temporary_tables(spark) as inner:
            second = folder(inner(first, "numbers"))
            assert path_exists(spark, second)
            raise ValueError
        assert not path_exists(spark, second)
        assert first.count() == 3
        first = folder(first)
    assert not path_exists(spark, first)
    with temporary_tables(spark):
        pass


class _Conf:
    def get(self, key, default=None):
        return default


class _Context:
    master = "local[1]"

    def __init__(self):
        self.dir = None

    def getCheckpointDir(self):
        return self.dir

    def setCheckpointDir(self, d):
        self.dir = "file:" + d + "/run"


class _Session:
    def __init__(self, master="local[1]"):
        self.conf = _Conf()
        self.sparkContext = _Context()
        self.sparkContext.master = master


def test_local_fallback_sets_the_context_folder_only():
    s = _Session()
    d = shared_dir(s)
    assert d.startswith("file:") and shared_dir(s) == d


def test_cluster_without_shared_folder_is_an_error():
    with pytest.raises(RuntimeError):
        shared_dir(_Session("yarn"))
