"""File-system helpers that work on any storage Spark's Hadoop layer can reach."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists."""
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made itself, if it is there."""
    fs, p = _fs_and_path(spark, path)
    fs.delete(p, True)


def qualified_path(spark: SparkSession, path: str) -> str:
    """The absolute path part of ``path`` once qualified, without scheme or authority."""
    fs, p = _fs_and_path(spark, path)
    return str(fs.makeQualified(p).toUri().getPath())


def committed_partitions(spark: SparkSession, path: str, column: str) -> set[str]:
    """Values of ``column`` whose ``<column>=<value>`` folder exists under ``path``.

    Partition folders appear only when the job that wrote them commits, so these are
    the partitions a restarted job can skip.
    """
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return set()
    prefix = f"{column}="
    out = set()
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(prefix):
            out.add(name[len(prefix):])
    return out
