"""Helpers the corpus operators share: intermediate tables, model files, safe joins."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


# Rows of a few numbers each that one broadcast may hold: some tens of megabytes, several times
# that while the driver builds it.
BROADCAST_ROWS = 250_000


def beside_row(docs: DataFrame, *needed: str) -> DataFrame:
    """The ``needed`` columns and the whole row as ``__row``, safe from columns that are added."""
    return docs.select(*needed, F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("__row"))


def in_stored_order(table: DataFrame) -> DataFrame:
    """A stored table with ``position``, each row's place in it from 0, and sorted by it.

    Spark reads the largest files first, so the order of rows read is not the stored one:
    that follows from the numbers in the files' names and the rows' places in the files.
    """
    rows = table.select("*", F.col("_metadata.file_path").alias("__file"), F.col("_metadata.row_index").alias("__row"))
    order = Window.orderBy(F.length("__name"), "__name")  # a row per file; longer numbers come later
    starts = (rows.groupBy(F.col("__file").alias("__name")).agg(F.count("*").alias("__rows"))
              .select("__name", (F.sum("__rows").over(order) - F.col("__rows")).alias("__start")))
    placed = rows.join(F.broadcast(starts), F.col("__file") == F.col("__name")).select(
        *table.columns, (F.col("__start") + F.col("__row")).alias("position"))
    return placed.repartitionByRange("position").sortWithinPartitions("position")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a public vocabulary file in ``folder``, by default ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def shared_bytes(spark: SparkSession, path: str):
    """The bytes of a model file on the driver, as a broadcast variable for Python workers."""
    with open(path, "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def join_rows(big: DataFrame, small: DataFrame, key: str, how: str) -> DataFrame:
    """Join on ``key``, nulls matching nulls, without moving ``big`` where that is safe.

    ``small`` must be a stored table of short rows. Up to ``BROADCAST_ROWS`` rows it is
    broadcast; beyond that both sides are shuffled, with the same result.
    """
    side = small.withColumnRenamed(key, "__key")
    if small.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS:
        side = F.broadcast(side)
    return big.join(side, big[key].eqNullSafe(side["__key"]), how).drop("__key")


def texts(column: pa.Array) -> Iterator:
    """The values of an Arrow column one by one, so only one text is copied at a time."""
    return (x.as_py() for x in column)


def list_array(rows: Iterable[np.ndarray | None], kind: pa.DataType) -> pa.Array:
    """An Arrow array of lists of numbers, filled row by row as plain memory."""
    flat, ends, null = bytearray(), [0], []
    for row in rows:
        null.append(row is None)
        if row is not None:
            flat += row.tobytes()
        ends.append(8 * len(flat) // kind.bit_width)
    values = pa.Array.from_buffers(kind, ends[-1], [None, pa.py_buffer(flat)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values, mask=pa.array(null, pa.bool_()))
