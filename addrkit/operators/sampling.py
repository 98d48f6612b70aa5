"""Seeded splits and samples that do not depend on partitioning.

Spark's ``randomSplit`` and ``sample`` draw per partition, so their picks change when
the data is laid out differently. These operators draw from a hash of the row's key
and a seed instead: the same rows are picked on any cluster, on a re-run, and by any
engine that has md5.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from addrkit.functions import md5_unit_interval


def random_split_parts(df: DataFrame, key_cols: Sequence[str],
                       weights: Sequence[float] = (0.999, 0.001), seed: int = 1,
                       out: str = "part") -> DataFrame:
    """Add ``part``: the index of the weight range the row's seeded draw falls in.

    The draw is ``md5('<seed>:<key...>')`` as a number in [0, 1). Weights are
    normalized to cumulative bounds ``0 = c0 < c1 < ... < ck = 1`` and ``part = i``
    when ``c_i <= u < c_(i+1)``. Parts are disjoint and together complete.
    """
    if not weights or any(w < 0 for w in weights) or sum(weights) <= 0:
        raise ValueError("weights must be non-negative with a positive sum")
    total = float(sum(weights))
    bounds, acc = [], 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc)
    u = md5_unit_interval(F.lit(str(seed)), *key_cols)
    part = F.lit(0)
    for b in bounds:
        part = part + (u >= F.lit(b)).cast("int")
    return df.withColumn(out, part.cast("int"))


def random_split(df: DataFrame, key_cols: Sequence[str],
                 weights: Sequence[float] = (0.999, 0.001), seed: int = 1) -> list[DataFrame]:
    """The parts of ``random_split_parts`` as separate DataFrames."""
    tagged = random_split_parts(df, key_cols, weights, seed, "__part")
    return [tagged.filter(F.col("__part") == i).drop("__part") for i in range(len(weights))]


def sample_n(df: DataFrame, key_cols: Sequence[str], n: int = 100, seed: int = 1) -> DataFrame:
    """Exactly ``n`` rows without replacement (all rows if fewer), reproducibly.

    Rows are ordered by the md5 hex digest of ``'<seed>:<key...>'`` and the first
    ``n`` are kept. Spark plans this as a per-task top-n followed by a merge of those
    small lists, so no task ever holds more than ``n`` rows per input partition.
    """
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), *[F.col(c).cast("string") for c in key_cols]))
    return df.withColumn("__h", h).orderBy("__h").limit(n).drop("__h")


def preview(df: DataFrame, n: int, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows; sorted first when ``order_by`` is given, for a stable result."""
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)


def sorted_series(df: DataFrame, key: str) -> DataFrame:
    """Per-state or per-field results ordered by their key, key and value in one row."""
    return df.orderBy(key)
