"""Appending address tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def union_all(*dfs: DataFrame) -> DataFrame:
    """Append tables by column position, keeping every row."""
    if not dfs:
        raise ValueError("union_all needs at least one table")
    return reduce(DataFrame.union, dfs)


def union_distinct(*dfs: DataFrame) -> DataFrame:
    """Append tables by column position and remove repeated rows across all of them.

    NULLs compare equal. The distinct is a hash aggregation with a map-side partial
    step, so heavily repeated rows collapse before the shuffle.
    """
    return union_all(*dfs).distinct()
