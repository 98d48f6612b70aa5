"""Exact top-k search by inner product, with pivot tables to rule candidates out.

Every vector keeps its distances to a few pivots. By the triangle inequality a query and a
candidate are at least as far apart as their distances to any one pivot differ, and the
largest of these differences bounds their inner product from above. A query looks at its
candidates in the order of that bound and stops for good at the first one whose bound is
below the k-th best score so far, so the result is exact.

Queries are searched in blocks against blocks of all vectors, each pair of blocks in a
task of its own, and the blocks' best results are merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from addrkit.session import saved
from addrkit.sources.tables import read_table

K = 20
SCALE = 64
QUERY_STEP = 20
PIVOTS = 32
# Vectors per block: queries and candidates that meet in one task.
QUERY_BLOCK, BLOCK = 2048, 16384
# Places in the order of the bounds where a query tests whether it may stop.
STEPS = (256, 1024, 4096)
# Sums of squares up to which double and single precision keep bounds within half a unit.
EXACT, EXACT_SINGLE = 2 ** 50, 2 ** 20


def integer_vectors(table: DataFrame, vector: str = "embedding") -> DataFrame:
    """``vec_id`` and ``v``, the components as floor(SCALE * x).

    Leaves out vectors that are null or empty or hold a null or a number that is not finite.
    """
    x = F.transform(vector, lambda c: c.cast("double"))
    usable = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return (table.filter(usable & (F.size(vector) > 0))
            .select("vec_id", F.transform(x, lambda c: F.floor(c * SCALE).cast("long")).alias("v")))


def choose_pivots(vectors: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Vectors far from each other: each next one is the farthest from those chosen."""
    chosen = [int((vectors ** 2).sum(axis=1).argmax())]
    nearest = np.full(len(vectors), np.inf)
    while len(chosen) < min(count, len(vectors)):
        nearest = np.minimum(nearest, ((vectors - vectors[chosen[-1]]) ** 2).sum(axis=1))
        chosen.append(int(nearest.argmax()))
    return vectors[chosen]


def distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The pivot table: a row per vector, a column per pivot."""
    square = (vectors ** 2).sum(axis=1)[:, None] - 2 * vectors @ pivots.T + (pivots ** 2).sum(axis=1)
    return np.sqrt(np.maximum(square, 0))


def search_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                 k: int = K, pivots: int = PIVOTS) -> list[tuple[int, int, int]]:
    """The ``k`` best (query id, vector id, score) of a block for each query, itself left out.

    Equal scores go to the smaller id. Vectors are sorted by id.
    """
    widest = float(max(np.abs(queries).max(initial=0), np.abs(vectors).max(initial=0)))
    largest = widest ** 2 * vectors.shape[1] * 4
    if largest >= EXACT:  # bounds would be too coarse: every candidate is looked at
        number, chosen = np.int64, None
    else:
        number = np.float32 if largest < EXACT_SINGLE else np.float64
    q, x = queries.astype(number), vectors.astype(number)
    if number is not np.int64:
        chosen = choose_pivots(x, pivots)
        to_queries, to_vectors = distances(q, chosen), np.ascontiguousarray(distances(x, chosen).T)
        q_norm, x_norm = (q ** 2).sum(axis=1), (x ** 2).sum(axis=1)
    found = []
    for i, query_id in enumerate(query_ids):
        if chosen is None:
            bound = np.full(len(x), np.inf)
        else:
            apart = np.abs(to_vectors - to_queries[i][:, None]).max(axis=0)
            # Scores are whole numbers: half a unit covers the rounding of the distances.
            bound = (q_norm[i] + x_norm - apart ** 2) / 2 + 0.5
        steps = [s for s in STEPS if s < len(x)]
        order = np.argpartition(-bound, steps) if steps else np.arange(len(x))
        score, who = np.empty(0, np.int64), np.empty(0, ids.dtype)
        for start, end in zip([0, *steps], [*steps, len(x)]):
            look = order[start:end]
            if len(score) == k:
                look = look[bound[look] >= score[-1]]
                if not len(look):
                    break
            look = look[ids[look] != query_id]
            new = (x[look] @ q[i]).astype(np.int64)
            if len(score) == k:
                look, new = look[new >= score[-1]], new[new >= score[-1]]
            score, who = np.concatenate([score, new]), np.concatenate([who, ids[look]])
            top = np.lexsort((who, -score))[:k]
            score, who = score[top], who[top]
        found += [(int(query_id), int(j), int(s)) for j, s in zip(who, score)]
    return found


def top_k(vectors: DataFrame, is_query: Column, k: int = K) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's ``k`` best vectors.

    ``vectors`` has ``vec_id`` and ``v``. All other vectors of the same length are
    candidates; a query without any has no rows. Rows that repeat an id count once, with
    the smallest of its vectors; rows without an id take no part.
    """
    vectors = saved(vectors.filter("vec_id is not null").groupBy("vec_id").agg(F.min("v").alias("v")),
                    "vectors").withColumn("size", F.size("v"))
    count = vectors.count()
    spread = F.xxhash64("vec_id")
    query_blocks = max(1, -(-vectors.filter(is_query).count() // QUERY_BLOCK))
    blocks = max(1, -(-count // BLOCK))
    queries = (vectors.filter(is_query).withColumn("q", F.pmod(spread, F.lit(query_blocks)))
               .withColumn("b", F.explode(F.expr(f"sequence(0L, {blocks - 1}L)"))))
    others = (vectors.withColumn("b", F.pmod(spread, F.lit(blocks)))
              .withColumn("q", F.explode(F.expr(f"sequence(0L, {query_blocks - 1}L)"))))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(left) and len(right):
            right = right.sort_values("vec_id")
            rows = search_block(left["vec_id"].to_numpy(), np.stack(left["v"].to_numpy()),
                                right["vec_id"].to_numpy(), np.stack(right["v"].to_numpy()), k)
        return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"], dtype="int64")

    best = (queries.groupBy("q", "b", "size").cogroup(others.groupBy("q", "b", "size"))
            .applyInPandas(search, "query_id long, vec_id long, score long"))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", place).filter(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best matches among all embeddings for every twentieth one."""
    table = read_table(spark, data_dir, "embeddings")
    return top_k(integer_vectors(table), F.col("vec_id") % QUERY_STEP == 0)
