"""Language identification in two steps: the family first, then the language within it.

Linear support vector machines decide one against one: first between language families,
then only between the languages of the family that won, so each of the second step's
machines spends all its weights on telling close relatives apart. Inputs are the letters
of the whole text alone, as counts of their one- to three-letter sequences.

The machines are trained on the driver from a sample of labelled texts that is bounded
per language; the sample arrives as feature vectors, never as texts.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from addrkit.llm.common import list_array, texts
from addrkit.sources.tables import read_table

# ISO 639-1 codes by family; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv", "celtic": "br cy ga gd", "uralic": "et fi hu", "turkic": "az kk ky tr uz",
    "indic": "bn gu hi mr ne pa si ur", "semitic": "am ar he mt", "austronesian": "id jv ms tl",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}

DIM = 2048
# About how many labelled texts of each language the machines are trained on.
SAMPLE = 1000
# Cost of a training error, and passes over the sample.
COST, PASSES = 30.0, 12


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point: itself in lower case if it is a letter, else a space."""
    table = np.full(0x110000, 32, np.int64)
    for i in range(0x110000):
        c = chr(i)
        if c.isalpha():
            table[i] = ord(c.lower()[0])
    return table


def features(text: str | None) -> np.ndarray | None:
    """Unit vector of hashed letter sequences and a constant; None without any letter."""
    points = np.frombuffer((text or "").encode("utf-32-le", "replace"), np.uint32)
    c = np.concatenate(([32], _letters()[points], [32]))
    c = c[np.concatenate(([True], (c[1:] != 32) | (c[:-1] != 32)))]
    if len(c) < 2 or (c == 32).all():
        return None
    two = c[:-1] * 0x10FFFF + c[1:]
    three = two[:-1] * 0x1FFFF + c[2:]
    counts = sum(np.bincount(((h * 0x9E3779B1) >> 15) % DIM, minlength=DIM) for h in (c, two, three))
    v = np.sqrt(counts)
    return np.append(v / np.linalg.norm(v), 1.0).astype(np.float32)


def train_svm(x: np.ndarray, positive: np.ndarray) -> np.ndarray:
    """Weights of a linear support vector machine, by dual coordinate descent."""
    y, w = np.where(positive, 1.0, -1.0), np.zeros(x.shape[1])
    share = np.zeros(len(y))
    norm, order = (x * x).sum(axis=1), np.random.default_rng(0)
    for _ in range(PASSES):
        for i in order.permutation(len(y)):
            old = share[i]
            share[i] = min(max(old - (y[i] * (w @ x[i]) - 1) / norm[i], 0.0), COST)
            if share[i] != old:
                w += (share[i] - old) * y[i] * x[i]
    return w


def train_duels(x: np.ndarray, names: np.ndarray) -> dict:
    """One machine for each pair of names: positive for the first."""
    return {(a, b): train_svm(x[(names == a) | (names == b)], names[(names == a) | (names == b)] == a)
            for a, b in combinations(sorted(set(names)), 2)}


def decide(v: np.ndarray, names: list[str], duels: dict) -> tuple[str, float]:
    """The name with the most won duels, then the largest margins; and its least margin."""
    if len(names) == 1:
        return names[0], np.inf
    margins = {n: [] for n in names}
    for (a, b), w in duels.items():
        m = float(w @ v)
        margins[a].append(m)
        margins[b].append(-m)
    best = max(names, key=lambda n: (sum(m > 0 for m in margins[n]), sum(margins[n])))
    return best, min(margins[best])


class Model:
    """Machines between families, and within each family between its languages."""

    def __init__(self, x: np.ndarray, langs: np.ndarray):
        families = np.array([FAMILY_OF.get(g, g) for g in langs], dtype=object)
        self.members = {f: sorted(set(langs[families == f])) for f in sorted(set(families))}
        self.between = train_duels(x, families)
        self.within = {f: train_duels(x[families == f], langs[families == f]) for f in self.members}

    def predict(self, text: str | None) -> tuple[str, float]:
        """A learned language and a score from 0 to 1; ``und`` and 0 without letters."""
        v = features(text)
        if v is None or not self.members:
            return "und", 0.0
        family, sure = decide(v, list(self.members), self.between)
        lang, margin = decide(v, self.members[family], self.within[family])
        return lang, float(1 / (1 + np.exp(-2 * np.clip(min(sure, margin), -20, 20))))


def fit(labelled: DataFrame, sample: int = SAMPLE) -> Model:
    """Train on about ``sample`` texts of each ``lang``, chosen by a hash of ``doc_id``."""
    labelled = labelled.filter("lang is not null")
    sizes = labelled.groupBy(F.col("lang").alias("l")).agg(F.count("*").alias("n"))
    space = 1 << 30
    chosen = (labelled.join(F.broadcast(sizes), F.col("lang") == F.col("l"))  # a row per language
              .filter(F.pmod(F.xxhash64("doc_id"), F.lit(space)) * F.col("n") < space * sample))

    @F.arrow_udf("array<float>")
    def vector(text: pa.Array) -> pa.Array:
        return list_array(map(features, texts(text)), pa.float32())

    rows = chosen.select("doc_id", "lang", vector("text").alias("v")).filter("v is not null").toPandas()
    rows = rows.sort_values(["doc_id", "lang"], kind="stable")
    x = np.array(rows["v"].tolist(), np.float32).reshape(len(rows), DIM + 1)
    return Model(x, rows["lang"].to_numpy(dtype=object))


def predict(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, from nothing but the whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def language(text: pa.Array) -> pa.Array:
        langs, scores = zip(*map(shared.value.predict, texts(text))) if len(text) else ((), ())
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                          names=["lang_pred", "score"])

    return docs.withColumn("__p", language("text")).select(*docs.columns, "__p.lang_pred", "__p.score")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; a fifth of them is held out of training.

    Documents without an id count as held out.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(True))
    docs = docs.withColumn("held_out", held_out)
    model = fit(docs.filter(~F.col("held_out")))
    return predict(docs.select("doc_id", "held_out", "text"), model).drop("text")
