"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes the documents its predecessor kept and returns documents with the same
columns; the last returns their token ids and their places in the mixed order. ``run`` writes
every stage's result and reads it again. Given a folder to keep them in, it goes on after the
last stage that an earlier run finished.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from addrkit.llm import mixing, pieces, quality, secrets, simhash
from addrkit.session import saved
from addrkit.sources.files import path_exists
from addrkit.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves or tokenize unlike prose."""
    return quality.keep_good(spark, docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.keep_first_copies(spark, docs)


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask passwords, keys and tokens in the texts."""
    return secrets.mask_secrets(spark, docs)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Store the documents in an order that interleaves their sources by weight."""
    return mixing.in_mixed_order(spark, docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text with a public SentencePiece vocabulary; ``position`` keeps the order."""
    return pieces.encode_stage(spark, docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("secret scan", secret_scan),
    ("source mixing", source_mixing),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str, keep_in: str | None = None) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``.

    ``keep_in`` is a folder for the results of this input only, one table per stage. Without it
    they lie under new names in the cluster's shared folder.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        name = name.replace(" ", "-")
        if keep_in is None:
            docs = saved(stage(spark, docs, sf_dir), name)
            continue
        path = f"{keep_in.rstrip('/')}/{name}"
        if not path_exists(spark, f"{path}/_SUCCESS"):
            stage(spark, docs, sf_dir).write.mode("overwrite").parquet(path)
        docs = spark.read.parquet(path)
    return docs
