"""Quality rules: length and repetition first, then tokenizer fertility.

A public SentencePiece vocabulary measures every text: characters per token, the share
of tokens that fall back to raw bytes, and the entropy of the token distribution.
Ordinary prose of one language keeps to a narrow band of these figures; symbol soup,
shouting, encoding damage and looped text leave it. The bands are learned per language
from the whole corpus: the quartiles widened by a multiple of the interquartile range
(Tukey's fences). The fewer texts a language has, the more its band leans on that of its
script, which is never narrower than one stored for the vocabulary and, without that, leans
on a very wide one.

One pass measures the texts; the bands are an aggregation of the measured table, and the
verdict a join with the few bands. No text is shuffled.
"""

from __future__ import annotations

import unicodedata
from bisect import bisect
from collections import Counter
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from addrkit.llm.common import beside_row, join_rows, shared_bytes, texts, tokenizer_file
from addrkit.session import saved
from addrkit.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# For each metric: how many interquartile ranges outside the quartiles its band ends, the
# least width of that fence for languages whose texts are nearly all alike, and how much the
# figures of short texts scatter: fences are wider by the root of 1 + this / words.
FENCES = {"chars_per_token": (4.0, 0.1, 200), "byte_share": (6.0, 0.01, 200),
          "token_entropy": (2.0, 0.3, 50)}
# The band of a language or script with so many measured texts counts half; more count more.
HALF_TEXTS = 30
# Within these figures lies nearly every text, of whatever script.
ANY = {"chars_per_token": (0.0, 16.0), "byte_share": (0.0, 1.0), "token_entropy": (0.0, 16.0)}

# First code points of scripts; the others go by their letters' names.
SCRIPTS = {0x41: "latin", 0x370: "greek", 0x400: "cyrillic", 0x530: "other", 0x590: "hebrew",
           0x600: "arabic", 0x780: "other", 0x900: "other", 0xE00: "thai", 0xE80: "other",
           0x1E00: "latin", 0x2000: "other", 0x3040: "japanese", 0x3100: "other",
           0x3400: "han", 0xA000: "other", 0xAC00: "korean", 0xD7B0: "other"}
_STARTS = sorted(SCRIPTS)
# For MODEL_FILE, where ordinary text of a script can lie: the least and greatest characters
# per token, byte share and token entropy. Set around the figures of one article of the
# Universal Declaration of Human Rights in one to seven languages a script: 0.6 to 1.4 times
# its characters per token, up to 0.1 more bytes and from 1 bit less entropy on.
SCRIPT_BANDS = {
    "latin": ((0.90, 7.00), (0, 0.12), (3.7, 15)),
    "greek": ((0.60, 1.39), (0, 0.10), (3.4, 15)),
    "cyrillic": ((1.00, 3.67), (0, 0.10), (4.6, 15)),
    "hebrew": ((0.60, 1.39), (0, 0.10), (3.0, 15)),
    "arabic": ((0.59, 1.49), (0, 0.14), (3.1, 15)),
    "devanagari": ((0.57, 1.32), (0, 0.18), (3.6, 15)),
    "korean": ((0.58, 1.35), (0, 0.13), (4.1, 15)),
    "thai": ((0.59, 1.37), (0, 0.12), (4.1, 15)),
    "georgian": ((0.59, 1.38), (0, 0.12), (3.1, 15)),
}
FIXED = "struct<" + ",".join(f"{x}:struct<low:double,high:double>" for x in FENCES) + ">"

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, "
            "n_repeat_words long, base_failed boolean, band string, script string, chars_per_token double, "
            "byte_share double, token_entropy double")
ARROW = {"long": pa.int64(), "double": pa.float64(), "boolean": pa.bool_(), "string": pa.string()}


def repeat_words(words: list) -> int:
    """Words inside 3-word windows that occur at least twice, first occurrences included."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    first: dict = {}
    hit = np.zeros(len(words), bool)
    for i, w in enumerate(windows):
        j = first.setdefault(w, i)
        if j != i:
            hit[j:j + 3] = hit[i:i + 3] = True
    return int(hit.sum())


def script_of(text: str) -> str:
    """The script most letters of ``text`` belong to; ``none`` without letters."""
    if text.isascii():
        return "latin" if any(map(str.isalpha, text)) else "none"
    counts: Counter = Counter()
    for c, n in Counter(text).items():
        if c.isalpha():
            counts[letter_script(c)] += n
    return max(counts, key=counts.__getitem__, default="none")


@lru_cache(maxsize=1 << 16)
def letter_script(letter: str) -> str:
    """The letter's script; those not in ``SCRIPTS`` go by the first word of its Unicode name."""
    name = SCRIPTS[_STARTS[bisect(_STARTS, ord(letter)) - 1]]
    return name if name != "other" else unicodedata.name(letter, name).split()[0].lower()


@lru_cache(maxsize=2)
def _vocabulary(model: bytes):
    v = sentencepiece.SentencePieceProcessor(model_proto=model)
    return v, np.array([v.is_byte(i) for i in range(v.get_piece_size())])


def fertility(text: str, model: bytes) -> tuple[float, float, float]:
    """Characters per token, byte-fallback share and token entropy in bits."""
    v, is_byte = _vocabulary(model)
    ids = np.array(v.encode(text, num_threads=1))
    share = np.unique(ids, return_counts=True)[1] / len(ids)
    return len(text) / len(ids), float(is_byte[ids].mean()), float(-(share * np.log2(share)).sum())


def measure_text(text: str | None, lang: str | None, model: bytes) -> tuple:
    """The fields of ``MEASURES`` for one text."""
    text = text or ""
    words = text.encode().split()  # bytes split at ASCII white space only
    lines = [x for x in text.split("\n") if x.strip(SPACES)]
    repeats = repeat_words(words)
    failed = len(words) < MIN_WORDS or 100 * repeats > MAX_REPEAT_PERCENT * len(words)
    script = None if failed else script_of(text)
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeats, failed,
            None if failed else lang or f"script {script}", script,
            *((None, None, None) if failed else fertility(text, model)))


def measure(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """``docs`` with a struct column ``measures`` of the fields of ``MEASURES``.

    Null texts count as empty. The token figures are null for texts that fail the length
    or repetition rule, which are rejected whatever their tokens look like.
    """
    model = shared_bytes(docs.sparkSession, model_path or tokenizer_file(MODEL_FILE))
    fields = [(name, ARROW[kind]) for name, kind in map(str.split, MEASURES.split(", "))]
    columns = [name for name, _ in fields]

    @F.arrow_udf(MEASURES)
    def measured(text: pa.Array, lang: pa.Array) -> pa.Array:
        rows = [dict(zip(columns, measure_text(t, g, model.value))) for t, g in zip(texts(text), texts(lang))]
        return pa.array(rows, pa.struct(fields))

    return docs.withColumn("measures", measured("text", "lang"))


def judge(measured: DataFrame, stored: dict = SCRIPT_BANDS) -> DataFrame:
    """Add ``kept`` to a stored table with a ``measures`` column.

    A text is kept if it passes the length and repetition rules and all three token
    figures lie inside its language's band. Texts without a language share a band with
    those of the same script. ``stored`` holds the vocabulary's bands per script, which
    count the more the fewer texts a language has.
    """
    m = F.col("measures")
    spread = [F.percentile_approx(x, [0.25, 0.75], 10_000).alias(x) for x in FENCES]
    script = F.concat(F.lit("all "), m.script)
    learned = saved(measured.filter(~m.base_failed)
                    .select(F.explode(F.array(m.band, script)).alias("band"), *(m[x].alias(x) for x in FENCES))
                    .groupBy("band").agg(F.count("*").alias("texts"), *spread), "quality-bands")

    def fences(x: str):
        low, high = F.col(x)[0], F.col(x)[1]
        ranges, least, _ = FENCES[x]
        width = F.greatest(ranges * (high - low), F.lit(least))
        return F.struct((low - width).alias("low"), (high + width).alias("high"), width.alias("width")).alias(x)

    def bands(name: str) -> DataFrame:
        return learned.select(F.col("band").alias(f"{name}_key"), F.struct(F.col("texts"), *map(fences, FENCES)).alias(name))

    fixed = F.lit(None).cast(FIXED)
    for name, edges in stored.items():
        values = F.struct(*(F.struct(*map(F.lit, map(float, e))) for e in edges)).cast(FIXED)
        fixed = F.when(m.script == name, values).otherwise(fixed)

    def is_inside(x: str):
        # Short texts scatter more: so much of the fence's width is added on both sides.
        more = F.sqrt(1 + FENCES[x][2] / F.greatest(m.n_words, F.lit(1))) - 1

        def leaning(name: str, low, high):
            """The edges of a learned band, moved towards others as far as it rests on few texts."""
            band, weight = F.col(name)[x], F.col(name)["texts"] / (F.col(name)["texts"] + HALF_TEXTS)
            return (weight * (band.low - more * band.width) + (1 - weight) * low,
                    weight * (band.high + more * band.width) + (1 - weight) * high)

        low, high = leaning("wide", *(F.coalesce(F.col("fixed")[x][edge], F.lit(ANY[x][i]))
                                      for i, edge in enumerate(("low", "high"))))
        rule = F.col("fixed")[x]
        return m[x].between(*leaning("own", F.least(low, rule.low), F.greatest(high, rule.high)))

    inside = [is_inside(x) for x in FENCES]
    verdict = ~m.base_failed & F.coalesce(inside[0] & inside[1] & inside[2], F.lit(True))
    rows = measured.withColumns({"own_key": m.band, "wide_key": script, "fixed": fixed})
    rows = join_rows(join_rows(rows, bands("own"), "own_key", "left"), bands("wide"), "wide_key", "left")
    return rows.select(*measured.columns, verdict.alias("kept"))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The figures and the verdict of the quality rules for every document."""
    docs = read_table(spark, data_dir, "documents")
    figures = saved(measure(docs).select("doc_id", "measures"), "quality")
    return judge(figures).select("doc_id", "measures.*", "kept").drop("band", "script")


def keep_good(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents that pass the quality rules, with their columns unchanged."""
    measured = measure(beside_row(docs, "text", "lang")).select("measures", "__row")
    return judge(saved(measured, "measured")).filter("kept").select("__row.*")
