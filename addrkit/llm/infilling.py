"""Fill-in-the-middle: texts cut at line ends and put in another order.

A model learns to fill gaps from documents whose middle comes last. Each text is cut into
prefix, middle and suffix at two line ends, and its parts are joined with markers, in one of
two orders. ``restore`` rebuilds the exact text.

Where a cut lies follows from a learned index of the line ends: straight pieces that predict
the offset of every line end within a fixed error, and the small differences between
prediction and truth. A cut is a prediction put right by its stored difference, so it is exact,
and a text of a million lines needs one byte a line and a few straight pieces.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from addrkit.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Of 100 texts, how many are transformed, and how many of those begin with the suffix.
RATE, SUFFIX_FIRST = 100, 50
SEED = "7"
# Characters a prediction may be off, so that its difference fits one byte.
ERROR = 127
# Line ends looked at in one step while a straight piece grows.
STRIDE = 4096


class LineIndex:
    """The offsets of all line ends of a text by their rank, rank 0 being its start."""

    def __init__(self, offsets: np.ndarray, error: int = ERROR):
        """``offsets`` increase and begin with 0."""
        ranks, bases, slopes, start = [], [], [], 0
        while start < len(offsets):
            end, slope = _straight_piece(offsets, start, error)
            ranks.append(start), bases.append(offsets[start]), slopes.append(slope)
            start = end
        self.ranks, self.bases, self.slopes = map(np.array, (ranks, bases, slopes))
        every = np.arange(len(offsets))
        self.differences = (offsets - self._predict(every)).astype(np.min_scalar_type(-error - 1))

    def _predict(self, rank):
        piece = np.searchsorted(self.ranks, rank, "right") - 1
        return self.bases[piece] + np.rint(self.slopes[piece] * (rank - self.ranks[piece])).astype(np.int64)

    def offset(self, rank: int) -> int:
        """Where the line with number ``rank`` (from 1) ends, in characters."""
        return int(self._predict(rank)) + int(self.differences[rank])


def _straight_piece(offsets: np.ndarray, start: int, error: int) -> tuple[int, float]:
    """End rank and slope of the longest line through ``start`` within ``error`` of all offsets."""
    low, high, at = 0.0, np.inf, start + 1
    room = error - 0.5  # predictions are rounded
    while at < len(offsets):
        steps = np.arange(at, min(at + STRIDE, len(offsets)))
        rise, run = offsets[steps] - offsets[start], steps - start
        lows = np.maximum(np.maximum.accumulate((rise - room) / run), low)
        highs = np.minimum(np.minimum.accumulate((rise + room) / run), high)
        bad = np.flatnonzero(lows > highs)
        fits = bad[0] if len(bad) else len(steps)
        if fits:
            low, high = lows[fits - 1], highs[fits - 1]
        at += fits
        if len(bad):
            break
    return at, 0.0 if at == start + 1 else (low + high) / 2


def line_ends(text: bytes) -> np.ndarray:
    """Offsets in characters of a UTF-8 text's start and of the end of each of its lines.

    A line reaches to its line break, which belongs to it; the last may lack one.
    """
    data = np.frombuffer(text, np.uint8)
    if not len(data):
        return np.zeros(1, np.int64)
    starts = np.concatenate(([0], np.flatnonzero(data == 10) + 1))
    starts = starts[starts < len(data)]
    lengths = np.add.reduceat((data & 0xC0) != 0x80, starts, dtype=np.int64)  # no continuation bytes
    return np.concatenate(([0], np.cumsum(lengths)))


def cut_points(text: bytes, one: int, other: int) -> tuple[int, int, int]:
    """Number of lines, and the offsets of two cuts chosen by two random numbers, in order."""
    ends = line_ends(text)
    index = LineIndex(ends)
    first, second = sorted((one % len(ends), other % len(ends)))
    return len(ends) - 1, index.offset(first), index.offset(second)


def _draws(doc_id: Column) -> list[Column]:
    """Four random numbers below 2 ** 32 that depend on the id and the seed only."""
    digest = F.sha2(F.concat(F.lit(f"{SEED}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(docs: DataFrame, rate: int = RATE, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """Each text with its middle moved to the end: ``doc_id`` and the columns below.

    ``n``, the number of lines; ``form``, the order of the parts (``psm``, ``spm`` or
    ``plain``); ``prefix_chars`` and ``middle_chars``, null for plain texts; ``output``.
    ``rate`` percent of the texts are transformed, ``suffix_first`` percent of those as ``spm``.

    Null texts count as empty. Empty texts and those that contain a marker stay as they are.
    The cuts depend on the id alone, so repeated rows give repeated results; rows without an id
    are all cut by the same numbers. Other columns are not carried along.
    """
    @F.arrow_udf("n long, first long, second long")
    def cuts(text: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
        rows = [cut_points(t.as_buffer(), a.as_py(), b.as_py())
                for t, a, b in zip(text, one, other)]
        return pa.StructArray.from_arrays(
            [pa.array([r[i] for r in rows], pa.int64()) for i in range(3)], ["n", "first", "second"])

    h1, h2, h3, h4 = _draws(F.col("doc_id"))
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), h1.alias("one"), h2.alias("other"),
                       h3.alias("chance"), h4.alias("order"))
    rows = rows.withColumn("cut", cuts("text", "one", "other"))
    marked = F.col("text").contains(PREFIX) | F.col("text").contains(SUFFIX) | F.col("text").contains(MIDDLE)
    plain = (F.col("text") == "") | marked | (F.col("chance") % 100 >= rate)
    rows = rows.withColumn("form", F.when(plain, "plain").when(F.col("order") % 100 < suffix_first, "spm")
                           .otherwise("psm"))
    first, length = F.col("cut.first").cast("int"), (F.col("cut.second") - F.col("cut.first")).cast("int")
    prefix, middle = F.substring("text", F.lit(1), first), F.substring("text", first + 1, length)
    suffix = F.substring("text", first + length + 1, F.lit(2 ** 31 - 1) - first - length - 1)
    output = (F.when(F.col("form") == "plain", F.col("text"))
              .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
              .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle)))
    moved = F.col("form") != "plain"
    return rows.select(
        "doc_id", F.col("cut.n").alias("n"), "form", F.when(moved, first.cast("long")).alias("prefix_chars"),
        F.when(moved, length.cast("long")).alias("middle_chars"), output.alias("output"))


def restore(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` made ``output`` from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", 4)  # the first is empty
    first, second, third = (F.try_element_at(parts, F.lit(i)) for i in (2, 3, 4))
    return (F.when(form == "plain", output).when(form == "psm", F.concat(first, third, second))
            .otherwise(F.concat(second, third, first)))


def infilling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document was cut, with digests of the new text and of the one rebuilt from it."""
    moved = fill_in_middle(read_table(spark, data_dir, "documents"))
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                        F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
