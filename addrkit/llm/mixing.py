"""Mixing sources to target weights by Pfair scheduling.

The corpus is read as a stream of blocks. A source with ``w`` of ``W`` parts is due its
``k``-th block in a window: released after slot ``floor((k - 1) * W / w)``, due by slot
``ceil(k * W / w)``. Giving every slot to the released block with the earliest deadline
meets all deadlines, so at every point of the stream each source is less than one block
away from its exact share.

The schedule repeats after ``W`` slots, so only one such cycle is worked out, for each set
of sources that still have blocks. When a source runs out, the others share its slots in
proportion to their parts. Every document appears exactly once.

Blocks need no ranking of documents: a source's documents are dealt to its blocks by a
hash, which splits even a source that holds a third of the corpus over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from addrkit.llm.common import beside_row, join_rows
from addrkit.session import saved
from addrkit.sources.tables import read_table

# Characters a block holds on average.
BLOCK_CHARS = 1 << 18
# Parts the default weights share out.
PARTS = 64
# Default weights follow a source's size to this power: below 1 favors small sources.
SIZE_POWER = 0.5


def source_sizes(docs: DataFrame) -> DataFrame:
    """Documents and characters per source; documents without a source form one of their own."""
    return docs.groupBy("source").agg(
        F.count("*").alias("docs"), F.sum(F.coalesce(F.char_length("text"), F.lit(0))).alias("chars"))


def default_parts(sizes: DataFrame) -> DataFrame:
    """Whole parts per source that favor small sources, about ``PARTS`` in total, one at least."""
    weight = F.pow(F.col("chars") + 1, F.lit(SIZE_POWER))
    total = sizes.agg(F.sum(weight).alias("total"))
    return sizes.join(F.broadcast(total)).select(
        "source", F.greatest(F.lit(1), F.round(PARTS * weight / F.col("total")).cast("int")).alias("parts"))


def cycle(sources):
    """One cycle of slots for an array of structs with ``source`` and ``parts``.

    Gives an array of structs: the slot's ``source`` and ``turn``, which counts the
    source's slots in the cycle from 0. Ties between deadlines go to the earlier source.
    """
    total = F.aggregate(sources, F.lit(0), lambda n, s: n + s.parts)
    begin = F.struct(F.transform(sources, lambda s: F.lit(0)).alias("given"),
                     F.array().cast("array<struct<i:int,turn:int>>").alias("slots"))

    def place(state, slot):
        # A source waits with its next block, number given + 1, from the block's release on.
        waiting = F.filter(
            F.transform(sources, lambda s, i: F.struct(
                F.ceil((F.get(state.given, i) + 1) * total / s.parts).alias("due"), i.alias("i"),
                F.get(state.given, i).alias("turn"), s.parts.alias("parts"))),
            lambda b: (b.turn < b.parts) & (F.floor(b.turn * total / b.parts) <= slot))
        first = F.array_min(waiting)
        return F.struct(
            F.transform(state.given, lambda n, i: n + F.when(i == first.i, 1).otherwise(0)).alias("given"),
            F.concat(state.slots, F.array(F.struct(first.i.alias("i"), first.turn.alias("turn"))))
            .alias("slots"))

    slots = F.aggregate(F.sequence(F.lit(0), total - 1), begin, place, lambda s: s.slots)
    return F.transform(slots, lambda x: F.struct(F.get(sources, x.i).source.alias("source"),
                                                 x.turn.alias("turn")))


def schedule(sizes: DataFrame, parts: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Per source: its ``parts``, its number of ``cycles`` and where its slots lie.

    A source fills whole cycles, so its blocks may be somewhat smaller or larger than
    ``block_chars``. ``phases`` lists, for each stretch of cycles with the same sources,
    the cycle it ends before, the slot it starts at, its slots per cycle and the
    source's own slots among them.
    """
    cycles = F.greatest(F.lit(1), F.round(F.col("chars") / (block_chars * F.col("parts"))).cast("long"))
    plan = saved(sizes.join(parts.withColumnRenamed("source", "s"),
                            F.col("source").eqNullSafe(F.col("s")))
                 .select("source", "parts", cycles.alias("cycles")), "mix-plan")
    ends = plan.select(F.col("cycles").alias("until")).distinct()
    active = (ends.join(plan, plan.cycles >= ends.until).groupBy("until")
              .agg(F.sort_array(F.collect_list(F.struct("source", "parts"))).alias("sources"))
              .withColumn("slots", cycle(F.col("sources"))).withColumn("width", F.size("slots")))
    order = Window.orderBy("until")  # a row per stretch, as many as there are sources at most
    since = F.lag("until", 1, 0).over(order)
    length = F.col("width") * (F.col("until") - F.col("since"))
    active = (active.withColumn("since", since)
              .withColumn("start", F.coalesce(F.sum(length).over(
                  order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))))
    own = (active.select("until", "since", "start", "width", F.posexplode("slots").alias("at", "slot"))
           .groupBy(F.col("slot.source").alias("s"), "until", "since", "start", "width")
           .agg(F.transform(F.sort_array(F.collect_list(F.struct("slot.turn", "at"))),
                            lambda x: x.at).alias("own"))
           .groupBy("s").agg(F.sort_array(F.collect_list(
               F.struct("until", "since", "start", "width", "own"))).alias("phases")))
    return plan.join(own, plan.source.eqNullSafe(own.s)).drop("s")


def mix(docs: DataFrame, parts: DataFrame | None = None, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``docs`` with ``slot``, the place in the mixed stream of the document's block.

    ``parts`` gives each source's weight as a whole number (``source``, ``parts``);
    sources it lacks get one part. Null texts count as empty. Documents with equal ids go
    to the same block, documents without an id are dealt by their text.
    """
    sizes = saved(source_sizes(docs), "source-sizes")
    if parts is None:
        parts = default_parts(sizes)
    else:
        given = parts.select(F.col("source").alias("s"), F.col("parts").alias("p")).dropDuplicates(["s"])
        parts = (sizes.join(given, sizes.source.eqNullSafe(given.s), "left")
                 .select("source", F.greatest(F.lit(1), F.coalesce("p", F.lit(1)).cast("int")).alias("parts")))
    plan = saved(schedule(sizes, parts, block_chars), "mix-schedule")
    rows = join_rows(docs, plan.select("source", F.struct("parts", "cycles", "phases").alias("__plan")),
                     "source", "inner")
    p = F.col("__plan")
    key = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))
    block = F.pmod(key, p.parts * p.cycles)
    round_, turn = F.floor(block / p.parts), F.pmod(block, p.parts).cast("int")
    phase = F.get(F.filter(p.phases, lambda x: x.until > round_), F.lit(0))
    slot = phase.start + (round_ - phase.since) * phase.width + F.get(phase.own, turn)
    return rows.select(*docs.columns, slot.alias("slot"))


def mixing_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's source and the slot of the mixed stream it belongs to."""
    return mix(read_table(spark, data_dir, "documents")).select("doc_id", "source", "slot")


def in_mixed_order(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """All documents, stored in the order of the mixed stream; within a slot by hash."""
    ranked = mix(beside_row(docs, "doc_id", "source", "text")).withColumn("__tie", F.xxhash64("doc_id"))
    ranked = ranked.select("slot", "__tie", "__row")
    return ranked.repartitionByRange("slot", "__tie").sortWithinPartitions("slot", "__tie").select("__row.*")
