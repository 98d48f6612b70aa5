"""Documents linked by the Jaccard similarity of their word shingles: a grouped prefix join.

All shingles have one order, rare ones first. Two sets that are similar enough then share a
shingle among the first few of each, their prefixes. Documents with the same prefix and size
form one group, so that copies are looked up once. Groups that share a prefix shingle and pass
the bounds on size and position are expanded to their members, whose whole sets are compared.

Only whether two documents are connected matters, not every link within a crowd of near copies.
So the documents that share a shingle are first compared with one of its largest component,
which soon leaves few components. Then all pairs from different components are compared, which
loses no link. Shingles whose documents all lie in one component take no further part.

The order needs no exact counts: any order gives the same links. All shingles of all documents
are counted, those whose hashes end in the same bits together. Rare ones then differ little in
their counts, while one that very many documents share stands out at any size of the corpus.
Hashes stand for shingles and sets; with 64 bits, one wrong match is expected among some billions
of documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from addrkit.llm.common import join_rows, list_array, texts
from addrkit.operators.components import connected_components
from addrkit.session import saved, temporary_tables
from addrkit.sources.tables import read_table

SHINGLE_WORDS = 5
PERCENT = 80
# Counters that the shingles share, a power of two; their table goes to every worker.
COUNTERS = 1 << 20
# Documents of a shingle's main cluster that the others are compared with before all are.
LEADERS = 8
# Words of 64 bits in a set's signature, which bounds how much two sets have in common.
SIGNATURE = 8
# Random odd number that combines the hashes of words.
FACTOR = np.uint64(0x9E3779B97F4A7C15)
# Stores an intermediate table under a name and reads it again.
Keep = Callable[[DataFrame, str], DataFrame]


def shingle_set(text: str | None, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted hashes of the distinct shingles of a text.

    Words are separated by ASCII white space and compared with A-Z in lower case. Fewer words
    than a shingle has are one shingle; a text without words has none.
    """
    words = (text or "").encode().lower().split()  # bytes: both steps touch ASCII only
    if not words:
        return np.zeros(0, np.int64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    width = min(shingle_words, len(words))
    mixed = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        mixed *= FACTOR
        mixed += hashes[i:len(mixed) + i]
    found = np.sort(mixed.view(np.int64))
    return found[np.append(True, found[1:] != found[:-1])]


def signature(shingles: np.ndarray) -> np.ndarray:
    """For each of some hundred bits, whether an odd number of shingles fall on it.

    Two sets differ in at least as many shingles as their signatures differ in bits.
    """
    odd = np.bincount(shingles & (64 * SIGNATURE - 1), minlength=64 * SIGNATURE) % 2 == 1
    return np.packbits(odd).view(np.int64)


def shingle_counts(docs: DataFrame, shingle_words: int, counters: int = COUNTERS) -> np.ndarray:
    """How many shingles of all documents fall on each counter, by the last bits of their hashes."""
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, waiting, size = np.zeros(counters, np.int64), [np.zeros(0, np.int64)], 0
        for batch in batches:
            for text in texts(batch.column(0)):
                waiting.append(shingle_set(text, shingle_words) & (counters - 1))
                size += len(waiting[-1])
                if size >= counters:
                    counts += np.bincount(np.concatenate(waiting), minlength=counters)
                    waiting, size = [np.zeros(0, np.int64)], 0
        counts += np.bincount(np.concatenate(waiting), minlength=counters)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["counter", "n"])

    found = docs.select("text").mapInArrow(tally, "counter long, n long").groupBy("counter").agg(
        F.sum("n").alias("n")).toArrow()  # two numbers a counter, never as Python objects
    counts = np.zeros(counters, np.int64)
    counts[found["counter"].to_numpy()] = found["n"].to_numpy()
    return counts


def prefixes(docs: DataFrame, counts: np.ndarray, shingle_words: int, percent: int) -> DataFrame:
    """Per document ``doc_id``, its ``set`` and ``group`` as hashes, ``size``, ``prefix`` and ``bits``."""
    shared = docs.sparkSession.sparkContext.broadcast(counts)

    def measure(text):
        found = shingle_set(text, shingle_words)
        size = len(found)
        if not size:
            return None, None, 0, found, None
        order = np.argsort(shared.value[found & (len(shared.value) - 1)], kind="stable")  # ties by hash
        prefix = found[order[:size + (-size * percent // 100) + 1]]
        return (xxhash.xxh3_64_intdigest(found.tobytes()) - 2 ** 63,
                xxhash.xxh3_64_intdigest(prefix.tobytes(), size) - 2 ** 63, size, prefix, signature(found))

    @F.arrow_udf("set long, `group` long, size long, prefix array<long>, bits array<long>")
    def measured(text: pa.Array) -> pa.Array:
        ids, groups, sizes, parts, bits = zip(*map(measure, texts(text)))
        return pa.StructArray.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(groups, pa.int64()), pa.array(sizes, pa.int64()),
             list_array(parts, pa.int64()), list_array(bits, pa.int64())], ["set", "group", "size", "prefix", "bits"])

    return docs.select("doc_id", measured("text").alias("m")).select("doc_id", "m.*")


def _can_match(x: str, y: str, percent: int) -> str:
    """SQL: whether two groups with a common shingle at their places can hold similar sets."""
    least = f"ceil({percent} * ({x}.size + {y}.size) / {100 + percent}D - 1e-6)"
    return (f"100 * least({x}.size, {y}.size) >= {percent} * greatest({x}.size, {y}.size) AND "
            f"least({x}.size - {x}.place, {y}.size - {y}.place) >= {least}")


def shared_prefix_shingles(prints: DataFrame, members: DataFrame, keep: Keep) -> DataFrame:
    """Groups by the shingles of their prefixes, without shingles that only one set has."""
    # One document stands for its group.
    document = F.struct("doc_id", "set").alias("document")
    chosen = keep(members.groupBy("group").agg(F.min(document).alias("document"), (F.count("*") > 1).alias("several"))
                   .drop("group"), "groups")
    groups = join_rows(prints.select("group", "size", "prefix", document), chosen, "document", "inner")
    index = groups.select("group", "size", "several", F.posexplode("prefix").alias("place", "shingle"))
    shared = index.groupBy("shingle").agg(F.count("*").alias("groups"), F.max("several").alias("several")) \
        .filter("groups > 1 OR several").select("shingle")
    return keep(index.drop("several").join(shared, "shingle", "left_semi"), "shared-index")


def similar_pairs(pairs: DataFrame, members: DataFrame, docs: DataFrame, shingle_words: int, percent: int,
                  keep: Keep) -> DataFrame:
    """The pairs of sets ``a``, ``b`` that are similar, by comparing the whole sets.

    ``members`` names a document for each set, whose text is read again.
    """
    pairs = keep(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).filter("a < b").distinct(),
                 "candidates")
    wanted = pairs.select(F.col("a").alias("set")).union(pairs.select("b")).distinct()
    named = keep(members.join(wanted, "set", "left_semi").select("doc_id").distinct(), "candidate-documents")

    @F.arrow_udf("set long, shingles array<long>")
    def whole(text: pa.Array) -> pa.Array:
        sets = [shingle_set(t, shingle_words) for t in texts(text)]
        ids = [xxhash.xxh3_64_intdigest(s.tobytes()) - 2 ** 63 for s in sets]
        return pa.StructArray.from_arrays([pa.array(ids, pa.int64()), list_array(sets, pa.int64())], ["set", "shingles"])

    rows = join_rows(docs.select("doc_id", "text"), named, "doc_id", "left_semi")
    sets = keep(rows.select(whole("text").alias("w")).select("w.*").dropDuplicates(["set"]), "candidate-sets")
    both = pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b")
    common = F.size(F.array_intersect("x", "y"))
    return both.filter(100 * common >= percent * (F.size("x") + F.size("y") - common)).select("a", "b")


def _labels(members: DataFrame, links: DataFrame, keep: Keep) -> DataFrame:
    """``members`` with the component of each set in ``cluster``."""
    found = connected_components(links).toDF("node", "component")
    return keep(members.join(found, members["set"] == found.node, "left").select(
        "set", "group", "doc_id", "bits", F.coalesce("component", "set").alias("cluster")), "clusters")


def pairs_with_leaders(index: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """The sets of each group with one set of the leaders of its shingles.

    A shingle's leader is one of its groups, the first of three orders.
    """
    draw = F.struct(F.xxhash64("group", F.pmod("shingle", F.lit(3))).alias("draw"), "group", "size", "place")
    index = index.join(index.groupBy("shingle").agg(F.min(draw).alias("leader")), "shingle")
    pairs = index.select(F.struct("group", "size", "place").alias("x"), F.col("leader").alias("y")) \
        .filter("x.group <> y.group AND " + _can_match("x", "y", percent)).selectExpr("x.group", "y.group AS leader").distinct()
    first = members.groupBy(F.col("group").alias("leader")).agg(F.min("set").alias("b"))
    return pairs.join(first, "leader").join(members.select("group", F.col("set").alias("a")), "group").select("a", "b")


def open_index(index: DataFrame, members: DataFrame, keep: Keep) -> DataFrame:
    """The index of shingles that several clusters share, a row per shingle and set.

    ``main`` is the shingle's largest cluster.
    """
    rows = index.join(members.select("group", "cluster", "set", "bits"), "group")
    main = rows.groupBy("shingle", "cluster").agg(F.count("*").alias("n")).groupBy("shingle").agg(
        F.max(F.struct("n", "cluster")).alias("m"), F.count("*").alias("clusters")).filter("clusters > 1")
    return keep(rows.join(main.selectExpr("shingle", "m.cluster AS main"), "shingle"), "open-index")


def _may_be_similar(percent: int) -> str:
    """SQL: ``_can_match`` for sets ``x`` and ``y``, and by their signatures."""
    apart = " + ".join(f"bit_count(x.bits[{i}] ^ y.bits[{i}])" for i in range(SIGNATURE))
    return f"{_can_match('x', 'y', percent)} AND " \
           f"{100 + percent} * (x.size + y.size - ({apart})) >= {2 * percent} * (x.size + y.size)"


def pairs_with_main(rows: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """The sets outside each shingle's main cluster, each with up to ``LEADERS`` sets of it.

    These are others for each shingle.
    """
    draw = F.struct(F.xxhash64("set", "shingle").alias("draw"), "set", "size", "place", "bits")
    leaders = rows.filter("cluster = main").groupBy("shingle", F.pmod(F.xxhash64("set"), F.lit(LEADERS)).alias("lane")) \
        .agg(F.min(draw).alias("y")).select("shingle", "y.*")
    meet = "x.shingle = y.shingle AND " + _may_be_similar(percent)
    return rows.filter("cluster <> main").alias("x").join(leaders.alias("y"), F.expr(meet)).selectExpr("x.set AS a", "y.set AS b")


def pairs_across(rows: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """All pairs of sets from different clusters that share a prefix shingle and may be similar.

    A shingle's main cluster is not joined with itself.
    """
    x, y = rows.filter("cluster <> main").alias("x"), rows.alias("y")
    meet = "x.shingle = y.shingle AND x.cluster <> y.cluster AND " + _may_be_similar(percent)
    return x.join(y, F.expr(meet)).selectExpr("x.set AS a", "y.set AS b")


def link_documents(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id a document is linked to.

    Two documents are linked if their common shingles are at least ``percent`` percent of all
    their distinct shingles. Null texts count as empty; texts without words are linked with
    nothing. Repeated rows and rows without an id are linked like any others; the component id
    is null only if no member has an id. Other columns are not carried along.
    """
    docs = docs.select("doc_id", "text")
    with temporary_tables(docs.sparkSession) as keep:
        prints = keep(prefixes(docs, shingle_counts(docs, shingle_words), shingle_words, percent), "prefixes")
        members = keep(prints.filter("size > 0").groupBy("set", "group").agg(
            F.min("doc_id").alias("doc_id"), F.min("bits").alias("bits")), "sets")
        index, links, named = shared_prefix_shingles(prints, members, keep), None, members
        for pairs in (pairs_with_leaders, pairs_with_main, pairs_across):
            with temporary_tables(docs.sparkSession) as keep_briefly:
                rows = index if links is None else open_index(index, named, keep_briefly)
                found = similar_pairs(pairs(rows, named, percent), members, docs, shingle_words, percent, keep_briefly)
                links = keep(found if links is None else links.union(found), "links")
            named = _labels(members, links, keep)
        smallest = named.groupBy("cluster").agg(F.min("doc_id").alias("first"))
        named = keep(named.join(smallest, "cluster").select("set", "first"), "components")
        own = F.when(F.col("size") == 0, F.col("doc_id")).otherwise(F.col("first"))
        return saved(join_rows(prints.select("doc_id", "set", "size"), named, "set", "left").select(
            "doc_id", F.col("size").alias("n_shingles"), own.alias("component_id")), "similar-documents")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its number of shingles and its group of similar documents."""
    return link_documents(read_table(spark, data_dir, "documents"))
