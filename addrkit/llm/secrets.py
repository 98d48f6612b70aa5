"""Secret scan over an inverted index of trigrams.

Each rule is a regular expression. From it a Boolean query is derived: the alternatives
it allows, each with the trigrams every match must contain. The index lists, for every
trigram that some rule asks for, the documents whose lower-cased text holds it. A rule's
candidates are the documents whose postings cover one of its alternatives, and only they
are searched with its expression. A rule that guarantees no trigram, such as a run of
hexadecimal digits, searches every text.

The candidates come back to the texts through a join on the document id. Everything runs
in DataFrame functions.
"""

from __future__ import annotations

import re._parser as regex_parser
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from addrkit.llm.common import beside_row, join_rows
from addrkit.session import saved
from addrkit.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """A kind of secret. A match counts if ``group`` of it has ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# A private key from its first line to its last. If the last line is missing, the key ends with
# its base64 lines; a short one counts after a full one or at the end of the text. Keys inside
# source code have quotes around their lines or "\n" between them.
BREAK = r"(?:\s|\\[nr]|[\"'+>,])"
PRIVATE_KEY = (r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
               r"(?:(?:[^-]++|-(?!----))*+-----END [A-Z ]*PRIVATE KEY-----"
               rf"|(?:{BREAK}*+(?:Proc-Type|DEK-Info): ?[A-Za-z0-9,-]++)*+"
               rf"(?:(?:{BREAK}*+[A-Za-z0-9+/=]{{40,}}+)++(?:{BREAK}++[A-Za-z0-9+/]++=*+(?![^\s\"'\\,;]))?"
               rf"|{BREAK}*+[A-Za-z0-9+/=]++\s*\Z)?)")

RULES = (
    Rule("assign", r"((?i:password|passwd|secret|token|api_?key))[\"']? *[:=] *[\"']?"
                   r"([A-Za-z0-9+/_.=-]+)", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("github", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("private_key", PRIVATE_KEY),
)
BASE_KINDS = ("assign", "access", "hex")
MASK = "[secret]"
# Character sets up to this size are followed as alternatives, larger ones end a literal;
# a rule with more alternatives than the second bound searches every text.
MAX_SET = 8
MAX_ALTERNATIVES = 256


def literal_runs(nodes) -> list[tuple[str, ...]]:
    """The alternatives of a parsed expression, each as the literals every match contains.

    The first and last literal of an alternative are joined with those of its neighbors;
    an empty string stands for a place where anything may come between.
    """
    found: list[tuple[str, ...]] = [("",)]
    for op, value in nodes:
        name = str(op)
        if name == "LITERAL":
            parts = [(chr(value).lower(),)]
        elif name == "IN" and len(value) <= MAX_SET and all(str(o) == "LITERAL" for o, _ in value):
            parts = [(chr(v).lower(),) for _, v in value]
        elif name == "SUBPATTERN":
            parts = literal_runs(value[-1])
        elif name == "BRANCH":
            parts = [r for branch in value[1] for r in literal_runs(branch)]
        elif name == "MAX_REPEAT" and value[:2] == (0, 1):
            parts = [("",), *literal_runs(value[2])]
        elif name == "MAX_REPEAT" and value[0] > 0:
            parts = [("", *r, "") for r in literal_runs(value[2])]
        elif name == "AT":
            parts = [("",)]
        else:
            parts = [("", "")]
        found = [(*a[:-1], a[-1] + b[0], *b[1:]) for a, b in product(found, dict.fromkeys(parts))]
        if len(found) > MAX_ALTERNATIVES:
            return [("", "")]
    return found


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams, one of which every matching text contains whole.

    An empty list means that a match need not contain any trigram.
    """
    sets = {frozenset(r[i:i + 3] for r in runs for i in range(len(r) - 2))
            for runs in literal_runs(regex_parser.parse(pattern))}
    return [] if frozenset() in sets else sorted((s for s in sets if not any(o < s for o in sets)),
                                                 key=sorted)


def postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index: a row per trigram asked for and document that holds it."""
    wanted = F.array(*map(F.lit, trigrams))
    held = F.transform(F.array(F.lower("text")),  # binds the lower-cased text once per row
                       lambda low: F.filter(wanted, lambda t: F.contains(low, t)))
    return docs.select("doc_id", F.explode(F.flatten(held)).alias("trigram"))


def candidates(docs: DataFrame, rules=RULES) -> DataFrame:
    """``doc_id`` and the ``kinds`` whose trigram query its postings satisfy."""
    queries = [(r.kind, i, t, len(s)) for r in rules
               for i, s in enumerate(trigram_query(r.pattern)) for t in sorted(s)]
    if not queries:
        return docs.select("doc_id", F.array().cast("array<string>").alias("kinds")).limit(0)
    asked = docs.sparkSession.createDataFrame(queries, "kind string, option int, trigram string, n int")
    index = postings(docs, sorted({q[2] for q in queries}))
    return (index.join(F.broadcast(asked), "trigram")  # one row per trigram of a rule
            .groupBy("doc_id", "kind", "option", "n").agg(F.collect_set("trigram").alias("held"))
            .filter(F.size("held") == F.col("n"))
            .groupBy("doc_id").agg(F.collect_set("kind").alias("kinds")))


def matches(text: Column, rule: Rule, order: int) -> Column:
    """The rule's matches in one text as sorted structs of start, order, end and kind.

    Matches are leftmost and do not overlap. Positions count code points from 0, the end
    is exclusive. They follow from the lengths of the matches and of the text between.
    """
    pattern = F.lit(rule.pattern)
    pairs = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, pattern, F.lit(0)).alias("hit"),
                         F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"))
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")

    def add(state, pair):
        start = state.at + F.char_length(pair.gap)
        end = start + F.char_length(pair.hit)
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"),
                        F.lit(rule.kind).alias("kind"))
        # The last gap has no match after it: its value is null and it adds no span.
        counts = F.char_length(pair.value) >= rule.min_length
        return F.struct(F.coalesce(end, start).alias("at"),
                        F.when(counts, F.concat(state.spans, F.array(span)))
                        .otherwise(state.spans).alias("spans"))

    begin = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.when(text.rlike(rule.pattern), F.aggregate(pairs, begin, add, lambda s: s.spans)) \
        .otherwise(none)


def find_secrets(docs: DataFrame, rules=RULES) -> DataFrame:
    """``docs`` with ``secrets``: spans of every rule, sorted by start, then rule order.

    Null and empty texts have no spans. Rows that share an id are each searched for all
    rules that any of them is a candidate for, so repeated ids lose no match.
    """
    chosen = saved(candidates(docs, rules), "secret-candidates")
    rows = join_rows(docs, chosen.withColumnRenamed("kinds", "__kinds"), "doc_id", "left")
    text = F.coalesce("text", F.lit(""))
    spans = []
    for i, rule in enumerate(rules):
        found = matches(text, rule, i)
        if trigram_query(rule.pattern):
            found = F.when(F.array_contains("__kinds", rule.kind), found)
        spans.append(F.coalesce(found, F.array()))
    return rows.select(*docs.columns, F.array_sort(F.concat(*spans)).alias("secrets"))


def _listed(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(
        spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, digest and positions of the secrets in every document."""
    found = find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    base = F.filter("secrets", lambda s: s.kind.isin(*BASE_KINDS))
    kinds = F.transform("secrets", lambda s: s.kind)
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}")
              for k in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"),
                        _listed(F.col("secrets")).alias("spans"))


def mask_secrets(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """All documents, every secret in their texts replaced by ``MASK``.

    Overlapping spans are masked as one. ``n_chars`` follows the new text where a text
    changed; every other column stays as it is.
    """
    text = F.col("text")

    def cut(state, s):
        gap = F.substring(text, state.at + 1, s.start - state.at)
        return F.struct(F.greatest(state.at, s.end).alias("at"),
                        F.when(s.start >= state.at, F.concat(state.text, gap, F.lit(MASK)))
                        .otherwise(state.text).alias("text"))

    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    masked = F.aggregate("secrets", begin, cut, lambda s: F.concat(
        s.text, F.substring(text, s.at + 1, F.char_length(text))))
    found = find_secrets(beside_row(docs, "doc_id", "text")).withColumn("__new", F.when(F.size("secrets") > 0, masked))
    row, new = F.col("__row"), {"text": F.coalesce("__new", "text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(F.col("__new").isNull(), row.n_chars).otherwise(F.char_length("__new").cast("long"))
    return found.select(*(new.get(c, row[c]).alias(c) for c in docs.columns))
