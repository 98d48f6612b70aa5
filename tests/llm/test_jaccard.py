"""Similar documents against all pairs, with crowds of near copies and shared passages."""

from __future__ import annotations

import random
import re

import pytest

from addrkit.llm import jaccard


def plain(rows):
    """Component and set size by comparing all pairs of rows."""
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    label = list(range(len(rows)))

    def find(x):
        while label[x] != x:
            x = label[x]
        return x

    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 5 * min(len(a), len(b)) >= 4 * max(len(a), len(b)) and 100 * len(a & b) >= 80 * len(a | b):
                label[find(i)] = find(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            least[find(i)] = min(least.get(find(i), doc_id), doc_id)
    return sorted((str(d), len(s), str(least.get(find(i)))) for i, ((d, _), s) in enumerate(zip(rows, sets)))


def found(spark, rows):
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, size int, `set` string")
    return sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in jaccard.link_documents(docs).collect())


@pytest.mark.parametrize("counters", [1, 64, jaccard.COUNTERS])
def test_equals_all_pairs(spark, monkeypatch, counters):
    """Near copies around the limit, copies, common passages and odd rows, in any order of shingles."""
    monkeypatch.setattr(jaccard.shingle_counts, "__defaults__", (counters,))
    rng = random.Random(counters)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = rng.choices(vocabulary, k=60)
    texts = [None, "", " \n\t", "one", "One", "a b c d", "A b  c\nd", "a b c d e", "É b c d e", "é b c d e"]
    for crowd in (40, 12, 3, 2, 1, 1):
        base = rng.choices(vocabulary, k=rng.randint(40, 200))
        for _ in range(crowd):
            words = list(base)
            for _ in range(rng.choice([0, 0, 1, 1, 2, 3, 4])):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append(" ".join(words[:len(words) - rng.choice([0, 0, 5, 20])]))
    for _ in range(30):
        texts.append(" ".join(rng.choices(vocabulary, k=rng.randint(5, 150)) + passage))
    rows = list(enumerate(texts)) + [(None, texts[20]), (None, "nameless"), (12, texts[12]), (12, "another text")]
    rng.shuffle(rows)
    assert found(spark, rows) == plain(rows)


def test_empty_table_and_long_text(spark):
    docs = spark.createDataFrame([(1, "x")], "doc_id long, text string")
    assert jaccard.link_documents(docs.limit(0)).count() == 0
    rng = random.Random(1)
    long = [str(rng.random()) for _ in range(150_000)]
    rows = [(1, " ".join(long)), (2, " ".join(long[:125_000])), (3, " ".join(long[:110_000]))]
    assert found(spark, rows) == [("1", 149_996, "1"), ("2", 124_996, "1"), ("3", 109_996, "1")]


def test_main_cluster_and_its_leaders(spark):
    """A shingle of one cluster is dropped, a tie goes to the larger cluster, and rows carry no leaders."""
    index = spark.createDataFrame([(g, 10, 0, s) for g, s in [(1, 7), (2, 7), (3, 7), (1, 8), (2, 8), (3, 9), (1, 9)]],
                                  "`group` long, size long, place int, shingle long")
    members = spark.createDataFrame([(g, c, 10 * g, [0] * jaccard.SIGNATURE) for g, c in [(1, 5), (2, 5), (3, 6)]],
                                    "`group` long, cluster long, `set` long, bits array<long>")
    rows = jaccard.open_index(index, members, lambda df, name: df)
    assert "leaders" not in rows.columns
    assert sorted((r.shingle, r.set, r.main) for r in rows.collect()) == [(7, 10, 5), (7, 20, 5), (7, 30, 5), (9, 10, 6), (9, 30, 6)]
    pairs = jaccard.pairs_with_main(rows, members, 80).collect()
    assert {(r.a, r.b) for r in pairs} <= {(30, 10), (30, 20), (10, 30)} and {(10, 30)} < {(r.a, r.b) for r in pairs}
