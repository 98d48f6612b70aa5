"""Fill-in-the-middle: cuts against plain slicing, and the way back."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from addrkit.llm import infilling

ODD = [None, "", "\n", "\n\n\n", "one line", "ends\n", "no end\nlast", "é😀\nñ\n你好", "a<P>b\nc\n", "x<M>", "<S>",
       "<\nP>\n<", "\r\nx\r\n", "\x0b\n \n"]


def expected(doc_id, text):
    """The rule in plain Python."""
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return doc_id, len(units), "plain", None, None, text
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 50:
        return doc_id, len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return doc_id, len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_cuts_equal_plain_slicing_and_texts_come_back(spark):
    rng = random.Random(3)
    lines = ["", "short", "a longer line of words", "é" * 40, "x" * 3000, "<P", "P>"]
    texts = ODD + ["\n".join(rng.choice(lines) for _ in range(rng.randint(1, 60))) for _ in range(300)]
    texts.append("word " * 200_000 + "\n" + "y\n" * 50_000)
    rows = [*enumerate(texts), (None, "no id\nsecond\n"), (3, texts[3]), (3, "another text\n")]
    docs = spark.createDataFrame([(i, t, "kept?") for i, t in rows], "doc_id long, text string, form string")
    found = infilling.fill_in_middle(docs)
    assert found.columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
    back = found.select("*", infilling.restore(found.output, found.form).alias("back")).collect()
    assert sorted(map(str, (tuple(r)[:6] for r in back))) == sorted(str(expected(i, t)) for i, t in rows)
    assert sorted(r.back for r in back) == sorted(t or "" for _, t in rows)


def test_empty_table_and_rates(spark):
    docs = spark.createDataFrame([(i, "a\nb\n") for i in range(200)], "doc_id long, text string")
    assert infilling.fill_in_middle(docs.limit(0)).count() == 0
    assert {r.form for r in infilling.fill_in_middle(docs, rate=0).collect()} == {"plain"}
    assert {r.form for r in infilling.fill_in_middle(docs, suffix_first=0).collect()} == {"psm"}


def test_index_is_exact_and_small():
    rng = np.random.default_rng(1)
    steady = np.concatenate(([0], np.cumsum(rng.integers(60, 100, 200_000))))
    wild = np.concatenate(([0], np.cumsum(rng.choice([1, 5000], 3000))))
    for offsets in (steady, wild, np.zeros(1, np.int64), np.array([0, 7])):
        index = infilling.LineIndex(offsets)
        assert [index.offset(i) for i in range(0, len(offsets), 97)] == offsets[::97].tolist()
        assert index.differences.itemsize == 1
    assert len(infilling.LineIndex(steady).ranks) < len(steady) / 50
