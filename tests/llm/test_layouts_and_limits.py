"""Page layouts, endless words, rare languages and columns that clash. All contents are made up."""

from __future__ import annotations

import random
import re
import time

import pytest

from addrkit.llm import html, pii, quality, secrets

LONG = "This paragraph has a good number of words in it, as the text of an article usually does on a page."


@pytest.mark.parametrize("page, text", [
    (f"<form id=aspnet><nav><a>Home</a></nav><article><h1>Rain</h1><p>{LONG}</article></form>", f"Rain\n{LONG}"),
    (f"<div><a>Home</a> <a>News</a></div><div><h1>Rain</h1><p>{LONG}<p>It fell.<p>{LONG}</div><div><a>Imprint</a></div>",
     f"Rain\n{LONG}\nIt fell.\n{LONG}"),
    (f"<article><p>{LONG}</article><ol class=commentlist><li><div class=comment-body>{LONG}</div></ol>", LONG),
    (f"<article><p>{LONG}</article><div class='comment-content'><p>{LONG}</div>", LONG),
    (f"<article><p>{LONG}</article><form><p>Please leave us your name and address here.</form>", LONG),
    (None, ""), ("", ""),
])
def test_page_layouts(page, text):
    assert html.main_text(page) == text


def test_long_pages_repeated_rows_and_no_pages(spark):
    page = f"<article>{f'<p>{LONG}' * 20_000}</article>"
    rows = spark.createDataFrame([(1, page, "x"), (1, page, "x")], "page_id long, html string, text string")
    assert [r.text for r in html.extract(rows).collect()] == ["\n".join([LONG] * 20_000)] * 2
    assert html.extract(rows.limit(0)).count() == 0


def test_patterns_equal_a_plain_search():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    ip = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    rng = random.Random(1)
    for _ in range(20_000):
        text = "".join(rng.choice("a12.@-_ %0.é") for _ in range(rng.randint(1, 24)))
        found = [(m.start(), m.end(), "email") for m in email.finditer(text)]
        found += [(m.start(), m.end(), "ip") for m in ip.finditer(text) if all(int(x) <= 255 for x in m[0].split("."))]
        assert [s for s in pii.base_spans(text) if s[2] in ("email", "ip")] == found


def test_endless_words_take_no_time(spark):
    n = 10 ** 6
    texts = ["1" * n, "0" * n + ".1.1.1", "a" * n, "a" * n + "@", "1." * (n // 2), "a@" * (n // 2), "+1" + " " * n]
    pii.tagger()
    for text in texts:
        begin = time.process_time()
        pii.find_spans([text])
        assert time.process_time() - begin < 5, text[:10]
    docs = spark.createDataFrame([(1, texts[1], "x"), (1, texts[1], "x"), (2, None, None)],
                                 "doc_id long, text string, personal string")
    assert [len(r.personal) for r in pii.find_personal_data(docs).orderBy("doc_id").collect()] == [1, 1, 0]
    assert pii.find_personal_data(docs.limit(0)).count() == 0


def test_one_text_more_changes_no_verdict(spark):
    """A language's band moves little by little from its script's to its own."""
    rng = random.Random(4)
    words = "the rain fell on roofs and fields while people walked home under old trees by a slow river".split()
    english = [" ".join(rng.choices(words, k=80)) + f" {i}" for i in range(200)]
    other = [" ".join(rng.choice(["ngqwx", "zzkr", "pfft", "xhosl"]) + rng.choice("aeiou") for _ in range(80)) for _ in range(40)]
    kept = []
    for n in (5, 29, 30, 31, 40):
        rows = [(i, t, "en") for i, t in enumerate(english)] + [(1000 + i, t, "xx") for i, t in enumerate(other[:n])]
        docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
        good = quality.keep_good(spark, docs)
        kept.append(good.filter("lang = 'xx'").count() / n)
        assert good.filter("lang = 'en'").count() > 190
    assert max(kept) - min(kept) < 0.1, kept
