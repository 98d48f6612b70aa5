"""Encoding, web pages, archives, source mixing, vector search and the pipeline."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from addrkit.llm import html, mixing, pieces, topk, warc
from addrkit.llm.common import tokenizer_file
from addrkit.session import new_output_path


# SentencePiece

@pytest.fixture(scope="module")
def model():
    with open(tokenizer_file(pieces.MODEL_FILE), "rb") as f:
        return f.read()


def test_ids_equal_the_library(model):
    ours, library = pieces.Encoder(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    rng = random.Random(1)
    parts = ["a", "b", "the", "in", " ", "  ", "\n", "é", "你", "😀", "1", "23", "...", "===", "-", "²", "ing",
             "▁", "aaaa", "\x00", "()", "http://", "_", "Word", ","]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 40))) for _ in range(2000)]
    texts += ["", " ", "a" * 5000, " " * 3001, "thein" * 1000, "你好" * 500]
    for text in texts:
        ids = ours.encode(text)
        assert ids.tolist() == library.encode(text)
        assert ours.decode(ids) == text.replace("▁", " ")


def test_long_words_need_a_small_window(model):
    """Pieces are handed out long before the end of an endless word."""
    stream = pieces.Encoder(model).stream("andthe" * 100_000)
    assert "".join(next(stream) for _ in range(10)).startswith("andthe")


def test_encoding_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "a b"), (3, "a b")], "doc_id long, text string")
    rows = pieces.decode(pieces.encode(docs)).orderBy("doc_id").collect()
    assert [r.piece_ids for r in rows][:2] == [None, []]
    assert [r.decoded for r in rows] == [None, "", "a b", "a b"]
    assert pieces.encode(docs.limit(0)).count() == 0


# Web pages

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body>
<nav><a href="/">Home</a></nav><div class="ad">Buy now, cheaper than ever before in this town.</div>
<article><h1>Head &amp; line</h1><p>One  <b>bold</b>er<br>two<p>Short.<script>var t="</p>";</script></article>
<div class="comments"><p>I think this is a very good article, thank you for it.</div><footer>&copy; us</footer>"""


def test_main_text_of_a_page():
    assert html.main_text(PAGE) == "Head & line\nOne bolder two\nShort."


@pytest.mark.parametrize("start", [
    '<body class="single has-sidebar">', '<body class="sidebar">', '<div id="page" class="no-sidebar">',
    '<div class="content-sidebar-wrap">', '<main class="with-comments">'])
def test_labels_of_wrappers_do_not_hide_the_article(start):
    page = PAGE.replace("<body>", start).replace("<article>", '<article class="post has-comments comments">')
    assert html.main_text(page) == "Head & line\nOne bolder two\nShort."
    for label in ("site-footer", "comments-area", "cookie-notice", "x post-comments", "widget_2"):
        assert html.main_text(page.replace('"ad"', f'"{label}"')) == html.main_text(page)
        assert html.blocks(f'<div class="{label}">x</div>')[0][3]


def test_main_text_of_odd_pages(spark):
    assert html.main_text(None) == "" and html.main_text("<nav>x</nav>") == ""
    assert html.main_text("<article><p>cut off <a href='x") == "cut off"
    pages = spark.createDataFrame([(1, None), (2, PAGE)], "page_id long, html string")
    assert [r.text.count("\n") for r in html.extract(pages).orderBy("page_id").collect()] == [0, 2]


def test_pages_of_the_sample(spark, small_dir):
    """The sample's pages hold their text in <article>, and nothing else belongs to it."""
    for r in html.page_texts(spark, small_dir).collect():
        assert r.n_chars == len(r.text) and "©" not in r.text


# Archives

def test_archives_give_every_page_back(spark):
    pages = spark.createDataFrame(
        [(4, "u", "same"), (2, None, "same"), (7, "a b\nc", None), (9, "u", ""), (1, "u", "WARC/1.1\r\n\r\nß"),
         (None, "u", "same")], "page_id long, url string, html string")
    folder = new_output_path(spark, "test-archive")
    rows = warc.archive_pages(pages, folder).collect()
    found = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes) for r in rows}
    assert found == {4: ("revisit", 2, 4), 2: ("response", None, 4), 7: ("response", None, 0),
                     9: ("revisit", 7, 0), 1: ("response", None, 14), None: ("response", None, 4)}
    for r in rows:
        with open(r.file.removeprefix("file:"), "rb") as f:
            f.seek(r.offset)
            record = gzip.decompress(f.read(r.length))
        assert record.startswith(b"WARC/1.1") and record.endswith(b"\r\n\r\n")
        if r.record_type == "response":
            body = record[:-4].split(b"\r\n\r\n", 2)[2]
            assert base64.b32encode(hashlib.sha1(body).digest()).decode() == r.payload_digest
    assert warc.archive_pages(pages.limit(0), new_output_path(spark, "test-archive")).count() == 0


def test_records_are_found_at_any_cut():
    record = b"WARC/1.1\r\nContent-Length: 6\r\n\r\na\r\n\r\nb\r\n\r\n"
    for size in (1, 3, 7, 1000):
        stream = record * 3
        cuts = (stream[i:i + size] for i in range(0, len(stream), size))
        assert list(warc.split_records(cuts)) == [record] * 3
    with pytest.raises(ValueError):
        list(warc.split_records(iter([record[:-1]])))
    assert b"".join(warc.inflate(gzip.compress(b"a") + gzip.compress(b"b"))) == b"ab"


# Mixing

@pytest.mark.parametrize("parts", [[1], [1, 1], [5, 3, 2], [1, 7, 2, 9, 4], [31, 1, 1, 17]])
def test_every_source_stays_within_a_block_of_its_share(spark, parts):
    table = spark.createDataFrame([([(f"s{i}", p) for i, p in enumerate(parts)],)],
                                  "sources array<struct<source:string,parts:int>>")
    slots = [s.source for s in table.select(mixing.cycle(F.col("sources")).alias("c")).first().c]
    assert len(slots) == sum(parts)
    for i, p in enumerate(parts):
        for t in range(len(slots) + 1):
            assert abs(slots[:t].count(f"s{i}") - t * p / sum(parts)) < 1


def test_mixing_keeps_every_row(spark):
    rng = random.Random(7)
    rows = [(i, "x" * rng.randint(0, 50), rng.choice(["big"] * 6 + ["mid", "mid", "small", None]))
            for i in range(3000)] + [(None, None, "big"), (1, "again", "big")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    parts = spark.createDataFrame([("big", 3), ("mid", 2)], "source string, parts int")
    mixed = mixing.mix(docs, parts, block_chars=500).collect()
    assert sorted(map(str, ((r.doc_id, r.text, r.source) for r in mixed))) == sorted(map(str, rows))
    by_slot = {}
    for r in mixed:
        by_slot.setdefault(r.slot, set()).add(r.source)
    assert all(len(s) == 1 for s in by_slot.values())
    order = [next(iter(by_slot[s])) for s in sorted(by_slot)]
    # While all four sources last, each full cycle of seven slots has three blocks of "big".
    assert order[:7].count("big") == 3 and order[:7].count("mid") == 2 and None in order[:7]
    ordered = mixing.in_mixed_order(spark, docs)
    assert ordered.columns == docs.columns and ordered.count() == len(rows)
    assert mixing.mix(docs.limit(0)).count() == 0


# Vector search

def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(0)
    data = rng.normal(0, 0.2, (700, 8)).astype(np.float32)
    data[100:140] = data[0]  # ties
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(data)]
    rows += [(1000, None), (1020, []), (1040, [None] * 8), (1060, [float("nan")] * 8), (1080, [float("inf")] * 8),
             (None, rows[5][1]), (7, rows[7][1])]
    vectors = topk.integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    found = {}
    for r in topk.top_k(vectors, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    whole = np.floor(data.astype(float) * 64).astype(int)
    for q in range(0, 700, 20):
        scores = sorted(((-int(whole[q] @ whole[i]), i) for i in range(700) if i != q))[:20]
        assert found.pop(q) == [(i, -s) for s, i in scores]
    assert not found


def test_search_of_few_and_of_huge_vectors():
    ids = np.array([1, 2, 3])
    v = np.array([[2 ** 30], [2 ** 30 + 1], [-5]])
    assert topk.search_block(ids[:1], v[:1], ids, v) == [(1, 2, 2 ** 30 * (2 ** 30 + 1)), (1, 3, -5 * 2 ** 30)]


# Pipeline

def test_token_ids_keep_the_stored_order(spark):
    """Later files are larger, so Spark reads them first."""
    folder = new_output_path(spark, "test-order")
    rows = spark.range(1000).select(
        F.col("id").alias("doc_id"), F.lit("s").alias("source"), F.lit("en").alias("lang"),
        F.expr("repeat(uuid(), cast(id / 50 as int))").alias("text"))
    rows.repartitionByRange(7, "doc_id").sortWithinPartitions("doc_id").write.parquet(folder)
    stored = spark.read.parquet(folder)
    assert [r.doc_id for r in stored.select("doc_id", "text").collect()] != list(range(1000))
    encoded = pieces.encode_stage(spark, stored)
    assert [(r.position, r.doc_id) for r in encoded.collect()] == [(i, i) for i in range(1000)]


def test_pipeline_stages_keep_the_columns_of_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    columns, count = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir)
        assert docs.columns == columns
    assert 0 < docs.count() < count
    final = corpus_pipeline.run(spark, small_dir)
    assert final.count() == docs.count() and final.filter("n_pieces > 0").count() == docs.count()


def test_pipeline_takes_odd_rows(spark, odd_dir):
    assert corpus_pipeline.run(spark, odd_dir).count() > 0
