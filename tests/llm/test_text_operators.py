"""Quality rules, near duplicates, secrets, personal data and language on small made-up texts."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash

from addrkit.llm import crf, language, pii, quality, secrets

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def frame(spark, texts, schema=DOCS):
    """Documents with the given texts, and an extra column that many queries also use."""
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, schema)


def prose(rng, n):
    return " ".join(rng.choice("the of river bank house green walks slowly under an old bridge while "
                               "people talk about rain and bread".split()) for _ in range(n))


# Quality rules

def test_repeats_match_a_plain_count():
    rng = random.Random(1)
    for _ in range(200):
        words = [rng.choice("abcd") for _ in range(rng.randint(0, 12))]
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        hit = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        assert quality.repeat_words(words) == len(hit)


def test_measures_use_ascii_white_space_and_all_lines():
    text = "a\u00a0b #c\n\nx y\nx y\n \nx y"
    assert quality.measure_text(text, None, b"")[:5] == (8, 11, 1, 2, 6)
    assert quality.measure_text(None, None, b"")[:6] == (0, 0, 0, 0, 0, True)


def test_fertility_rejects_what_prose_does_not_look_like(spark):
    rng = random.Random(2)
    texts = [prose(rng, 200 + i) for i in range(60)]
    texts += ["".join(chr(rng.randint(0x2200, 0x23FF)) + " " for _ in range(120)), None, "", "too short"]
    docs = frame(spark, texts)
    kept = {r.doc_id for r in quality.keep_good(spark, docs).collect()}
    good = {r[0] for r in [(i,) for i in range(60)]
            if quality.measure_text(texts[r[0]], "en", quality_model())[5] is False}
    assert good and kept == good
    assert quality.keep_good(spark, docs).columns == docs.columns
    assert quality.keep_good(spark, docs.limit(0)).count() == 0


def test_rare_languages_are_not_judged_by_the_main_one(spark):
    """A few clean texts of other scripts stay beside many English ones; symbols with bytes go."""
    rng = random.Random(9)
    words = {
        "el": "Όλοι οι άνθρωποι γεννιούνται ελεύθεροι και ίσοι στην αξιοπρέπεια και τα δικαιώματα με λογική",
        "ka": "ყველა ადამიანი იბადება თავისუფალი და თანასწორი თავისი ღირსებითა და უფლებებით მათ აქვთ გონება",
        "hi": "सभी मनुष्यों को गौरव और अधिकारों के मामले में जन्मजात स्वतन्त्रता और समानता प्राप्त है उन्हें बुद्धि",
        "am": "የሰው ልጅ ሁሉ ሲወለድ ነጻና በክብርና በመብትም እኩልነት ያለው ነው",
        "tr": "ab cd " + " ".join(map(chr, range(0x2300, 0x2340)))}
    rows = [(i, prose(rng, 600), "en") for i in range(60)]
    rows += [(100 + i, " ".join(rng.choices(w.split(), k=120)), lang) for i, (lang, w) in enumerate(words.items())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id for r in quality.keep_good(spark, docs).collect()}
    assert {i for i in kept if i >= 100} == {100, 101, 102, 103}


def test_texts_without_words_get_a_verdict(spark):
    judged = quality.judge(quality.measure(frame(spark, [None, "", " \n"]))).collect()
    assert [r.kept for r in judged] == [False] * 3


def quality_model():
    with open(quality.tokenizer_file(quality.MODEL_FILE), "rb") as f:
        return f.read()


def test_script_is_told_by_most_letters():
    assert quality.script_of("abc где") == "latin" and quality.script_of("a где") == "cyrillic"
    assert quality.script_of("1 2") == "none"


# Near duplicates

def plain_fingerprint(text):
    words = re.findall("[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    label = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 3 and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


# Secrets; every credential below is made up for the test.

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.I | re.A)


def plain_secrets(text):
    spans = [(m.start(), 0, m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(spans)


def test_secrets_equal_plain_expressions(spark):
    rng = random.Random(5)
    parts = ["password", "PassWD", "api_key", "apikey", "token", " ", "=", ": ", "'", '"', "AKIA", "ABCD1234",
             "0123456789abcdef", "é", "😀", "\n", "x", "secret", "abc", "="]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 25))) for _ in range(400)]
    texts += [None, "", "token=" + "a" * 100_000, "AKIA" + "Q" * 16 + " " + "f" * 24]
    found = secrets.find_secrets(frame(spark, texts), secrets.RULES[:3]).collect()
    for row in found:
        assert [tuple(s) for s in row.secrets] == plain_secrets(row.text or "")
    assert sum(len(r.secrets) for r in found) > 50


def test_trigram_queries_never_miss():
    samples = {"assign": "my Api_Key = 'abcdef1'", "access": "AKIA" + "A" * 16, "github": "ghp_" + "a" * 36,
               "slack": "xoxb-0123456789", "google": "AIza" + "b" * 35, "jwt": "eyJ" + ".".join(["a" * 12] * 3),
               "private_key": "-----BEGIN RSA PRIVATE KEY-----", "hex": "a" * 24}
    for rule in secrets.RULES:
        query = secrets.trigram_query(rule.pattern)
        text = samples[rule.kind].lower()
        assert re.search(rule.pattern, samples[rule.kind])
        assert not query or any(all(t in text for t in option) for option in query), rule.kind
    assert secrets.trigram_query("[0-9a-f]+") == [] and secrets.trigram_query("ab|cdef") == []


def test_masking_changes_nothing_else(spark):
    docs = frame(spark, ["a password=hunter22 b", None, "", "plain é", "t AKIA" + "Z" * 16])
    rows = {r.doc_id: r for r in secrets.mask_secrets(spark, docs).collect()}
    assert [rows[i].text for i in range(5)] == ["a [secret] b", None, "", "plain é", "t [secret]"]
    assert rows[0].n_chars == 12 and rows[3].n_chars == 7 and rows[1].source == "s1"
    assert secrets.mask_secrets(spark, docs.limit(0)).count() == 0


def test_masking_leaves_nothing_of_a_private_key(spark):
    rng = random.Random(8)
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    lines = ["".join(rng.choices("ABCxyz019+/", k=64)) for _ in range(25)] + ["Zm9v+Q=="]
    body = "\n".join(lines)
    headers = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF\n\n"
    docs = [f"a {begin}\n{body}\n{end} b", f"a {begin}\n{headers}{body}\n{end} b", f"a {begin}\n{body}\n\nb c",
            f"a {begin}\n{headers}{body}", f"a {begin}\n{body[:100]}", f"a {begin}\n{body[:9]}",
            f'a {begin}\\n{body}\\n{end} b'.replace("\n", "\\n"), f"a {begin} is its first line",
            f"a {begin}\n{body}\n\n{begin}\n{body}\n{end} b", f"a {begin}\n{(body + chr(10)) * 500}{end} b"]
    rows = {r.doc_id: r.text for r in secrets.mask_secrets(spark, frame(spark, docs)).collect()}
    assert [" ".join(rows[i].split()) for i in range(len(docs))] == [
        "a [secret] b", "a [secret] b", "a [secret] b c", "a [secret]", "a [secret]", "a [secret]",
        "a [secret] b", "a [secret] is its first line", "a [secret] [secret] b", "a [secret] b"]


# Personal data; all persons, numbers and addresses are made up for the test.

def test_fixed_patterns():
    text = "é x.y@mail.example.com, 10.0.0.255 10.0.0.256 4111 1111 1111 1111 4111111111111112 +1 (555) 201-3344"
    # The two card numbers and the 1 before "(" are one run of digits, too long for a card.
    assert [(text[a:b], k) for a, b, k in pii.find_spans([text])[0]] == [
        ("x.y@mail.example.com", "email"), ("10.0.0.255", "ip"), ("+1 (555) 201-3344", "phone")]


def test_tagger_finds_unseen_persons_and_leaves_prose_alone():
    text = "The note from Mr. Tom Baker came late.\nAnd Nobody Knew Why. Send it to 12 Elm Street , please"
    assert [(text[a:b], k) for a, b, k in pii.find_spans([text])[0]] == [
        ("Mr. Tom Baker", "name"), ("12 Elm Street", "street")]
    assert pii.find_spans(["", "plain words only\n" * 50]) == [[], []]


HELD_OUT = """
The minutes were taken by [name Helen Barker] in the morning .
[name Oliver Grant] bought the house in 1998 .
If anything is missing , contact [name Ulrike Sommer] in Room 12 .
Dear [name Patricia] , we are glad to have you with us .
Many thanks and kind regards , [name Victor Lindqvist]
Our teacher [name Rachel Stone] plays the piano .
This page was translated by [name Fernando Reyes] and [name Claire Fontaine] .
The prize went to [name Samuel Okafor] for his second book .
Signed by [name Brynja Eldar] , witness
After lunch [name Simon] and [name Nina] went for a walk .
[name Stephen R. Walsh] joined the board in March .
Drawings by [name Zoltan Farkas]
She asked [name Mrs. Patel] for the keys .
Nobody had seen [name Kwabena Mensah] since then .
The goal was scored by [name Martin Hofer] after an hour .
The Eiffel Tower is in Paris and Big Ben in London .
The parcel will arrive by Thursday .
Distributed under the Mozilla Public License by its authors .
Microsoft Office and Adobe Reader are installed .
The Supreme Court ruled against the Ford Motor Company .
Dear Colleagues , the meeting is on Wednesday .
Contact Support if the Blue Light stays on .
The Second World War ended in 1945 .
Made by Bavarian Motor Works in Germany .
Best Western Hotels are open all year . Breakfast is at eight .
"""


def test_names_without_a_title_are_found():
    found = right = wanted = 0
    for sentence in pii.labelled_sentences(HELD_OUT):
        text, names, last = "", set(), None
        for word, kind in sentence:
            start = len(text)
            text += word + " "
            if kind and last:
                names.remove(span)
                start = span[0]
            if kind:
                names.add(span := (start, len(text) - 1))
            last = kind
        tagged = {(a, b) for a, b, k in pii.find_spans([text])[0] if k == "name"}
        found, right, wanted = found + len(tagged), right + len(tagged & names), wanted + len(names)
    print(f"precision {right}/{found}, recall {right}/{wanted}")
    assert right >= 0.8 * found and right >= 0.8 * wanted


def test_viterbi_equals_trying_every_labeling():
    tagger = pii.tagger()
    rng = np.random.default_rng(0)
    k = len(tagger.kinds)
    for n in (1, 2, 4):
        codes = rng.integers(1, len(tagger.codes), n).tolist()
        emit = tagger._emit(np.array([[0, *codes, 0]]))[0]
        best = max(np.ndindex(*[k] * n), key=lambda y: sum(emit[i, a] for i, a in enumerate(y))
                   + sum(tagger.step[a, b] for a, b in zip(y, y[1:])))
        assert tagger.decode([codes])[0].tolist() == list(best)


def test_skipped_lines_hold_nothing():
    """The bound that skips lines agrees with decoding them."""
    tagger, rng = pii.tagger(), np.random.default_rng(1)
    bounds, slack = tagger.quiet()
    for _ in range(300):
        c = np.array([0, *rng.integers(1, len(tagger.codes), 6), 0])
        gain = bounds[0][c[:-2]] + bounds[1][c[1:-1]] + bounds[2][c[2:]] + slack
        if gain.max() <= 0:
            assert not tagger.decode([c[1:-1].tolist()])[0].any()


def test_shapes():
    assert [crf.shape(w) for w in ("McX1-22", "ÉCOLE", "a.b", "")] == ["XxXd-dd", "X", "x.x", ""]


def test_personal_data_on_odd_rows(spark):
    rows = pii.find_personal_data(frame(spark, [None, "", "a@b.example.com " * 3000])).collect()
    assert [len(r.personal) for r in rows] == [0, 0, 3000]


# Language

def test_languages_are_told_apart(spark, mid_dir):
    found = language.document_languages(spark, mid_dir)
    truth = spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "lang")
    rows = found.filter("held_out").join(truth, "doc_id").collect()
    assert len(rows) > 100
    assert sum(r.lang == r.lang_pred for r in rows) / len(rows) >= 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_language_of_odd_texts(spark):
    docs = frame(spark, ["the bread and the rain", None, "", "123 !?", "w" * 200_000])
    rows = {r.doc_id: r.lang_pred for r in language.predict(docs, language.fit(docs)).collect()}
    assert rows == {0: "en", 1: "und", 2: "und", 3: "und", 4: "en"}
    none = language.fit(docs.limit(0))
    assert {r.lang_pred for r in language.predict(docs, none).collect()} == {"und"}


def test_report_digests(spark, small_dir):
    """The digests are those of the base spans listed in the report itself."""
    for report, kinds in ((secrets.secret_report, secrets.BASE_KINDS), (pii.personal_data_report, pii.BASE_KINDS)):
        for r in report(spark, small_dir).collect():
            base = ",".join(s for s in r.spans.split(",") if s.split(":")[0] in kinds)
            assert hashlib.sha256(base.encode()).hexdigest() == r.base_sha256
