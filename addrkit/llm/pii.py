"""Personal data: fixed patterns, and a conditional random field for what has none.

E-mail addresses, IP addresses, card numbers and international phone numbers are found by
their patterns. People's names, street addresses, local phone numbers and identity
numbers have no pattern that ordinary text does not also match; a linear-chain CRF over
word shapes, first names and words like "by" or "dear" finds them in their context. It is
trained at start-up from the small labelled table below and tags lines in numpy batches.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from addrkit.llm.crf import PUNCTUATION, Tagger
from addrkit.sources.tables import read_table

# An address is looked for around its @ and an IP number from the start of its digits, so that
# endless words and numbers are not tried again from each of their characters.
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "name", "street", "local_phone", "identity")

# The labelled table. Names, numbers and addresses are made up for training; a bracket
# holds a kind and its words, everything else is ordinary text that must stay unmarked.
LABELLED = """
Please ask for [name Mr. John Miller] at the front desk .
The letter was signed by [name Mrs. Anna Keller] on behalf of the board .
Yesterday [name Dr. Maria Lopez] spoke about the results .
We thank [name Ms. Jane Porter] and [name Mr. Paul Adams] for their help .
Contact: [name Mr. Henri Dubois] , sales department
[name Dr. Karl Braun] will see you on Monday .
Her doctor, [name Dr. Susan Lee] , agreed .
Dear [name Mr. Brown] , your order has shipped .
Dear [name Mrs. Green] , thank you for your letter .
A note from [name Mr. David Clark] : he is not here .
The report was written by [name Anna Keller] last spring .
A letter signed by [name Torvik Halden] came on Monday .
Photos by [name Peter Novak] and [name Laura Rossi] .
For questions contact [name Irmela Stoss] at the office .
Contact [name Daniel Weber] before Friday .
Contact: [name Yusra Belkadi]
Dear [name Julia] , thank you for your letter .
Dear [name Robert Hughes] , your order has shipped .
Regards , [name Sofia Marino]
Kind regards , [name Tamsin Orrel]
Sincerely , [name Michael Turner]
[name Thomas Wagner] lives in the old town .
[name Emma Clarke] and [name James Foster] were married in May .
Yesterday [name Elena Petrova] spoke about the results .
We met [name David J. Cohen] at the station .
My sister [name Laura] works with [name Carlos Ortega] now .
The author , [name Maria Teresa Silva] , was born in Lisbon .
[name Paul Schmidt]
Posted by [name Kevin Murphy] on Tuesday
The song was sung by [name Marit Solberg] and played by [name Oskar Lund] .
A portrait by [name Ilse Krantz]
The first chapter , by [name Dorian Velt] , is short .
Please contact [name Hedda Mirow] or [name John Parker] .
Signed , [name Edgar Poll]
[name Nicole] and [name Frank] stayed at home .
They asked [name Walter Simms] for advice .
It was made by Northern Steel and sold by the owner .
Published by Oxford University Press in London .
The work must be done by Monday or by Friday .
Powered by Linux . Contact us today . Contact Us
Dear Sir , Dear Madam , Dear Customer , Dear Friends ,
Best regards , Sales Department
Regards , The Team
The United States and New York are far away .
Visit the National Museum in South London on Sunday .
Last Monday the European Union met in Brussels .
Read the Privacy Policy and the Terms Of Service .
San Francisco and Los Angeles are in California .
Deliver it to [street 42 Maple Street] before noon .
She lives at [street 1207 Oak Avenue] near the park .
The shop moved to [street 9 Mill Road] last year .
Send mail to [street 350 North Lake Drive] , please .
Our office: [street 77 King Street]
They met at [street 5 Park Lane] in the rain .
Call [local_phone 555-201-3344] before noon .
Phone: [local_phone (555) 201-7788]
Reach us at [local_phone 555-014-2299] or by mail .
Tel. [local_phone (555) 310-4455] , extension 12
Fax [local_phone 555-777-0101] is out of order .
His SSN is [identity 123-45-6789] on every form .
SSN: [identity 987-65-4321]
The number [identity 219-09-9999] must stay secret .
The quick brown fox jumps over the lazy dog .
In The Old Town Hall they met again , as always .
And the rest of them went home . Nobody knew why .
Version 3 of the License applies . See Section 12 for more .
Licensed under the Apache License , Version 2.0 .
There were 42 people in the room and 7 outside .
From 1999 to 2004 the price rose by 12 percent .
Chapter 5 Results And Discussion
It costs 19.99 or 1,250 in total , not 300 .
On 2021-05-17 the file 2021-05-18 was lost .
On 05-17-2021 nothing happened at 12:30 .
Order 1234567 was sent on 12/05/2020 .
Pages 100-120 and 33-45 are missing .
THE END OF ALL THINGS IS NEAR !!
I am here . It is late . A man , a plan .
New Rules For Old Games Are Here To Stay
Und der Mann mit dem Hut . Er geht nach Hause .
Elle est la . Le chat de la maison dort .
El perro de la casa . Que no es de la familia .
The street was empty and the road was wet .
He said his name was not on the list .
My name is not important . Dear all , welcome back .
This is it . Here it is . New things is . Old ones .
THAT!! IS!! ALL!! OF!! IT!!
Again Again Again Again Again Again Again Again Again Again Again Again Again Again
So Many Words In A Row With A Capital Letter Each And No Person Among Them At All
Ask the doctor or call the office tomorrow .
part-time well-known x-ray 3-1 A-B e-mail
192.168.10.20 4111111111111111 +1 555 201 3344 someone.1@mail.example.com
a | b | c | D | Ef | gh
one*** two### three$$$ Four&&& five%%%
"""
CUES = {w: w for w in (
    "mr mrs ms dr street avenue road drive lane ssn phone tel fax by contact dear regards sincerely").split()}
# At the end of a sentence these announce nobody.
CUES |= {w + end: "" for w in ("by", "contact", "dear") for end in (".", "!", "?")}
# Words that after "by" or "dear" start no name, and common first names that are no other words.
CUES |= dict.fromkeys((
    "monday tuesday wednesday thursday friday saturday sunday january february march april june july august "
    "september october november december sir madam customer friends all us the team department university "
    "press company national international new north south east west united").split(), "no name")
CUES |= dict.fromkeys((
    "adam ahmed alan albert alex alexander alice amanda amy ana andrea andreas andrew angela anita ann anna anne "
    "anthony antonio barbara ben benjamin bernd brian carlos carmen caroline catherine charles charlotte chris "
    "christian christine claire claudia daniel david deborah diana diego dmitri donald edward elena elizabeth ella "
    "emily emma eric eva fatima felix fernando francesca francois frank gabriel george gerhard giovanni hannah hans "
    "heather helen henri henry ibrahim ines ingrid isabel ivan jack jacob jacques james jane janet jason javier "
    "jean jennifer jessica joan johann john jonathan jorge jose joseph joshua juan judith julia julie jürgen karen "
    "karl katharina kathleen kevin klaus laura lauren leo linda lisa louis lucas lucia luis luke manuel marco "
    "margaret maria marie mario marta martin mary matthew megan mehmet michael michelle miguel mohammed monika "
    "nancy natalia nicholas nicole nina oliver olga oscar pablo pamela patricia patrick paul paula pedro peter "
    "philip pierre rachel ralph raymond rebecca richard robert roger ronald ruth ryan samuel sandra sara sarah "
    "sergei sharon simon sofia sophie stefan stephanie stephen steven susan teresa thomas timothy tom ursula "
    "valentina veronica victor victoria vincent walter wei werner william wolfgang yusuf").split(), "first name")
BRACKET = re.compile(r"\[(\w+) ([^]]+)\]|(\S+)")
# Words scored together.
BATCH_WORDS = 200_000


def labelled_sentences(table: str = LABELLED) -> list[list[tuple[str, str | None]]]:
    return [[(w, m[1]) for m in BRACKET.finditer(line) for w in (m[2] or m[3]).split()]
            for line in table.strip().split("\n")]


@lru_cache(maxsize=1)
def tagger() -> Tagger:
    """The worker's tagger; training takes about a second and always gives the same one."""
    return Tagger(labelled_sentences(), CUES)


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    twice = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(twice) + sum(map(int, digits[-1::-2]))) % 10 == 0


def email_spans(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of the e-mail addresses, leftmost and apart from each other."""
    found, free = [], 0
    while (at := text.find("@", free)) >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(LOCAL))
        m = DOMAIN.match(text, at) if start < at else None
        if m:
            found.append((start, m.end(), "email"))
        free = m.end() if m else at + 1
    return found


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of what the fixed patterns find."""
    found = email_spans(text)
    if not DIGIT.search(text):
        return found
    found += [(m.start(), m.end(), "ip") for m in IP.finditer(text)
              if all(len(p) <= 3 and int(p or 0) <= 255 for p in (x.lstrip("0") for x in m[0].split(".")))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and luhn(digits):
            found.append((m.start(), m.end(), "card"))
    if "+" in text:
        found += [(m.start(), m.end(), "phone") for m in PHONE.finditer(text)
                  if 10 <= len(DIGIT.findall(m[0])) <= 15]
    return found


def line_spans(line: str, labels: np.ndarray, kinds: list) -> list[tuple[int, int, str]]:
    """Runs of words with one label as spans of the line, outer punctuation left out."""
    found, last = [], 0
    for m, label in zip(re.finditer(r"\S+", line), labels):
        word = m[0]
        start = m.start() + len(word) - len(word.lstrip(PUNCTUATION.replace("(", "")))
        end = m.start() + len(word.rstrip(PUNCTUATION))
        if label and end > start:
            if label == last:
                found[-1] = (found[-1][0], end, kinds[label])
            else:
                found.append((start, end, kinds[label]))
        last = label
    return found


def tagged_spans(texts: list[str]) -> list[list[tuple[int, int, str]]]:
    """What the tagger finds in each text, line by line.

    Lines that provably hold nothing are told by a bound on their words' scores and are
    not decoded; the result is the same as if they were.
    """
    t = tagger()
    bounds, slack = t.quiet()
    found: list[list] = [[] for _ in texts]
    lines: list[tuple[int, int, str]] = []   # text, offset in it, line
    codes: list[int] = []                    # of all lines, an edge after each
    starts: list[int] = []

    def flush() -> None:
        c = np.array([0, *codes])
        gain = bounds[1][c[1:]] + bounds[0][c[:-1]] + bounds[2][np.append(c[2:], 0)] + slack
        gain[c[1:] == 0] = 0
        risky = np.maximum.reduceat(gain, starts) > 0
        rows = [(lines[i], codes[starts[i]:(starts[i + 1] if i + 1 < len(starts) else len(codes)) - 1])
                for i in np.flatnonzero(risky)]
        rows.sort(key=lambda r: len(r[1]))
        while rows:
            # The longest lines first, as many as fit when padded to the longest.
            batch = rows[-max(1, BATCH_WORDS // len(rows[-1][1])):]
            del rows[-len(batch):]
            for ((i, offset, line), _), labels in zip(batch, t.decode([r for _, r in batch])):
                if labels.any():
                    found[i] += [(a + offset, b + offset, k) for a, b, k in line_spans(line, labels, t.kinds)]
        lines.clear(), codes.clear(), starts.clear()

    seen, code = t.seen, t.code
    for i, text in enumerate(texts):
        offset = 0
        for line in text.split("\n"):
            words = line.split()
            if words:
                lines.append((i, offset, line))
                starts.append(len(codes))
                codes += [seen.get(w) or code(w) for w in words]
                codes.append(0)
            offset += len(line) + 1
        if len(codes) > BATCH_WORDS:
            flush()
    if codes:
        flush()
    return found


def find_spans(texts: list[str]) -> list[list[tuple[int, int, str]]]:
    """All spans of each text by start, then kind; tagged ones only where no pattern matched."""
    out = []
    for text, tagged in zip(texts, tagged_spans(texts)):
        base = base_spans(text)
        extra = [s for s in tagged if not any(s[0] < b and a < s[1] for a, b, _ in base)]
        out.append(sorted(base + extra, key=lambda s: (s[0], KINDS.index(s[2]))))
    return out


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with ``personal``: an array of spans with start, end (exclusive) and kind.

    Positions count code points from 0. Null and empty texts have no spans. A column of that
    name is replaced.
    """
    @F.pandas_udf("array<struct<start:int,end:int,kind:string>>")
    def spans(text: pd.Series) -> pd.Series:
        found = find_spans([t or "" for t in text])
        return pd.Series([[{"start": a, "end": b, "kind": k} for a, b, k in s] for s in found], dtype=object)

    return docs.withColumn("personal", spans("text"))


def _listed(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(
        spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, digest and positions of the personal data in every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_personal_data(docs).select("doc_id", "personal")
    kinds = F.transform("personal", lambda s: s.kind)
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}")
              for k in BASE_KINDS]
    base = F.filter("personal", lambda s: s.kind.isin(*BASE_KINDS))
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"),
                        _listed(F.col("personal")).alias("spans"))
