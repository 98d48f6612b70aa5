"""Repairing conversations: edits against a search over all of them."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

from addrkit.llm import dialogues as D


def cheapest(messages):
    """All ways to edit (role, fault) rows: the least cost and the first such list of edits."""
    found, ways = None, [("", "", 0)]  # edits, the roles they give and their cost
    for role, fault in [*messages, (None, None)]:
        grown = []
        for edits, roles, cost in ways:
            for extra in ("", "u", "a", "ua", "au"):
                grown.append((edits + "I" * len(extra), roles + extra, cost + 3 * len(extra)))
        ways = grown
        if role is None:
            break
        more = 3 if fault == "truncated" else 0
        ways = [w for e, r, c in ways for w in (
            [(e + "D", r, c + 4)] if fault in ("blank", "duplicate") else
            [(e + "D", r, c + 4), (e + "K", r + role[:1], c + more), (e + "R", r + "u", c + 3 + more),
             (e + "R", r + "a", c + 3 + more)])]
        ways = [w for w in ways if re.fullmatch("(s?(ua)*u?)?", w[1])]
    for edits, roles, cost in ways:
        if re.fullmatch("(s?(ua)+)?", roles) and (found is None or (cost, edits) < found):
            found = cost, edits
    return found


def test_edits_are_the_cheapest_and_first():
    """Roles and faults are made up for the test."""
    rng = random.Random(5)
    lists = [list(p) for n in range(4) for p in product(["system", "user", "assistant"], repeat=n)]
    cases = [[(r, None) for r in roles] for roles in lists]
    cases += [[(rng.choice(["system", "user", "assistant", " "]), rng.choice([None, None, "truncated", "blank"]))
               for _ in range(rng.randint(1, 3))] for _ in range(120)]
    text = {None: "Yes.", "truncated": "Yes", "blank": " "}
    for case in cases:
        if not case:
            continue
        rows = list(D.repaired((1, i, role, f"{i} {text[f]}" if f != "blank" else "", False)
                               for i, (role, f) in enumerate(case)))
        cost = D.summary(rows)[6]
        assert (cost, "".join(r[2] for r in rows)) == cheapest(case), case


def open_messages(search):
    """The length of the longest undecided part."""
    def length(node):
        return 0 if node.parent is None else 1 + length(node.parent)
    return max(length(way[3]) for way in search.best.values())


def test_edits_are_handed_out_early():
    """An endless conversation needs little memory, and equal messages do not slow the search."""
    search = D.Repair()
    for i in range(20_000):
        role = ("user", "assistant", "assistant", "system")[i % 4 if i % 100 < 4 else i % 2]
        for _ in search.add((i, role, "x.", None), role, None):
            pass
        assert open_messages(search) < 20
    for i in range(100_000):
        list(search.add((i, "user", "x.", None), "user", None))


def test_table_with_odd_rows(spark):
    """Messages are made up for the test."""
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hello."),
            (2, 0, "user", "Hi."), (2, 0, "user", "Hi."), (2, 5, None, "Who?"), (2, None, "user", None),
            (3, 0, "", ""), (None, 0, "user", "No id."), (None, None, None, None), (4, 2, "system", "Be brief.")]
    talks = spark.createDataFrame([r + ("other",) for r in rows],
                                  "conv_id long, turn long, role string, text string, edit string")
    found = {r.conv_id: r for r in D.summaries(D.repair(talks)).collect()}
    sha = {k: hashlib.sha256(v.encode()).hexdigest() for k, v in {
        1: "user:Hi.\nassistant:Hello.", 2: "user:Hi.\nassistant:Who?", 3: "", None: "user:No id.\nassistant:", 4: ""}.items()}
    assert {k: r.repaired_sha256 for k, r in found.items()} == sha
    assert {k: r.audit for k, r in found.items()} == {1: "KK", 2: "DKDR", 3: "D", None: "DKI", 4: "D"}
    assert tuple(found[2])[1:7] == (4, 1, 1, 0, 3, 11)
    assert D.summaries(D.repair(talks.limit(0))).count() == 0
    edits = D.repair(talks.filter("conv_id = 2")).collect()
    assert [(r.step, r.edit, r.fault, r.old_role, r.role, r.text) for r in edits] == [
        (0, "D", "blank", "user", None, None), (1, "K", None, "user", "user", "Hi."),
        (2, "D", "duplicate", "user", None, None), (3, "R", None, " ", "assistant", "Who?")]


def test_long_texts_and_repeated_rows(spark):
    long = "word " * 300_000 + "."
    talks = spark.createDataFrame([(1, 0, "user", long), (1, 0, "user", long), (1, 1, "assistant", long)],
                                  "conv_id long, turn long, role string, text string")
    assert D.summaries(D.repair(talks)).first().audit == "KDK"
