"""Repairing the turn structure of conversations at the least cost.

Training needs conversations of the form: an optional system message, then user and assistant
in turn. Damaged ones have blank, repeated or cut-off messages, wrong roles and missing turns.
Each message is kept, given another role or deleted, and empty messages are inserted, so that
the roles come out in order and the edits cost as little as possible.

A Viterbi search finds these edits while the messages stream by. It follows one best way to
each of four states (nothing yet, after system, after user, after assistant). The ways share
their beginnings in a tree of back pointers whose nodes count the ways through them. As soon as
all ways go through one node, everything before it is decided and handed out, so memory holds
only the part of a conversation that is still open. Ways of equal cost are told apart by
their whole open parts, whose order is brought up to date with every message. Where two ways
stay equal to the end, as among messages that all have one role, that part is a long one.

A conversation's messages depend on each other from first to last, so one task reads them in
order; it never holds them together, and its size is not bounded by memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
# Added for a message that stays although it breaks off.
CUT_OFF_COST = 3
SPACES = " \t\n\v\f\r"
ENDS = ".!?"

START, SYSTEM, USER, ASSISTANT = range(4)
# The role an inserted or renamed message takes in each state, and where it leads.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
NAMES = {USER: "user", ASSISTANT: "assistant"}
# Where a message's own role leads, by its initial.
OWN = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
COMPLETE = (START, ASSISTANT)

FAULTS = ("blank", "duplicate", "truncated")
EDITS = "conv_id long, step long, edit string, turn long, fault string, old_role string, role string, text string"


class Node:
    """One edit on the best way to some state; ``ways`` counts the nodes and states it leads to."""

    __slots__ = ("parent", "edit", "role", "message", "ways")

    def __init__(self, parent: Node | None, edit: str = "", role: str | None = None, message: tuple | None = None):
        self.parent, self.edit, self.role, self.message, self.ways = parent, edit, role, message, 0
        if parent is not None:
            parent.ways += 1


def release(node: Node | None) -> None:
    """Take one way from ``node``, and free the branch that only this way used."""
    while node is not None:
        node.ways -= 1
        if node.ways:
            return
        parent, node.parent = node.parent, None
        node = parent


class Repair:
    """The search over one conversation.

    ``best`` holds, for each state, the way to it: its cost, the place of its edits before the
    last message among those of all ways, its edits since, and its node. Comparing these in
    order compares the ways' costs and then their whole lists of edits.
    """

    def __init__(self) -> None:
        self.root = Node(None)
        self.root.ways = 1
        self.best = self._with_inserts({START: (0, 0, "", self.root)})

    @staticmethod
    def _offer(best: dict, state: int, way: tuple) -> bool:
        """Take a way to ``state`` if it is the cheapest or, among such, the first by its edits."""
        node = way[3]
        node.ways += 1
        if state in best:
            if way[:3] >= best[state][:3]:
                release(node)
                return False
            release(best[state][3])
        best[state] = way
        return True

    def _with_inserts(self, best: dict) -> dict:
        """Also the ways that go on with inserted messages; without those that cannot win."""
        waiting = sorted(best, key=lambda s: best[s][0])
        while waiting:
            cost, place, since, node = best[state := waiting.pop(0)]
            cost, to = cost + COST[INSERT], NEXT[state]
            if to not in best or cost <= best[to][0]:
                if self._offer(best, to, (cost, place, since + INSERT, Node(node, INSERT, NAMES[to]))):
                    waiting.append(to)
        # What follows a system message may also follow an assistant. So may what follows the
        # start, but for a system message, which would have to be deleted.
        rival = best[ASSISTANT]
        if SYSTEM in best and best[SYSTEM][:3] > rival[:3]:
            release(best.pop(SYSTEM)[3])
        if START in best and best[START][0] > rival[0] + COST[DELETE] - COST[KEEP]:
            release(best.pop(START)[3])
        return best

    def add(self, message: tuple, role: str, fault: str | None) -> Iterator[Node]:
        """Take in the next message and hand out the edits decided by it."""
        new: dict[int, tuple] = {}
        more = CUT_OFF_COST if fault == "truncated" else 0
        for state, (cost, place, since, node) in self.best.items():
            choices = [(DELETE, state, None, 0)]
            if fault not in ("blank", "duplicate"):
                choices.append((REROLE, NEXT[state], NAMES[NEXT[state]], more))
                if (state, role[:1]) in OWN:
                    choices.append((KEEP, OWN[state, role[:1]], role, more))
            for edit, to, new_role, extra in choices:
                self._offer(new, to, (cost + COST[edit] + extra, place, since + edit, Node(node, edit, new_role, message)))
        order = sorted(way[1:3] for way in new.values())
        new = {state: (cost, order.index((place, since)), "", node) for state, (cost, place, since, node) in new.items()}
        return self._replace(self._with_inserts(new))

    def finish(self) -> Iterator[Node]:
        """The remaining edits, of the best way that ends after an assistant or with nothing."""
        state = min((s for s in COMPLETE if s in self.best), key=lambda s: self.best[s][:3])
        self.best[state][3].ways += 1
        return self._replace({state: self.best[state]})

    def _replace(self, best: dict) -> Iterator[Node]:
        for way in self.best.values():
            release(way[3])
        self.best = best
        return self._decided()

    def _decided(self) -> Iterator[Node]:
        """Move the root up to where the ways part, handing out the edits passed."""
        ends = {id(way[3]) for way in self.best.values()}
        if self.root.ways > 1 or id(self.root) in ends:
            return
        way, node = [], next(iter(self.best.values()))[3]
        while node is not self.root:
            way.append(node)
            node = node.parent
        while way and self.root.ways == 1 and id(self.root) not in ends:
            self.root = way.pop()
            self.root.parent = None
            yield self.root


def fault_of(text: str, seen: bool) -> str | None:
    """A message's first fault; ``seen`` tells that an equal one came before."""
    text = text.rstrip(SPACES)
    if not text:
        return "blank"
    return "duplicate" if seen else None if text[-1] in ENDS else "truncated"


def repaired(messages: Iterable[tuple]) -> Iterator[tuple]:
    """The edits of one conversation as rows of ``EDITS``.

    ``messages`` are (conv_id, turn, role, text, seen) in order.
    """
    search, step, conv_id = Repair(), 0, None

    def rows(nodes):
        nonlocal step
        for node in nodes:
            turn, old_role, text, fault = node.message or (None, None, "", None)
            yield conv_id, step, node.edit, turn, fault, old_role, node.role, text if node.role else None
            step += 1

    for conv_id, turn, role, text, seen in messages:
        fault = fault_of(text, seen)
        yield from rows(search.add((turn, role, text, fault), role, fault))
    yield from rows(search.finish())


def _in_order(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of Arrow batches one by one."""
    for batch in batches:
        for row in zip(*batch.columns):
            yield tuple(x.as_py() for x in row)


def _batches(rows: Iterable[tuple], schema: pa.Schema, chars: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of about ``chars`` characters of text."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 50 + sum(len(x) for x in row if isinstance(x, str))
        if size > chars:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _schema(fields: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "string": pa.string()}
    return pa.schema([(name, kinds[kind]) for name, kind in map(str.split, fields.split(", "))])


def repair(conversations: DataFrame) -> DataFrame:
    """Every edit of every conversation, in order: the repaired messages and the deleted ones.

    Takes rows of ``conv_id``, ``turn``, ``role`` and ``text``. A conversation's rows are read by
    turn, those without one first, equal turns by role and text. Null roles and texts count as
    one space. Rows without ``conv_id`` form one conversation. Other columns are not carried along.

    Columns: ``conv_id``; ``step``, the edit's place from 0; ``edit``: K keep, R other role,
    D delete, I insert; the message's ``turn``, ``fault`` and ``old_role``, null if inserted;
    its new ``role`` and ``text``, null if deleted. A conversation's rows lie together, in order.
    """
    rows = conversations.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"),
                                F.coalesce("text", F.lit(" ")).alias("text"))
    order = ("turn", "role", "text")
    # One shuffle by conversation serves both orders: equal messages together, then by turn.
    equal = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    ready = (rows.repartition("conv_id").withColumn("seen", F.row_number().over(equal) > 1)
             .sortWithinPartitions("conv_id", *order))
    schema = _schema(EDITS)

    def edits(batches):
        for _, messages in groupby(_in_order(batches), key=lambda r: r[0]):
            yield from repaired(messages)

    return ready.mapInArrow(lambda batches: _batches(edits(batches), schema), EDITS)


SUMMARY = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
           "audit string, repaired_sha256 string")


def summary(edits: Iterable[tuple]) -> tuple:
    """One conversation's edits as a row of ``SUMMARY``, holding one message at a time."""
    faults, audit, digest = dict.fromkeys(FAULTS, 0), [], hashlib.sha256()
    turns = first = last = None
    illegal = cost = written = 0
    before = None
    for conv_id, _, edit, turn, fault, old_role, role, text in edits:
        audit.append(edit)
        cost += COST[edit] + (CUT_OFF_COST if fault == "truncated" and edit != DELETE else 0)
        if fault:
            faults[fault] += 1
        if old_role is not None:
            illegal += before is not None and before[:1] + old_role[:1] not in ("su", "ua", "au")
            before = old_role
        if turn is not None and turn != last:
            first, last, turns = turn if first is None else first, turn, (turns or 0) + 1
        if role is not None:
            digest.update(b"\n" * (written > 0) + f"{role}:{text}".encode())
            written += 1
    gaps = last - first + 1 - turns if turns else 0
    return conv_id, gaps, *faults.values(), illegal, cost, "".join(audit), digest.hexdigest()


def summaries(edits: DataFrame) -> DataFrame:
    """One row per conversation over the rows of ``repair``, as they come from it.

    ``gaps``, turns missing between the first and the last; ``blank``, ``duplicate`` and
    ``truncated`` messages; ``illegal``, neighbors whose roles may not follow each other;
    ``cost``; ``audit``, the edits' letters in order; ``repaired_sha256``, a digest of the
    repaired messages as lines of role and text.
    """
    schema = _schema(SUMMARY)

    def rows(batches):
        for _, group in groupby(_in_order(batches), key=lambda r: r[0]):
            yield summary(group)

    return edits.mapInArrow(lambda batches: _batches(rows(batches), schema), SUMMARY)
