"""Repair of conversations by their cheapest edits.

The turns of a conversation and the role written last make a lattice: its nodes are places in the conversation, its
arcs are edits with their costs.  An auction finds the shortest way through it.  Every node has a price that never
exceeds the cost of the way from there to the end.  A path grows along the cheapest arc as long as the price of its last
node covers that arc; else the price goes up and the path gives the node back.  On the arcs of all
cheapest ways the price then falls by exactly their cost, and the least string of edits is read off those.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
SECTION_TURNS = 8  # turns whose prices are settled together
SHORT_TURNS, REMEMBERED = 32, 50_000  # conversations of one shape are solved once while they are short

# What was written last.  A conversation may end after nothing or after an assistant's turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_NAMES = {USER: "user", ASSISTANT: "assistant"}
_INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
_SPACES = " \t\n\x0b\f\r"

Node = tuple[int, int]


def _arcs(turns: str, node: Node) -> list[tuple[str, int, Node]]:
    """The edits possible at ``node``, in the order of their initials: initial, cost and next node."""
    at, last = node
    after = _NEXT[last]
    insert = ("I", INSERT, (at, after))
    if at == len(turns):
        return [("", 0, (at + 1, NOTHING)), insert] if last in (NOTHING, ASSISTANT) else [insert]
    turn = turns[at]
    arcs = [("D", DELETE, (at + 1, last)), insert]
    if turn != "x":
        extra = 0 if turn.islower() or turn == "-" else TRUNCATED
        role = _INITIALS.get(turn.lower())
        if role == after or role == SYSTEM and last == NOTHING:
            arcs.append(("K", extra, (at + 1, role)))
        arcs.append(("R", REROLE + extra, (at + 1, after)))
    return arcs


def _settle(turns: str, start: int, until: int, border: dict[Node, int]) -> dict[Node, int]:
    """Prices of the section from turn ``start``; those of its first nodes are the costs of their cheapest ways.

    ``border`` holds such costs for the nodes of turn ``until``, where a path may therefore end.
    """
    prices = dict(border)
    for first in ((start, last) for last in _NEXT):
        path = [first]
        while path[-1][0] < until:
            node = path[-1]
            cost, following = min((cost + prices.get(n, 0), n) for _, cost, n in _arcs(turns, node))
            if prices.get(node, 0) < cost:
                prices[node] = cost
                if node != first:
                    path.pop()
            else:
                path.append(following)
    return prices


def _trace(turns: str, node: Node, until: int, prices: dict[Node, int]) -> tuple[str, Node]:
    """The least string of edits on a cheapest way from ``node`` to turn ``until``, and the node it leads to."""
    path, edits, dead = [node], [], set()
    while path[-1][0] < until:
        for edit, cost, following in _arcs(turns, path[-1]):
            if following not in dead and prices.get(path[-1], 0) == cost + prices.get(following, 0):
                path.append(following)
                edits.append(edit)
                break
        else:  # the price of this node never had to rise to its true cost: no cheapest way leads through it
            dead.add(path.pop())
            edits.pop()
    return "".join(edits), path[-1]


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and initials of the cheapest edits that give ``turns`` legal roles; of equally cheap ones the least string.

    ``turns`` has a letter for each turn: ``s``, ``u`` or ``a`` by its role, ``-`` for any other role, the capital (or ``_``)
    if its text is cut off, ``x`` if it has to go.  Sections are settled from the last to the first and only the prices
    between them are kept; the time and memory grow with the number of turns.
    """
    edges = [*range(0, max(1, len(turns)), SECTION_TURNS), len(turns) + 1]
    sections = list(zip(edges[:-1], edges[1:]))
    borders: dict[int, dict[Node, int]] = {len(turns) + 1: {}}
    common = 0
    for start, until in reversed(sections):
        prices = _settle(turns, start, until, borders[until])
        costs = {(start, last): prices.get((start, last), 0) for last in _NEXT}
        least = min(costs.values())  # what all ways have in common need not be bid up again
        borders[start] = {node: cost - least for node, cost in costs.items()}
        common += least
    node, edits = (0, NOTHING), []
    for start, until in sections:
        if start:  # those of the first section are at hand
            prices = _settle(turns, start, until, borders[until])
        part, node = _trace(turns, node, until, prices)
        edits.append(part)
    return common + borders[0][0, NOTHING], "".join(edits)


def _written(edits: str, turns: Iterable[tuple[str, str]]) -> Iterator[tuple[str, str | None, str | None]]:
    """Apply the edits to (role, text) pairs: each edit with the turn it writes, if any."""
    last, turns = NOTHING, iter(turns)
    for edit in edits:
        role, text = (None, "") if edit == "I" else next(turns)
        if edit == "D":
            yield edit, None, None
            continue
        last = SYSTEM if edit == "K" and role[0] == "s" else _NEXT[last]
        yield edit, role if edit == "K" else _NAMES[last], text


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Of each conversation its id, its report and the iterator over its edits; the latter has to be used up first."""
    columns = ["conv_id", "whole", "turn", "initial", "fault", "role", "text"]
    rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in columns)))
    known: dict[str, tuple[int, str]] = {}
    for conv_id, both in groupby(rows, itemgetter(0)):
        halves = groupby(both, itemgetter(1))
        faults, illegal, before, letters, numbers = Counter(), 0, None, [], []
        for _, _, turn, initial, fault, *_ in next(halves)[1]:
            faults[fault] += 1
            illegal += before is not None and before + initial not in ("su", "ua", "au")
            before = initial
            letters.append("x" if fault in ("blank", "duplicate") else initial if fault is None
                           else "_" if initial == "-" else initial.upper())
            if turn is not None:  # in ascending order: the first, the latest and how many there are
                numbers = [numbers[0], turn, numbers[2] + (turn != numbers[1])] if numbers else [turn, turn, 1]
        turns = "".join(letters)
        cost, edits = known.get(turns) or cheapest_edits(turns)
        if len(turns) <= SHORT_TURNS and len(known) < REMEMBERED:
            known[turns] = cost, edits
        gaps = numbers[1] - numbers[0] + 1 - numbers[2] if numbers else 0
        report = (gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, edits)
        yield conv_id, report, _written(edits, (row[5:] for row in next(halves)[1]))


_REPORT = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for conv_id, report, written in _conversations(batches):
        digest, mark = hashlib.sha256(), ""
        for _, role, text in written:
            if role is not None:
                digest.update(f"{mark}{role}:{text}".encode())
                mark = "\n"
        yield conv_id, *report, digest.hexdigest()


def _turns(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for conv_id, _, written in _conversations(batches):
        kept = ((edit, role, text) for edit, role, text in written if role is not None)
        yield from ((conv_id, place, role, text, edit) for place, (edit, role, text) in enumerate(kept))


def _in_batches(rows, schema: pa.Schema, size: int = 1_000):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = rows(batches)
        while part := list(islice(found, size)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)
    return run


def _graded(conversations: DataFrame) -> DataFrame:
    """Turns with their faults, each conversation in order in one partition: first without, then with its texts."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))
    rows = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role, text)
    by_turn = F.col("turn").asc_nulls_first()
    rows = rows.withColumn("copy", F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(by_turn)))
    rows = rows.withColumn("place", F.row_number().over(Window.partitionBy("conv_id").orderBy(by_turn, "role", "text", "copy")))
    ink = F.rtrim("text", F.lit(_SPACES))
    fault = (F.when(ink == "", "blank").when(F.col("copy") > 1, "duplicate")
             .when(~F.substring(ink, -1, 1).isin(".", "!", "?"), "truncated"))
    initial = F.substring("role", 1, 1)
    return (rows.select("conv_id", F.explode(F.array(F.lit(False), F.lit(True))).alias("whole"), "place", "turn",
                        F.when(initial.isin(*_INITIALS), initial).otherwise("-").alias("initial"), fault.alias("fault"),
                        *(F.when(F.col("whole"), F.col(c)).alias(c) for c in ("role", "text")))
            .sortWithinPartitions("conv_id", "whole", "place"))


def conversation_report(conversations: DataFrame) -> DataFrame:
    """Return per conversation its faults, the cheapest repair and a digest of the repaired text.

    ``conversations`` has ``conv_id, turn, role, text``.  Turns count in the order of ``turn``, nulls first, then role and text.  A
    turn's first fault counts: ``blank`` (white space only), ``duplicate`` (the same role and text came earlier) or
    ``truncated`` (does not end in ``.``, ``!`` or ``?``).  ``gaps`` counts the missing numbers between the first and the last
    turn, ``illegal`` the neighbours whose roles may not follow each other.

    Legal roles are an optional system turn, then user and assistant in turn, ending with the assistant; or no turn at all.
    ``audit`` has the initials of the edits: Keep (free), Rerole to user or assistant (1), Delete (2, a must for
    blank and duplicate turns) and Insert an empty turn (5); a truncated turn that is not deleted costs 5 more.

    A null role or text counts as empty, an empty role is none that may stay, and turns without a ``conv_id`` make one
    conversation.  A conversation is read by one task, because its digest covers the text in order; that task keeps
    a few bytes for each turn and never the texts.
    """
    schema = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in _REPORT[:-2]), *((c, pa.string()) for c in _REPORT[-2:])])
    return _graded(conversations).mapInArrow(
        _in_batches(_reports, schema),
        "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")


def repaired_turns(conversations: DataFrame) -> DataFrame:
    """The turns that the cheapest repair leaves or writes: ``conv_id, turn`` (from 0, gapless), ``role, text, edit``.

    Takes the table that ``conversation_report`` takes, with the same order, costs and treatment of odd rows.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("edit", pa.string())])
    return _graded(conversations).mapInArrow(_in_batches(_turns, schema), "conv_id long, turn long, role string, text string, edit string")
