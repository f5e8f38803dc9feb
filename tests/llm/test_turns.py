"""Conversation repair against a search over all cheap edits; all turns are made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from rivulet.llm import turns


def plain_repair(conversation: list[tuple]) -> tuple:
    """(cost, edits, repaired lines) by a best-first search over whole edit strings: least cost, then least string."""
    seen, graded = set(), []
    for _, role, text in conversation:
        ink = text.strip(" \t\n\x0b\f\r")
        graded.append((role, text, not ink or (role, text) in seen, bool(ink) and ink[-1] not in ".!?"))
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, edits, at, roles, lines = heapq.heappop(heap)
        if at == len(graded) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits, lines
        state = (at, roles[-1:])
        if state in done or not re.fullmatch("s?(ua)*u?", roles):
            continue
        done.add(state)
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 5, edits + "I", at, roles + role[0], (*lines, f"{role}:")))
        if at < len(graded):
            role, text, must_go, cut = graded[at]
            heapq.heappush(heap, (cost + 2, edits + "D", at + 1, roles, lines))
            if not must_go:
                if role:
                    heapq.heappush(heap, (cost + 5 * cut, edits + "K", at + 1, roles + role[0], (*lines, f"{role}:{text}")))
                for new in ("user", "assistant"):
                    heapq.heappush(heap, (cost + 1 + 5 * cut, edits + "R", at + 1, roles + new[0], (*lines, f"{new}:{text}")))
    raise AssertionError("no repair")


def ordered(conversation: list[tuple]) -> list[tuple]:
    return sorted(((t, r or "", x or "") for t, r, x in conversation), key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))


@pytest.fixture(scope="module")
def conversations() -> dict[int, list[tuple]]:
    rng = random.Random(3)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    texts = ["Yes.", "No!", "Why?", "cut off", "", " \t\n", None, "Ünï. ", "a.\x1c", "b\n\n?"]
    found = {i: [(rng.choice([None, *range(9)]) if i % 7 == 0 else t + t // 4, rng.choice(roles), f"{rng.choice(texts) or ''}"
                  if rng.random() < 0.5 else f"Turn {t}.") for t in range(rng.randrange(1, 12))] for i in range(150)}
    found[900] = [(t, rng.choice(roles[:5]), f"Turn {t % 90}{rng.choice('...x')}") for t in range(200)]
    return found


@pytest.fixture(scope="module")
def table(spark, conversations):
    rows = [(i, *turn, "extra", 0) for i, c in conversations.items() for turn in c]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, whole string, place int")


def test_reports_equal_a_plain_search(conversations, table):
    got = {r.conv_id: r for r in turns.conversation_report(table).collect()}
    assert got.keys() == conversations.keys()
    for i, conversation in conversations.items():
        rows = ordered(conversation)
        cost, edits, lines = plain_repair(rows)
        assert (got[i].cost, got[i].audit) == (cost, edits), rows
        assert got[i].repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        numbers = {t for t, *_ in rows if t is not None}
        assert got[i].gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        pairs = [a[1][:1] + b[1][:1] if a[1] and b[1] else "" for a, b in zip(rows, rows[1:])]
        assert got[i].illegal == sum(p not in ("su", "ua", "au") for p in pairs)
        blank = [not x.strip(" \t\n\x0b\f\r") for *_, x in rows]
        again = [row[1:] in [r[1:] for r in rows[:k]] and not blank[k] for k, row in enumerate(rows)]
        assert (got[i].blank, got[i].duplicate) == (sum(blank), sum(again))


def test_repaired_turns_make_the_reported_text(table):
    reports = {r.conv_id: r for r in turns.conversation_report(table).collect()}
    lines = {i: [] for i in reports}
    for row in turns.repaired_turns(table).orderBy("conv_id", "turn").collect():
        assert row.turn == len(lines[row.conv_id])
        lines[row.conv_id].append(f"{row.role}:{row.text}")
    for i, report in reports.items():
        assert report.repaired_sha256 == hashlib.sha256("\n".join(lines[i]).encode()).hexdigest()


@pytest.mark.parametrize("section", [1, 2, 5])
def test_sections_do_not_change_the_edits(monkeypatch, section):
    rng = random.Random(section)
    cases = ["".join(rng.choice("suuaaUA-_x") for _ in range(rng.randrange(0, 40))) for _ in range(200)]
    whole = [turns.cheapest_edits(c) for c in cases]
    monkeypatch.setattr(turns, "SECTION_TURNS", section)
    assert [turns.cheapest_edits(c) for c in cases] == whole


def test_time_grows_with_the_length_only():
    cost, edits = turns.cheapest_edits("uaUAu" * 2_000)
    assert len(edits) >= 10_000 and cost == 11_000


def test_no_turns(table):
    assert turns.conversation_report(table.limit(0)).count() == 0
    assert turns.cheapest_edits("") == (0, "")
