"""Live replies in chunks: any cut, order and restart gives the lines of the whole reply."""

from __future__ import annotations

import datetime as dt
import random
import re

import pandas as pd
from rivulet.streaming.live import Reply

START = dt.datetime(2024, 3, 1, tzinfo=dt.UTC)
SCHEMA = "connection_id BIGINT, feed STRING, chunk_no BIGINT, received_at TIMESTAMP, data BINARY"


def whole_lines(chunks: list[tuple[int, dt.datetime, bytes]]) -> list[tuple[int, dt.datetime, str]]:
    """Lines of one reply from its chunks joined first: (line number, second, text)."""
    known, joined = {c: (at, data) for c, at, data in chunks}, []
    ended = None
    for number in range(len(known)):
        if number not in known:
            break
        at, data = known[number]
        if not data:
            ended = at
            break
        joined += [(at, byte) for byte in data]
    data = bytes(b for _, b in joined)
    skip = 3 if data.startswith(b"\xef\xbb\xbf") else 0
    lines, start = [], skip
    for end in re.finditer(rb"\r\n|\r|\n", data):
        lines.append((data[start:end.start()], joined[end.start()][0]))
        start = end.end()
    if ended is not None and start < len(data):
        lines.append((data[start:], ended))
    return [(i + 1, at.replace(microsecond=0), line.decode("utf-8", "replace")) for i, (line, at) in enumerate(lines)]


def cut(rng: random.Random, data: bytes, ends: bool) -> list[tuple[int, dt.datetime, bytes]]:
    """``data`` cut at random places, characters and line ends included."""
    places = sorted({0, len(data), *(rng.randrange(1, len(data)) for _ in range(9))})
    parts = [data[a:b] for a, b in zip(places, places[1:])] + [b""] * ends
    return [(i, START + dt.timedelta(seconds=0.7 * i), part) for i, part in enumerate(parts)]


def replies() -> dict[tuple[str, int], list[tuple]]:
    """Made-up replies with a byte-order mark, all line ends, ill-formed bytes and characters of several bytes."""
    rng = random.Random(8)
    bodies = ["﻿é\r\nb\r\r\n\n\U0001f600 c".encode(), b"\xff\xe2\x82\r\n\xe2\x82", "a\r\nb\r\n".encode(), "no end".encode(),
              "﻿\nx\n".encode(), b"\r\n" * 8, "ü\r".encode() * 9]
    found = {("f", i): cut(rng, body, i % 3 > 0) for i, body in enumerate(bodies * 4)}
    found["", 1] = cut(rng, b"one\ntwo", True) + [(20, START, b"late\n")]
    found["f", 90] = [c for c in cut(rng, bodies[0] * 3, True) if c[0] != 4]  # a chunk that never came
    found["f", 91] = [(0, START, b"\xef\xbb\xbf"), (1, START, b"")]
    return found


def test_chunks_in_any_order_give_the_lines_of_the_reply():
    for seed, chunks in enumerate(replies().values()):
        shuffled = chunks + chunks[:2]
        random.Random(seed).shuffle(shuffled)
        reply = Reply()
        lines = [line for c, at, data in shuffled for line in reply.receive(c, int(at.timestamp()), data)]
        assert lines == [(n, int(at.timestamp()), text) for n, at, text in whole_lines(chunks)]
