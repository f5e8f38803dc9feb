"""Live HTTP replies, received chunk by chunk, into lines: unfinished lines wait in the stream's state."""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rivulet.functions.time import epoch_seconds

LINE_SCHEMA = "feed STRING, connection_id BIGINT, line_no BIGINT, timestamp TIMESTAMP, rsvp STRING"
_STATE = "next_chunk BIGINT, lines BIGINT, after_cr BOOLEAN, ended BOOLEAN, rest BINARY, early BINARY"
_BOM = b"\xef\xbb\xbf"
_LINE_END = re.compile(rb"\r\n?|\n")


@dataclass
class Reply:
    """What is known of one reply: how far it is framed, its unfinished line, and chunks that came too early."""

    next_chunk: int = 0
    lines: int = 0
    after_cr: bool = False
    ended: bool = False
    rest: list[bytes] = field(default_factory=list)
    early: dict[int, tuple[int, bytes]] = field(default_factory=dict)

    def receive(self, chunk_no: int, second: int, data: bytes) -> Iterator[tuple[int, int, str]]:
        """Take one chunk and yield the lines (number, second, text) that are complete with it.

        A chunk that came before counts once, and one behind a missing chunk waits for that.
        """
        if self.ended or chunk_no < self.next_chunk:
            return
        self.early.setdefault(chunk_no, (second, data))
        while self.next_chunk in self.early and not self.ended:
            second, data = self.early.pop(self.next_chunk)
            self.next_chunk += 1
            yield from self._frame(second, data)
        if self.ended:
            self.early.clear()

    def _frame(self, second: int, data: bytes) -> Iterator[tuple[int, int, str]]:
        if not data:  # the end of the reply, and of a last line without a line end
            self.ended = True
            if any(self.rest) and (last := self._text()) is not None:
                yield self.lines, second, last
            return
        start = 1 if self.after_cr and data[:1] == b"\n" else 0  # the CR has ended the line
        self.after_cr = data.endswith(b"\r")
        for end in _LINE_END.finditer(data, start):
            self.rest.append(data[start:end.start()])
            text = self._text(ended=True)
            yield self.lines, second, text
            start = end.end()
        self.rest.append(data[start:])

    def _text(self, ended: bool = False) -> str | None:
        """The line in ``rest`` decoded; None for a last line that holds nothing but the byte-order mark."""
        line = b"".join(self.rest)
        self.rest = []
        if not self.lines:
            line = line.removeprefix(_BOM)
            if not line and not ended:
                return None
        self.lines += 1
        return line.decode("utf-8", "replace")


def _frame_reply(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    reply = Reply()
    if state.exists:
        *known, rest, early = state.get
        reply = Reply(*known, [bytes(rest)], pickle.loads(bytes(early)))
    for chunks in batches:
        chunks = chunks.sort_values("chunk_no")  # mostly in order already; what is not waits in the reply
        lines = [line for row in zip(chunks["chunk_no"].tolist(), chunks["second"].tolist(), chunks["data"])
                 for line in reply.receive(row[0], row[1], bytes(row[2]))]
        if lines:
            numbers, seconds, texts = zip(*lines)
            yield pd.DataFrame({"feed": key[0], "connection_id": key[1], "line_no": numbers, "second": seconds, "rsvp": texts})
    state.update((reply.next_chunk, reply.lines, reply.after_cr, reply.ended, b"".join(reply.rest), pickle.dumps(reply.early)))


def live_lines(chunks: DataFrame) -> DataFrame:
    """Frame a stream of reply chunks (``feed, connection_id, chunk_no, received_at, data``) into stamped lines.

    The chunks of one reply are joined in the order of ``chunk_no``, from 0, and framed and decoded as in
    :func:`rivulet.functions.text.frame_lines`.  A line carries the second in which the chunk with its line end was received.  An
    empty chunk ends the reply and its last line; nothing after it counts.  A reply may stay silent for any time:
    its state (the unfinished line, and chunks received before their turn) is kept until it ends, then only a mark that it has.

    One reply is framed by one task at a time.  Limit the files of a micro-batch where a reply sends more than a task can hold.
    """
    rows = chunks.select("feed", "connection_id", "chunk_no", epoch_seconds(F.col("received_at")).alias("second"), "data")
    lines = rows.groupBy("feed", "connection_id").applyInPandasWithState(
        _frame_reply, "feed STRING, connection_id BIGINT, line_no BIGINT, second BIGINT, rsvp STRING",
        _STATE, "append", GroupStateTimeout.NoTimeout)
    return lines.select("feed", "connection_id", "line_no", F.timestamp_seconds("second").alias("timestamp"), "rsvp")
