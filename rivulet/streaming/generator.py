"""Streaming runs of the ``random_alpha`` generator for the feeds of the registry."""

from __future__ import annotations

import ast
import json
import time
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rivulet.operators.generator import DEFAULT_ROWS_PER_SECOND, length_option_problem
from rivulet.sources import register_sources


# Most generator feeds one source serves; their settings travel in the source's options.  More feeds get more sources.
MAX_GENERATOR_FEEDS = 10_000


def generator_specs(feeds: DataFrame) -> list[Row]:
    """The accepted generator feeds' settings.

    The registry holds one row per feed, so this is a short list on the driver; it
    only parameterizes the sources, whose rows are made by executor tasks.
    """
    gens = feeds.where((F.col("kind") == "generated") & length_option_problem(F.col("len_option")).isNull())
    specs = gens.select("feed", "len_option", "value_seed", "rows_per_second", "num_rows",
                        F.unix_micros("start_at").alias("start_micros"))
    return specs.orderBy("feed").collect()  # in order, so that a restarted stream finds the same groups


def spec_groups(specs: list[Row]) -> list[list[Row]]:
    """The settings in groups that one source can serve; no settings are one empty group."""
    return [specs[i:i + MAX_GENERATOR_FEEDS] for i in range(0, max(1, len(specs)), MAX_GENERATOR_FEEDS)]


def run_options(specs: list[Row], length: int | None = None, bounded: bool = True) -> list[dict]:
    """The ``feeds`` option of ``random_alpha`` for these registry rows."""
    runs = []
    for spec in specs:
        rate = spec["rows_per_second"] or DEFAULT_ROWS_PER_SECOND
        run = {"feed": spec["feed"], "len": length if length is not None else int(spec["len_option"]),
               "seed": spec["value_seed"] or 0, "rowsPerSecond": rate}
        if bounded:
            run["numRows"] = spec["num_rows"] or 0
            run["startMicros"] = spec["start_micros"]
        runs.append(run)
    return runs


def generator_stream(spark: SparkSession, specs: list[Row], length: int | None = None, bounded: bool = True,
                     pace_from_ms: int | None = None, run_seconds: float | None = None,
                     partitions: int = 8) -> DataFrame:
    """A ``random_alpha`` stream making every listed feed's rows: ``feed, row_id, timestamp, value``.

    ``length`` overrides each feed's own ``len``.  A bounded run with ``pace_from_ms``
    and ``run_seconds`` is released over about that many seconds from that instant.
    """
    register_sources(spark)
    options = {"rowId": "true", "numPartitions": str(partitions)}
    if bounded and pace_from_ms is not None and run_seconds:
        # One release pace for all feeds: the slowest feed finishes in about run_seconds.
        slowest = max((s["num_rows"] or 0) / (s["rows_per_second"] or DEFAULT_ROWS_PER_SECOND) for s in specs)
        options |= {"paceFrom": str(pace_from_ms), "speedup": str(max(1.0, slowest / run_seconds))}
    streams = [spark.readStream.format("random_alpha").options(**options)
               .option("feeds", json.dumps(run_options(group, length, bounded))).load() for group in spec_groups(specs)]
    return reduce(DataFrame.union, streams).select("feed", "row_id", "timestamp", "value")


def run_generators_with_restart(spark: SparkSession, feeds: DataFrame, path: str, checkpoint: str,
                                run_seconds: float = 4.0) -> int:
    """Run every accepted generator feed's bounded stream into a Parquet sink, stopping once.

    The first run is stopped right after its first micro-batch with rows; the
    second starts on the same checkpoint with the same options and runs to the
    end.  Offsets come from the row count and a fixed release instant, never from
    in-memory counters, so they do not move back across the restart.  Returns the
    number of micro-batches with rows over both runs.
    """
    specs = [s for s in generator_specs(feeds) if (s["num_rows"] or 0) > 0]
    if not specs:
        return 0
    anchor = int(time.time() * 1000)

    def start(trigger):
        stream = generator_stream(spark, specs, pace_from_ms=anchor, run_seconds=run_seconds)
        return (stream.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
                .trigger(**trigger).start())

    first = start({"processingTime": "200 milliseconds"})
    while not [p for p in first.recentProgress if p.numInputRows > 0] and first.isActive:
        first.awaitTermination(0.1)
    first.stop()
    batches = len([p for p in first.recentProgress if p.numInputRows > 0])
    # Resume on the same checkpoint and run until every feed's offset reaches its row
    # count.  (An available-now trigger is not used here: after a stop that left a planned
    # batch uncommitted, it re-runs that batch and ends there.)
    second = start({"processingTime": "200 milliseconds"})
    wanted = {s["feed"]: s["num_rows"] for s in specs}
    while second.isActive and not _reached(second, wanted):
        second.awaitTermination(0.2)
    second.stop()
    for q in (first, second):
        if q.exception() is not None:
            raise q.exception()
    if not _reached(second, wanted):
        raise RuntimeError("the generator streams ended before their row counts")
    return batches + len([p for p in second.recentProgress if p.numInputRows > 0])


def _reached(query: StreamingQuery, wanted: dict[str, int]) -> bool:
    """Whether the last committed batch of ``query`` ends at ``wanted`` rows for every feed."""
    progress = query.lastProgress
    if not progress or not progress.get("sources"):
        return False
    rows: dict = {}
    for source in progress["sources"]:
        end = source.get("endOffset")
        if isinstance(end, str):
            try:
                end = json.loads(end)
            except ValueError:
                end = ast.literal_eval(end)
        rows |= (end or {}).get("rows", {})
    return all(int(rows.get(feed, -1)) >= n for feed, n in wanted.items())


def start_generators(spark: SparkSession, feeds: DataFrame, sink: str, path: str | None = None,
                     checkpoint: str | None = None, length: int | None = None,
                     options: dict | None = None) -> StreamingQuery:
    """Start every accepted generator feed's endless stream into ``sink``, a file format such as ``parquet``."""
    stream = generator_stream(spark, generator_specs(feeds), length=length, bounded=False)
    writer = stream.writeStream.format(sink).options(**(options or {}))
    if path:
        writer = writer.option("path", path)
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return writer.trigger(processingTime="1 second").start()
