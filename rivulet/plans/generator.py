"""Bounded runs of the random record generator, one per generator feed of the registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

import json
from functools import reduce

from rivulet.operators.generator import generated_rows, validate_generators
from rivulet.sinks.console import preview
from rivulet.sources import register_sources
from rivulet.session import run_dir
from rivulet.sources.tables import read_table
from rivulet.streaming.archive import await_batches
from rivulet.streaming.generator import (
    generator_specs,
    generator_stream,
    run_options,
    run_generators_with_restart,
    spec_groups,
    start_generators,
)


def generator_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every accepted generator feed's bounded, seeded run, read through the ``random_alpha`` source.

    Feeds whose ``len`` option the source would refuse give no rows (see
    :func:`generator_option_checks`).  One source makes the rows of up to 10,000 feeds, in slices
    of about 100,000 rows per task.
    """
    specs = [s for s in generator_specs(read_table(spark, base_dir, "feeds")) if (s["num_rows"] or 0) > 0]
    if not specs:
        return generated_rows(read_table(spark, base_dir, "feeds"))
    total = sum(s["num_rows"] for s in specs)
    register_sources(spark)
    groups = spec_groups(specs)
    parts = max(8, -(-total // (100_000 * len(groups))))
    runs = [spark.read.format("random_alpha").option("feeds", json.dumps(run_options(group)))
            .option("rowId", "true").option("numPartitions", str(parts)).load() for group in groups]
    return reduce(DataFrame.union, runs).select("feed", "row_id", "timestamp", "value")


GENERATOR_RUNS_SQL = """
WITH g AS (
  SELECT feed, value_seed, CAST(len_option AS INT) AS len, start_at, coalesce(rows_per_second, 500) AS rate, num_rows
  FROM feeds WHERE kind = 'generated' AND regexp_full_match(len_option, '[0-9]+')
    AND TRY_CAST(len_option AS HUGEINT) <= 2147483647 AND num_rows > 0),
r AS (SELECT *, unnest(range(0, num_rows)) AS row_id FROM g)
SELECT feed, row_id, start_at + to_seconds(CAST(floor(row_id / rate) AS BIGINT)) AS "timestamp",
       coalesce((SELECT string_agg(substr('0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz',
                   (('0x' || substr(md5(value_seed || ':' || row_id || ':' || p), 1, 8))::BIGINT % 62)::INT + 1, 1),
                   '' ORDER BY p) FROM range(1, len + 1) t(p)), '') AS value
FROM r
"""


def generator_option_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which generator feeds' options would be accepted at load, and why the others are not."""
    return validate_generators(read_table(spark, base_dir, "feeds"))


GENERATOR_OPTION_CHECKS_SQL = """
SELECT feed, reason IS NULL AS accepted, reason FROM (
  SELECT feed, CASE WHEN len_option IS NULL THEN 'missing'
                    WHEN regexp_full_match(len_option, '-[0-9]+') THEN 'negative'
                    WHEN NOT regexp_full_match(len_option, '[0-9]+') THEN 'not_integer'
                    WHEN TRY_CAST(len_option AS HUGEINT) IS NULL OR TRY_CAST(len_option AS HUGEINT) > 2147483647
                      THEN 'not_integer'
               END AS reason
  FROM feeds WHERE kind = 'generated')
"""


def generator_restart_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bounded generator streams, stopped after their first micro-batch and resumed from the checkpoint.

    Returns the file sink read back: every row of every accepted feed once.
    """
    root = run_dir(spark, "generator-restart")
    run_generators_with_restart(spark, read_table(spark, base_dir, "feeds"), f"{root}/rows", f"{root}/checkpoint")
    return spark.read.schema("feed STRING, row_id BIGINT, timestamp TIMESTAMP, value STRING").parquet(f"{root}/rows")


def _progress_frame(spark: SparkSession, query) -> DataFrame:
    rows = [(int(p.batchId), int(p.numInputRows)) for p in query.recentProgress]
    return spark.createDataFrame(rows, "batch_id BIGINT, rows BIGINT")


def generator_preview(spark: SparkSession, base_dir: str, batches: int = 2) -> DataFrame:
    """Start the generator with length 5 for each accepted generator feed, print the schema and
    show each micro-batch on the console, stopping after ``batches`` batches with rows; returns
    the batches shown."""
    stream = generator_stream(spark, generator_specs(read_table(spark, base_dir, "feeds")), length=5, bounded=False)
    stream.printSchema()
    query = preview(stream, num_rows=20, truncate=False, trigger={"processingTime": "1 second"})
    await_batches(query, batches)
    query.stop()
    return _progress_frame(spark, query)


def generator_unbounded_run(spark: SparkSession, base_dir: str, batches: int = 2) -> DataFrame:
    """Run each accepted generator feed without a row limit at its pace, stopping after ``batches``
    micro-batches with rows; returns the rows produced."""
    root = run_dir(spark, "generator-unbounded")
    query = start_generators(spark, read_table(spark, base_dir, "feeds"), "parquet", path=f"{root}/rows",
                             checkpoint=f"{root}/checkpoint")
    await_batches(query, batches)
    query.stop()
    return spark.read.schema("feed STRING, row_id BIGINT, timestamp TIMESTAMP, value STRING").parquet(f"{root}/rows")
