"""Small helpers for joins against derived tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.session import run_dir

# Largest derived table (in rows) that is shipped whole to every task.
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for a broadcast join only after counting that it is small.

    Meant for per-feed or per-partition summaries.  The summary is written once as
    a small Parquet table in the shared checkpoint folder, so the count (read from
    the file footers) and the join see the same rows, nothing stays cached in
    executor memory, and a lost executor loses nothing.  A table over the limit is
    returned as is and joins with a shuffle.
    """
    spark = df.sparkSession
    path = run_dir(spark, "summary")
    df.write.parquet(path)
    written = spark.read.parquet(path)
    if written.count() <= max_rows:
        return F.broadcast(written)
    return written


def join_on(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null matches null; the right side's keys are dropped."""
    aliased = right.select([F.col(c).alias(f"__r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(aliased[f"__r_{k}"]) for k in keys])
    return left.join(aliased, cond, how).drop(*[f"__r_{k}" for k in keys])
