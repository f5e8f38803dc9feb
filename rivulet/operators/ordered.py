"""Ordered scans within groups that never put a whole group in one task.

Numbering rows (offsets), taking the previous row's value (gaps) and running
maxima (lateness) all need rows in order within a group.  A window partitioned by
the group would send a hot group, such as a feed carrying a third of all records,
to a single task.  Instead the rows are range-partitioned on the group and order
keys together, so a hot group spreads over as many tasks as its size needs, then
sorted inside each partition.  Each row is tagged with its partition (a *run*) and
its position, and the result is written once, as a compressed Parquet table in the
shared checkpoint folder, so that every later pass sees the same runs (range
bounds come from sampling and could differ between two executions), the summary
pass reads only the narrow key columns, and a lost executor loses nothing.  A
per-(run, group) summary, at most runs + groups rows, carries counts and boundary
values from one run to the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.operators._util import broadcast_if_small, join_on
from rivulet.session import run_dir

RUN = "_run"
POS = "_pos"

# Input bytes (as the optimizer estimates them) per run, and the most runs used.
TARGET_RUN_BYTES = 256 * 1024 * 1024
MAX_RUNS = 100_000


def suggested_runs(df: DataFrame) -> int:
    """How many runs to cut ``df`` into: enough for about ``TARGET_RUN_BYTES`` each.

    Uses the optimizer's size estimate of the plan (file sizes for a scan) and
    never fewer than ``spark.sql.shuffle.partitions``.
    """
    floor = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    try:
        size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:  # no estimate available: keep the session's setting
        return floor
    return max(floor, min(MAX_RUNS, size // TARGET_RUN_BYTES + 1))


def ordered_runs(df: DataFrame, group_cols: list[str], order_cols: list,
                 num_runs: int | None = None, distinct: bool = False) -> DataFrame:
    """Range-partition ``df`` on group then order keys, sort, tag and write as a table.

    ``order_cols`` are names or sort-ordered columns (ascending, nulls first, by
    default); they must make the order total within a group (end with a unique
    id), so that positions do not depend on chance.  With ``distinct`` rows equal
    in all key columns are copies and one is kept; the de-duplication reuses the
    range partitioning, so it adds no shuffle.
    """
    spark = df.sparkSession
    n = num_runs or suggested_runs(df)
    keys = [*group_cols, *order_cols]
    ranged = df.repartitionByRange(n, *keys)
    if distinct:
        ranged = ranged.dropDuplicates([k for k in keys if isinstance(k, str)])
    tagged = (ranged.sortWithinPartitions(*keys)
                    .withColumn(RUN, F.spark_partition_id())
                    .withColumn(POS, F.monotonically_increasing_id()))
    path = run_dir(spark, "ordered-runs")
    tagged.write.parquet(path)
    return spark.read.parquet(path)


def _run_window(group_cols: list[str]):
    return Window.partitionBy(*group_cols).orderBy(RUN)


def number_in_order(runs: DataFrame, group_cols: list[str], seq_col: str = "seq",
                    base: Column | int = 0) -> DataFrame:
    """Add ``seq_col`` = base, base+1, ... along the order of :func:`ordered_runs`, per group.

    ``base`` may be a column of ``runs`` (for instance a per-feed starting offset).
    """
    stats = runs.groupBy(RUN, *group_cols).agg(F.count(F.lit(1)).alias("_n"),
                                               F.min(POS).alias("_first"))
    earlier = _run_window(group_cols).rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    out = join_on(runs, broadcast_if_small(stats), [RUN, *group_cols])
    base_c = base if isinstance(base, Column) else F.lit(base)
    return (out.withColumn(seq_col, (base_c + F.col("_before") + F.col(POS) - F.col("_first")).cast("bigint"))
               .drop(RUN, POS, "_before", "_first"))


def previous_in_order(runs: DataFrame, group_cols: list[str], value_col: str,
                      out_col: str) -> DataFrame:
    """Add ``out_col``: ``value_col`` of the previous row of the same group; null for the first."""
    within = Window.partitionBy(RUN, *group_cols).orderBy(POS)
    stats = runs.groupBy(RUN, *group_cols).agg(F.min(POS).alias("_first"),
                                               F.max_by(value_col, POS).alias("_last"))
    stats = stats.withColumn("_carry", F.lag("_last").over(_run_window(group_cols))).drop("_last")
    out = join_on(runs, broadcast_if_small(stats), [RUN, *group_cols])
    return (out.withColumn(out_col, F.when(F.col(POS) == F.col("_first"), F.col("_carry"))
                           .otherwise(F.lag(value_col).over(within)))
               .drop(RUN, POS, "_first", "_carry"))


def running_max_before(runs: DataFrame, group_cols: list[str], value_col: str,
                       out_col: str) -> DataFrame:
    """Add ``out_col``: the largest ``value_col`` over the earlier rows of the group; null for the first."""
    within = (Window.partitionBy(RUN, *group_cols).orderBy(POS)
              .rowsBetween(Window.unboundedPreceding, -1))
    stats = runs.groupBy(RUN, *group_cols).agg(F.max(value_col).alias("_max"))
    earlier = _run_window(group_cols).rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_carry", F.max("_max").over(earlier)).drop("_max")
    out = join_on(runs, broadcast_if_small(stats), [RUN, *group_cols])
    return (out.withColumn(out_col, F.greatest(F.max(value_col).over(within), F.col("_carry")))
               .drop(RUN, POS, "_carry"))


def running_count(runs: DataFrame, group_cols: list[str], flag: Column, out_col: str) -> DataFrame:
    """Add ``out_col``: how many rows of the group up to and with this one have ``flag``."""
    flagged = runs.withColumn("_flag", flag.cast("bigint"))
    within = Window.partitionBy(RUN, *group_cols).orderBy(POS).rowsBetween(Window.unboundedPreceding, 0)
    earlier = _run_window(group_cols).rowsBetween(Window.unboundedPreceding, -1)
    stats = flagged.groupBy(RUN, *group_cols).agg(F.sum("_flag").alias("_n"))
    stats = stats.withColumn("_carry", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    out = join_on(flagged, broadcast_if_small(stats), [RUN, *group_cols])
    return out.withColumn(out_col, F.sum("_flag").over(within) + F.col("_carry")).drop(RUN, POS, "_flag", "_carry")
