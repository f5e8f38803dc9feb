"""Bounded random record runs as a table: the batch form of the ``random_alpha`` source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.functions.random import random_alphanumeric

INT_MAX = 2147483647
DEFAULT_ROWS_PER_SECOND = 500
# Rows generated per task slice of one feed's run.
CHUNK_ROWS = 100_000


def length_option_problem(option) -> F.Column:
    """Why a ``len`` option would be refused at load, or null when it is accepted.

    ``missing`` for no option, ``negative`` for ``-`` and digits, ``not_integer`` for
    anything else that is not plain ASCII digits up to 2147483647 (the text is not
    trimmed, so spaces or a sign make it so).
    """
    digits = option.rlike(r"^[0-9]+\z")
    significant = F.regexp_replace(option, "^0+", "")
    fits = (F.length(significant) < 10) | ((F.length(significant) == 10) & (significant <= F.lit(str(INT_MAX))))
    return (F.when(option.isNull(), F.lit("missing"))
             .when(option.rlike(r"^-[0-9]+\z"), F.lit("negative"))
             .when(~digits | ~fits, F.lit("not_integer")))


def validate_generators(feeds: DataFrame) -> DataFrame:
    """``(feed, accepted, reason)`` for each generator feed."""
    reason = length_option_problem(F.col("len_option"))
    return feeds.where(F.col("kind") == "generated").select(
        "feed", reason.isNull().alias("accepted"), reason.alias("reason"))


def generated_rows(feeds: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Rows of every accepted generator feed's bounded run.

    Row ``i`` of a feed has value ``random_alphanumeric(i, len, value_seed)`` and
    timestamp ``start_at + floor(i / rows_per_second)`` seconds.  Each run is first
    cut into slices of ``chunk_rows`` row ids, which are spread over tasks before
    the rows are made, so a long run is not produced by one task.
    Columns: feed, row_id, timestamp, value.
    """
    gens = feeds.where((F.col("kind") == "generated") & length_option_problem(F.col("len_option")).isNull()
                       & (F.col("num_rows") > 0))
    gens = gens.select("feed", F.col("len_option").cast("int").alias("_len"), "value_seed", "num_rows",
                       F.coalesce(F.col("rows_per_second"), F.lit(DEFAULT_ROWS_PER_SECOND)).alias("_rate"),
                       "start_at")
    slices = gens.withColumn("_slice", F.explode(F.sequence(F.lit(0).cast("bigint"),
                                                            F.floor((F.col("num_rows") - 1) / chunk_rows))))
    n = int(feeds.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slices = slices.repartition(n, "feed", "_slice")
    rows = slices.withColumn("row_id", F.explode(F.sequence(
        F.col("_slice") * chunk_rows, F.least(F.col("num_rows"), (F.col("_slice") + 1) * chunk_rows) - 1)))
    ts = F.timestamp_micros(F.unix_micros(F.col("start_at"))
                            + F.floor(F.col("row_id") / F.col("_rate")) * F.lit(1_000_000))
    return rows.select("feed", "row_id", ts.alias("timestamp"),
                       random_alphanumeric(F.col("row_id"), F.col("_len"), F.col("value_seed")).alias("value"))
