"""Arrival statistics per feed: counts per second and day, gaps and lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.functions.text import utf8_length
from rivulet.functions.time import arrival_second, micros_between, utc_date
from rivulet.operators._util import broadcast_if_small
from rivulet.operators.ordered import ordered_runs, previous_in_order, running_max_before
from rivulet.operators.records import distinct_records


def arrivals_per_second(records: DataFrame) -> DataFrame:
    """``(feed, second, records)``: distinct records received in each whole second."""
    recs = distinct_records(records.select("record_id", "feed", "received_at"))
    return recs.groupBy("feed", arrival_second(F.col("received_at")).alias("second")) \
               .agg(F.count(F.lit(1)).alias("records"))


def interarrival_gaps(records: DataFrame) -> DataFrame:
    """``(record_id, feed, gap_us)``: time since the feed's previous record, in microseconds.

    Records are ordered by arrival, then record id; ties give 0 and a feed's first
    record gives null.
    """
    runs = ordered_runs(records.select("record_id", "feed", "received_at"), ["feed"],
                        ["received_at", "record_id"], distinct=True)
    prev = previous_in_order(runs, ["feed"], "received_at", "_prev")
    return prev.select("record_id", "feed", micros_between(F.col("received_at"), F.col("_prev")).alias("gap_us"))


def gap_quantiles(gaps: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of each feed's gaps.

    ``percentile_approx`` keeps a mergeable sketch per feed, so the aggregate is
    partial on every executor; rank error is at most ``n / accuracy``.
    """
    q = F.percentile_approx("gap_us", [0.5, 0.9, 0.99], accuracy)
    agg = gaps.where(F.col("gap_us").isNotNull()).groupBy("feed").agg(q.alias("_q"))
    return agg.select("feed", F.col("_q")[0].alias("p50_us"), F.col("_q")[1].alias("p90_us"),
                      F.col("_q")[2].alias("p99_us"))


def approx_distinct_lines(records: DataFrame, rsd: float = 0.01, exact_below: int = 20_000) -> DataFrame:
    """``(feed, day, distinct_lines)``: distinct non-null lines per feed and UTC day, cheaply.

    Lines are compared by their MD5 digest, computed where the rows lie.  A
    HyperLogLog++ sketch (``rsd``) estimates every group; Spark's sketch has no
    sparse mode, so for small groups one register collision is already a large
    relative error, and groups the sketch puts below ``exact_below`` are counted
    exactly instead (a two-step distinct count over their digests only).  Large
    groups keep the estimate, whose relative error is about ``rsd``.
    """
    keyed = records.select("feed", utc_date(F.col("received_at")).alias("day"),
                           F.unhex(F.md5(F.col("rsvp"))).alias("_h"))
    est = keyed.groupBy("feed", "day").agg(F.approx_count_distinct("_h", rsd).alias("_est"))
    small = broadcast_if_small(est.where(F.col("_est") < exact_below).select("feed", "day"))
    exact = (keyed.where(F.col("_h").isNotNull()).join(small, ["feed", "day"], "left_semi")
             .select("feed", "day", "_h").distinct().groupBy("feed", "day").agg(F.count(F.lit(1)).alias("_exact")))
    out = est.join(exact, ["feed", "day"], "left")
    small_group = F.col("_est") < exact_below
    value = F.when(small_group, F.coalesce(F.col("_exact"), F.lit(0))).otherwise(F.col("_est"))
    return out.select("feed", "day", value.cast("bigint").alias("distinct_lines"))


def daily_volume(records: DataFrame) -> DataFrame:
    """``(feed, day, records, payload_bytes, max_line_bytes)`` of distinct records per UTC day."""
    recs = distinct_records(records.select("record_id", "feed", "received_at", "rsvp"))
    size = utf8_length(F.col("rsvp"))
    return recs.groupBy("feed", utc_date(F.col("received_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.coalesce(F.sum(F.coalesce(size, F.lit(0))), F.lit(0)).cast("bigint").alias("payload_bytes"),
        F.max(size).alias("max_line_bytes"))


def late_landings(records: DataFrame, tolerance_us: int = 600_000_000) -> DataFrame:
    """Records stamped more than ``tolerance_us`` before a record of the feed that landed earlier.

    Landing order is record id order; ``lateness_us`` is the latest earlier stamp
    minus this record's stamp.
    """
    # Copies share feed and stamp, so one per (feed, record id, stamp) is one per record.
    runs = ordered_runs(records.select("record_id", "feed", "received_at"), ["feed"],
                        ["record_id", "received_at"], distinct=True)
    m = running_max_before(runs, ["feed"], "received_at", "_m")
    late = micros_between(F.col("_m"), F.col("received_at"))
    return (m.withColumn("lateness_us", late).where(F.col("lateness_us") > tolerance_us)
             .select("record_id", "feed", "received_at", "lateness_us"))
