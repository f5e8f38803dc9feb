"""The offset log: records numbered per feed, read by offset range and trimmed on commit.

A log row is ``(feed, seq, timestamp, value)``.  Offsets are gap-free from 0 in
arrival order and are never reused; ``-1`` means "nothing yet".  A range read
``(start, end]`` consumes nothing.  A commit says a consumer is done with every
offset at or below it, so those rows can be dropped; a commit lower than an
earlier one is refused.  A retried write may repeat rows, which are identical, so
every operator counts each ``(feed, seq)`` once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions.time import arrival_second
from rivulet.operators._util import broadcast_if_small, join_on
from rivulet.operators.ordered import number_in_order, ordered_runs, running_count

LOG_COLUMNS = ["feed", "seq", "timestamp", "value"]

# Offsets per bucket when range reads are matched to the log; a read touches one
# bucket per this many offsets, and a bucket holds at most this many log rows.
RANGE_BUCKET = 4096

# Planned micro-batches made per task slice of one feed's backlog.
PLAN_SLICE = 10_000


def distinct_log(log: DataFrame) -> DataFrame:
    """One row per ``(feed, seq)``; rows a retried write repeated are identical."""
    return log.dropDuplicates(["feed", "seq"])


def assign_offsets(df: DataFrame, order_cols: list, feed_col: str = "feed",
                   base: DataFrame | None = None, seq_col: str = "seq",
                   num_runs: int | None = None, distinct: bool = False) -> DataFrame:
    """Number the rows of each feed 0, 1, 2, ... (or after ``base``) in ``order_cols`` order.

    ``order_cols`` must end with a unique id so that the order is total.  ``base``,
    if given, has columns ``(feed, base)``: the highest offset already assigned;
    numbering continues at ``base + 1``.  No feed passes through one task (see
    :mod:`rivulet.operators.ordered`).  With ``distinct`` rows equal in the feed and
    order columns are copies of one record and are numbered once.
    """
    runs = ordered_runs(df, [feed_col], order_cols, num_runs, distinct)
    if base is None:
        return number_in_order(runs, [feed_col], seq_col)
    bases = broadcast_if_small(base.select(F.col("feed").alias(feed_col), F.col("base").alias("_base")))
    runs = join_on(runs, bases, [feed_col], "left")
    start = F.coalesce(F.col("_base"), F.lit(-1)) + 1
    return number_in_order(runs, [feed_col], seq_col, base=start).drop("_base")


def log_bases(log: DataFrame) -> DataFrame:
    """``(feed, base)``: the highest offset each feed's log holds."""
    return log.groupBy("feed").agg(F.max("seq").alias("base"))


def committed_offsets(commits: DataFrame) -> DataFrame:
    """``(feed, committed)``: each feed's highest commit.  A lower, out-of-order commit never lowers it."""
    return commits.groupBy("feed").agg(F.max("committed").alias("committed"))


def latest_offsets(log: DataFrame, commits: DataFrame) -> DataFrame:
    """``(feed, latest_offset)`` for every feed in the log or the commits.

    The highest offset in the log; for a feed trimmed away completely, its highest
    commit when that is 0 or more, else null (nothing assigned yet).
    """
    in_log = log.groupBy("feed").agg(F.max("seq").alias("_log"))
    both = in_log.join(committed_offsets(commits), "feed", "full_outer")
    latest = F.coalesce(F.col("_log"), F.when(F.col("committed") >= 0, F.col("committed")))
    return both.select("feed", latest.cast("bigint").alias("latest_offset"))


def read_range(log: DataFrame, start: int | None, end: int) -> DataFrame:
    """Rows of every feed with ``start < seq <= end``; no start means -1.

    The bounds are literals, so they reach the Parquet scan as pushed filters and
    row groups outside the range are skipped.
    """
    lo = -1 if start is None else start
    return distinct_log(log.where((F.col("seq") > F.lit(lo)) & (F.col("seq") <= F.lit(end))))


def log_bounds(log: DataFrame) -> DataFrame:
    """``(feed, min_seq, max_seq)`` of each feed's log."""
    return log.groupBy("feed").agg(F.min("seq").alias("min_seq"), F.max("seq").alias("max_seq"))


def serve_range_requests(log: DataFrame, requests: DataFrame, bucket: int = RANGE_BUCKET,
                         bounds: DataFrame | None = None) -> DataFrame:
    """Answer many per-feed range reads ``(start_offset, end_offset]`` at once.

    Each request is clipped to what its feed's log holds and cut into offset
    buckets; the log is matched on ``(feed, bucket)``, so a long read is spread
    over many tasks and no read is compared with the whole feed.
    ``bounds`` may pass in an already counted :func:`log_bounds` of the log.
    Columns: request_id, feed, seq, timestamp, value.
    """
    bounds = bounds if bounds is not None else broadcast_if_small(log_bounds(log))
    req = requests.select("request_id", "feed",
                          F.coalesce(F.col("start_offset"), F.lit(-1)).alias("_start"),
                          F.col("end_offset").alias("_end"))
    req = req.join(bounds, "feed")
    lo = F.greatest(F.col("_start") + 1, F.col("min_seq"))
    hi = F.least(F.col("_end"), F.col("max_seq"))
    req = req.select("request_id", "feed", lo.alias("_lo"), hi.alias("_hi")).where(F.col("_lo") <= F.col("_hi"))
    req = req.withColumn("_bucket", F.explode(F.sequence(F.floor(F.col("_lo") / bucket),
                                                          F.floor(F.col("_hi") / bucket))))
    # Only buckets that some request touches are shuffled to drop repeated rows.
    asked = broadcast_if_small(req.select("feed", "_bucket").distinct())
    rows = distinct_log(log.withColumn("_bucket", F.floor(F.col("seq") / bucket)).join(asked, ["feed", "_bucket"], "left_semi"))
    # Requests are few next to the log: once counted, their buckets are broadcast and
    # the log is matched where it lies.
    joined = rows.join(broadcast_if_small(req), ["feed", "_bucket"]).where(
        F.col("seq").between(F.col("_lo"), F.col("_hi")))
    return joined.select("request_id", "feed", "seq", "timestamp", "value")


def _offsets_up_to(log: DataFrame, points: DataFrame) -> DataFrame:
    """Add ``n`` to ``points`` (``feed, seq, request_id, weight``): how many offsets of the log are not above ``seq``.

    Log and points are put in one order and the log's rows counted along it, so no log row meets a request.
    """
    none = F.lit(None).cast("bigint")
    rows = log.select("feed", "seq", none.alias("request_id"), none.alias("weight"))
    merged = rows.unionByName(points).withColumn("is_point", F.col("request_id").isNotNull())
    runs = ordered_runs(merged, ["feed"], ["seq", "is_point", "request_id", "weight"], distinct=True)
    return running_count(runs, ["feed"], ~F.col("is_point"), "n").where("is_point")


def classify_range_requests(log: DataFrame, requests: DataFrame) -> DataFrame:
    """Say for each request whether it is ``unknown_feed``, ``empty``, ``clipped`` or ``ok``,
    with the number of offsets it returns: those up to its end less those up to its start."""
    start = F.coalesce(F.col("start_offset"), F.lit(-1)).cast("bigint")
    ends = requests.where(F.col("end_offset") > start).select(
        "feed", "request_id", F.explode(F.array(F.struct(start.alias("seq"), F.lit(-1).cast("bigint").alias("weight")),
                                                F.struct(F.col("end_offset").cast("bigint").alias("seq"),
                                                         F.lit(1).cast("bigint").alias("weight")))).alias("end"))
    counted = _offsets_up_to(log, ends.select("feed", "end.seq", "request_id", "end.weight"))
    served = counted.groupBy("request_id").agg(F.sum(F.col("n") * F.col("weight")).alias("_rows"))
    req = requests.join(broadcast_if_small(log_bounds(log)), "feed", "left").join(served, "request_id", "left")
    status = (F.when(F.col("max_seq").isNull(), F.lit("unknown_feed"))
               .when(F.col("end_offset") <= start, F.lit("empty"))
               .when((start + 1 < F.col("min_seq")) | (F.col("end_offset") > F.col("max_seq")), F.lit("clipped"))
               .otherwise(F.lit("ok")))
    return req.select("request_id", "feed", status.alias("status"),
                      F.coalesce(F.col("_rows"), F.lit(0)).cast("bigint").alias("rows"))


def trim_committed(log: DataFrame, commits: DataFrame) -> DataFrame:
    """Drop every row at or below its feed's committed offset; feeds without commits keep all."""
    committed = broadcast_if_small(committed_offsets(commits))
    kept = log.join(committed, "feed", "left").where(F.col("seq") > F.coalesce(F.col("committed"), F.lit(-1)))
    return distinct_log(kept.select(*LOG_COLUMNS))


def _earlier_max(commits: DataFrame) -> Column:
    earlier = (Window.partitionBy("feed").orderBy("batch_id")
               .rangeBetween(Window.unboundedPreceding, -1))
    return F.max("committed").over(earlier)


def commit_order_violations(commits: DataFrame) -> DataFrame:
    """Commits lower than an earlier batch's commit of the same feed, with that earlier maximum.

    Repeating an offset is not a violation.  The window runs over commits, one per
    batch, never over log rows.
    """
    with_prev = commits.withColumn("previous_max", _earlier_max(commits))
    return with_prev.where(F.col("committed") < F.col("previous_max")).select(
        "commit_id", "feed", "batch_id", "committed", "previous_max")


def accepted_commits(commits: DataFrame) -> DataFrame:
    """The commits the log accepts: those not lower than an earlier batch's commit."""
    prev = _earlier_max(commits)
    return commits.withColumn("_prev", prev).where(
        F.col("_prev").isNull() | (F.col("committed") >= F.col("_prev"))).drop("_prev")


def consume_by_commits(log: DataFrame, commits: DataFrame, bucket: int = RANGE_BUCKET,
                       keep: tuple[str, ...] = ()) -> DataFrame:
    """Replay a consumer: which accepted commit delivered each log offset.

    A commit delivers the offsets above the previous accepted commit up to its own
    value, so offset ``s`` goes to the first accepted commit (in batch order) whose
    value is at least ``s``; accepted commits never decrease, so that is the one with
    the smallest ``(committed, batch_id)`` at or above ``s``.  The lookup runs per
    offset bucket: commits inside the bucket are found with a window over the
    bucket, and the nearest commit above the bucket is carried in from a per-bucket
    summary, so no task sees a whole feed.  Columns: feed, seq, batch_id, then the
    log columns named in ``keep``.
    """
    acc = accepted_commits(commits).select("feed", "batch_id", "committed")
    offsets = distinct_log(log.select("feed", "seq", *keep)).withColumn("_b", F.floor(F.col("seq") / bucket))
    marks = acc.withColumn("_b", F.floor(F.col("committed") / bucket))
    mark = F.struct(F.col("committed").alias("c"), F.col("batch_id").alias("b"))

    # Nearest commit in a bucket above each bucket that holds offsets.
    per_bucket = marks.groupBy("feed", "_b").agg(F.min(mark).alias("_m"))
    buckets = offsets.select("feed", "_b").distinct().withColumn("_m", F.lit(None).cast(per_bucket.schema["_m"].dataType))
    above = (Window.partitionBy("feed").orderBy(F.col("_b").desc(), F.col("_k").desc())
             .rowsBetween(Window.unboundedPreceding, -1))
    carry = (buckets.withColumn("_k", F.lit(1)).unionByName(per_bucket.withColumn("_k", F.lit(0)))
             .withColumn("_carry", F.min("_m").over(above))
             .where(F.col("_k") == 1).select("feed", "_b", "_carry"))

    # Nearest commit at or above each offset inside its own bucket.
    extra = [offsets.schema[c].dataType for c in keep]
    stacked = (offsets.select("feed", "_b", F.col("seq").alias("_at"), F.lit(0).alias("_k"),
                              F.lit(None).cast(per_bucket.schema["_m"].dataType).alias("_m"), *keep)
               .unionByName(marks.select("feed", "_b", F.col("committed").alias("_at"), F.lit(1).alias("_k"),
                                         mark.alias("_m"),
                                         *[F.lit(None).cast(t).alias(c) for c, t in zip(keep, extra)])))
    ahead = (Window.partitionBy("feed", "_b").orderBy("_at", "_k")
             .rowsBetween(Window.currentRow, Window.unboundedFollowing))
    local = (stacked.withColumn("_near", F.min("_m").over(ahead)).where(F.col("_k") == 0)
             .select("feed", "_b", F.col("_at").alias("seq"), "_near", *keep))

    found = join_on(local, broadcast_if_small(carry), ["feed", "_b"], "left")
    chosen = F.coalesce(F.col("_near"), F.col("_carry"))
    return found.where(chosen.isNotNull()).select("feed", "seq", chosen["b"].alias("batch_id"), *keep)


def delivery_latency(log: DataFrame, commits: DataFrame) -> DataFrame:
    """For each commit that delivered offsets: how many, and how long the oldest of them waited.

    ``max_wait_us`` is the commit time minus the earliest stamp among the records
    it delivered.  Columns: feed, batch_id, committed_at, offsets, first_timestamp,
    max_wait_us.
    """
    delivered = consume_by_commits(log, commits, keep=("timestamp",))
    per_commit = delivered.groupBy("feed", "batch_id").agg(
        F.count(F.lit(1)).alias("offsets"), F.min("timestamp").alias("first_timestamp"))
    times = broadcast_if_small(commits.select("feed", "batch_id", "committed_at"))
    out = per_commit.join(times, ["feed", "batch_id"])
    wait = F.unix_micros(F.col("committed_at")) - F.unix_micros(F.col("first_timestamp"))
    return out.select("feed", "batch_id", "committed_at", "offsets", "first_timestamp", wait.alias("max_wait_us"))


def feed_lag(log: DataFrame, commits: DataFrame) -> DataFrame:
    """Per feed: latest offset, committed offset, offsets still pending and log rows still pending.

    One pass over the log: each distinct offset meets its feed's (broadcast) commit.
    """
    committed = committed_offsets(commits)
    per_feed = (distinct_log(log.select("feed", "seq"))
                .join(broadcast_if_small(committed), "feed", "left")
                .groupBy("feed").agg(
                    F.max("seq").alias("_log"),
                    F.count(F.when(F.col("seq") > F.coalesce(F.col("committed"), F.lit(-1)), 1)).alias("_rows")))
    out = per_feed.join(committed, "feed", "full_outer")
    c = F.coalesce(F.col("committed"), F.lit(-1)).cast("bigint")
    latest = F.coalesce(F.col("_log"), F.when(F.col("committed") >= 0, F.col("committed"))).cast("bigint")
    return out.select(
        "feed", latest.alias("latest_offset"), c.alias("committed"),
        F.when(latest.isNotNull(), F.greatest(F.lit(0), latest - c)).cast("bigint").alias("pending_offsets"),
        F.coalesce(F.col("_rows"), F.lit(0)).cast("bigint").alias("pending_rows"))


def drain_plan(log: DataFrame, commits: DataFrame, batch_size: int = 1000) -> DataFrame:
    """Micro-batches of at most ``batch_size`` offsets that drain each feed's backlog.

    Batch ``k`` covers ``(c + k*size, min(L, c + (k+1)*size)]`` where ``c`` is the
    committed offset and ``L`` the latest in the log; ``rows`` counts the log
    offsets inside.  One pass over the log gives each offset its batch number (no
    range join); the per-batch counts also give ``L``.
    """
    committed = broadcast_if_small(committed_offsets(commits))
    pending = (distinct_log(log.select("feed", "seq")).join(committed, "feed", "left")
               .withColumn("_c", F.coalesce(F.col("committed"), F.lit(-1)))
               .where(F.col("seq") > F.col("_c")))
    counts = pending.groupBy("feed", "_c", F.floor((F.col("seq") - F.col("_c") - 1) / batch_size).alias("batch_no")) \
                    .agg(F.count(F.lit(1)).alias("rows"), F.max("seq").alias("_mx"))
    tops = counts.groupBy("feed", "_c").agg(F.max("_mx").alias("_L"))
    n = F.ceil((F.col("_L") - F.col("_c")) / F.lit(batch_size)).cast("bigint")
    # Batch numbers are made in slices spread over tasks, so a huge backlog is not
    # expanded by the one task that holds its feed.
    slices = tops.select("feed", "_c", "_L", n.alias("_n")).withColumn(
        "_s", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("_n") - 1) / PLAN_SLICE))))
    slices = slices.repartition(int(log.sparkSession.conf.get("spark.sql.shuffle.partitions")), "feed", "_s")
    plan = slices.select("feed", "_c", "_L", F.explode(F.sequence(
        F.col("_s") * PLAN_SLICE, F.least(F.col("_n"), (F.col("_s") + 1) * PLAN_SLICE) - 1)).alias("batch_no"))
    plan = plan.select("feed", "batch_no",
                       (F.col("_c") + F.col("batch_no") * batch_size).alias("start_offset"),
                       F.least(F.col("_L"), F.col("_c") + (F.col("batch_no") + 1) * batch_size).alias("end_offset"))
    out = plan.join(counts.select("feed", "batch_no", "rows"), ["feed", "batch_no"], "left")
    return out.select("feed", F.col("batch_no").cast("bigint"), F.col("start_offset").cast("bigint"),
                      F.col("end_offset").cast("bigint"), F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"))


def log_integrity(log: DataFrame) -> DataFrame:
    """Per feed: lowest and highest offset, distinct offsets, offsets missing inside that span,
    and rows repeated by retried writes.  A trimmed prefix is not missing."""
    per_offset = log.groupBy("feed", "seq").agg(F.count(F.lit(1)).alias("_n"))
    agg = per_offset.groupBy("feed").agg(F.min("seq").alias("min_seq"), F.max("seq").alias("max_seq"),
                                         F.count(F.lit(1)).alias("offsets"), F.sum("_n").alias("_rows"))
    return agg.select("feed", "min_seq", "max_seq", "offsets",
                      (F.col("max_seq") - F.col("min_seq") + 1 - F.col("offsets")).alias("missing"),
                      (F.col("_rows") - F.col("offsets")).cast("bigint").alias("repeated_rows"))


def upkeep(log: DataFrame, records: DataFrame, commits: DataFrame) -> DataFrame:
    """The log after one round of upkeep: without the rows that commits have consumed, with the new records behind it.

    ``records`` (``record_id, feed, received_at, rsvp``) are numbered by arrival after their feed's highest offset, or its
    highest commit where the log holds nothing any more; repeated record ids count once.  New records stay even
    if a commit lies ahead of them.
    """
    top = log_bases(log).join(committed_offsets(commits), "feed", "full_outer")
    bases = top.select("feed", F.greatest(F.coalesce("base", "committed"), F.lit(-1)).alias("base"))
    fresh = records.select("feed", "received_at", "record_id", F.col("rsvp").alias("value"))
    added = assign_offsets(fresh, ["received_at", "record_id"], base=bases, distinct=True)
    added = added.withColumn("timestamp", arrival_second(F.col("received_at")))
    return trim_committed(log, commits).unionByName(added.select(*LOG_COLUMNS))
