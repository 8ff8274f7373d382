"""Ordered scans over recordings: intervals, continuous segments and windows.

Every recording is a time series ordered by ``(time, seq)``.  The obvious
plan, one window partition per recording, puts a whole recording in a single
task; one long logging session can hold a large share of all rows, so that
plan neither balances nor scales.  Instead each recording is cut into
fixed-length *time buckets* (``floor(time / bucket_seconds)``).  Bucket order
agrees with ``(time, seq)`` order, so

1. window functions run per ``(recording, bucket)``, a task of bounded size;
2. what a bucket needs from its neighbours (the previous row's time, breaks
   counted so far, where the current segment starts and ends) is a small
   per-bucket summary, carried across buckets by a window over the summary
   table (one row per bucket, not per sample) and joined back on
   ``(recording, bucket)``.

The data are shuffled once, by ``(recording, bucket)``; the summaries are
joined on the same key, so the big side keeps its partitioning and adaptive
execution broadcasts the summaries when they are small.  Results do not depend
on the bucket length; it only sets the task granularity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motionframe.functions.names import activity_from_name
from motionframe.operators.dealing import dealt
from motionframe.schema import BUCKET_SECONDS, GAP_SECONDS, MAX_INTERVAL, WINDOW_SECONDS

_UNB_PRE = Window.unboundedPreceding
_CUR = Window.currentRow


def moving_condition(min_speed: float = 0.0, speed: str = "Speed", time: str = "time") -> Column:
    """Row is moving: a usable time and a speed above ``min_speed``.

    NaN compares greater than every number in Spark, so a NaN speed (or time)
    is excluded explicitly; null fails the comparison on its own.
    """
    t, s = F.col(time), F.col(speed)
    return t.isNotNull() & ~F.isnan(t) & ~F.isnan(s) & (s > F.lit(min_speed))


def keep_moving(df: DataFrame, min_speed: float = 0.0) -> DataFrame:
    """Keep rows recorded while moving, so that stops become gaps."""
    return df.where(moving_condition(min_speed))


def with_activity(df: DataFrame, name: str = "recording") -> DataFrame:
    """Add the activity named in the recording's file name."""
    return df.withColumn("activity", activity_from_name(name))


def time_bucket(time: str = "time", bucket_seconds: float = BUCKET_SECONDS) -> Column:
    return F.floor(F.col(time) / F.lit(float(bucket_seconds))).cast("long")


def segment_scan(
    df: DataFrame,
    gap: float = GAP_SECONDS,
    bucket_seconds: float = BUCKET_SECONDS,
    by: str = "recording",
    tasks: int | None = None,
) -> DataFrame:
    """Add ``sampling_interval``, ``segment``, ``segment_start`` and ``segment_end``.

    Rows are ordered by ``(time, seq)`` within ``by``.  ``sampling_interval``
    is the time since the previous row (null on the first); a new segment
    starts after every interval strictly over ``gap`` and segments are
    numbered from 0.  ``segment_start`` and ``segment_end`` are the smallest
    and largest raw time of the row's segment.  ``tasks`` is the number of
    tasks that share the rows, by default Spark's choice.
    """
    part = [by, "_bucket"]
    rows = dealt(df.withColumn("_bucket", time_bucket("time", bucket_seconds)), tasks, *part)
    ordered = Window.partitionBy(*part).orderBy("time", "seq")
    by_bucket = Window.partitionBy(by).orderBy("_bucket")

    # Inside a bucket, from its own rows: the previous row's time, breaks, and where
    # segments start and end.  The bucket's first row is left to the summary.
    rows = rows.withColumn("_prev_in", F.lag("time").over(ordered))
    breaks = F.coalesce(F.col("time") - F.col("_prev_in") > F.lit(gap), F.lit(False))
    rows = (
        rows.withColumn("_brk", breaks.cast("long"))
        .withColumn("_start_time", F.when(breaks, F.col("time")))
        .withColumn("_end_before", F.when(breaks, F.col("_prev_in")))
    )

    # Across buckets: whether a bucket's first row starts a segment, and what its
    # rows take over from earlier and later buckets.
    summary = rows.groupBy(*part).agg(
        F.min("time").alias("_first"),
        F.max("time").alias("_last"),
        F.sum("_brk").alias("_brks"),
        F.max("_start_time").alias("_last_start"),
        F.min("_end_before").alias("_first_end"),
    )
    summary = summary.withColumn("_carry_prev", F.lag("_last").over(by_bucket))
    apart = F.coalesce(F.col("_first") - F.col("_carry_prev") > F.lit(gap), F.lit(False))
    opens = F.when(F.col("_carry_prev").isNull() | apart, F.col("_first"))
    summary = (
        summary.withColumn("_apart", apart.cast("long"))
        .withColumn("_opens", opens)
        .withColumn("_last_start", F.coalesce("_last_start", "_opens"))
        .withColumn("_first_end", F.when(apart, F.col("_carry_prev")).otherwise(F.col("_first_end")))
    )
    before = by_bucket.rowsBetween(_UNB_PRE, -1)
    later = Window.partitionBy(by).orderBy(F.col("_bucket").desc()).rowsBetween(_UNB_PRE, -1)
    summary = summary.select(
        by,
        "_bucket",
        "_carry_prev",
        (F.coalesce(F.sum(F.col("_brks") + F.col("_apart")).over(before), F.lit(0)) + F.col("_apart")).alias("_brk_before"),
        F.coalesce("_opens", F.last("_last_start", ignorenulls=True).over(before)).alias("_carry_start"),
        F.last("_first_end", ignorenulls=True).over(later).alias("_carry_end"),
        F.max("_last").over(Window.partitionBy(by)).alias("_rec_last"),
    )

    upto = ordered.rowsBetween(_UNB_PRE, _CUR)
    # Frames that run to the end of a partition are recomputed row by row in
    # Spark, so "the next start after this row" is read in reverse order with
    # a frame that grows from the partition start instead.
    after = (
        Window.partitionBy(*part)
        .orderBy(F.col("time").desc(), F.col("seq").desc())
        .rowsBetween(_UNB_PRE, -1)
    )
    rows = (
        rows.withColumn("_brk_in", F.sum("_brk").over(upto))
        .withColumn("_start_in", F.last("_start_time", ignorenulls=True).over(upto))
        .withColumn("_end_in", F.last("_end_before", ignorenulls=True).over(after))
    )
    rows = rows.join(summary, part)
    rows = (
        rows.withColumn("sampling_interval", F.col("time") - F.coalesce("_prev_in", "_carry_prev"))
        .withColumn("segment", (F.col("_brk_before") + F.col("_brk_in")).cast("long"))
        .withColumn("segment_start", F.coalesce("_start_in", "_carry_start"))
        .withColumn("segment_end", F.coalesce("_end_in", "_carry_end", "_rec_last"))
    )
    internal = [c for c in rows.columns if c.startswith("_")]
    return rows.drop(*internal)


def rebase_time(df: DataFrame) -> DataFrame:
    """Shift time so that each segment starts at 0 (needs ``segment_start``)."""
    return df.withColumn("time", F.col("time") - F.col("segment_start"))


def segment_duration() -> Column:
    """Largest rebased time of the row's segment."""
    return F.col("segment_end") - F.col("segment_start")


def keep_long_segments(df: DataFrame, seconds: float = WINDOW_SECONDS) -> DataFrame:
    """Keep segments lasting strictly longer than ``seconds``."""
    return df.where(segment_duration() > F.lit(float(seconds)))


def assign_windows(df: DataFrame, seconds: float = WINDOW_SECONDS) -> DataFrame:
    """Tumbling window index from the segment start (time must be rebased)."""
    return df.withColumn("window", F.floor(F.col("time") / F.lit(float(seconds))).cast("long"))


def keep_whole_windows(df: DataFrame, seconds: float = WINDOW_SECONDS) -> DataFrame:
    """Drop each segment's trailing partial window (needs ``window``)."""
    last_whole = F.floor(segment_duration() / F.lit(float(seconds)))
    return df.where(F.col("window") < last_whole)


def drop_irregular(df: DataFrame, max_interval: float = MAX_INTERVAL) -> DataFrame:
    """Keep rows whose sampling interval is known and below ``max_interval``."""
    interval = F.col("sampling_interval")
    return df.where(interval.isNotNull() & (interval < F.lit(float(max_interval))))


def with_segment_id(df: DataFrame, encoded: bool = False) -> DataFrame:
    """Add ``segment_id``: the recording stem, '_' and the segment number."""
    from motionframe.functions.names import encoded_stem, stem

    base = encoded_stem() if encoded else stem()
    return df.withColumn("segment_id", F.concat(base, F.lit("_"), F.col("segment").cast("string")))
