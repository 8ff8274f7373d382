"""Summaries of the cleaned rows: per segment, per activity and per window of rows.

The row set of clean samples does not depend on scaling or smoothing, so jobs
that only read speed, intervals, time or position start from the cleaned
rows before scaling and skip both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motionframe.operators.dealing import dealt, tasks_for
from motionframe.operators.ordering import position, with_previous
from motionframe.operators.segments import time_bucket
from motionframe.plans.cleaning import MOVING_ROWS_CTE, regular_rows
from motionframe.schema import AXES, BUCKET_SECONDS
from motionframe.sources.tables import sensor_samples

EARTH_RADIUS_M = 6371000.0


def activity_class_balance(spark: SparkSession, tables: str) -> DataFrame:
    """Recordings, segments, windows and samples per activity after cleaning."""
    rows = regular_rows(sensor_samples(spark, tables))
    return rows.groupBy("activity").agg(
        F.count_distinct("recording").alias("recordings"),
        F.count_distinct("recording", "segment").alias("segments"),
        F.count_distinct("recording", "segment", "window").alias("windows"),
        F.count(F.lit(1)).alias("samples"),
    )


def segment_distance_frame(rows: DataFrame) -> DataFrame:
    """Per cleaned segment: rows, duration, distance and speeds (plus the speed sum)."""
    return rows.groupBy("recording", "segment").agg(
        F.first("activity").alias("activity"),
        F.count(F.lit(1)).alias("rows"),
        (F.max("time") - F.min("time")).alias("duration"),
        F.sum(F.col("Speed") * F.col("sampling_interval")).alias("distance"),
        F.avg("Speed").alias("mean_speed"),
        F.max("Speed").alias("max_speed"),
        F.sum("Speed").alias("speed_sum"),
        F.count("Speed").alias("speed_n"),
    )


def segment_distance_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Distance travelled, duration and speed of each cleaned segment."""
    segs = segment_distance_frame(regular_rows(sensor_samples(spark, tables)))
    return segs.drop("speed_sum", "speed_n")


def activity_time_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Recordings, segments, hours, kilometres and mean speed per activity."""
    segs = segment_distance_frame(regular_rows(sensor_samples(spark, tables)))
    return segs.groupBy("activity").agg(
        F.count_distinct("recording").alias("recordings"),
        F.count(F.lit(1)).alias("segments"),
        (F.sum("duration") / F.lit(3600.0)).alias("hours"),
        (F.sum("distance") / F.lit(1000.0)).alias("km"),
        (F.sum("speed_sum") / F.sum("speed_n")).alias("mean_speed"),
    )


def segment_catalog(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct cleaned segments numbered from 1 within each activity.

    Numbering runs in (recording, segment) order.  File names begin with the
    activity and the date, so their first 16 characters split an activity into
    spans of about a day, each numbered by itself.
    """
    segs = regular_rows(sensor_samples(spark, tables)).select("recording", "segment", "activity").distinct()
    numbered = position(segs, ["activity"], ["recording", "segment"], F.substring("recording", 1, 16), "number")
    return numbered.select("recording", "segment", "activity", (F.col("number") + 1).alias("number"))


def duplicate_time_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Cleaned rows sharing their rebased time with another row of the segment.

    Counting is an aggregate with a map-side partial phase; only keys seen
    more than once are joined back, and adaptive execution splits a hot key.
    """
    rows = regular_rows(sensor_samples(spark, tables)).select("recording", "seq", "segment", "time")
    keys = ["recording", "segment", "time"]
    shared = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("count")).where(F.col("count") > 1)
    return rows.join(shared, keys).select("recording", "seq", "segment", "time", "count")


def haversine(lat1, lon1, lat2, lon2, radius: float = EARTH_RADIUS_M) -> F.Column:
    """Great-circle distance in metres between two positions in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * radius) * F.asin(F.sqrt(h))


def segment_track_length(
    spark: SparkSession, tables: str, bucket_seconds: float = BUCKET_SECONDS
) -> DataFrame:
    """GPS track length against distance integrated from speed, per segment."""
    rows = regular_rows(sensor_samples(spark, tables))
    fixed = F.col("Latitude").isNotNull() & F.col("Longitude").isNotNull()
    base = rows.groupBy("recording", "segment").agg(
        F.sum(F.when(fixed, 1).otherwise(0)).cast("bigint").alias("fixes"),
        F.sum(F.col("Speed") * F.col("sampling_interval")).alias("speed_m"),
    )
    fixes = rows.where(fixed).select("recording", "segment", "time", "seq", "Latitude", "Longitude")
    fixes = with_previous(
        fixes,
        ["recording", "segment"],
        ["time", "seq"],
        time_bucket("time", bucket_seconds),
        ["Latitude", "Longitude"],
    )
    step = haversine(F.col("prev_Latitude"), F.col("prev_Longitude"), F.col("Latitude"), F.col("Longitude"))
    track = fixes.groupBy("recording", "segment").agg(F.sum(step).alias("track_m"))
    out = base.join(track, ["recording", "segment"], "left")
    return out.select(
        "recording", "segment", "fixes", F.coalesce("track_m", F.lit(0.0)).alias("track_m"), "speed_m"
    )


def approx_speed_quantiles(spark: SparkSession, tables: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th speed percentiles per activity."""
    rows = regular_rows(sensor_samples(spark, tables))
    per = rows.groupBy("activity").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("Speed", [0.1, 0.5, 0.9], accuracy).alias("q"),
    )
    return per.select("activity", "n", *[F.col("q")[i].alias(n) for i, n in enumerate(("p10", "p50", "p90"))])


def moving_average_frame(
    rows: DataFrame,
    cols=AXES,
    size: int = 10,
    block_rows: int = 8192,
    bucket_seconds: float = BUCKET_SECONDS,
    tasks: int | None = None,
) -> DataFrame:
    """Mean of each column over a row and the next ``size - 1`` rows of its segment.

    Only full frames are emitted.  Rows are numbered within the segment and
    cut into blocks of ``block_rows``; the first ``size - 1`` rows of each
    block are copied into the previous block as a halo, so every frame lies
    inside one block and no segment has to fit in one task.  ``tasks`` is the
    number of tasks that share the rows, by default Spark's choice.
    """
    seg = ["recording", "segment"]
    rows = position(rows, seg, ["time", "seq"], time_bucket("time", bucket_seconds), "pos", tasks)
    block = F.floor(F.col("pos") / F.lit(block_rows)).cast("long")
    halo = (F.col("pos") % F.lit(block_rows) < F.lit(size - 1)) & (block > 0)
    rows = rows.withColumn("_own", block).withColumn(
        "_block", F.explode(F.when(halo, F.array(block, block - 1)).otherwise(F.array(block)))
    )
    if tasks:
        rows = dealt(rows, tasks, *seg, "_block")
    frame = Window.partitionBy(*seg, "_block").orderBy("pos").rowsBetween(0, size - 1)
    out = rows.select(
        *seg,
        "seq",
        "_own",
        "_block",
        F.count(F.lit(1)).over(frame).alias("_n"),
        *[F.avg(c).over(frame).alias(f"{c}_ma") for c in cols],
    )
    out = out.where((F.col("_own") == F.col("_block")) & (F.col("_n") == size))
    return out.select("recording", "seq", *[f"{c}_ma" for c in cols])


def channel_series_frame(clean: DataFrame, tasks: int | None = None) -> DataFrame:
    """One value-against-time series per segment and feature (equal times averaged), made in ``tasks`` tasks."""
    skip = {"time", "sampling_interval", "window"}
    features = [f.name for f in clean.schema.fields if f.dataType.typeName() == "double" and f.name not in skip]
    pieces = ", ".join(f"'{c}', `{c}`" for c in features)
    if tasks:
        clean = dealt(clean, tasks, "recording", "segment", "time")
    means = clean.groupBy("recording", "segment", "time").agg(
        F.first("activity").alias("activity"), *[F.avg(c).alias(c) for c in features]
    )
    out = means.selectExpr(
        "recording", "segment", f"stack({len(features)}, {pieces}) AS (feature, value)", "time", "activity"
    )
    return out.where(F.col("value").isNotNull()).select("recording", "segment", "feature", "time", "value", "activity")


def channel_series(spark: SparkSession, tables: str) -> DataFrame:
    """Per cleaned segment and feature, the mean value at each rebased time."""
    from motionframe.plans.cleaning import clean_frame

    raw = sensor_samples(spark, tables)
    return channel_series_frame(clean_frame(raw, smooth=True), tasks_for(raw))


def moving_average_axes(spark: SparkSession, tables: str) -> DataFrame:
    """Ten-row moving average of each raw axis within cleaned segments."""
    raw = sensor_samples(spark, tables)
    return moving_average_frame(regular_rows(raw), tasks=tasks_for(raw))


# ---------------------------------------------------------------------------
# DuckDB statements for the same results.

ACTIVITY_CLASS_BALANCE_SQL = f"""WITH {MOVING_ROWS_CTE}
SELECT activity, count(DISTINCT recording) AS recordings, count(DISTINCT (recording, segment)) AS segments,
       count(DISTINCT (recording, segment, "window")) AS windows, count(*) AS samples
FROM regular GROUP BY activity"""

SEGMENT_DISTANCE_SUMMARY_SQL = f"""WITH {MOVING_ROWS_CTE}
SELECT recording, segment, any_value(activity) AS activity, count(*) AS rows,
       max(time) - min(time) AS duration, sum(Speed * sampling_interval) AS distance,
       avg(Speed) AS mean_speed, max(Speed) AS max_speed
FROM regular GROUP BY recording, segment"""

ACTIVITY_TIME_SUMMARY_SQL = f"""WITH {MOVING_ROWS_CTE},
s AS (
  SELECT recording, segment, any_value(activity) AS activity, count(*) AS rows,
         max(time) - min(time) AS duration, sum(Speed * sampling_interval) AS distance,
         sum(Speed) AS speed_sum
  FROM regular GROUP BY recording, segment)
SELECT activity, count(DISTINCT recording) AS recordings, count(*) AS segments,
       sum(duration) / 3600.0 AS hours, sum(distance) / 1000.0 AS km, sum(speed_sum) / sum(rows) AS mean_speed
FROM s GROUP BY activity"""

SEGMENT_CATALOG_SQL = f"""WITH {MOVING_ROWS_CTE},
s AS (SELECT DISTINCT recording, segment, activity FROM regular)
SELECT recording, segment, activity,
       row_number() OVER (PARTITION BY activity ORDER BY recording, segment) AS number
FROM s"""

DUPLICATE_TIME_ROWS_SQL = f"""WITH {MOVING_ROWS_CTE},
c AS (SELECT recording, seq, segment, time, count(*) OVER (PARTITION BY recording, segment, time) AS count
      FROM regular)
SELECT * FROM c WHERE count > 1"""

SEGMENT_TRACK_LENGTH_SQL = f"""WITH {MOVING_ROWS_CTE},
b AS (
  SELECT recording, segment,
         count(*) FILTER (WHERE Latitude IS NOT NULL AND Longitude IS NOT NULL) AS fixes,
         sum(Speed * sampling_interval) AS speed_m
  FROM regular GROUP BY recording, segment),
p AS (
  SELECT recording, segment, Latitude, Longitude,
         lag(Latitude) OVER w AS plat, lag(Longitude) OVER w AS plon
  FROM regular WHERE Latitude IS NOT NULL AND Longitude IS NOT NULL
  WINDOW w AS (PARTITION BY recording, segment ORDER BY time, seq)),
t AS (
  SELECT recording, segment,
         sum(2 * 6371000.0 * asin(sqrt(pow(sin((radians(Latitude) - radians(plat)) / 2), 2)
             + cos(radians(plat)) * cos(radians(Latitude))
             * pow(sin((radians(Longitude) - radians(plon)) / 2), 2)))) AS track_m
  FROM p GROUP BY recording, segment)
SELECT b.recording, b.segment, b.fixes, coalesce(t.track_m, 0.0) AS track_m, b.speed_m
FROM b LEFT JOIN t ON b.recording = t.recording AND b.segment = t.segment"""

_MA = ", ".join(
    f"avg({a}) OVER (PARTITION BY recording, segment ORDER BY time, seq "
    f"ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS {a}_ma"
    for a in AXES
)

MOVING_AVERAGE_AXES_SQL = f"""WITH {MOVING_ROWS_CTE},
m AS (
  SELECT recording, seq, {_MA},
         count(*) OVER (PARTITION BY recording, segment ORDER BY time, seq
                        ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS n
  FROM regular)
SELECT recording, seq, {', '.join(f'{a}_ma' for a in AXES)} FROM m WHERE n = 10"""

