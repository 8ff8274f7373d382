"""The cleaning chain and its step-by-step views.

Raw sensor rows become clean samples in this order:

latest file version, every line once -> moving rows (Speed > 0) -> sampling
interval in (time, seq) order -> segments split at gaps over 1 s -> time
rebased per segment -> segments longer than D kept -> whole windows of D
seconds kept -> irregular rows (interval missing or >= 0.9 s) dropped ->
raw g-force magnitude -> smoothed axes -> z-scored axes -> scaled magnitudes
and step distance.

Each step is a DataFrame function; each query below exposes one stage as a
table so that the stage can be inspected and tested on its own.  Every query
takes ``(spark, tables)``, the folder holding the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionframe.functions.names import stem
from motionframe.operators.dealing import tasks_for
from motionframe.operators.features import window_features
from motionframe.operators.scaling import (
    fit_scaler,
    standardize,
    statistics_map,
    with_distance,
    with_magnitudes,
    with_raw_magnitude,
)
from motionframe.operators.segments import (
    assign_windows,
    drop_irregular,
    keep_long_segments,
    keep_whole_windows,
    moving_condition,
    rebase_time,
    segment_duration,
    segment_scan,
    with_activity,
)
from motionframe.operators.versions import dedupe_lines, latest_version_keys
from motionframe.schema import (
    AXES,
    BUCKET_SECONDS,
    GAP_SECONDS,
    MAX_INTERVAL,
    RAW_FIELDS,
    SMOOTHED,
    WINDOW_MEANS,
    WINDOW_SECONDS,
)
from motionframe.session import ensure_checkpoint_dir
from motionframe.sources.tables import sensor_samples

RAW_ROW = ["recording", "seq", *RAW_FIELDS]


def moving_rows(raw: DataFrame, min_speed: float = 0.0, tasks: int | None = None) -> DataFrame:
    """Moving rows of each recording's latest version, every file line once.

    The latest-version table is an aggregate over all rows (one row per
    recording); the moving filter is pushed into the scan before the semi
    join and the de-duplication, which runs in ``tasks`` tasks, by default as
    many as the rows of ``raw`` ask for.
    """
    latest = latest_version_keys(raw)
    rows = raw.where(moving_condition(min_speed)).join(latest, ["recording", "file_modified"], "left_semi")
    return with_activity(dedupe_lines(rows, tasks=tasks or tasks_for(raw)).select(*RAW_ROW))


def segmented_rows(
    raw: DataFrame, gap: float = GAP_SECONDS, bucket_seconds: float = BUCKET_SECONDS
) -> DataFrame:
    """Moving rows with sampling interval, segment number and segment span."""
    tasks = tasks_for(raw)
    return segment_scan(moving_rows(raw, tasks=tasks), gap=gap, bucket_seconds=bucket_seconds, tasks=tasks)


def windowed_rows(
    raw: DataFrame,
    seconds: float = WINDOW_SECONDS,
    gap: float = GAP_SECONDS,
    bucket_seconds: float = BUCKET_SECONDS,
) -> DataFrame:
    """Rows in whole windows of long segments, time rebased, with ``window``."""
    rows = keep_long_segments(segmented_rows(raw, gap, bucket_seconds), seconds)
    return keep_whole_windows(assign_windows(rebase_time(rows), seconds), seconds)


def regular_rows(
    raw: DataFrame,
    seconds: float = WINDOW_SECONDS,
    gap: float = GAP_SECONDS,
    max_interval: float = MAX_INTERVAL,
    bucket_seconds: float = BUCKET_SECONDS,
) -> DataFrame:
    """The cleaned rows before scaling: windowed rows with a regular interval."""
    return drop_irregular(windowed_rows(raw, seconds, gap, bucket_seconds), max_interval)


def clean_frame(
    raw: DataFrame,
    seconds: float = WINDOW_SECONDS,
    smooth: bool = True,
    stats=None,
    gap: float = GAP_SECONDS,
    max_interval: float = MAX_INTERVAL,
    bucket_seconds: float = BUCKET_SECONDS,
    span_rows: int = 100,
) -> DataFrame:
    """Clean samples from raw rows.

    ``stats`` are scaler statistics to reuse (a :func:`fit_scaler` DataFrame
    or a mapping ``axis -> (mean, stddev)``); by default they are fitted over
    the kept rows first and used as constants, which keeps the plan small.  ``smooth=False`` leaves out the smoothed
    columns, which the window features do not use.
    """
    rows = with_raw_magnitude(regular_rows(raw, seconds, gap, max_interval, bucket_seconds))
    if smooth:
        rows = _stored(rows)
    fitted = statistics_map(fit_scaler(rows)) if stats is None else stats
    if smooth:
        from motionframe.operators.smoothing import smooth_lowess

        rows = smooth_lowess(rows, AXES, span_rows=span_rows, bucket_seconds=bucket_seconds)
    rows = with_distance(with_magnitudes(standardize(rows, fitted)))
    return rows.select(*clean_columns(smooth))


def _stored(rows: DataFrame) -> DataFrame:
    """``rows`` computed once and kept in the checkpoint folder, for steps that read them repeatedly."""
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def clean_columns(smooth: bool = True) -> list[str]:
    cols = ["recording", "seq", "segment", "time", *AXES, "Latitude", "Longitude", "Speed"]
    cols += ["activity", "sampling_interval", "window", "gF_magnitude"]
    if smooth:
        cols += list(SMOOTHED)
    return cols + ["gF_mag", "a_mag", "w_mag", "distance"]


def window_feature_frame(
    raw: DataFrame,
    seconds: float = WINDOW_SECONDS,
    stats=None,
    gap: float = GAP_SECONDS,
    max_interval: float = MAX_INTERVAL,
    bucket_seconds: float = BUCKET_SECONDS,
) -> DataFrame:
    """One feature row per whole window of each continuous segment."""
    clean = clean_frame(raw, seconds, False, stats, gap, max_interval, bucket_seconds)
    out = window_features(clean)
    return out.select("recording", "segment", "window", *WINDOW_MEANS, "activity")


# ---------------------------------------------------------------------------
# Queries: one stage each, over the stored sensor table.


def moving_samples(spark: SparkSession, tables: str) -> DataFrame:
    """Rows recorded while moving, from the latest version of each recording."""
    return moving_rows(sensor_samples(spark, tables)).select(*RAW_ROW, "activity")


def sampling_intervals(spark: SparkSession, tables: str) -> DataFrame:
    """Each moving row's time since the previous moving row of its recording."""
    rows = segmented_rows(sensor_samples(spark, tables))
    return rows.select("recording", "seq", "time", "sampling_interval")


def split_segments(spark: SparkSession, tables: str) -> DataFrame:
    """Continuous segments: a new one after every gap over one second."""
    rows = segmented_rows(sensor_samples(spark, tables))
    segment_id = F.concat(stem("recording"), F.lit("_"), F.col("segment").cast("string"))
    return rows.select("recording", "seq", "segment", segment_id.alias("segment_id"))


def rebase_segment_time(spark: SparkSession, tables: str) -> DataFrame:
    """Time shifted so that each segment starts at zero."""
    rows = rebase_time(segmented_rows(sensor_samples(spark, tables)))
    return rows.select("recording", "seq", "segment", "time")


def assign_windows_query(spark: SparkSession, tables: str) -> DataFrame:
    """Tumbling window of D = 60 s counted from each segment's start."""
    rows = assign_windows(rebase_time(segmented_rows(sensor_samples(spark, tables))))
    return rows.select("recording", "seq", "segment", "window")


def segment_durations(spark: SparkSession, tables: str) -> DataFrame:
    """Duration, size and activity of every continuous segment."""
    rows = segmented_rows(sensor_samples(spark, tables))
    return rows.groupBy("recording", "segment").agg(
        F.max(segment_duration()).alias("duration"),
        F.count(F.lit(1)).alias("rows"),
        F.first("activity").alias("activity"),
    )


def long_segments(spark: SparkSession, tables: str, seconds: float = WINDOW_SECONDS) -> DataFrame:
    """Segments lasting strictly longer than the window length."""
    rows = keep_long_segments(segmented_rows(sensor_samples(spark, tables)), seconds)
    return rows.groupBy("recording", "segment").agg(
        F.count(F.lit(1)).alias("rows"), F.max(segment_duration()).alias("duration")
    )


def whole_window_samples(spark: SparkSession, tables: str) -> DataFrame:
    """Rows in whole windows of long segments."""
    rows = windowed_rows(sensor_samples(spark, tables))
    return rows.select("recording", "seq", "segment", "time", "window")


def regular_samples(spark: SparkSession, tables: str) -> DataFrame:
    """Windowed rows whose sampling interval is known and below 0.9 s."""
    rows = regular_rows(sensor_samples(spark, tables))
    return rows.select("recording", "seq", "segment", "window", "sampling_interval")


def mean_sampling_interval(spark: SparkSession, tables: str) -> DataFrame:
    """Mean sampling interval of the cleaned rows (a smoothing span fraction)."""
    rows = regular_rows(sensor_samples(spark, tables))
    return rows.agg(
        F.avg("sampling_interval").alias("mean_interval"), F.count(F.lit(1)).alias("rows")
    )


def scaler_statistics(spark: SparkSession, tables: str) -> DataFrame:
    """Mean and sample deviation of each raw axis over the cleaned rows."""
    return fit_scaler(regular_rows(sensor_samples(spark, tables)))


def standardize_axes(spark: SparkSession, tables: str, stats=None) -> DataFrame:
    """The nine axes of the cleaned rows, z-scored."""
    rows = regular_rows(sensor_samples(spark, tables))
    scaled = standardize(rows, statistics_map(fit_scaler(rows)) if stats is None else stats)
    return scaled.select("recording", "seq", *AXES)


def sample_magnitudes(spark: SparkSession, tables: str) -> DataFrame:
    """Raw and scaled magnitudes and step distance of the cleaned rows."""
    rows = clean_frame(sensor_samples(spark, tables), smooth=False)
    return rows.select("recording", "seq", "gF_magnitude", "gF_mag", "a_mag", "w_mag", "distance")


def gforce_band_samples(
    spark: SparkSession, tables: str, low: float = 6.0, high: float = 8.0
) -> DataFrame:
    """Moving rows whose raw g-force magnitude lies in [low, high]."""
    rows = with_raw_magnitude(moving_rows(sensor_samples(spark, tables)))
    rows = rows.where(F.col("gF_magnitude").between(F.lit(low), F.lit(high)))
    return rows.select("recording", "seq", "gF_magnitude")


def extract_window_features(spark: SparkSession, tables: str) -> DataFrame:
    """Window features (D = 60 s) from the raw sensor table."""
    return window_feature_frame(sensor_samples(spark, tables))


def smooth_axes_lowess(spark: SparkSession, tables: str, span_rows: int = 100) -> DataFrame:
    """Robust LOWESS of each raw axis within each segment of the regular samples."""
    from motionframe.operators.smoothing import smooth_lowess

    rows = _stored(regular_rows(sensor_samples(spark, tables)))
    return smooth_lowess(rows, AXES, span_rows=span_rows).select("recording", "seq", *SMOOTHED)


def clean_samples(spark: SparkSession, tables: str) -> DataFrame:
    """Cleaned, segmented, smoothed and z-scored samples."""
    return clean_frame(sensor_samples(spark, tables), smooth=True)


# ---------------------------------------------------------------------------
# DuckDB statements stating the same results over views named after the
# tables; the tests compare each query with its statement.

_ACTIVITY = r"nullif(regexp_extract(regexp_replace(recording, '\.[^.]*$', ''), '(run|skate|walk)', 1), '')"
_RAW = "time, gFx, gFy, gFz, ax, ay, az, wx, wy, wz, Latitude, Longitude, Speed"

MOVING_ROWS_CTE = f"""
latest AS (
  SELECT recording, max(file_modified) AS file_modified FROM sensor_samples GROUP BY recording),
lines AS (
  SELECT DISTINCT s.* FROM sensor_samples s
  JOIN latest l ON s.recording = l.recording AND s.file_modified = l.file_modified),
moving AS (
  SELECT recording, seq, {_RAW}, {_ACTIVITY} AS activity FROM lines
  WHERE time IS NOT NULL AND NOT isnan(time) AND Speed > 0 AND NOT isnan(Speed)),
intervals AS (
  SELECT *, time - lag(time) OVER (PARTITION BY recording ORDER BY time, seq) AS sampling_interval
  FROM moving),
segmented AS (
  SELECT *, sum(CASE WHEN sampling_interval > 1.0 THEN 1 ELSE 0 END) OVER (
      PARTITION BY recording ORDER BY time, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW
    )::BIGINT AS segment
  FROM intervals),
spans AS (
  SELECT *, min(time) OVER (PARTITION BY recording, segment) AS seg_min,
         max(time) OVER (PARTITION BY recording, segment) AS seg_max
  FROM segmented),
rebased AS (
  SELECT * EXCLUDE (time, seg_min, seg_max), time - seg_min AS time, seg_max - seg_min AS duration
  FROM spans),
windowed AS (
  SELECT *, floor(time / 60.0)::BIGINT AS "window" FROM rebased WHERE duration > 60.0),
whole AS (
  SELECT * FROM windowed WHERE "window" < floor(duration / 60.0)),
regular AS (
  SELECT *, sqrt(gFx * gFx + gFy * gFy + gFz * gFz) AS gF_magnitude FROM whole
  WHERE sampling_interval IS NOT NULL AND sampling_interval < 0.9)"""

_STATS = ", ".join(f"avg({a}) AS m_{a}, stddev_samp({a}) AS s_{a}" for a in AXES)
_SCALED = ", ".join(f"CASE WHEN s_{a} <> 0 THEN ({a} - m_{a}) / s_{a} END AS {a}" for a in AXES)

CLEAN_ROWS_CTE = f"""{MOVING_ROWS_CTE},
stats AS (SELECT {_STATS} FROM regular),
scaled AS (SELECT r.* REPLACE ({_SCALED}) FROM regular r CROSS JOIN stats),
derived AS (
  SELECT *, sqrt(gFx * gFx + gFy * gFy + gFz * gFz) AS gF_mag,
         sqrt(ax * ax + ay * ay + az * az) AS a_mag,
         sqrt(wx * wx + wy * wy + wz * wz) AS w_mag,
         Speed * sampling_interval AS distance
  FROM scaled)"""

MOVING_SAMPLES_SQL = f"""WITH {MOVING_ROWS_CTE}
SELECT recording, seq, {_RAW}, activity FROM moving"""

SAMPLING_INTERVALS_SQL = f"""WITH {MOVING_ROWS_CTE}
SELECT recording, seq, time, sampling_interval FROM intervals"""

SPLIT_SEGMENTS_SQL = rf"""WITH {MOVING_ROWS_CTE}
SELECT recording, seq, segment,
       regexp_replace(recording, '\.[^.]*$', '') || '_' || segment::VARCHAR AS segment_id
FROM segmented"""

REBASE_SEGMENT_TIME_SQL = f"""WITH {MOVING_ROWS_CTE}
SELECT recording, seq, segment, time FROM rebased"""

ASSIGN_WINDOWS_SQL = f"""WITH {MOVING_ROWS_CTE}
SELECT recording, seq, segment, floor(time / 60.0)::BIGINT AS "window" FROM rebased"""

SEGMENT_DURATIONS_SQL = f"""WITH {MOVING_ROWS_CTE}
SELECT recording, segment, max(duration) AS duration, count(*) AS rows, any_value(activity) AS activity
FROM rebased GROUP BY recording, segment"""

LONG_SEGMENTS_SQL = f"""WITH {MOVING_ROWS_CTE}
SELECT recording, segment, count(*) AS rows, max(duration) AS duration
FROM rebased WHERE duration > 60.0 GROUP BY recording, segment"""

WHOLE_WINDOW_SAMPLES_SQL = f"""WITH {MOVING_ROWS_CTE}
SELECT recording, seq, segment, time, "window" FROM whole"""

REGULAR_SAMPLES_SQL = f"""WITH {MOVING_ROWS_CTE}
SELECT recording, seq, segment, "window", sampling_interval FROM regular"""

MEAN_SAMPLING_INTERVAL_SQL = f"""WITH {MOVING_ROWS_CTE}
SELECT avg(sampling_interval) AS mean_interval, count(*) AS rows FROM regular"""

SCALER_STATISTICS_SQL = f"""WITH {MOVING_ROWS_CTE}
""" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS axis, count({a}) AS n, avg({a}) AS mean, stddev_samp({a}) AS stddev FROM regular"
    for a in AXES
)

STANDARDIZE_AXES_SQL = f"""WITH {CLEAN_ROWS_CTE}
SELECT recording, seq, {', '.join(AXES)} FROM derived"""

SAMPLE_MAGNITUDES_SQL = f"""WITH {CLEAN_ROWS_CTE}
SELECT recording, seq, gF_magnitude, gF_mag, a_mag, w_mag, distance FROM derived"""

GFORCE_BAND_SAMPLES_SQL = f"""WITH {MOVING_ROWS_CTE}
SELECT recording, seq, sqrt(gFx * gFx + gFy * gFy + gFz * gFz) AS gF_magnitude FROM moving
WHERE sqrt(gFx * gFx + gFy * gFy + gFz * gFz) BETWEEN 6.0 AND 8.0"""

_MEANS = ", ".join(
    f"avg({c}) AS {n}"
    for c, n in zip([*AXES, "Speed", "gF_mag", "a_mag", "w_mag", "distance"], WINDOW_MEANS)
)

EXTRACT_WINDOW_FEATURES_SQL = f"""WITH {CLEAN_ROWS_CTE}
SELECT recording, segment, "window", {_MEANS}, any_value(activity) AS activity
FROM derived GROUP BY recording, segment, "window" """
