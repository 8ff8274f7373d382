"""Reports on recordings and their files: versions, names, gaps, stops, quality.

These jobs look at the raw sensor table before or alongside cleaning: which
file versions exist, what the names say, whether lines run backwards in time,
where the recorder stood still, and how many lines each cleaning stage
removes.  All take ``(spark, tables)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionframe.functions.names import activity_from_name, encoded_stem, start_time, stem
from motionframe.operators.ordering import position, running_total
from motionframe.operators.segments import (
    segment_duration,
    time_bucket,
)
from motionframe.operators.versions import dedupe_lines, latest_versions, version_summary
from motionframe.plans.cleaning import MOVING_ROWS_CTE, moving_rows, segmented_rows
from motionframe.schema import (
    BUCKET_SECONDS,
    MAX_INTERVAL,
    RAW_FIELDS,
    WINDOW_SECONDS,
)
from motionframe.sources.tables import sensor_samples

# Lines of one file are split into blocks of this many sequence numbers for
# ordered scans; it sets task granularity only.
SEQ_BLOCK = 65536


def _blank() -> F.Column:
    """All thirteen raw fields null: a header line read by position."""
    cond = F.lit(True)
    for c in RAW_FIELDS:
        cond = cond & F.col(c).isNull()
    return cond


def _count_if(cond) -> F.Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def recording_catalog(spark: SparkSession, tables: str) -> DataFrame:
    """Start, activity, size, duration and sampling rate of each recording."""
    rows = latest_versions(sensor_samples(spark, tables))
    per = rows.groupBy("recording").agg(
        F.max("file_modified").alias("file_modified"),
        F.count(F.lit(1)).alias("lines"),
        _count_if(_blank()).alias("blank"),
        (F.max("time") - F.min("time")).alias("duration"),
        F.count("time").alias("timed"),
    )
    rate = F.when(F.col("duration") != 0, (F.col("timed") - 1) / F.col("duration"))
    return per.select(
        "recording",
        start_time("recording").alias("start"),
        activity_from_name("recording").alias("activity"),
        "file_modified",
        "lines",
        "blank",
        "duration",
        rate.alias("rate_hz"),
    )


def recording_stems(spark: SparkSession, tables: str) -> DataFrame:
    """Stem, URL-encoded stem and activity of each distinct recording name."""
    names = sensor_samples(spark, tables).select("recording").distinct()
    return names.select(
        "recording",
        stem("recording").alias("stem"),
        encoded_stem("recording").alias("encoded_stem"),
        activity_from_name("recording").alias("activity"),
    )


def late_uploads(spark: SparkSession, tables: str, days: float = 7.0) -> DataFrame:
    """File versions uploaded more than ``days`` after the recording started."""
    lines = dedupe_lines(sensor_samples(spark, tables))
    versions = lines.groupBy("recording", "file_modified").agg(F.count(F.lit(1)).alias("lines"))
    start = start_time("recording")
    delay = (F.unix_micros("file_modified") - F.unix_micros(start)) / F.lit(3.6e9)
    out = versions.select(
        "recording", "file_modified", start.alias("start"), delay.alias("delay_hours"), "lines"
    )
    return out.where(F.col("start").isNotNull() & (F.col("delay_hours") > F.lit(days * 24.0)))


def latest_recording_versions(spark: SparkSession, tables: str) -> DataFrame:
    """Versions of each recording and the size of the latest one."""
    return version_summary(sensor_samples(spark, tables))


def dedupe_recording_lines(spark: SparkSession, tables: str) -> DataFrame:
    """One row per (recording, file_modified, seq)."""
    rows = dedupe_lines(sensor_samples(spark, tables))
    return rows.select("recording", "file_modified", "seq", *RAW_FIELDS)


def recording_row_index(spark: SparkSession, tables: str) -> DataFrame:
    """Line number from 1 within each file version, in sequence order."""
    rows = sensor_samples(spark, tables).select("recording", "file_modified", "seq")
    block = F.floor(F.col("seq") / F.lit(SEQ_BLOCK))
    out = position(rows, ["recording", "file_modified"], ["seq"], block, "row_index")
    return out.select("recording", "file_modified", "seq", (F.col("row_index") + 1).alias("row_index"))


def out_of_order_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Lines whose time is below the largest time of earlier lines of the file."""
    rows = dedupe_lines(sensor_samples(spark, tables)).where(F.col("time").isNotNull())
    rows = rows.select("recording", "file_modified", "seq", "time")
    block = F.floor(F.col("seq") / F.lit(SEQ_BLOCK))
    rows = running_total(
        rows,
        ["recording", "file_modified"],
        ["seq"],
        block,
        F.col("time"),
        "previous_max",
        how="max",
        include_current=False,
    )
    rows = rows.where(F.col("time") < F.col("previous_max"))
    return rows.select("recording", "file_modified", "seq", "time", "previous_max")


def stop_periods(
    spark: SparkSession, tables: str, bucket_seconds: float = BUCKET_SECONDS
) -> DataFrame:
    """Maximal runs of consecutive rows with Speed exactly 0, per recording.

    Consecutive stopped rows share the number of moving (or unknown-speed)
    rows before them, so that running count identifies each stop.
    """
    rows = latest_versions(sensor_samples(spark, tables))
    rows = rows.where(F.col("time").isNotNull() & ~F.isnan("time"))
    stopped = F.coalesce(F.col("Speed") == F.lit(0.0), F.lit(False))
    rows = rows.select("recording", "seq", "time", stopped.alias("stopped"))
    rows = running_total(
        rows,
        ["recording"],
        ["time", "seq"],
        time_bucket("time", bucket_seconds),
        F.when(F.col("stopped"), 0).otherwise(1),
        "stop",
    )
    stops = rows.where("stopped").groupBy("recording", "stop").agg(
        F.min(F.struct("time", "seq")).alias("first"),
        F.min("time").alias("start"),
        F.max("time").alias("end"),
        F.count(F.lit(1)).alias("rows"),
    )
    return stops.select("recording", F.col("first.seq").alias("first_seq"), "start", "end", "rows")


def sampling_rate_profile(
    spark: SparkSession, tables: str, accuracy: int = 10000
) -> DataFrame:
    """Per recording: count, mean and approximate median and 95th percentile interval.

    ``percentile_approx`` is a mergeable sketch, so a recording of any size is
    summarised with bounded memory; ``accuracy`` bounds the rank error by
    ``1 / accuracy``.
    """
    rows = segmented_rows(sensor_samples(spark, tables)).where(
        F.col("sampling_interval").isNotNull()
    )
    per = rows.groupBy("recording").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("sampling_interval").alias("mean_interval"),
        F.percentile_approx("sampling_interval", [0.5, 0.95], accuracy).alias("q"),
    )
    return per.select("recording", "n", "mean_interval", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))


def segment_spans(raw: DataFrame) -> DataFrame:
    """One row per continuous segment: raw start time, duration, rows, activity."""
    rows = segmented_rows(raw)
    return rows.groupBy("recording", "segment").agg(
        F.min("segment_start").alias("segment_start"),
        F.max(segment_duration()).alias("duration"),
        F.count(F.lit(1)).alias("rows"),
        F.first("activity").alias("activity"),
    )


def segment_day() -> F.Column:
    """UTC calendar day of recording start plus the segment's first raw time."""
    micros = F.unix_micros(start_time("recording")) + F.floor(F.col("segment_start") * F.lit(1e6))
    return F.date_from_unix_date(F.floor(micros / F.lit(86400e6)).cast("int"))


def daily_activity_frame(raw: DataFrame) -> DataFrame:
    """Segments and moving minutes per (day, activity)."""
    segs = segment_spans(raw).withColumn("day", segment_day())
    return segs.groupBy("day", "activity").agg(
        F.count(F.lit(1)).alias("segments"), (F.sum("duration") / F.lit(60.0)).alias("minutes")
    )


def daily_activity_minutes(spark: SparkSession, tables: str) -> DataFrame:
    """Total moving minutes per calendar day and activity."""
    return daily_activity_frame(sensor_samples(spark, tables))


def quality_frame(raw: DataFrame, seconds: float = WINDOW_SECONDS, max_interval: float = MAX_INTERVAL) -> DataFrame:
    """Per recording, lines removed at each cleaning stage and lines kept."""
    lines = latest_versions(raw).groupBy("recording").agg(
        F.count(F.lit(1)).alias("lines"), _count_if(_blank()).alias("blank")
    )
    seg = segmented_rows(raw)
    rebased = F.col("time") - F.col("segment_start")
    long_ = segment_duration() > F.lit(seconds)
    whole = F.floor(rebased / F.lit(seconds)) < F.floor(segment_duration() / F.lit(seconds))
    interval = F.col("sampling_interval")
    regular = interval.isNotNull() & (interval < F.lit(max_interval))
    stages = seg.groupBy("recording").agg(
        F.count(F.lit(1)).alias("moving"),
        _count_if(~long_).alias("short_segments"),
        _count_if(long_ & ~whole).alias("partial_window"),
        _count_if(long_ & whole & ~regular).alias("irregular"),
        _count_if(long_ & whole & regular).alias("kept"),
    )
    out = lines.join(stages, "recording", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "recording",
        "lines",
        "blank",
        (F.col("lines") - F.coalesce("moving", zero)).alias("not_moving"),
        *[F.coalesce(c, zero).alias(c) for c in ("short_segments", "partial_window", "irregular", "kept")],
    )


def recording_quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """Lines removed per cleaning stage for every recording."""
    return quality_frame(sensor_samples(spark, tables))


# ---------------------------------------------------------------------------
# DuckDB statements for the same results.

_STEM = r"regexp_replace(recording, '\.[^.]*$', '')"
_ACTIVITY = rf"nullif(regexp_extract({_STEM}, '(run|skate|walk)', 1), '')"
_START = (
    rf"try_strptime(nullif(regexp_extract({_STEM}, '(\d{{4}}-\d{{2}}-\d{{2}}\d{{2}}\.\d{{2}}\.\d{{2}})', 1), ''),"
    " '%Y-%m-%d%H.%M.%S')"
)
_BLANK = " AND ".join(f"{c} IS NULL" for c in RAW_FIELDS)

_LATEST_LINES = """latest AS (
  SELECT recording, max(file_modified) AS file_modified FROM sensor_samples GROUP BY recording),
lines AS (
  SELECT DISTINCT s.* FROM sensor_samples s
  JOIN latest l ON s.recording = l.recording AND s.file_modified = l.file_modified)"""

RECORDING_CATALOG_SQL = f"""WITH {_LATEST_LINES}
SELECT recording, {_START} AS start, {_ACTIVITY} AS activity, max(file_modified) AS file_modified,
       count(*) AS lines, count(*) FILTER (WHERE {_BLANK}) AS blank,
       max(time) - min(time) AS duration,
       CASE WHEN max(time) - min(time) <> 0 THEN (count(time) - 1) / (max(time) - min(time)) END AS rate_hz
FROM lines GROUP BY recording"""

_ENCODE = _STEM
for _char, _escape in (
    ("%", "%25"), (" ", "%20"), ('"', "%22"), ("#", "%23"), ("<", "%3C"), (">", "%3E"), ("?", "%3F"),
    ("[", "%5B"), ("\\", "%5C"), ("]", "%5D"), ("^", "%5E"), ("`", "%60"), ("{", "%7B"), ("|", "%7C"),
    ("}", "%7D"),
):
    _ENCODE = f"replace({_ENCODE}, '{_char}', '{_escape}')"

RECORDING_STEMS_SQL = f"""SELECT recording, {_STEM} AS stem, {_ENCODE} AS encoded_stem, {_ACTIVITY} AS activity
FROM (SELECT DISTINCT recording FROM sensor_samples)"""

LATE_UPLOADS_SQL = f"""WITH v AS (
  SELECT recording, file_modified, count(DISTINCT seq) AS lines FROM sensor_samples GROUP BY ALL),
s AS (SELECT *, {_START} AS start FROM v)
SELECT recording, file_modified, start,
       (epoch_us(file_modified) - epoch_us(start)) / 3.6e9 AS delay_hours, lines
FROM s WHERE start IS NOT NULL AND (epoch_us(file_modified) - epoch_us(start)) / 3.6e9 > 168"""

LATEST_RECORDING_VERSIONS_SQL = """WITH per_line AS (
  SELECT recording, file_modified, seq, count(*) AS n FROM sensor_samples GROUP BY ALL),
per_version AS (
  SELECT recording, file_modified, count(*) AS lines, max(n) AS copies FROM per_line GROUP BY ALL)
SELECT recording, count(*) AS versions, max(file_modified) AS latest_modified,
       arg_max(lines, file_modified) AS lines, arg_max(copies, file_modified) AS copies
FROM per_version GROUP BY recording"""

DEDUPE_RECORDING_LINES_SQL = f"""SELECT DISTINCT recording, file_modified, seq, {', '.join(RAW_FIELDS)}
FROM sensor_samples"""

RECORDING_ROW_INDEX_SQL = """SELECT recording, file_modified, seq,
  row_number() OVER (PARTITION BY recording, file_modified ORDER BY seq) AS row_index
FROM sensor_samples"""

OUT_OF_ORDER_LINES_SQL = """WITH d AS (
  SELECT DISTINCT recording, file_modified, seq, time FROM sensor_samples WHERE time IS NOT NULL),
m AS (
  SELECT *, max(time) OVER (PARTITION BY recording, file_modified ORDER BY seq
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_max
  FROM d)
SELECT recording, file_modified, seq, time, previous_max FROM m WHERE time < previous_max"""

STOP_PERIODS_SQL = f"""WITH {_LATEST_LINES},
t AS (
  SELECT recording, seq, time, coalesce(Speed = 0, false) AS stopped FROM lines WHERE time IS NOT NULL),
r AS (
  SELECT *, sum(CASE WHEN stopped THEN 0 ELSE 1 END) OVER (
      PARTITION BY recording ORDER BY time, seq ROWS UNBOUNDED PRECEDING) AS stop
  FROM t)
SELECT recording, arg_min(seq, (time, seq)) AS first_seq, min(time) AS start, max(time) AS "end",
       count(*) AS rows
FROM r WHERE stopped GROUP BY recording, stop"""

_SEGMENT_SPANS = """segs AS (
  SELECT recording, segment, min(seg_min) AS segment_start, max(seg_max - seg_min) AS duration,
         count(*) AS rows, any_value(activity) AS activity
  FROM spans GROUP BY recording, segment)"""

DAILY_ACTIVITY_MINUTES_SQL = f"""WITH {MOVING_ROWS_CTE},
{_SEGMENT_SPANS},
d AS (
  SELECT *, CAST(DATE '1970-01-01' + CAST(floor((epoch_us({_START}) + floor(segment_start * 1e6))
         / 86400e6) AS INTEGER) AS DATE) AS day
  FROM segs)
SELECT day, activity, count(*) AS segments, sum(duration) / 60.0 AS minutes FROM d GROUP BY day, activity"""

RECORDING_QUALITY_REPORT_SQL = f"""WITH {MOVING_ROWS_CTE},
l AS (SELECT recording, count(*) AS lines, count(*) FILTER (WHERE {_BLANK}) AS blank FROM lines GROUP BY ALL),
f AS (
  SELECT recording, duration > 60.0 AS long_, floor(time / 60.0) < floor(duration / 60.0) AS whole,
         sampling_interval IS NOT NULL AND sampling_interval < 0.9 AS regular
  FROM rebased),
s AS (
  SELECT recording, count(*) AS moving, count(*) FILTER (WHERE NOT long_) AS short_segments,
         count(*) FILTER (WHERE long_ AND NOT whole) AS partial_window,
         count(*) FILTER (WHERE long_ AND whole AND NOT regular) AS irregular,
         count(*) FILTER (WHERE long_ AND whole AND regular) AS kept
  FROM f GROUP BY recording)
SELECT l.recording, lines, blank, lines - coalesce(moving, 0) AS not_moving,
       coalesce(short_segments, 0) AS short_segments, coalesce(partial_window, 0) AS partial_window,
       coalesce(irregular, 0) AS irregular, coalesce(kept, 0) AS kept
FROM l LEFT JOIN s ON l.recording = s.recording"""


def label_recording_folder(spark: SparkSession, tables: str, label: str = "skating") -> DataFrame:
    """Every stored sensor row with a constant activity label, written as one CSV output per recording."""
    from motionframe.session import work_path
    from motionframe.sources.files import write_labelled_recordings

    return write_labelled_recordings(sensor_samples(spark, tables), work_path(spark, "labelled_recordings"), label)
