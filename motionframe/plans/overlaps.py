"""Log files that hold the same lines, as re-uploads and renamed copies do.

Copies that land in both training and test data make a model look better than it
is, and their names don't give them away.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionframe.models.tabular import complete
from motionframe.schema import AXES
from motionframe.session import ensure_checkpoint_dir
from motionframe.sources.tables import sensor_samples, session_samples

#: What makes two lines equal.
LINE = ["time", *AXES]


def overlapping_files(raw: DataFrame) -> DataFrame:
    """Pairs of files with lines in common: the lines of each and how many they share.

    A file is a (recording, file_modified).  Repeated lines count once, lines with
    a missing value not at all.  Lines found in the same set of files are counted
    together before pairs are made, so a copied file costs one row, not one per line.
    """
    ensure_checkpoint_dir(raw.sparkSession)
    file = F.struct("recording", F.col("file_modified").alias("modified"))
    lines = raw.where(complete(LINE)).groupBy(*LINE).agg(F.array_sort(F.collect_set(file)).alias("files"))
    together = lines.groupBy("files").agg(F.count(F.lit(1)).alias("n"))
    together = together.select(F.monotonically_increasing_id().alias("id"), "n", "files").checkpoint()

    held = together.select("id", "n", F.explode("files").alias("file"))
    totals = held.groupBy("file").agg(F.sum("n").alias("lines"))
    shared = together.where(F.size("files") > 1).select("id", "n", F.explode("files").alias("file"))
    other = shared.select("id", F.col("file").alias("other"))
    pairs = shared.join(other, "id").where(F.col("file") < F.col("other")).groupBy("file", "other").agg(F.sum("n").alias("shared"))
    pairs = pairs.join(totals, "file").join(totals.select(F.col("file").alias("other"), F.col("lines").alias("other_lines")), "other")
    return pairs.select(
        "file.recording",
        "file.modified",
        F.col("other.recording").alias("other_recording"),
        F.col("other.modified").alias("other_modified"),
        "lines",
        "other_lines",
        "shared",
    )


def overlapping_recordings(spark: SparkSession, tables: str) -> DataFrame:
    """Files of both kinds of recordings that hold the same lines."""
    columns = ["recording", "file_modified", *LINE]
    return overlapping_files(sensor_samples(spark, tables).select(columns).unionByName(session_samples(spark, tables).select(columns)))


_LINE = ", ".join(LINE)
_KNOWN = " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in LINE)

OVERLAPPING_RECORDINGS_SQL = f"""WITH lines AS (
  SELECT DISTINCT recording, file_modified AS modified, {_LINE} FROM (
    SELECT recording, file_modified, {_LINE} FROM sensor_samples
    UNION ALL SELECT recording, file_modified, {_LINE} FROM session_samples)
  WHERE {_KNOWN}),
totals AS (SELECT recording, modified, count(*) AS lines FROM lines GROUP BY recording, modified),
pairs AS (
  SELECT a.recording, a.modified, b.recording AS other_recording, b.modified AS other_modified, count(*) AS shared
  FROM lines a JOIN lines b USING ({_LINE})
  WHERE (a.recording, a.modified) < (b.recording, b.modified)
  GROUP BY ALL)
SELECT p.recording, p.modified, other_recording, other_modified, t.lines, o.lines AS other_lines, shared
FROM pairs p JOIN totals t ON t.recording = p.recording AND t.modified = p.modified
JOIN totals o ON o.recording = other_recording AND o.modified = other_modified"""
