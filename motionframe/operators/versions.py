"""Recording file versions and repeated lines.

Uploads repeat: the same file can be listed twice (identical rows), and a
re-uploaded file keeps its name with a later modification time.  Jobs work on
the latest version of each recording with every file line once.

Both steps are shuffle-friendly at scale: the latest-version table holds one
row per recording, so the semi join runs as a broadcast hash join whenever
adaptive execution measures it under the broadcast threshold, and as a
skew-split sort-merge join otherwise.  For de-duplication, rows are dealt to
tasks by line: Spark would else keep the join's partitions, where a task holds
whole recordings, and remember every line of a long recording at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motionframe.operators.dealing import dealt, tasks_for

LINE_KEY = ("recording", "file_modified", "seq")


def dedupe_lines(df: DataFrame, keys=LINE_KEY, tasks: int | None = None) -> DataFrame:
    """One row per file line; rows equal in ``keys`` are copies of each other.

    ``df`` is counted to choose the number of tasks, unless ``tasks`` gives it.
    """
    return dealt(df, tasks or tasks_for(df), *keys).dropDuplicates(list(keys))


def latest_version_keys(df: DataFrame, by="recording", version="file_modified") -> DataFrame:
    """(recording, latest modification time): one row per recording."""
    return df.groupBy(by).agg(F.max(version).alias(version))


def latest_versions(df: DataFrame, by="recording", version="file_modified") -> DataFrame:
    """Rows of each recording's latest file version, every file line once."""
    latest = latest_version_keys(df, by, version)
    kept = df.join(latest, [by, version], "left_semi")
    return dedupe_lines(kept, (by, version, "seq"), tasks_for(df))


def version_summary(df: DataFrame) -> DataFrame:
    """Per recording: versions, latest modification, lines and copies in it.

    ``lines`` counts distinct file lines of the latest version and ``copies``
    is the largest number of times one of its lines occurs.
    """
    per_line = df.groupBy("recording", "file_modified", "seq").agg(F.count(F.lit(1)).alias("n"))
    per_version = per_line.groupBy("recording", "file_modified").agg(
        F.count(F.lit(1)).alias("lines"), F.max("n").alias("copies")
    )
    return per_version.groupBy("recording").agg(
        F.count(F.lit(1)).alias("versions"),
        F.max_by(F.struct("file_modified", "lines", "copies"), "file_modified").alias("v"),
    ).select(
        "recording",
        F.col("versions").cast("bigint").alias("versions"),
        F.col("v.file_modified").alias("latest_modified"),
        F.col("v.lines").cast("bigint").alias("lines"),
        F.col("v.copies").cast("bigint").alias("copies"),
    )
