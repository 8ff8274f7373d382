"""Recognise activities in new recordings with what was learned from known ones.

A recognizer is a folder that holds two things which only work together: the
statistics that scale the axes and the forest fitted on windows scaled by them.
New recordings are scaled by the kept statistics, so the prediction of a window
depends on nothing but its own recording.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motionframe.functions.names import activity_from_name, start_time
from motionframe.models.tabular import complete, fit_forest, load_model, predict, save_model
from motionframe.operators.features import window_features
from motionframe.operators.ordering import running_total, with_previous
from motionframe.operators.scaling import fit_scaler, standardize, with_distance, with_magnitudes
from motionframe.plans.cleaning import regular_rows, window_feature_frame
from motionframe.plans.folders import read_scaler
from motionframe.schema import WINDOW_MEANS, WINDOW_SECONDS
from motionframe.session import ensure_checkpoint_dir, work_path
from motionframe.sources.tables import sensor_samples, session_samples

FEATURES = list(WINDOW_MEANS)


def fit_recognizer(raw: DataFrame, path: str, seconds: float = WINDOW_SECONDS, trees: int = 100, seed: int = 1) -> None:
    """Learn from recordings named after their activity and save the scaler and the forest under ``path``.

    Without a complete window of a known activity only the scaler is saved, and
    :func:`recognize` predicts nothing.
    """
    spark = raw.sparkSession
    fit_scaler(regular_rows(raw, seconds)).write.mode("overwrite").json(path + "/scaler")
    windows = window_feature_frame(raw, seconds, read_scaler(spark, path + "/scaler"))
    windows = windows.where(complete(FEATURES) & F.col("activity").isNotNull()).cache()
    if not windows.isEmpty():
        save_model(fit_forest(windows, FEATURES, trees=trees, seed=seed), path + "/forest")
    windows.unpersist()


def recognized_windows(raw: DataFrame, path: str, seconds: float = WINDOW_SECONDS) -> DataFrame:
    """Every window of ``raw`` as the saved recognizer sees it, with when it began and the distance covered.

    ``began`` counts seconds on the recording's own clock.
    """
    spark = raw.sparkSession
    rows = standardize(regular_rows(raw, seconds), read_scaler(spark, path + "/scaler"))
    more = (F.min("segment_start").alias("began"), F.sum("distance").alias("distance"))
    windows = window_features(with_distance(with_magnitudes(rows)), more=more)
    windows = windows.withColumn("began", F.col("began") + F.col("window") * F.lit(float(seconds)))
    forest = load_model(spark, path + "/forest")
    scored = windows.withColumn("prediction", F.lit(None).cast("string")) if forest is None else predict(forest, windows, FEATURES)
    return scored.select("recording", "segment", "window", "activity", "prediction", "began", "distance")


def recognize(raw: DataFrame, path: str, seconds: float = WINDOW_SECONDS) -> DataFrame:
    """Every window of ``raw`` with the activity in its recording's name and the one that the saved recognizer sees."""
    return recognized_windows(raw, path, seconds).select("recording", "segment", "window", "activity", "prediction")


def learn_from_sessions(spark: SparkSession, tables: str, path: str, trees: int = 100) -> dict[str, DataFrame]:
    """Save a recognizer of the guided sessions of known activity; return the rows of all other recordings by table."""
    sessions = session_samples(spark, tables)
    named = activity_from_name("recording").isNotNull()
    fit_recognizer(sessions.where(named), path, trees=trees)
    return {"session_samples": sessions.where(~named), "sensor_samples": sensor_samples(spark, tables)}


def recognize_new_recordings(spark: SparkSession, tables: str, path: str | None = None, trees: int = 100) -> DataFrame:
    """Learn from the guided sessions of known activity and recognise all other recordings.

    The recognizer is saved under ``path``, a new folder under the work folder
    unless given.
    """
    path = path or work_path(spark, "models", uuid.uuid4().hex, "recognizer")
    new = learn_from_sessions(spark, tables, path, trees)
    first, second = (recognize(raw, path).select(F.lit(name).alias("source"), "*") for name, raw in new.items())
    return first.unionByName(second)


def bouts(windows: DataFrame, seconds: float = WINDOW_SECONDS) -> DataFrame:
    """Join each recording's windows in a row with the same prediction into one bout.

    ``windows`` are those of :func:`recognized_windows` with their ``source``.
    Stops don't end a bout, and windows without a prediction form bouts of their
    own.  Clock times are null when the name holds no valid start.
    """
    by, order = ["source", "recording"], ["segment", "window"]
    day = F.floor(F.col("began") / F.lit(86400.0))
    rows = with_previous(windows.withColumn("known", F.lit(True)), by, order, day, ["known", "prediction"])
    changed = F.col("prev_known").isNull() | ~F.col("prediction").eqNullSafe(F.col("prev_prediction"))
    rows = running_total(rows, by, order, day, changed.cast("bigint"), "bout")

    def clock(offset: Column) -> Column:
        return F.timestamp_micros(F.unix_micros(start_time("recording")) + F.round(offset * 1000).cast("bigint") * 1000)

    found = rows.groupBy(*by, "bout", F.col("prediction").alias("activity")).agg(
        F.min("began").alias("first"),
        F.max("began").alias("last"),
        F.count(F.lit(1)).alias("windows"),
        F.sum("distance").alias("distance"),
    )
    start, end = clock(F.col("first")).alias("start"), clock(F.col("last") + F.lit(float(seconds))).alias("end")
    return found.select(*by, "bout", "activity", start, end, "windows", "distance")


def activity_diary(spark: SparkSession, tables: str, path: str | None = None, trees: int = 100) -> DataFrame:
    """What was done when in every new recording: bouts of one recognised activity with clock times and distance."""
    path = path or work_path(spark, "models", uuid.uuid4().hex, "recognizer")
    new = learn_from_sessions(spark, tables, path, trees)
    first, second = (recognized_windows(raw, path).withColumn("source", F.lit(name)) for name, raw in new.items())
    ensure_checkpoint_dir(spark)
    return bouts(first.unionByName(second).checkpoint())
