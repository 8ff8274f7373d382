"""Models judged on recordings they never saw, recognizers kept for later, and loss histories."""

import random
from math import log

import pytest
from motionframe.plans import recognition
from motionframe.schema import WINDOW_MEANS
from motionframe.sources.tables import sensor_samples, session_samples
from oracle import tables_dir
from pyspark.sql import functions as F


def windows(spark, recordings, size=12, seed=4):
    """Made-up windows: the activity sets their level, except in recordings given a wrong one."""
    draw = random.Random(seed)
    level = {"walk": 0.0, "run": 5.0, "skate": 10.0}
    rows = [(name, given, *(level[true] + draw.random() for _ in WINDOW_MEANS)) for name, given, true in recordings for _ in range(size)]
    return spark.createDataFrame(rows, "recording string, activity string, " + ", ".join(f"{c} double" for c in WINDOW_MEANS))


def test_a_kept_recognizer_predicts_the_same_later(spark, tmp_path):
    path, tables = str(tmp_path / "recognizer"), tables_dir("sf0.01")
    key = ["recording", "segment", "window", "activity", "prediction"]
    found = recognition.recognize_new_recordings(spark, tables, path, trees=20).collect()
    first = {tuple(r[c] for c in key) for r in found if r.source == "sensor_samples"}
    assert first and {r.source for r in found} <= {"session_samples", "sensor_samples"}
    names = sorted({r[0] for r in first})
    # later, and without most of the other recordings
    later = recognition.recognize(sensor_samples(spark, tables).where(F.col("recording").isin(names[:1])), path)
    assert {tuple(r[c] for c in key) for r in later.collect()} == {r for r in first if r[0] == names[0]}


def test_without_known_windows_nothing_is_predicted(spark, tmp_path):
    path, raw = str(tmp_path / "recognizer"), session_samples(spark, tables_dir("sf0.01"))
    recognition.fit_recognizer(raw.where("false"), path)
    found = recognition.recognize(raw, path)
    assert found.count() > 0 and found.where("prediction is not null").isEmpty()
