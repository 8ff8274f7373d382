"""Diaries of recognised activity, and what each sensor adds to recognising it."""
from datetime import datetime, timedelta
from itertools import groupby

import pytest
from motionframe.functions.names import activity_from_name
from motionframe.plans import recognition
from motionframe.sources.tables import sensor_samples, session_samples
from oracle import tables_dir

WINDOWS = "source string, recording string, segment bigint, window bigint, prediction string, began double, distance double"


def test_bouts_join_equal_neighbours(spark):
    name = "trip 2024-03-0109.00.00.csv"
    rows = [
        ("s", name, 0, 0, "walk", 10.0004, 1.0),
        ("s", name, 0, 1, "walk", 70.0004, 2.0),
        ("s", name, 3, 0, "walk", 200_000.0, 4.0),  # after a stop of two days
        ("s", name, 3, 1, None, 200_060.0, 8.0),
        ("s", name, 4, 0, None, 200_200.0, 16.0),
        ("s", name, 5, 0, "run", 200_300.0, 32.0),
        ("s", name, 5, 1, "walk", 200_360.0, 64.0),
        ("t", name, 0, 0, None, 0.0, 1.0),
        ("s", "no start.csv", 0, 0, "run", 0.0, 1.0),
    ]
    found = recognition.bouts(spark.createDataFrame(rows, WINDOWS).repartition(5))
    assert found.columns == ["source", "recording", "bout", "activity", "start", "end", "windows", "distance"]
    start = datetime(2024, 3, 1, 9)
    at = lambda seconds: start + timedelta(seconds=seconds)
    assert {tuple(r) for r in found.collect()} == {
        ("s", name, 1, "walk", at(10), at(200_060), 3, 7.0),
        ("s", name, 2, None, at(200_060), at(200_260), 2, 24.0),
        ("s", name, 3, "run", at(200_300), at(200_360), 1, 32.0),
        ("s", name, 4, "walk", at(200_360), at(200_420), 1, 64.0),
        ("t", name, 1, None, at(0), at(60), 1, 1.0),
        ("s", "no start.csv", 1, "run", None, None, 1, 1.0),
    }


def test_the_diary_holds_every_recognised_window(spark, tmp_path):
    tables, path = tables_dir("sf0.01"), str(tmp_path / "recognizer")
    found = recognition.activity_diary(spark, tables, path, trees=10).collect()
    unnamed = session_samples(spark, tables).where(activity_from_name("recording").isNull())
    new = {"session_samples": unnamed, "sensor_samples": sensor_samples(spark, tables)}
    want = []
    for source, raw in new.items():
        windows = sorted(recognition.recognize(raw, path).collect(), key=lambda r: (r.recording, r.segment, r.window))
        for recording, part in groupby(windows, key=lambda r: r.recording):
            runs = groupby(part, key=lambda r: r.prediction)
            want += [(source, recording, k, activity, len(list(run))) for k, (activity, run) in enumerate(runs, start=1)]
    assert sorted((r.source, r.recording, r.bout, r.activity, r.windows) for r in found) == sorted(want) and want
    assert all(r.distance > 0 and (r.start is None or r.end - r.start >= timedelta(seconds=60 * r.windows)) for r in found)
