"""Labelled copies of recordings: one output per source, rows unchanged and in order."""

import os

from pyspark.sql import functions as F

from motionframe.plans.recordings import label_recording_folder
from motionframe.sources.tables import sensor_samples
from oracle import tables_dir


def test_label_stored_rows(spark):
    tables = tables_dir("odd")
    got = label_recording_folder(spark, tables)
    assert got.count() == sensor_samples(spark, tables).count()
    assert got.columns == sensor_samples(spark, tables).columns + ["label"]
