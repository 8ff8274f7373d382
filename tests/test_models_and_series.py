"""Classifiers, votes, quantiles and series against direct calculations."""

import json
import random
import statistics
from pathlib import Path

import pytest
from motionframe.models.tabular import fit_forest, fit_mlp
from motionframe.operators.smoothing import exact_median
from motionframe.plans import cleaning, recordings, summaries
from oracle import tables_dir
from pyspark.sql import functions as F


def test_exact_median_of_small_and_large_groups(spark):
    draw = random.Random(3)
    groups = {
        "one": [4.0],
        "two": [1.0, 2.0],
        "ties": [0.0] * 4000 + [1.0] * 4001,
        "half": [0.0] * 3000 + [1.0] * 3000,
        "even": [draw.random() for _ in range(7000)],
        "odd": [draw.gauss(0, 5) ** 2 for _ in range(5001)],
    }
    rows = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values], "g string, v double")
    got = {r.g: r.m for r in exact_median(rows.repartition(7), ["g"], F.col("v"), "m").collect()}
    assert got == pytest.approx({g: statistics.median(values) for g, values in groups.items()}, abs=1e-12)


@pytest.mark.parametrize("fit", [lambda rows: fit_forest(rows, ["x", "y"], trees=3, seed=1), lambda rows: fit_mlp(rows, ["x", "y"], seed=1, max_iter=3)])
def test_few_training_rows_are_fitted_by_few_tasks(spark, fit):
    rows = spark.range(300, numPartitions=50).selectExpr("id % 7 + 0.5d x", "id % 5 + 0.5d y", "if(id % 7 > 3, 'run', 'walk') activity").cache()
    rows.count()
    context, group = spark.sparkContext, f"fit-{random.random()}"
    context.setJobGroup(group, "fit")
    fit(rows)
    context.setLocalProperty("spark.jobGroup.id", None)
    status = context.statusTracker()
    stages = [status.getStageInfo(s) for j in status.getJobIdsForGroup(group) for s in status.getJobInfo(j).stageIds]
    tasks = [s.numTasks for s in stages if s and s.numCompletedTasks]
    # the rows are counted and dealt anew once each; all passes of the fit take one task
    assert len(tasks) > 5 and sum(n == 50 for n in tasks) <= 3


def test_channel_series_averages_equal_times(spark):
    rows = [("a", 0, 0.0, 1.0, None, "walk"), ("a", 0, 0.0, 3.0, None, "walk"), ("a", 0, 1.0, None, 5.0, "walk"), ("b", 1, 0.0, 7.0, None, None)]
    clean = spark.createDataFrame(rows, "recording string, segment long, time double, gFx double, Speed double, activity string")
    got = {tuple(r) for r in summaries.channel_series_frame(clean).collect()}
    assert got == {("a", 0, "gFx", 0.0, 2.0, "walk"), ("a", 0, "Speed", 1.0, 5.0, "walk"), ("b", 1, "gFx", 0.0, 7.0, None)}


def test_sampling_rate_quantiles_within_rank_error(spark):
    tables = tables_dir("sf0.001")
    intervals = {}
    for r in cleaning.sampling_intervals(spark, tables).where("sampling_interval is not null").collect():
        intervals.setdefault(r.recording, []).append(r.sampling_interval)
    got = recordings.sampling_rate_profile(spark, tables).collect()
    assert {r.recording for r in got} == set(intervals)
    for r in got:
        values = sorted(intervals[r.recording])
        n = len(values)
        assert r.n == n and r.mean_interval == pytest.approx(sum(values) / n)
        for value, q in ((r.p50, 0.5), (r.p95, 0.95)):
            ranks = [k for k, v in enumerate(values, 1) if v == value]
            assert ranks[0] <= n * (q + 0.01) + 1 and ranks[-1] >= n * (q - 0.01) - 1
