"""LOWESS in blocks against a direct per-row computation."""

import numpy as np
import pandas as pd
import pytest

from motionframe.operators import smoothing
from motionframe.operators.smoothing import smooth_lowess


def naive_lowess(values, span, iterations=3):
    """Direct robust LOWESS of one series (None = missing), one row at a time."""
    x_all = np.arange(len(values))
    mask = np.array([v is not None for v in values])
    x = x_all[mask].astype(float)
    y = np.array([v for v in values if v is not None], dtype=float)
    m = len(y)
    out = [None] * len(values)
    if m == 0:
        return out
    k = min(span, m)
    rw = np.ones(m)
    fits = np.zeros(m)
    for it in range(iterations + 1):
        if it > 0:
            res = y - fits
            s = np.median(np.abs(res))
            if s == 0:
                break
            u = np.abs(res) / (6 * s)
            rw = np.where(u < 1, (1 - u**2) ** 2, 0.0)
        new = np.zeros(m)
        for i in range(m):
            d = np.abs(x - x[i])
            order = sorted(range(m), key=lambda j: (d[j], x[j]))[:k]
            h = max(d[j] for j in order)
            w = np.zeros(m)
            for j in order:
                w[j] = (1 - (d[j] / h) ** 3) ** 3 if h > 0 else 1.0
            w = w * rw
            if (w > 0).sum() < 2:
                new[i] = y[i]
                continue
            xm = (w * x).sum() / w.sum()
            ym = (w * y).sum() / w.sum()
            sxx = (w * (x - xm) ** 2).sum()
            b = (w * (x - xm) * (y - ym)).sum() / sxx if sxx > 0 else 0.0
            new[i] = ym + b * (x[i] - xm)
        fits = new
    for pos, f in zip(x_all[mask], fits):
        out[pos] = float(f)
    return out


def _series(rng, n, spike_at=None, nulls=()):
    vals = [float(v) for v in np.sin(np.arange(n) / 5.0) + rng.normal(0, 0.1, n)]
    if spike_at is not None:
        vals[spike_at] += 40.0
    for i in nulls:
        vals[i] = None
    return vals


@pytest.mark.parametrize(("segment_rows", "block_rows"), [(smoothing.SEGMENT_ROWS, 4096), (25, 8), (0, 4096)])
def test_lowess_matches_direct(spark, monkeypatch, segment_rows, block_rows):
    """As whole segments, as blocks, and with short segments whole and one in blocks."""
    monkeypatch.setattr(smoothing, "SEGMENT_ROWS", segment_rows)
    rng = np.random.default_rng(3)
    segments = {
        ("walk a.csv", 0): _series(rng, 37, spike_at=11, nulls=(3, 4, 30)),
        ("walk a.csv", 1): _series(rng, 5),
        ("run b.csv", 0): _series(rng, 23, nulls=(0, 22)),
        ("run b.csv", 2): [1.0],
    }
    rows = []
    for (rec, seg), vals in segments.items():
        for i, v in enumerate(vals):
            # a second axis that is a straight line, reproduced exactly
            rows.append((rec, seg, float(i) * 0.01, i + 1, v, 2.0 * i + 1.0))
    df = spark.createDataFrame(rows, "recording string, segment long, time double, seq long, a double, b double")
    span = 6
    got = smooth_lowess(df, ["a", "b"], span_rows=span, block_rows=block_rows).toPandas()
    for (rec, seg), vals in segments.items():
        part = got[(got.recording == rec) & (got.segment == seg)].sort_values("seq")
        want = naive_lowess(vals, span)
        for g, w in zip(part["a_smoothed"], want):
            if w is None:
                assert g is None or np.isnan(g)
            else:
                assert g == pytest.approx(w, rel=1e-9, abs=1e-9)
        line = [2.0 * i + 1.0 for i in range(len(vals))]
        assert np.allclose(part["b_smoothed"].to_numpy(dtype=float), line)


def test_spike_is_suppressed(spark):
    n = 60
    rng = np.random.default_rng(5)
    vals = [0.1 * i + float(rng.normal(0, 0.05)) for i in range(n)]
    vals[30] += 50.0
    rows = [("skate c.csv", 0, i * 0.02, i + 1, v) for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "recording string, segment long, time double, seq long, a double")
    got = smooth_lowess(df, ["a"], span_rows=20, block_rows=24).toPandas().sort_values("seq")
    assert abs(got["a_smoothed"].iloc[30] - 3.0) < 0.5


def test_segment_smoothing_job_matches_direct(spark):
    from motionframe.plans.cleaning import regular_rows, smooth_axes_lowess
    from motionframe.sources.tables import sensor_samples
    from oracle import tables_dir

    tables = tables_dir("sf0.01")
    got = smooth_axes_lowess(spark, tables).toPandas().set_index(["recording", "seq"])
    raw = regular_rows(sensor_samples(spark, tables)).select("recording", "segment", "seq", "time", "gFx").toPandas()
    assert len(got) == len(raw) > 0
    sizes = raw.groupby(["recording", "segment"]).size().sort_values()
    for rec, seg in sizes.index[:3]:
        part = raw[(raw.recording == rec) & (raw.segment == seg)].sort_values(["time", "seq"])
        values = [None if pd.isna(v) else float(v) for v in part["gFx"]]
        want = naive_lowess(values, 100)
        have = [got.loc[(rec, s), "gFx_smoothed"] for s in part["seq"]]
        for w, h in zip(want, have):
            if w is None:
                assert pd.isna(h)
            else:
                assert h == pytest.approx(w, rel=1e-6, abs=1e-9)
