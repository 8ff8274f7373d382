"""Resampled series and step rates against direct versions, on built rows and stored recordings."""

import math
import random

import numpy as np
import pytest
from motionframe.operators.rhythm import rhythms, strongest_rhythm


def direct(rows, cols, rate):
    """Ticks of one series: {tick: values}, by plain interpolation."""
    times = sorted({r["time"] for r in rows})
    ticks = [k for k in range(math.floor(times[0] * rate) - 1, math.ceil(times[-1] * rate) + 2) if times[0] <= k / rate <= times[-1]]
    at = np.array([k / rate for k in ticks])
    out = {k: [] for k in ticks}
    for c in cols:
        known = {}
        for r in rows:
            if r[c] is not None and not math.isnan(r[c]):
                known.setdefault(r["time"], []).append(r[c])
        x = sorted(known)
        y = [sum(known[t]) / len(known[t]) for t in x]
        read = np.interp(at, x, y, left=np.nan, right=np.nan) if x else np.full(len(at), np.nan)
        for k, v in zip(ticks, read):
            out[k].append(None if math.isnan(v) else v)
    return out


def assert_resampled(found, rows, cols, rate, by):
    series, got = {}, {}
    for r in rows:
        series.setdefault(tuple(r[c] for c in by), []).append(r)
    for r in found:
        assert r["time"] == r["tick"] / rate
        got.setdefault(tuple(r[c] for c in by), {})[r["tick"]] = [r[c] for c in cols]
    want = {key: ticks for key, part in series.items() if (ticks := direct(part, cols, rate))}
    assert got.keys() == want.keys() and sum(map(len, got.values())) == len(found)
    for key, ticks in want.items():
        assert got[key].keys() == ticks.keys()
        for k, values in ticks.items():
            for v, w in zip(got[key][k], values, strict=True):
                assert v is w or math.isclose(v, w, rel_tol=1e-9, abs_tol=1e-9)


def direct_rhythm(t, v):
    """The definition, one rate at a time."""
    if not v or min(v) == max(v):
        return None, None
    y = [x - sum(v) / len(v) for x in v]
    power = {}
    for s in range(30, 241):
        angles = [2 * math.pi * s * x / 60 for x in t]
        power[s] = sum(a * math.cos(b) for a, b in zip(y, angles)) ** 2 + sum(a * math.sin(b) for a, b in zip(y, angles)) ** 2
    best = max(power, key=lambda s: (power[s], -s))
    return best, 2 * power[best] / (len(y) * sum(a * a for a in y))


def test_a_pure_rhythm_is_found():
    t = np.sort(np.random.default_rng(1).uniform(0, 60, 3000))
    for steps in (30, 113, 240):
        found, strength = strongest_rhythm(t, 1 + 0.2 * np.sin(2 * np.pi * steps * t / 60))
        assert found == steps and strength > 0.95
    # five values a second can't tell 100 from 200 steps a minute: the slower one counts
    even = np.arange(300) / 5
    assert strongest_rhythm(even, np.sin(2 * np.pi * 200 * even / 60))[0] == 100


def test_missing_and_constant_values_have_no_rhythm(spark):
    rows = [("none", 1.0, None), ("none", 2.0, math.nan), ("flat", 1.0, 0.1), ("flat", 2.0, 0.1), ("flat", 3.0, 0.1), ("flat", 4.0, None)]
    found = rhythms(spark.createDataFrame(rows, "name string, time double, g double"), "g", by=["name"])
    assert {tuple(r) for r in found.collect()} == {("none", 0, None, None), ("flat", 3, None, None)}
    assert rhythms(spark.createDataFrame([], "name string, time double, g double"), "g", by=["name"]).isEmpty()
