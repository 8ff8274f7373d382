"""The strongest rhythm in a short, unevenly sampled signal."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

#: Steps a minute that are tried.
SLOWEST, FASTEST = 30, 240


def strongest_rhythm(seconds: np.ndarray, values: np.ndarray, slowest: int = SLOWEST, fastest: int = FASTEST) -> tuple[int, float] | None:
    """Beats per minute with the greatest power, and its share of the signal: 1 for a pure rhythm, near 0 for noise.

    Of equal powers (but for rounding) the slowest counts.  None for a signal
    that is empty or constant.
    """
    if len(values) == 0 or values.min() == values.max():
        return None
    y = values - values.mean()
    turn = np.exp(2j * np.pi * seconds / 60)
    wave, powers = turn**slowest, []
    for _ in range(slowest, fastest + 1):
        powers.append(abs(wave @ y) ** 2)
        wave = wave * turn
    best = int(np.argmax(np.array(powers) >= max(powers) * (1 - 1e-9)))
    return slowest + best, float(2 * powers[best] / (len(y) * (y @ y)))


def rhythms(rows: DataFrame, value: str, by=("recording", "segment", "window")) -> DataFrame:
    """Per group: the number of known ``value``, the strongest rhythm in them and its strength.

    Groups must be short, as windows are: each is read whole by one task.
    """
    by = list(by)

    def measure(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        known = group[group[value].notna()]
        found = strongest_rhythm(known["time"].to_numpy(), known[value].to_numpy()) or (None, None)
        out = pd.DataFrame([(*key, len(known), *found)], columns=[*by, "values", "steps_per_minute", "strength"])
        return out.astype({"steps_per_minute": "Int32", "strength": "float64"})

    types = dict(rows.dtypes)
    schema = ", ".join(f"`{c}` {types[c]}" for c in by) + ", `values` bigint, steps_per_minute int, strength double"
    return rows.select(*by, "time", value).groupBy(*by).applyInPandas(measure, schema)
