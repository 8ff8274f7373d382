"""Fitting and applying the per-axis z-score scaler, and derived magnitudes.

The scaler is one global aggregate (all axes in a single pass with partial
aggregation), giving one row.  Applying it reads that row as a scalar
subquery: computed once, its size fixed by the number of axes whatever the
data size, and no join with the data.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motionframe.schema import ACCEL_AXES, AXES, GFORCE_AXES, GYRO_AXES


def fit_scaler(df: DataFrame, cols=AXES) -> DataFrame:
    """Per axis: non-null count, mean and sample standard deviation.

    One row per axis (``axis, n, mean, stddev``); the deviation is null with
    fewer than two values and 0 for a constant axis.
    """
    aggs = []
    for c in cols:
        aggs += [
            F.count(c).alias(f"n_{c}"),
            F.avg(c).alias(f"mean_{c}"),
            F.stddev_samp(c).alias(f"std_{c}"),
        ]
    wide = df.agg(*aggs)
    pieces = ", ".join(f"'{c}', `n_{c}`, `mean_{c}`, `std_{c}`" for c in cols)
    return wide.selectExpr(f"stack({len(cols)}, {pieces}) AS (axis, n, mean, stddev)").select(
        "axis", F.col("n").cast("bigint").alias("n"), "mean", "stddev"
    )


def scaler_row(stats: DataFrame, cols=AXES) -> DataFrame:
    """Turn long-form statistics into one row with ``mean_<axis>``, ``std_<axis>``."""
    aggs = []
    for c in cols:
        aggs += [
            F.max(F.when(F.col("axis") == c, F.col("mean"))).alias(f"mean_{c}"),
            F.max(F.when(F.col("axis") == c, F.col("stddev"))).alias(f"std_{c}"),
        ]
    return stats.agg(*aggs)


def _zscore(x: Column, mean: Column, std: Column) -> Column:
    # Null for a zero or unknown deviation; plain division would fail in ANSI mode.
    return F.when(std != F.lit(0.0), (x - mean) / std)


def standardize(df: DataFrame, stats, cols=AXES) -> DataFrame:
    """Replace each axis with ``(x - mean) / stddev``.

    ``stats`` is either the DataFrame of :func:`fit_scaler` (read as one
    scalar subquery, so fitting and scaling stay one lazy plan) or a mapping
    ``axis -> (mean, stddev)`` of fixed statistics, inlined as literals.
    """
    if isinstance(stats, Mapping):
        out = df
        for c in cols:
            mean, std = stats[c]
            out = out.withColumn(
                c, _zscore(F.col(c), F.lit(mean).cast("double"), F.lit(std).cast("double"))
            )
        return out
    # One scalar subquery holding every axis's statistics: computed once and
    # read by each row as a value, with no join.
    row = scaler_row(stats, cols)
    packed = row.select(F.struct(*[F.col(f"{k}_{c}") for c in cols for k in ("mean", "std")]).alias("s")).scalar()
    out = df
    for c in cols:
        out = out.withColumn(c, _zscore(F.col(c), packed[f"mean_{c}"], packed[f"std_{c}"]))
    return out


def statistics_map(stats: DataFrame) -> dict[str, tuple[float, float]]:
    """Fetch fitted statistics (one row per axis) to reuse them as constants."""
    return {r["axis"]: (r["mean"], r["stddev"]) for r in stats.collect()}


def magnitude(x, y, z) -> Column:
    """Euclidean norm of three columns; null when any is null."""
    x, y, z = (F.col(c) if isinstance(c, str) else c for c in (x, y, z))
    return F.sqrt(x * x + y * y + z * z)


def with_raw_magnitude(df: DataFrame) -> DataFrame:
    """``gF_magnitude`` from the raw (unscaled) g-force axes."""
    return df.withColumn("gF_magnitude", magnitude(*GFORCE_AXES))


def with_magnitudes(df: DataFrame) -> DataFrame:
    """``gF_mag``, ``a_mag`` and ``w_mag`` from the (scaled) axes."""
    return (
        df.withColumn("gF_mag", magnitude(*GFORCE_AXES))
        .withColumn("a_mag", magnitude(*ACCEL_AXES))
        .withColumn("w_mag", magnitude(*GYRO_AXES))
    )


def with_distance(df: DataFrame) -> DataFrame:
    """Step distance ``Speed * sampling_interval``."""
    return df.withColumn("distance", F.col("Speed") * F.col("sampling_interval"))
