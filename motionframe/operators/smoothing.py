"""Robust locally weighted linear regression (LOWESS) of each axis within segments.

For a row at position x among its segment's rows (in (time, seq) order), the
k = min(span, m) nearest non-null rows of the axis (m non-null rows, the lower
position preferred among equally near ones) get tricube weights
``(1 - (d/h)^3)^3``, h being the largest neighbour distance; a weighted
least-squares line is evaluated at x.  Three robustness rounds follow: with
residuals r and s the median |r| over the segment, weights are multiplied by
``(1 - u^2)^2`` for ``u = |r| / (6 s) < 1`` and by 0 otherwise; a segment with
s = 0 keeps its fits.  Null values stay null.

Distribution.  A segment of up to ``SEGMENT_ROWS`` rows is one group, in which
all rounds run on NumPy arrays: one shuffle, and no join.  Segments can be
arbitrarily long, though, and longer ones are never gathered in one task.  Their
values are handled in blocks, with the same result.  Non-null values of each (segment, axis) are ranked; ranks are cut
into blocks of ``block_rows`` and each block also receives the ``k - 1`` rows
on either side of it (its halo), which contain every neighbour window of the
block's own rows.  Blocks are fitted in a grouped pandas function with NumPy.
Each robustness round is one more pass: the per-segment median of |r| is found
by :func:`exact_median`, joined back before the next round, and each round's
fits are checkpointed so the rounds do not recompute each other.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from motionframe.operators.dealing import TASK_ROWS, dealt
from motionframe.operators.ordering import join_on, position
from motionframe.operators.segments import time_bucket
from motionframe.schema import AXES, BUCKET_SECONDS

SEG = ["recording", "segment"]
RANK_BLOCK = 65536
#: Rows of the longest segment that is smoothed as one group.
SEGMENT_ROWS = 65_536
#: Rows fitted at once, which bounds memory.
FIT_ROWS = 2048

_STATE = T.StructType(
    [
        T.StructField("recording", T.StringType()),
        T.StructField("segment", T.LongType()),
        T.StructField("axis", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("x", T.LongType()),
        T.StructField("r", T.LongType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("fit", T.DoubleType()),
        T.StructField("rw", T.DoubleType()),
        T.StructField("done", T.BooleanType()),
    ]
)


def neighbour_windows(x: np.ndarray, own: np.ndarray, k: int) -> np.ndarray:
    """First index of the k-nearest window (in sorted ``x``) of each own index.

    The nearest k values of a sorted array form a contiguous window; moving
    it right pays off while the next value on the right is strictly closer
    than the leftmost one, so the window start is the first ``lo`` with
    ``x[lo] + x[lo + k] >= 2 x[i]``.
    """
    n = len(x)
    if n <= k:
        return np.zeros(len(own), dtype=np.int64)
    g = x[: n - k] + x[k:]
    lo = np.searchsorted(g, 2 * x[own], side="left")
    return np.clip(lo, np.maximum(own - k + 1, 0), np.minimum(own, n - k))


def _tricube(u: np.ndarray) -> np.ndarray:
    w = np.clip(1.0 - u * u * u, 0.0, None)
    return w * w * w


def local_fits(x: np.ndarray, y: np.ndarray, rw: np.ndarray, own: np.ndarray, k: int) -> np.ndarray:
    """Weighted linear fits at ``x[own]`` over each row's k-nearest window.

    A fit needs six sums over its window: the number of positive weights, and
    the weights alone and times distance, squared distance, value, and distance
    and value.  Windows without a gap all have the same distances, so theirs are
    correlations with fixed weights.
    """
    lo = neighbour_windows(x, own, k)
    level = y[own].mean() if len(own) else 0.0
    y0 = y - level
    sums = np.zeros((6, len(own)))
    even = (x[lo + k - 1] - x[lo] == k - 1) & (own - lo == k // 2)
    if even.any():
        first, last = lo[even].min(), lo[even].max() + k
        d = np.arange(k) - k // 2
        w = _tricube(np.abs(d) / max(k // 2, 1))
        weights, values = rw[first:last], rw[first:last] * y0[first:last]
        pairs = (((weights > 0).astype(float), (w > 0).astype(float)), (weights, w), (weights, w * d), (weights, w * d * d), (values, w), (values, w * d))
        at = lo[even] - first
        for row, (series, kernel) in zip(sums, pairs):
            row[even] = np.correlate(series, kernel, "valid")[at]
    rest = np.flatnonzero(~even)
    if len(rest):
        idx = lo[rest, None] + np.arange(k)
        d = (x[idx] - x[own[rest], None]).astype(float)
        w = _tricube(np.abs(d) / np.maximum(np.abs(d[:, [0, -1]]).max(axis=1, keepdims=True), 1.0)) * rw[idx]
        wd, values = w * d, y0[idx]
        dot = lambda a, b: np.einsum("ij,ij->i", a, b)
        sums[:, rest] = (w > 0).sum(axis=1), w.sum(axis=1), wd.sum(axis=1), dot(wd, d), dot(w, values), dot(wd, values)
    positive, sw, swd, swdd, swy, swdy = sums
    fitted = np.round(positive) >= 2
    with np.errstate(divide="ignore", invalid="ignore"):
        middle, sxx = swd / sw, swdd - swd * swd / sw
        slope = np.where(sxx > 0, (swdy - middle * swy) / sxx, 0.0)
        return np.where(fitted, level + swy / sw - slope * middle, y[own])


def robust_fits(x: np.ndarray, y: np.ndarray, span: int, iterations: int) -> np.ndarray:
    """All rounds for one whole series: values ``y`` at the sorted positions ``x``."""
    rw, fit = np.ones(len(y)), y
    for round_ in range(iterations + 1):
        if round_:
            away = np.abs(y - fit)
            middle = np.median(away)
            if middle == 0:
                break
            u = np.minimum(away / (6.0 * middle), 1.0)
            rw = (1.0 - u * u) ** 2
        own = np.array_split(np.arange(len(y)), len(y) // FIT_ROWS + 1)
        fit = np.concatenate([local_fits(x, y, rw, part, min(span, len(y))) for part in own])
    return fit


def _smooth_segments(df: DataFrame, cols, span: int, iterations: int, suffix: str, tasks: int) -> DataFrame:
    """Smooth each segment as one group, in ``tasks`` tasks; all columns pass through."""
    schema = T.StructType([*df.schema.fields, *(T.StructField(c + suffix, T.DoubleType()) for c in cols)])

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("time", "ascending"), ("seq", "ascending")])
        for c in cols:
            values = table.column(c).cast(pa.float64()).to_numpy()
            known = np.flatnonzero(~np.isnan(values))
            smooth = np.full(len(values), np.nan)
            if len(known):
                smooth[known] = robust_fits(known, values[known], span, iterations)
            table = table.append_column(c + suffix, pa.array(smooth, from_pandas=True))
        return table

    return dealt(df, tasks, *SEG).groupBy(*SEG).applyInArrow(run, schema)


def _fit_block(key, pdf: pd.DataFrame, span: int, block_rows: int) -> pd.DataFrame:
    pdf = pdf.sort_values("r", kind="stable").reset_index(drop=True)
    block = key[3]
    own_mask = (pdf["r"].to_numpy() // block_rows) == block
    own = np.flatnonzero(own_mask)
    out = pdf.loc[own_mask, ["recording", "segment", "axis", "seq", "x", "r", "value", "fit", "rw", "done"]].copy()
    if len(own) == 0:
        return out
    done = bool(pdf["done"].iloc[0])
    if not done:
        x = pdf["x"].to_numpy(dtype=np.int64)
        y = pdf["value"].to_numpy(dtype=float)
        rw = pdf["rw"].to_numpy(dtype=float)
        k = max(min(span, len(pdf)), 1)
        out["fit"] = local_fits(x, y, rw, own, k)
    return out


def _with_halo(state: DataFrame, halo: int, block_rows: int) -> DataFrame:
    block = F.floor(F.col("r") / F.lit(block_rows)).cast("long")
    offset = F.col("r") % F.lit(block_rows)
    targets = F.array(block)
    targets = F.when(offset < F.lit(halo), F.array_union(targets, F.array(block - 1))).otherwise(targets)
    targets = F.when(
        offset >= F.lit(block_rows - halo), F.array_union(targets, F.array(block + 1))
    ).otherwise(targets)
    return state.withColumn("_block", F.explode(targets)).where(F.col("_block") >= 0)


def exact_median(rows: DataFrame, by: list[str], value: Column, name: str, small: int = 1000) -> DataFrame:
    """Exact median of ``value`` per group, without gathering a large group in one task.

    Approximate quantiles bracket the middle hundredth of a group of more than
    ``small`` rows.  Values below the bracket are only counted, those above are
    dropped, and the distinct values inside are ranked.
    """
    values = rows.select(*by, value.alias("_v")).where(F.col("_v").isNotNull())
    bracket = values.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_n"), F.percentile_approx("_v", [0.495, 0.505], 2000).alias("_q")
    )
    large = F.col("_n") > small
    near = values.join(bracket, by).where(~large | (F.col("_v") <= F.col("_q")[1]))
    below = large & (F.col("_v") < F.col("_q")[0])
    counted = near.withColumn("_v", F.when(below, F.lit(float("-inf"))).otherwise(F.col("_v")))
    counted = counted.groupBy(*by, "_n", "_v").agg(F.count(F.lit(1)).alias("_rows"))
    upto = F.sum("_rows").over(Window.partitionBy(*by).orderBy("_v"))
    middle = [F.min(F.when(F.col("_upto") >= F.expr(rank), F.col("_v"))) for rank in ("(_n + 1) div 2", "_n div 2 + 1")]
    return counted.withColumn("_upto", upto).groupBy(*by).agg(((middle[0] + middle[1]) / 2).alias(name))


def smooth_lowess(
    df: DataFrame,
    cols=AXES,
    span_rows: int = 100,
    iterations: int = 3,
    block_rows: int = 4096,
    bucket_seconds: float = BUCKET_SECONDS,
    suffix: str = "_smoothed",
) -> DataFrame:
    """Add ``<col><suffix>``: the robust LOWESS of each column within its segment.

    ``df`` needs ``recording``, ``segment``, ``time`` and ``seq``; rows are
    positioned by (time, seq) within the segment.  It is read twice or more, so
    a costly one is better stored before.
    """
    from motionframe.session import ship_package

    ship_package(df.sparkSession)
    long = F.col("count") > SEGMENT_ROWS
    sizes = df.groupBy(*SEG).count()
    rows, longest = sizes.agg(F.coalesce(F.sum("count"), F.lit(0)), F.coalesce(F.max("count"), F.lit(0))).first()
    tasks = rows // TASK_ROWS + 1
    if longest <= SEGMENT_ROWS:
        return _smooth_segments(df, cols, int(span_rows), iterations, suffix, tasks)
    short = _smooth_segments(join_on(df, sizes.where(~long).drop("count"), SEG), cols, int(span_rows), iterations, suffix, tasks)
    rest = join_on(df, sizes.where(long).drop("count"), SEG)
    return short.unionByName(smooth_in_blocks(rest, cols, span_rows, iterations, block_rows, bucket_seconds, suffix))


def smooth_in_blocks(df: DataFrame, cols, span_rows: int, iterations: int, block_rows: int, bucket_seconds: float, suffix: str) -> DataFrame:
    """:func:`smooth_lowess` for segments of any length."""
    from motionframe.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(df.sparkSession)
    block_rows = max(int(block_rows), int(span_rows))
    rows = position(df, SEG, ["time", "seq"], time_bucket("time", bucket_seconds), "_x")
    pairs = F.array(*[F.struct(F.lit(c).alias("axis"), F.col(c).cast("double").alias("value")) for c in cols])
    long = rows.select(*SEG, "seq", F.col("_x").alias("x"), F.explode(pairs).alias("_p")).select(
        *SEG, "seq", "x", "_p.axis", "_p.value"
    )
    long = long.where(F.col("value").isNotNull() & ~F.isnan("value"))
    long = position(long, [*SEG, "axis"], ["x"], F.floor(F.col("x") / F.lit(RANK_BLOCK)), "r")
    state = long.select(
        *SEG,
        "axis",
        "seq",
        "x",
        "r",
        "value",
        F.lit(None).cast("double").alias("fit"),
        F.lit(1.0).alias("rw"),
        F.lit(False).alias("done"),
    )
    halo = max(int(span_rows) - 1, 0)

    def fit_block(key, pdf):
        return _fit_block(key, pdf, int(span_rows), block_rows)

    for round_ in range(iterations + 1):
        blocks = _with_halo(state, halo, block_rows)
        fits = blocks.groupBy(*SEG, "axis", "_block").applyInPandas(fit_block, schema=_STATE)
        fits = fits.checkpoint()
        if round_ == iterations:
            state = fits
            break
        resid = F.abs(F.col("value") - F.col("fit"))
        med = exact_median(fits, [*SEG, "axis"], resid, "_s")
        nxt = fits.join(med, [*SEG, "axis"])
        u = resid / (F.lit(6.0) * F.col("_s"))
        bisquare = F.when(u < F.lit(1.0), F.pow(F.lit(1.0) - u * u, 2)).otherwise(F.lit(0.0))
        state = nxt.select(
            *SEG,
            "axis",
            "seq",
            "x",
            "r",
            "value",
            "fit",
            F.when(F.col("done") | (F.col("_s") == 0), F.col("rw")).otherwise(bisquare).alias("rw"),
            (F.col("done") | (F.col("_s") == 0)).alias("done"),
        )
    wide = state.groupBy(*SEG, "seq").agg(
        *[F.max(F.when(F.col("axis") == c, F.col("fit"))).alias(f"{c}{suffix}") for c in cols]
    )
    return df.join(wide, [*SEG, "seq"], "left")
