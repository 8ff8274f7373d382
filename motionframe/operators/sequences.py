"""Fixed-length multichannel sequences and array arithmetic on them.

A sequence is ``T`` consecutive clean rows of one segment, stored channel-major
as ``array<array<float>>`` (channels x steps).  Rows are numbered within the
segment by the skew-safe position helper; each sequence is then one group of
exactly ``T`` rows, so building it never gathers more than ``T`` rows in one
place.  Per-sequence statistics are higher-order array functions evaluated in
the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motionframe.operators.dealing import dealt
from motionframe.operators.ordering import position
from motionframe.operators.segments import time_bucket
from motionframe.schema import BUCKET_SECONDS, SEQUENCE_CHANNELS, SEQUENCE_LENGTH

SEQUENCE_KEY = ["recording", "segment", "chunk"]
EPS = 1e-5


def make_sequences(
    clean: DataFrame,
    channels=SEQUENCE_CHANNELS,
    length: int = SEQUENCE_LENGTH,
    bucket_seconds: float = BUCKET_SECONDS,
    tasks: int | None = None,
) -> DataFrame:
    """Cut each segment into non-overlapping sequences of ``length`` rows.

    Rows are ordered by (time, seq); the remainder of each segment is
    dropped.  Returns ``recording, segment, chunk, values, activity``.
    ``tasks`` is the number of tasks that share the rows, by default Spark's
    choice.
    """
    seg = ["recording", "segment"]
    rows = position(clean, seg, ["time", "seq"], time_bucket("time", bucket_seconds), "_pos", tasks)
    rows = rows.withColumn("chunk", F.floor(F.col("_pos") / F.lit(length)).cast("long"))
    step = F.struct(
        (F.col("_pos") % F.lit(length)).alias("step"),
        *[F.col(c).cast("float").alias(f"c{i}") for i, c in enumerate(channels)],
    )
    if tasks:
        rows = dealt(rows, tasks, *SEQUENCE_KEY)
    grouped = rows.groupBy(*SEQUENCE_KEY).agg(
        F.array_sort(F.collect_list(step)).alias("_steps"),
        F.first("activity").alias("activity"),
    )
    grouped = grouped.where(F.size("_steps") == F.lit(length))
    values = F.array(*[F.transform("_steps", _field(f"c{i}")) for i in range(len(channels))])
    return grouped.select(*SEQUENCE_KEY, values.alias("values"), "activity")


def _field(name: str):
    """One-argument lambda picking a struct field (array functions count lambda arguments)."""

    def pick(s: Column) -> Column:
        return s[name]

    return pick


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable."""
    return F.transform(F.array(value), body)[0]


def _mean(arr: Column) -> Column:
    total = F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x.cast("double"))
    return total / F.size(arr)


def _pop_var(arr: Column) -> Column:
    def spread(m: Column) -> Column:
        sq = F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + (x.cast("double") - m) * (x.cast("double") - m))
        return sq / F.size(arr)

    return _let(_mean(arr), spread)


def _has_null(arr: Column) -> Column:
    return F.exists(arr, lambda x: x.isNull())


def normalize_channel(arr: Column) -> Column:
    """``(x - mean) / sqrt(var + 1e-5)`` over one channel; all null if any value is null."""

    def scale(stats: Column) -> Column:
        m, sd = stats["m"], stats["sd"]
        return F.transform(arr, lambda x: ((x.cast("double") - m) / sd).cast("float"))

    stats = F.struct(_mean(arr).alias("m"), F.sqrt(_pop_var(arr) + F.lit(EPS)).alias("sd"))
    nulls = F.transform(arr, lambda x: F.lit(None).cast("float"))
    return F.when(~_has_null(arr), _let(stats, scale)).otherwise(nulls)


def normalize_sequences(seqs: DataFrame, values: str = "values") -> DataFrame:
    """Normalise each channel of each sequence to zero mean and unit variance."""
    return seqs.withColumn(values, F.transform(values, normalize_channel))


def complete_sequence(values: Column) -> Column:
    """True when no value of any channel is null."""
    return ~F.exists(values, lambda ch: _has_null(ch))


def channel_latent(values: Column, first: int = 2, dims: int = 4) -> tuple[Column, Column]:
    """Stand-in latent code: mean and log(variance + 1e-5) of ``dims`` channels."""
    mu = F.array(*[_mean(values[first + j]) for j in range(dims)])
    logvar = F.array(*[F.log(_pop_var(values[first + j]) + F.lit(EPS)) for j in range(dims)])
    return mu, logvar


def reconstruction_error(target: Column, recon: Column) -> Column:
    """Mean squared difference over all channels and steps."""
    flat_t, flat_r = F.flatten(target), F.flatten(recon)
    sq = F.zip_with(flat_r, flat_t, lambda r, t: (r.cast("double") - t.cast("double")) * (r.cast("double") - t.cast("double")))
    return F.aggregate(sq, F.lit(0.0), lambda acc, x: acc + x) / F.size(sq)


def kl_divergence(mu: Column, logvar: Column) -> Column:
    """``-1/2 * sum(1 + logvar - mu^2 - exp(logvar))``."""
    terms = F.zip_with(mu, logvar, lambda m, lv: F.lit(1.0) + lv - m * m - F.exp(lv))
    return F.lit(-0.5) * F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)


def _unit(h: Column) -> Column:
    """A hash mapped to a uniform double in (0, 1]."""
    return (F.pmod(h, F.lit(1 << 53)).cast("double") + F.lit(1.0)) / F.lit(float(1 << 53))


def standard_normal(seed: int, keys, index: int) -> Column:
    """Seeded standard normal draw from the key columns (Box-Muller on two hashes)."""
    parts = [F.col(k) for k in keys]
    u1 = _unit(F.xxhash64(F.lit(int(seed)), F.lit(2 * index), *parts))
    u2 = _unit(F.xxhash64(F.lit(int(seed)), F.lit(2 * index + 1), *parts))
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)


def sample_latent(mu: Column, logvar: Column, seed: int, keys, dims: int = 4) -> Column:
    """``z = mu + exp(logvar / 2) * e`` with seeded standard normal ``e``."""
    return F.array(
        *[mu[j] + F.exp(logvar[j] / F.lit(2.0)) * standard_normal(seed, keys, j) for j in range(dims)]
    )
