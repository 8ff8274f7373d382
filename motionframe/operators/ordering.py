"""Skew-safe sequential operators: positions, previous rows, running totals.

Window functions over ``partitionBy(key).orderBy(...)`` send every row of a
key to one task.  When one key (a recording, a segment, a file) can hold a
large share of the data, that task is the whole job.  These helpers compute
the same values with the key split into *buckets*: a column that never
decreases along the order within the key (a time bucket, a sequence-number
bucket, a recording name inside an activity).  Window functions then run per
``(key, bucket)``, and what crosses bucket boundaries (counts, sums, maxima,
the last row) is carried by a window over a per-bucket summary table, which
has one row per bucket instead of one per record, and joined back on
``(key, bucket)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motionframe.operators.dealing import dealt

_UNB_PRE = Window.unboundedPreceding
_CUR = Window.currentRow


def _cols(names) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def _with_bucket(df: DataFrame, bucket) -> DataFrame:
    return df.withColumn("_bucket", F.col(bucket) if isinstance(bucket, str) else bucket)


def join_on(rows: DataFrame, summary: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner equi-join on ``keys`` where null keys match null keys."""
    renamed = summary.select(
        *[F.col(c).alias(f"_k_{c}") if c in keys else F.col(c) for c in summary.columns]
    )
    cond = None
    for k in keys:
        term = rows[k].eqNullSafe(renamed[f"_k_{k}"])
        cond = term if cond is None else cond & term
    return rows.join(renamed, cond).drop(*[f"_k_{k}" for k in keys])


def position(
    df: DataFrame, by: Sequence[str], order: Sequence[str], bucket, name: str = "position", tasks: int | None = None
) -> DataFrame:
    """0-based position of each row within ``by`` along ``order``.

    Ties in ``order`` are broken arbitrarily, as by ``row_number``.  ``tasks``
    is the number of tasks that share the rows, by default Spark's choice.
    """
    by, order = _cols(by), _cols(order)
    rows = _with_bucket(df, bucket)
    part = [*by, "_bucket"]
    if tasks:
        rows = dealt(rows, tasks, *part)
    rows = rows.withColumn("_rn", F.row_number().over(Window.partitionBy(*part).orderBy(*order)))
    counts = rows.groupBy(*part).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(_UNB_PRE, -1)
    counts = counts.select(*part, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    rows = join_on(rows, counts, part)
    return rows.withColumn(name, (F.col("_before") + F.col("_rn") - 1).cast("long")).drop(
        "_bucket", "_rn", "_before"
    )


def with_previous(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    bucket,
    cols: Sequence[str],
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prefix + c``: the value of ``c`` on the previous row along ``order``.

    Null on the first row of each ``by`` group.  ``order`` must make rows
    unique within ``by`` for the result to be deterministic.
    """
    by, order, cols = _cols(by), _cols(order), _cols(cols)
    rows = _with_bucket(df, bucket)
    part = [*by, "_bucket"]
    ordered = Window.partitionBy(*part).orderBy(*order)
    rows = rows.withColumn("_first", F.row_number().over(ordered) == 1)
    for c in cols:
        rows = rows.withColumn(f"_lag_{c}", F.lag(c).over(ordered))
    last = rows.groupBy(*part).agg(
        F.max_by(F.struct(*cols), F.struct(*order)).alias("_last")
    )
    prior = Window.partitionBy(*by).orderBy("_bucket")
    last = last.select(*part, F.lag("_last").over(prior).alias("_carry"))
    rows = join_on(rows, last, part)
    for c in cols:
        rows = rows.withColumn(
            prefix + c, F.when(F.col("_first"), F.col(f"_carry.{c}")).otherwise(F.col(f"_lag_{c}"))
        )
    return rows.drop("_bucket", "_first", "_carry", *[f"_lag_{c}" for c in cols])


def running_total(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    bucket,
    value: Column,
    name: str,
    how: str = "sum",
    include_current: bool = True,
) -> DataFrame:
    """Running ``sum`` or ``max`` of ``value`` along ``order`` within ``by``.

    With ``include_current=False`` the total covers the earlier rows only
    (null on the first row for ``max``, 0 for ``sum``).
    """
    by, order = _cols(by), _cols(order)
    agg = {"sum": F.sum, "max": F.max}[how]
    rows = _with_bucket(df, bucket).withColumn("_v", value)
    part = [*by, "_bucket"]
    ordered = Window.partitionBy(*part).orderBy(*order)
    frame = ordered.rowsBetween(_UNB_PRE, _CUR if include_current else -1)
    rows = rows.withColumn("_in", agg("_v").over(frame))
    totals = rows.groupBy(*part).agg(agg("_v").alias("_t"))
    earlier = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(_UNB_PRE, -1)
    totals = totals.select(*part, agg("_t").over(earlier).alias("_carry"))
    rows = join_on(rows, totals, part)
    if how == "sum":
        total = F.coalesce(F.col("_carry"), F.lit(0)) + F.coalesce(F.col("_in"), F.lit(0))
    else:
        total = F.greatest(F.col("_carry"), F.col("_in"))
    return rows.withColumn(name, total).drop("_bucket", "_v", "_in", "_carry")
