"""Reading corpus tables, and intermediate tables in the shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionframe.session import ship_package, work_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored table; also ships the package to the Python workers."""
    ship_package(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder in the shared work folder and read it back.

    Cuts lineage with files that every executor can read, so a lost executor
    costs no recomputation of what came before.
    """
    spark = df.sparkSession
    ship_package(spark)
    path = work_path(spark, "corpus", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


#: Distinct hash slots of :func:`possible_matches`, which bound what it broadcasts.
SLOTS = 1 << 20


def possible_matches(df: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``column`` may occur in the only column of ``wanted``.

    Drops most other rows before a shuffle join on the same key.  One bit per
    slot is broadcast, 64 to a row, however many values are wanted; with very
    many, fewer rows are dropped and the join does the rest.
    """
    found, own = (F.pmod(F.xxhash64(c), F.lit(SLOTS)) for c in (wanted.columns[0], column))
    bits = wanted.select(found.alias("__slot")).groupBy(F.expr("__slot div 64").alias("__word")).agg(F.expr("bit_or(shiftleft(1L, cast(__slot % 64 as int)))").alias("__bits"))
    taken = (F.shiftright(own, 6) == F.col("__word")) & (F.getbit("__bits", own % 64) == 1)
    return df.join(F.broadcast(bits), taken, "left_semi")
