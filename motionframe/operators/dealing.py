"""Dealing rows to tasks by their number.

Spark sizes the tasks after a shuffle by compressed bytes.  Sensor rows compress
so well that a task would get millions of them, and hold them again for each
sort, window and aggregate it runs.  Shuffles of whole rows therefore get as many
tasks as there are rows for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows of one task, about.
TASK_ROWS = 250_000


def tasks_for(rows: DataFrame) -> int:
    """Tasks that the number of ``rows`` asks for; cheap for a stored table, whose files know their length."""
    return rows.count() // TASK_ROWS + 1


def dealt(df: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys`` to ``tasks`` tasks; few rows are spread over all cores by Spark itself."""
    if not tasks or tasks <= df.sparkSession.sparkContext.defaultParallelism:
        return df.repartition(*keys)
    return df.repartition(tasks, *keys)
