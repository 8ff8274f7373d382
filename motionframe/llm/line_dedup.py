"""Removal of line passages that occur earlier in the corpus.

Three consecutive lines make a window, and windows overlap.  A window that also
starts earlier (in a smaller document, or higher up in the same one) is a
repeat; the lines of repeated windows are removed, merged into ranges.  Single
lines that recur, such as headings, stay unless their neighbours recur too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motionframe.llm.tables import read_table, written

#: Consecutive lines in a window.
WINDOW = 3


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """Ranges of lines to remove: doc_id and ``ranges``, sorted (start, end) pairs, for documents that have any."""
    line_hashes = docs.select("doc_id", F.transform(F.split("text", "\n"), lambda line: F.xxhash64(line)).alias("h")).where(F.size("h") >= WINDOW)
    triple = F.expr(
        f"transform(slice(h, 1, size(h) - {WINDOW - 1}), (x, i) -> "
        "struct(xxhash64(x, h[i + 1], h[i + 2]) as high, xxhash64(h[i + 2], x, h[i + 1], 1) as low))"
    )
    windows = line_hashes.select("doc_id", F.posexplode(triple).alias("line", "w")).select("doc_id", "line", "w.high", "w.low")
    windows = written(windows, "line-windows")
    first = (
        windows.groupBy("high", "low")
        .agg(F.min(F.struct("doc_id", "line")).alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .select("high", "low", "first")
    )
    later = windows.join(first, ["high", "low"]).where(F.struct("doc_id", "line") != F.col("first")).select("doc_id", "line")
    in_order = Window.partitionBy("doc_id").orderBy("line")
    apart = F.coalesce(F.col("line") > F.lag("line").over(in_order) + WINDOW, F.lit(True))
    return (
        later.withColumn("apart", apart.cast("int"))
        .withColumn("range", F.sum("apart").over(in_order))
        .groupBy("doc_id", "range")
        .agg(F.min("line").alias("start"), (F.max("line") + WINDOW).alias("end"))
        .groupBy("doc_id")
        .agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("ranges"))
    )


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated line passages taken out of ``text``, plus n_lines and n_removed.

    ``doc_id`` must be unique and not null.  Documents of fewer than three
    lines, empty texts and null texts (which have no lines) stay as they are.
    Windows are judged on the input.  All other columns pass through; columns
    already named n_lines or n_removed are replaced.
    """
    docs = docs.drop("n_lines", "n_removed")
    found = repeated_ranges(docs.select("doc_id", "text")).select(F.col("doc_id").alias("__id"), F.col("ranges").alias("__ranges"))
    lines = F.split("text", "\n")
    count = F.when(F.col("text").isNull(), 0).otherwise(F.size(lines))
    kept = F.expr(
        "array_join(flatten(zip_with(concat(array(0), __ranges.end), concat(__ranges.start, array(size(__lines))),"
        " (a, b) -> slice(__lines, a + 1, b - a))), '\n')"
    )
    removed = F.aggregate("__ranges", F.lit(0), lambda total, r: total + r["end"] - r["start"])
    joined = docs.join(found, F.col("doc_id") == F.col("__id"), "left").withColumn("__lines", F.when(F.col("__ranges").isNotNull(), lines))
    text = F.when(F.col("__ranges").isNull(), F.col("text")).otherwise(kept)
    return joined.select(
        *(text.alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns),
        count.alias("n_lines"),
        F.coalesce(removed, F.lit(0)).alias("n_removed"),
    )


def repeated_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the three-line passages that occur earlier, with line counts."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs).select("doc_id", "n_lines", "n_removed", "text")
