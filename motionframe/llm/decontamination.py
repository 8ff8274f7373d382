"""Benchmark passages inside training documents, found by winnowing.

Of the hashes of all short word runs in a window of ``SPAN`` words, winnowing
keeps the smallest.  A window is thus known by its mark, the kept hash, and by
the hash of all its words.  Documents keep the windows whose mark the benchmark
has too, by a bit table of fixed size, and a join on mark and words finds the
true ones, so a phrase common to many items and documents costs nothing beyond
the windows around it.  Neighbouring hits extend each other to whole passages.

Texts meet distinct benchmark windows first; item ids are attached afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motionframe.llm.arrays import ALPHANUMERIC, Words, pieces, rolling, whole_runs, words
from motionframe.llm.tables import read_table, written

#: Words in a window; a benchmark text of fewer words is one window.
SPAN = 13
#: Words in a hashed run.
RUN = 5
#: Bits of the table of benchmark hashes that every task gets (512 KiB).
FILTER_BITS = 1 << 22

_MARKS = "id long, n_words long, at long, span int, mark long, whole long"
_KEY = ["span", "mark", "whole"]


def winnow(found: Words, span: int = SPAN, run: int = RUN) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all windows of ``span`` words of one document, and the smallest run hash in each."""
    windows = whole_runs(found, span)
    grams = rolling(found.hashes, run)
    least = grams[windows]
    for k in range(1, span - run + 1):
        least = np.minimum(least, grams[windows + k])
    return windows, least


def _marks(id_column: str, spans: list[int] | None, table: bytes | None):
    """Marked windows of every text; of benchmark texts (``spans`` is None) short ones as a whole."""

    bits = None if table is None else np.unpackbits(np.frombuffer(table, np.uint8)).astype(bool)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            ids = piece.column(id_column)
            found = words(piece.column("text"), ALPHANUMERIC)
            n = len(ids)
            yield pa.RecordBatch.from_arrays(
                [ids.cast(pa.int64()), pa.array(found.counts, pa.int64()), *(pa.nulls(n, kind) for kind in (pa.int64(), pa.int32(), pa.int64(), pa.int64()))],
                names=["id", "n_words", "at", "span", "mark", "whole"],
            )
            for span in [SPAN, *(range(1, SPAN) if spans is None else spans)]:
                grams = rolling(found.hashes, span)
                if span == SPAN:
                    at, marks = winnow(found)
                else:
                    at = found.starts[:-1][found.counts == span] if spans is None else whole_runs(found, span)
                    marks = grams[at]
                if bits is not None:
                    known = bits[(marks % np.uint64(FILTER_BITS)).astype(np.int64)]
                    at, marks = at[known], marks[known]
                if len(at):
                    doc = np.searchsorted(found.starts, at, side="right") - 1
                    yield pa.RecordBatch.from_arrays(
                        [
                            ids.take(pa.array(doc)).cast(pa.int64()),
                            pa.nulls(len(at), pa.int64()),
                            pa.array(at - found.starts[doc], pa.int64()),
                            pa.array(np.full(len(at), span, np.int32)),
                            pa.array(marks.view(np.int64)),
                            pa.array(grams[at].view(np.int64)),
                        ],
                        names=["id", "n_words", "at", "span", "mark", "whole"],
                    )

    return run


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Benchmark text found in each document.

    ``docs`` needs ``doc_id`` (unique, not null) and ``text``, ``items`` needs
    ``item_id`` and ``text``.  A window is 13 consecutive words of an item, or
    all words of a shorter one; document words inside an occurrence of a window
    are hit.  Returns doc_id, n_words, n_hit, items (the item ids as sorted
    strings) and contaminated: at least one word in twenty is hit.  Null and
    empty texts have no words and match nothing, repeated items count once, and
    either table may be empty.  Other columns are ignored.
    """
    items = items.where("item_id is not null").select("item_id", "text")
    item_marks = written(items.mapInArrow(_marks("item_id", None, None), _MARKS).where("mark is not null"), "item-marks")
    spans = sorted(r[0] for r in item_marks.where(F.col("span") < SPAN).select("span").distinct().collect())
    # at most FILTER_BITS / 64 rows, however large the benchmark is
    slot = F.expr(f"cast((mark & {FILTER_BITS - 1}) as int)")
    filled = item_marks.groupBy((slot / 64).cast("int").alias("k")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(mark & 63 as int))")).alias("bits")).collect()
    table = np.zeros(FILTER_BITS // 64, np.int64)
    for k, bits in filled:
        table[k] = bits
    packed = np.packbits(np.unpackbits(table.view(np.uint8), bitorder="little")).tobytes()

    marks = written(docs.select("doc_id", "text").mapInArrow(_marks("doc_id", spans, packed), _MARKS), "document-marks")
    windows = marks.where("mark is not null").withColumnRenamed("id", "doc_id")
    found = written(windows.join(item_marks.select(*_KEY).distinct(), _KEY, "left_semi").select("doc_id", "at", *_KEY), "benchmark-hits")
    found = found.withColumns({"start": F.col("at"), "end": F.col("at") + F.col("span")})
    before = F.max("end").over(Window.partitionBy("doc_id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1))
    covered = (
        found.select("doc_id", "start", "end")
        .withColumn("fresh", F.greatest(F.lit(0), F.col("end") - F.greatest("start", F.coalesce(before, F.lit(0)))))
        .groupBy("doc_id")
        .agg(F.sum("fresh").alias("n_hit"))
    )
    named = found.select("doc_id", *_KEY).distinct().join(item_marks.select(F.col("id").alias("item_id"), *_KEY).distinct(), _KEY)
    named = named.groupBy("doc_id").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    hit = F.coalesce("n_hit", F.lit(0))
    return (
        marks.where("mark is null")
        .select(F.col("id").alias("doc_id"), "n_words")
        .join(covered.join(named, "doc_id"), "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            hit.alias("n_hit"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
            ((hit > 0) & (20 * hit >= F.col("n_words"))).alias("contaminated"),
        )
    )


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: words that belong to benchmark passages, and a digest of the items they come from."""
    found = contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated"
    )
