"""Hard negatives for contrastive training.

An anchor and a positive (a row of the same label that scores high with it)
are most instructive beside negatives that score nearly as high: rows of other
labels whose score lies in a window below the positive's.  The windows of one
anchor overlap, so they are not searched one by one.  Their upper limits split
all scores into disjoint slots; one pass keeps the best rows of every slot, and
the answer to a window is the best of the slots from its limit downwards.

Anchors meet the table in blocks: each pair of an anchor block and a table block
is one group of bounded size that returns only its best rows.  A label may hold
any share of the rows, since blocks are dealt by row.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motionframe.llm.tables import written
from motionframe.session import ship_package

#: Most rows and anchors that meet in one group.
TABLE_BLOCK = 65_536
#: Scores held at once by one task.
TILE = 1 << 22

_FOUND = "anchor_id long, slot int, vec_id long, score long"


def _whole(column: pa.ChunkedArray, size: int, scale: int) -> np.ndarray:
    """Vectors with each component ``x`` as ``floor(scale * x)``, in a type whose products stay exact."""
    values = np.floor(scale * column.combine_chunks().flatten().to_numpy().astype(np.float64)).reshape(-1, size)
    largest = float(np.abs(values).max(initial=0))
    return values if largest * largest * size < 1 << 53 else values.astype(np.int64)


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, highest first and ties by place."""
    places = np.arange(len(scores))
    if len(scores) > k:
        places = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[-k])
    return places[np.argsort(-scores[places], kind="stable")[:k]]


def _search(size: int, scale: int, k: int, same_label: bool):
    """For each anchor of a group, its best ``k`` rows of the same label, or of other labels in each slot.

    ``limits`` marks anchors.  It holds the slots' upper limits in hundredths of
    a score, highest first; without any, all scores are one slot.
    """

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        asks = table.column("limits").is_valid().to_numpy()
        ids, labels = table.column("vec_id").to_numpy(), table.column("label").to_numpy()
        vectors, limits = _whole(table.column("embedding"), size, scale), table.column("limits").to_pylist()
        out = []
        for label in np.unique(labels[asks]):
            rows = np.flatnonzero(~asks & ((labels == label) == same_label))
            anchors = np.flatnonzero(asks & (labels == label))
            for tile in np.array_split(anchors, len(anchors) * len(rows) // TILE + 1) if len(rows) else []:
                for anchor, scores in zip(tile, (vectors[tile] @ vectors[rows].T).astype(np.int64)):
                    bounds = limits[anchor] or [None]
                    for slot, (upper, lower) in enumerate(zip(bounds, [*bounds[1:], None])):
                        inside = ids[rows] != ids[anchor]
                        if upper is not None:
                            inside &= 100 * scores <= upper
                        if lower is not None:
                            inside &= 100 * scores > lower
                        inside = np.flatnonzero(inside)
                        best = inside[_best(scores[inside], k)]
                        out.append((np.full(len(best), ids[anchor]), np.full(len(best), slot), ids[rows[best]], scores[best]))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 4
        kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64())
        return pa.table([pa.array(c, kind) for c, kind in zip(columns, kinds)], names=["anchor_id", "slot", "vec_id", "score"])

    return run


def _best_rows(vectors: DataFrame, anchors: DataFrame, shape: tuple[int, int, int], scale: int, k: int, same_label: bool) -> DataFrame:
    """The best ``k`` rows of the whole table for every anchor and slot, ``place`` counting from 1."""
    size, count, asking = shape
    table_blocks = count // min(TABLE_BLOCK, count // 32 + 4096) + 1
    anchor_blocks = asking // TABLE_BLOCK + 1
    dealt = lambda n: F.pmod(F.xxhash64("vec_id", F.lit(11)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = vectors.withColumns({"limits": F.lit(None).cast("array<long>"), "block": dealt(table_blocks)}).withColumn("part", every(anchor_blocks))
    asked = anchors.withColumn("part", dealt(anchor_blocks)).withColumn("block", every(table_blocks))
    found = rows.unionByName(asked).groupBy("block", "part").applyInArrow(_search(size, scale, k, same_label), _FOUND)
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)


def hard_negatives(
    vectors: DataFrame, is_anchor: str, positives: int = 5, k: int = 10, window: tuple[int, int] = (30, 90), scale: int = 256
) -> DataFrame:
    """The ``k`` best negatives for each anchor and each of its best ``positives``.

    ``vectors`` needs ``vec_id`` (unique, not null), ``label`` (an integer) and
    ``embedding``; the SQL condition ``is_anchor`` marks the anchors.  A score is
    the inner product of vectors whose components ``x`` became
    ``floor(scale * x)``, so it is a whole number and equal on every machine.
    Higher scores come first, then smaller vec_id.

    A negative has another label than the anchor and a score between the two
    percentages of the positive's that ``window`` states.  Returns anchor_id,
    positive_id, rank (from 1), negative_id, positive_score, negative_score; a
    positive with a score below zero has an empty window.

    Rows with a null label, or a vector that is null, holds null or non-finite
    components or differs in length from most others, take no part.  With fewer
    rows than asked for, all are returned.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    sound = "label is not null and embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    vectors = vectors.select("vec_id", F.col("label").cast("long"), "embedding").where(sound)
    sizes = vectors.groupBy(F.size("embedding").alias("size")).agg(F.count("*").alias("n"), F.count_if(F.expr(is_anchor)).alias("asking"))
    shape = sizes.orderBy(F.desc("n"), "size").first()
    if shape is None:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    vectors = vectors.where(F.size("embedding") == shape["size"])
    anchors = vectors.where(is_anchor)

    whole = anchors.withColumn("limits", F.array().cast("array<long>"))
    pairs = _best_rows(vectors, whole, tuple(shape), scale, positives, same_label=True).where("score >= 0")
    pairs = written(pairs.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    low, high = window
    limits = pairs.groupBy("anchor_id").agg(F.sort_array(F.collect_set(F.col("positive_score") * high), asc=False).alias("limits"))
    slotted = anchors.join(limits, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id")
    best = _best_rows(vectors, slotted, tuple(shape), scale, k, same_label=False)
    # at most k rows a slot, so one short list answers all windows of an anchor
    merged = best.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("down"), "vec_id"))).alias("found"))
    inside = F.filter("found", lambda x: (-100 * x["down"]).between(F.col("positive_score") * low, F.col("positive_score") * high))
    answers = pairs.join(merged, "anchor_id").select("anchor_id", "positive_id", "positive_score", F.posexplode(F.slice(inside, 1, k)).alias("at", "x"))
    return answers.select(
        "anchor_id",
        "positive_id",
        (F.col("at") + 1).alias("rank"),
        F.col("x.vec_id").alias("negative_id"),
        "positive_score",
        (-F.col("x.down")).alias("negative_score"),
    )
