"""Nearest vectors by multi-index hashing.

Vectors become binary codes: signs after rotations that are learned so that the
signs lose little.  Codes are split into one-byte substrings, each with its own
index.  If two codes differ in at most ``radius`` bits, some substring differs
in at most ``radius / substrings`` of them; probing each index within that
smaller radius retrieves every such code.  What is retrieved is ranked by the
distance of the original vectors.

The radius is learned too: it spans the codes of true neighbours within a
sample, which lie further apart than those in the whole table.

The query set meets the table in blocks: each pair of a query block and a table
block is one bounded group that returns its nearest rows only.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motionframe.llm.tables import read_table

#: Vectors from which rotations and radius are learned.
SAMPLE = 4000
#: Learned rotations; each gives one bit for every dimension.
ROTATIONS = 4
#: Share of true neighbours in the sample that the radius covers.
COVERED = 0.98
#: Rows of the table and queries that meet in one group.
TABLE_BLOCK, QUERY_BLOCK = 8192, 1024

_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).sum(1)
_APART = _BITS[np.arange(256)[:, None] ^ np.arange(256)]


def learn_rotations(sample: np.ndarray, count: int = ROTATIONS, rounds: int = 25) -> np.ndarray:
    """Rotations, side by side, that turn centred vectors towards the corners of a cube."""
    random = np.random.default_rng(5)
    found = []
    for _ in range(count):
        rotation = np.linalg.qr(random.standard_normal((sample.shape[1],) * 2))[0]
        for _ in range(rounds):
            left, _, right = np.linalg.svd(sample.T @ np.sign(sample @ rotation))
            rotation = left @ right
        found.append(rotation)
    return np.hstack(found)


def encode(vectors: np.ndarray, centre: np.ndarray, rotations: np.ndarray) -> np.ndarray:
    return np.packbits((vectors - centre) @ rotations > 0, axis=1)


def learn_radius(sample: np.ndarray, codes: np.ndarray, k: int) -> int:
    """Code distance that covers most of the true ``k`` nearest neighbours within the sample."""
    queries = np.arange(0, len(sample), max(1, len(sample) // 200))
    found = []
    for q in queries:
        distance = ((sample - sample[q]) ** 2).sum(1)
        distance[q] = np.inf
        near = np.argsort(distance)[: min(k, len(sample) - 1)]
        found.append(_BITS[codes[near] ^ codes[q]].sum(1))
    return int(np.quantile(np.concatenate(found), COVERED)) + 1


class SubstringIndex:
    """Rows of a block by the value of each one-byte substring of their code."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.order = np.argsort(codes, axis=0, kind="stable")
        self.starts = np.stack([np.searchsorted(codes[o, k], np.arange(257)) for k, o in enumerate(self.order.T)])

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """All rows whose codes differ from ``code`` in at most ``radius`` bits."""
        seen = np.zeros(len(self.codes), bool)
        for k, value in enumerate(code):
            for near in np.flatnonzero(_APART[value] <= radius // len(code)):
                seen[self.order[self.starts[k, near] : self.starts[k, near + 1], k]] = True
        rows = np.flatnonzero(seen)
        return rows[_BITS[self.codes[rows] ^ code].sum(1) <= radius]


def _matrix(column: pa.ChunkedArray, size: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().astype(np.float64).reshape(-1, size)


def _search(centre: np.ndarray, rotations: np.ndarray, radius: int, k: int):
    def run(table: pa.Table) -> pa.Table:
        asks = table.column("asks").to_numpy()
        ids, vectors = table.column("vec_id").to_numpy(), _matrix(table.column("embedding"), len(centre))
        rows, queries = np.flatnonzero(~asks), np.flatnonzero(asks)
        out = []
        codes = encode(vectors, centre, rotations)
        index = SubstringIndex(codes[rows]) if len(rows) else None
        for q in queries if len(rows) else []:
            reach = radius
            while True:  # a sparse neighbourhood needs a wider one
                near = rows[index.within(codes[q], reach)]
                near = near[ids[near] != ids[q]]
                if len(near) >= k or reach >= codes.shape[1] * 8:
                    break
                reach = min(codes.shape[1] * 8, reach + codes.shape[1])
            distance = np.sqrt(((vectors[near] - vectors[q]) ** 2).sum(1))
            best = np.lexsort((ids[near], distance))[:k]
            out.append((np.full(len(best), ids[q]), ids[near][best], distance[best]))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, int), np.zeros(0, int), np.zeros(0)]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()), "score": pa.array(columns[2], pa.float64())})

    return run


def nearest(vectors: DataFrame, is_query: str, k: int = 10) -> DataFrame:
    """The ``k`` nearest rows of each query by Euclidean distance, itself excluded.

    ``vectors`` needs ``vec_id`` (unique, not null) and ``embedding``; the SQL
    condition ``is_query`` marks the queries.  Vectors that are null, all zero,
    hold null or non-finite values, or differ in length from most others take
    no part.  Returns query_id, rank (from 1), vec_id and score (the distance);
    equal distances rank by the smaller vec_id.  With fewer than ``k`` other
    vectors, all are returned.  Other columns are ignored.
    """
    sound = "embedding is not null and exists(embedding, x -> x <> 0) and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    vectors = vectors.select("vec_id", "embedding", F.expr(is_query).alias("asks")).where(sound)
    sizes = vectors.groupBy(F.size("embedding").alias("size")).agg(F.count("*").alias("n"), F.count_if("asks").alias("asking")).orderBy(F.desc("n"), "size").first()
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    vectors = vectors.where(F.size("embedding") == sizes["size"])
    share = int(min(1.0, SAMPLE / sizes["n"]) * (1 << 30))
    drawn = vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) <= share).select("vec_id", "embedding").toArrow().sort_by("vec_id")
    sample = _matrix(drawn.column("embedding"), sizes["size"])
    centre = sample.mean(0) if len(sample) else np.zeros(sizes["size"])
    rotations = learn_rotations(sample - centre)
    radius = learn_radius(sample, encode(sample, centre, rotations), k) if len(sample) > 1 else 8 * ROTATIONS

    table_blocks, query_blocks = sizes["n"] // TABLE_BLOCK + 1, sizes["asking"] // QUERY_BLOCK + 1
    blocks = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n: F.pmod(F.xxhash64("vec_id", F.lit(3)), F.lit(n)).cast("int")
    rows = vectors.withColumns({"asks": F.lit(False), "block": dealt(table_blocks)}).withColumn("part", blocks(query_blocks))
    queries = vectors.where("asks").withColumn("part", dealt(query_blocks)).withColumn("block", blocks(table_blocks))
    found = rows.unionByName(queries).groupBy("block", "part").applyInArrow(_search(centre, rotations, radius, k), "query_id long, vec_id long, score double")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def neighbour_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten nearest vectors for every hundredth vector."""
    return nearest(read_table(spark, tables_dir, "embeddings"), "vec_id % 100 = 0")
