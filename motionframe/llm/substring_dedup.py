"""Removal of word passages that occur earlier in the corpus.

Every window of ``length`` consecutive words gets a Rabin-Karp hash.  Tasks deal
the hashes of their documents into buckets, already without the windows that
repeat inside the task's own piece of text, so a passage that a third of all
documents share costs one entry a piece.  Each bucket is one bounded group: it
finds, for each hash, the earliest window, and returns the positions of all
others, packed by groups of documents.  Each group of documents meets its
positions, and overlapping ones merge into removal intervals.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionframe.llm.arrays import AS_WRITTEN, mix, pieces, rolling, whole_runs, words
from motionframe.llm.tables import read_table

#: Text bytes whose windows share a bucket; sets the number of buckets.
BUCKET_BYTES = 12 << 20

_DEALT = "bucket int, docs binary, firsts binary, gaps binary, hashes binary, repeats binary"
_REPEATED = "part int, docs binary, positions binary"


def _part(doc_id, parts: int):
    """The group of a document; the same for a column and an array."""
    if isinstance(doc_id, np.ndarray):
        return (doc_id ^ (doc_id >> 7) ^ (doc_id >> 17)) % parts
    mixed = doc_id.bitwiseXOR(F.shiftright(doc_id, 7)).bitwiseXOR(F.shiftright(doc_id, 17))
    return F.pmod(mixed, F.lit(parts)).cast("int")


def _planes(values: np.ndarray, kind: str = "<u4") -> bytes:
    """Small integers with their high bytes put together, which shuffle compression removes."""
    return np.ascontiguousarray(values.astype(kind).view(np.uint8).reshape(len(values), -1).T).tobytes()


def _unplaned(data: bytes, kind: str = "<u4") -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _deal(length: int, buckets: int):
    """Map side: hash windows, keep the first of each in this piece, deal them into buckets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text", 2 * BUCKET_BYTES // 3):
            ids = piece.column("doc_id").to_numpy()
            order = np.argsort(ids, kind="stable")
            piece, ids = piece.take(pa.array(order)), ids[order]
            found = words(piece.column("text"), AS_WRITTEN)
            at = whole_runs(found, length)
            if not len(at):
                continue
            keys = rolling(found.hashes, length)[at]
            by_key = np.argsort(keys, kind="stable")
            again = np.zeros(len(at), bool)
            again[by_key[1:]] = keys[by_key[1:]] == keys[by_key[:-1]]
            repeats, at, keys = at[again], at[~again], keys[~again]
            bucket = mix(keys + np.uint64(1)) % np.uint64(buckets)
            by_bucket = np.argsort(bucket.astype(np.uint32), kind="stable")
            cuts = np.searchsorted(bucket[by_bucket], np.arange(buckets + 1, dtype=np.uint64))
            carrier = int(keys[0] % np.uint64(buckets)) if len(keys) else 0
            rows = []
            for k in range(buckets):
                own = by_bucket[cuts[k] : cuts[k + 1]]
                if not len(own) and k != carrier:
                    continue
                # seven bytes of the hash: the bucket, from an independent mix, tells the rest apart
                packed = np.ascontiguousarray(keys[own].view(np.uint8).reshape(-1, 8)[:, :7])
                # with many buckets few documents of the piece have a window in one, so only these are named
                named = np.append(at[own], repeats) if k == carrier else at[own]
                named = np.unique(np.searchsorted(found.starts, named, side="right") - 1)
                docs, firsts = (_planes(np.diff(x[named], prepend=0), "<i8") for x in (ids, found.starts))
                rows.append((k, docs, firsts, _planes(np.diff(at[own], prepend=0)), packed.tobytes(), _planes(repeats) if k == carrier else b""))
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows), [pa.int32()] + [pa.binary()] * 5)],
                names=["bucket", "docs", "firsts", "gaps", "hashes", "repeats"],
            )

    return run


def _later(table: pa.Table, parts: int) -> pa.Table:
    """Reduce side: of the windows in one bucket, all but the earliest of each hash."""
    ids, places, keys, done = [], [], [], []
    for docs, firsts, gaps, hashes, repeats in zip(*(table.column(c).to_pylist() for c in ("docs", "firsts", "gaps", "hashes", "repeats"))):
        docs, firsts = (np.cumsum(_unplaned(x, "<i8")) for x in (docs, firsts))

        def place(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            owner = np.searchsorted(firsts, at, side="right") - 1
            return docs[owner], (at - firsts[owner]).astype(np.uint32)

        if repeats:
            done.append(place(_unplaned(repeats)))
        at = np.cumsum(_unplaned(gaps), dtype=np.uint32)
        doc, position = place(at)
        key = np.zeros((len(at), 8), np.uint8)
        key[:, :7] = np.frombuffer(hashes, np.uint8).reshape(-1, 7)
        ids.append(doc)
        places.append(position)
        keys.append(key.view(np.uint64).ravel())
    key = np.concatenate(keys)
    by_key = np.argsort(key)
    same = key[by_key[1:]] == key[by_key[:-1]]
    shared = np.zeros(len(key), bool)
    shared[by_key[1:]] |= same
    shared[by_key[:-1]] |= same
    shared = np.flatnonzero(shared)
    key, doc, position = key[shared], np.concatenate(ids)[shared], np.concatenate(places)[shared]
    order = np.lexsort((position, doc, key))
    later = order[1:][key[order[1:]] == key[order[:-1]]]
    done.append((doc[later], position[later]))
    docs, places = np.concatenate([d for d, _ in done]), np.concatenate([p for _, p in done])
    part = _part(docs, parts)
    order = np.lexsort((places, docs, part))
    docs, places, part = docs[order], places[order].astype("<u4"), part[order]
    filled = np.unique(part)
    cuts = [(np.searchsorted(part, p), np.searchsorted(part, p, side="right")) for p in filled]
    return pa.table(
        {
            "part": pa.array(filled, pa.int32()),
            "docs": pa.array([docs[s:e].tobytes() for s, e in cuts], pa.binary()),
            "positions": pa.array([places[s:e].tobytes() for s, e in cuts], pa.binary()),
        }
    )


def _without(length: int):
    """The words of one group of documents that no repeated window covers."""

    def run(docs: pa.Table, found: pa.Table) -> pa.Table:
        owners = np.frombuffer(b"".join(found.column("docs").to_pylist()), "<i8")
        starts = np.frombuffer(b"".join(found.column("positions").to_pylist()), "<u4")
        order = np.argsort(owners, kind="stable")
        owners, starts = owners[order], starts[order]
        ids = docs.column("doc_id").to_numpy()
        cuts = zip(np.searchsorted(owners, ids), np.searchsorted(owners, ids, side="right"))
        kept, total, left = [], [], []
        for text, (first, last) in zip(docs.column("text"), cuts):
            own = (text.as_py() or "").encode().split()
            total.append(len(own))
            if last > first:
                change = np.zeros(len(own) + 1, np.int64)
                np.add.at(change, starts[first:last], 1)
                np.add.at(change, starts[first:last] + length, -1)
                own = list(compress(own, (np.cumsum(change)[:-1] == 0).tolist()))
            left.append(len(own))
            kept.append(b" ".join(own))
        removed = pa.array(np.subtract(total, left), pa.int64())
        return pa.table({"doc_id": docs.column("doc_id"), "n_words": pa.array(total, pa.int64()), "n_removed": removed, "kept": pa.array(kept, pa.binary()).cast(pa.string())})

    return run


def remove_repeated_passages(docs: DataFrame, length: int = 20) -> DataFrame:
    """Each document without the words that a repeated window of ``length`` words covers.

    ``docs`` needs ``doc_id`` (unique, not null) and ``text``.  A window is
    repeated if its words also start earlier: in a smaller ``doc_id``, or in the
    same document at an earlier word.  Returns doc_id, n_words, n_removed and
    ``kept``: the words left, joined by one space.  Windows are judged on the
    input, not on what is left.  A null or empty text, or one shorter than a
    window, loses nothing.  An empty table gives an empty result; other columns
    are ignored.
    """
    docs = docs.select("doc_id", "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = int(size // BUCKET_BYTES) + 1
    dealt = docs.mapInArrow(_deal(length, buckets), _DEALT)
    found = dealt.groupBy("bucket").applyInArrow(lambda table: _later(table, buckets), _REPEATED)
    grouped = docs.withColumn("part", _part(F.col("doc_id"), buckets)).groupBy("part")
    return grouped.cogroup(found.groupBy("part")).applyInArrow(_without(length), "doc_id long, n_words long, n_removed long, kept string")


def repeated_passage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: words, words removed as repeats of earlier 20-word passages, and a digest of the rest."""
    kept = remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
