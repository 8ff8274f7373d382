"""Near-duplicate documents by the Jaccard similarity of their word shingles.

A parity sketch XORs the hash of every shingle into one of ``p`` words, so two
sketches differ in at most as many words as the shingle sets differ in
elements.  A pair that is similar enough differs in fewer than ``p`` elements
for its size, hence at least one word must be equal: an equality join on sketch
words finds it (the pigeonhole principle).  ``p`` depends on the size, so
sketches are made per size band.  Small sets have few words to agree on; their
parts may differ in one element, found by joining words with each one element
taken out.  A part of one element or none is no evidence of that, so a small
set with such a part also sends its first elements by hash: of these, two
similar sets share at least one.

Documents that share a sketch word form candidate groups.  These are verified
on the exact shingle sets, in blocks of bounded size, which return only the
links that connect them, so a group of thousands is never written out as pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motionframe.llm.arrays import AS_WRITTEN_LOWER, Words, lists, mix, pieces, rolling, words
from motionframe.llm.components import components
from motionframe.llm.tables import possible_matches, read_table, written

#: Sets up to this size use parts that may differ in one element.
SMALL = 160
#: In larger sets, a part with fewer shingles than this is no evidence: common phrases would fill it.
THIN = 3
#: Documents compared at once, and documents handled in one group of tasks.
BLOCK, GROUP = 256, 1500


def shingles(found: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(document, hash) of each distinct shingle, in document order.

    A document with fewer words than ``length`` has one shingle, all its words.
    """
    doc, counts, starts = found.documents(), found.counts, found.starts
    room = np.repeat(starts[1:], counts) - np.arange(len(doc))
    hashes, owners = [], []
    for n in range(1, length + 1):
        grams = rolling(found.hashes, n)
        at = np.flatnonzero(room[: len(grams)] >= n) if n == length else starts[:-1][counts == n]
        hashes.append(mix(grams[at] + np.uint64(n)))
        owners.append(doc[at])
    hashes, owners = np.concatenate(hashes), np.concatenate(owners)
    order = np.argsort(hashes)
    small = np.uint16 if len(counts) < 1 << 16 else np.uint32
    order = order[np.argsort(owners[order].astype(small), kind="stable")]
    hashes, owners = hashes[order], owners[order]
    new = np.ones(len(order), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    return owners[new], hashes[new]


def _bands(largest: int, percent: int) -> np.ndarray:
    """First sizes of the bands up to ``largest``, and the first size beyond.

    A band is twice as wide, in logarithms, as the sizes of a similar pair can
    be apart, so half of all documents take part in two bands.
    """
    firsts = [1]
    while firsts[-1] <= largest:
        firsts.append(firsts[-1] * 10_000 // percent**2 + 1)
    return np.array(firsts)


def sketch_keys(owners: np.ndarray, hashes: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(document, key) such that two documents of at least ``percent`` similarity share a key."""
    firsts = _bands(int(sizes.max(initial=1)), percent)
    own = np.searchsorted(firsts, sizes, side="right") - 1
    below = np.searchsorted(firsts, np.maximum(1, -(-sizes * percent // 100)), side="right") - 1
    found = []
    for band, takes_part in ((own, sizes > 0), (below, (sizes > 0) & (below != own))):
        most = firsts[np.minimum(band + 1, len(firsts) - 1)] - 1
        differing = most * (100 - percent) // percent
        small = most <= SMALL
        parts = np.where(small, differing // 2, differing) + 1
        mine = takes_part[owners]
        doc, value = owners[mine], hashes[mine]
        first_slot = np.concatenate(([0], np.cumsum(np.where(takes_part, parts, 0))))
        slot = first_slot[doc] + (mix(value ^ np.uint64(0x5851F42D)) % parts[doc].astype(np.uint64)).astype(np.int64)
        order = np.argsort(slot)
        slot, doc, value = slot[order], doc[order], value[order]
        begins = np.flatnonzero(np.diff(slot, prepend=-1))
        if not len(begins):
            continue
        filled = np.diff(np.append(begins, len(slot)))
        word = np.bitwise_xor.reduceat(value, begins)
        holder = doc[begins]
        place = mix(((band[holder] << 32) + slot[begins] - first_slot[holder]).astype(np.uint64) + np.uint64(1))
        whole = small[holder] | (filled >= THIN)
        found.append((holder[whole], mix(word + place)[whole]))
        fewer = np.repeat(small[holder] & (differing[holder] > 0), filled)
        found.append((doc[fewer], mix((np.repeat(word, filled) ^ value) + np.repeat(place, filled))[fewer]))
        thick = np.bincount(holder[filled > 1], minlength=len(sizes))
        lacking = takes_part & small & (differing > 0) & (thick < parts)
        leading = sizes - -(-sizes * percent // 100) + 1
        first = lacking[owners] & (np.arange(len(owners)) - np.searchsorted(owners, owners) < leading[owners])
        found.append((owners[first], mix(hashes[first] ^ np.uint64(0x2545F491))))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate([d for d, _ in found]), np.concatenate([k for _, k in found])


_SKETCH = "doc_id long, n_shingles long, high long, low long, near array<long>, keys array<long>"


def _sketch(length: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            ids = piece.column("doc_id").to_numpy()
            owners, hashes = shingles(words(piece.column("text"), AS_WRITTEN_LOWER), length)
            sizes = np.bincount(owners, minlength=len(ids))
            begins = np.searchsorted(owners, np.arange(len(ids)))
            full = sizes > 0
            high, low = np.zeros(len(ids), np.uint64), np.zeros(len(ids), np.uint64)
            if full.any():
                high[full] = np.add.reduceat(hashes, begins[full])
                low[full] = np.add.reduceat(mix(hashes + np.uint64(7)), begins[full])
            doc, keys = sketch_keys(owners, hashes, sizes, percent)
            # documents of this piece that share a key are linked here; only the first of them sends it
            order = np.lexsort((doc, keys))
            doc, keys = doc[order], keys[order]
            run_first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
            leader = np.repeat(doc[run_first], np.diff(np.append(run_first, len(keys))))
            links = np.unique(np.stack([doc, leader])[:, doc != leader], axis=1)
            doc, keys = doc[run_first], keys[run_first]
            by_doc = np.argsort(doc, kind="stable")
            count = lambda x: np.bincount(x, minlength=len(ids))
            yield pa.RecordBatch.from_arrays(
                [
                    piece.column("doc_id"),
                    pa.array(sizes, pa.int64()),
                    pa.array(high.view(np.int64)),
                    pa.array(low.view(np.int64)),
                    lists(ids[links[1]], count(links[0]), pa.int64()),
                    lists(keys[by_doc].view(np.int64), count(doc), pa.int64()),
                ],
                names=["doc_id", "n_shingles", "high", "low", "near", "keys"],
            )

    return run


def _connect(sets: list[np.ndarray], left: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """Links that connect what is similar among ``sets``; where ``left`` varies, only across its two sides."""
    root = list(range(len(sets)))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    sizes = np.array([len(s) for s in sets])
    if len(sets) <= 4:
        shared = np.array([[len(np.intersect1d(a, b, assume_unique=True)) if i < j else 0 for j, b in enumerate(sets)] for i, a in enumerate(sets)])
    else:
        _, code = np.unique(np.concatenate(sets), return_inverse=True)
        row = np.repeat(np.arange(len(sets)), sizes)
        by_code = np.argsort(code, kind="stable")
        code, row, shared = code[by_code], row[by_code], np.zeros((len(sets), len(sets)), np.float32)
        for start in range(0, int(code[-1]) + 1, 4096):
            a, b = np.searchsorted(code, (start, start + 4096))
            has = np.zeros((len(sets), 4096), np.float32)
            has[row[a:b], code[a:b] - start] = 1
            shared += has @ has.T
    similar = 100 * shared >= percent * (sizes[:, None] + sizes - shared)
    similar &= np.arange(len(sets))[:, None] < np.arange(len(sets))
    if left.any() and not left.all():
        similar &= left[:, None] != left
    for i, j in zip(*np.nonzero(similar)):
        a, b = find(i), find(j)
        if a != b:
            root[max(a, b)] = min(a, b)
            yield i, j


def _verify(length: int, percent: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by([("group", "ascending"), ("first", "ascending"), ("second", "ascending")])
        ids = table.column("doc_id").to_numpy()
        cell = np.stack([table.column(c).to_numpy() for c in ("group", "first", "second")])
        left = table.column("block").to_numpy() == cell[1]
        cuts = [*np.flatnonzero(np.append(True, (cell[:, 1:] != cell[:, :-1]).any(0))).tolist(), len(ids)]
        sets: list[np.ndarray] = []
        for batch in table.select(["text"]).to_batches():
            for piece in pieces(iter([batch]), "text"):
                owners, hashes = shingles(words(piece.column("text"), AS_WRITTEN_LOWER), length)
                sets += np.split(hashes, np.searchsorted(owners, np.arange(1, piece.num_rows)))
        links = [(ids[s + i], ids[s + j]) for s, e in zip(cuts, cuts[1:]) for i, j in _connect(sets[s:e], left[s:e], percent)]
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return run


def near_duplicate_groups(docs: DataFrame, length: int = 3, percent: int = 90) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    ``docs`` needs ``doc_id`` (unique, not null) and ``text``.  Words are runs
    without ASCII white space, A-Z lower-cased.  Returns doc_id, n_shingles and
    component_id, the smallest document reachable by links.  A document with
    fewer words than ``length`` has all its words as one shingle; a null or
    empty text has none and is linked with nothing.  An empty table gives an
    empty result; other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    sketches = written(docs.mapInArrow(_sketch(length, percent), _SKETCH), "sketches")
    same_set = ["n_shingles", "high", "low"]
    sets = sketches.select("doc_id", *same_set)
    firsts = sets.where("n_shingles > 0").groupBy(*same_set).agg(F.min("doc_id").alias("first_id"))

    keyed = sketches.select("doc_id", F.explode("keys").alias("key"))
    shared = keyed.select(F.col("doc_id").alias("a"), F.min("doc_id").over(Window.partitionBy("key")).alias("b")).where("a <> b")
    candidates = components(shared.unionAll(sketches.select("doc_id", F.explode("near"))))

    members = firsts.join(candidates, F.col("first_id") == F.col("node")).select(F.col("first_id").alias("doc_id"), F.col("component").alias("group"))
    sizes = members.groupBy("group").count().where("count > 1")
    members = written(members.join(sizes, "group"), "members")
    blocks = F.ceil(F.col("count") / BLOCK).cast("int")
    cells = (
        members.withColumn("block", F.pmod(F.xxhash64("doc_id"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select("doc_id", "group", "block", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"))
    )
    groups = cells.count() // GROUP + 1
    verified = (
        cells.join(possible_matches(docs, "doc_id", members.select("doc_id")), "doc_id")
        .withColumn("bin", F.pmod(F.xxhash64("group", "first", "second"), F.lit(groups)))
        .groupBy("bin")
        .applyInArrow(_verify(length, percent), "a long, b long")
    )
    linked = components(verified).withColumnsRenamed({"node": "first_id"})
    classes = firsts.join(linked, "first_id", "left").select(*same_set, F.coalesce("component", "first_id").alias("class"))
    return sets.join(classes, same_set, "left").select("doc_id", "n_shingles", F.coalesce("class", "doc_id").alias("component_id"))


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: distinct three-word shingles, and its group at a similarity of 0.9 or more."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))
