"""A Merkle manifest of a dataset, and proofs that single rows belong to it.

Every row is a leaf, every source a tree over its rows in order of doc_id, and
one more tree joins the sources.  A node is the hash of up to ``FAN`` nodes in a
row below it.  Whoever knows the root can check any row with the hashes beside
its path.

Proofs for many rows share most of these hashes.  Rows are therefore proved by
partition of the ordered leaves: each partition works out which nodes it can't
derive from its own leaves (few, along its two edges), fetches these once from
the stored nodes, derives the shared interiors and writes every row's own proof.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motionframe.llm.tables import possible_matches, written

#: Nodes that are hashed into one.
FAN = 3
#: Levels built at once, and the leaves below one node of the last of them.
CLIMB = 9
SPAN = FAN**CLIMB
#: Leaves proved together, a power of two.
PARTITION = 1 << 14
#: The tree over the sources.  Trees of sources are named '' (null) or '+' and the source.
TOP = "*"

_NODES = "tree string, level int, pos long, hash string"
_PROOFS = "doc_id long, leaf string, subroot string, root string, proof string, folded_root string"


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_hash(*columns: str | Column) -> Column:
    """SHA-256 of a row: each value as its length in bytes, a colon and the value; ``-`` for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _height(size: int) -> int:
    """Levels above the leaves of a tree of ``size`` leaves."""
    levels = 0
    while size > 1:
        size, levels = -(-size // FAN), levels + 1
    return levels


def _width(size: int, level: int) -> int:
    return -(-size // FAN**level)


def _run(pos: int, width: int) -> range:
    """The nodes that are hashed together with node ``pos``, itself included."""
    first = pos - pos % FAN
    return range(first, min(first + FAN, width))


def _placed(rows: DataFrame, order: list[str], name: str) -> DataFrame:
    """``rows`` with ``part`` (neighbours in order, bounded in number), ``pos`` within their tree and its ``size``.

    Rows are sorted by range, so no tree gathers in one task; positions follow
    from the counts of the partitions before.
    """
    rows = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    # the identifier counts the rows of a partition and holds the partition's number above 33 bits
    rows = written(rows.withColumn("at", F.monotonically_increasing_id()).withColumn("part", F.expr(f"at div {PARTITION}")), name)
    spans = rows.groupBy("part", "tree").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    spans = spans.select("part", "tree", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return rows.join(spans, ["part", "tree"]).withColumn("pos", F.col("at") + F.col("shift")).drop("at", "shift")


def _climb(level: int):
    """Nodes of the next ``CLIMB`` levels above runs of neighbouring nodes."""

    def run(table: pa.Table) -> pa.Table:
        below: dict[tuple[str, int], list[str]] = {}
        sizes = {}
        table = table.sort_by([("tree", "ascending"), ("pos", "ascending")])
        for tree, pos, size, node in zip(*(table.column(c).to_pylist() for c in ("tree", "pos", "size", "hash"))):
            below.setdefault((tree, pos // SPAN), []).append(node)
            sizes[tree] = size
        out = []
        for (tree, block), nodes in below.items():
            first = block * SPAN
            for up in range(1, min(CLIMB, _height(_width(sizes[tree], level))) + 1):
                nodes = [_digest("".join(nodes[k : k + FAN])) for k in range(0, len(nodes), FAN)]
                first //= FAN
                out += [(tree, level + up, first + k, node) for k, node in enumerate(nodes)]
        trees, levels, places, hashes = zip(*out) if out else ((), (), (), ())
        return pa.table([pa.array(trees, pa.string()), pa.array(levels, pa.int32()), pa.array(places, pa.int64()), pa.array(hashes, pa.string())], names=["tree", "level", "pos", "hash"])

    return run


def _grown(leaves: DataFrame, name: str) -> DataFrame:
    """All nodes of the trees over ``leaves`` (tree, pos, size, leaf), the leaves at level 0."""
    nodes = leaves.select("tree", F.lit(0).alias("level"), "pos", F.col("leaf").alias("hash"))
    count, largest = leaves.agg(F.count("*"), F.max("size")).first()
    level, low = 0, leaves.select("tree", "pos", "size", F.col("leaf").alias("hash"))
    while largest and _width(largest, level) > 1:
        bins = F.pmod(F.xxhash64("tree", F.expr(f"pos div {SPAN}")), F.lit(count // SPAN**(level // CLIMB + 1) + 1))
        above = written(low.withColumn("bin", bins).groupBy("bin").applyInArrow(_climb(level), _NODES), name)
        nodes = nodes.unionAll(above)
        level += CLIMB
        if _width(largest, level) > 1:
            sizes = leaves.where("pos = 0").select("tree", "size")
            low = above.where(F.col("level") == level).join(sizes, "tree").select("tree", "pos", "size", "hash")
    return nodes


def _roots(nodes: DataFrame) -> DataFrame:
    """The highest node of every tree."""
    return nodes.where("pos = 0").groupBy("tree").agg(F.max_by("hash", "level").alias("leaf"))


def missing_nodes(size: int, known: Iterator[int]) -> list[tuple[int, int]]:
    """The fewest (level, pos) that, with the leaves ``known``, give every node on their paths to the root."""
    own, out = sorted(set(known)), []
    for level in range(_height(size)):
        have, width = set(own), _width(size, level)
        above = sorted({pos // FAN for pos in own})
        out += [(level, pos) for parent in above for pos in _run(parent * FAN, width) if pos not in have]
        own = above
    return out


def _ask(table: pa.Table) -> pa.Table:
    """Missing nodes of one partition, over the trees of its sources and the tree above them."""
    part = table.column("part")[0].as_py()
    out, sources, places = [], 0, []
    for tree, first, last, size, place, sources in zip(*(table.column(c).to_pylist() for c in ("tree", "first", "last", "size", "place", "sources"))):
        out += [(tree, *node) for node in missing_nodes(size, range(first, last + 1))]
        places.append(place)
    # subroots are derived, so they count as known
    out += [(TOP, *node) for node in missing_nodes(sources, places)]
    trees, levels, positions = zip(*out) if out else ((), (), ())
    return pa.table(
        [pa.array([part] * len(out), pa.int64()), pa.array(trees, pa.string()), pa.array(levels, pa.int32()), pa.array(positions, pa.int64())],
        names=["part", "tree", "level", "pos"],
    )


def _derive(size: int, known: dict[tuple[int, int], str], own: list[int]) -> list[dict[int, tuple[int, list[str]]]]:
    """Complete ``known`` along the paths of the leaves ``own``.

    Returns for each level the place of every such node in its run, and the run.
    """
    paths = []
    for level in range(_height(size)):
        width, steps, above = _width(size, level), {}, []
        for parent in dict.fromkeys(pos // FAN for pos in own):
            run = [known[level, pos] for pos in _run(parent * FAN, width)]
            known[level + 1, parent] = _digest("".join(run))
            above.append(parent)
            steps.update((parent * FAN + k, (k, run)) for k in range(len(run)))
        paths.append(steps)
        own = above
    return paths


def _fold(node: str, pos: int, paths: list) -> str:
    """The root that follows from ``node`` at leaf ``pos`` and the hashes beside its path."""
    for steps in paths:
        place, run = steps[pos]
        node = _digest("".join([*run[:place], node, *run[place + 1 :]]))
        pos //= FAN
    return node


def _beside(pos: int, paths: list) -> str:
    """The hashes beside the path from leaf ``pos``, lowest first."""
    out = []
    for steps in paths:
        place, run = steps[pos]
        out += run[:place] + run[place + 1 :]
        pos //= FAN
    return "".join(out)


def _prove(leaves: pa.Table, fetched: pa.Table) -> pa.Table:
    known: dict[str, dict] = {TOP: {}}
    for tree, level, pos, node in zip(*(fetched.column(c).to_pylist() for c in ("tree", "level", "pos", "hash"))):
        known.setdefault(tree, {})[level, pos] = node
    trees: dict[str, dict] = {}
    rows = list(zip(*(leaves.column(c).to_pylist() for c in ("tree", "pos", "size", "place", "sources", "doc_id", "leaf", "claimed"))))
    for tree, pos, size, place, sources, _, leaf, _ in rows:
        known.setdefault(tree, {})[0, pos] = leaf
        trees.setdefault(tree, {"size": size, "place": place, "own": []})["own"].append(pos)
    # one derivation serves all rows of the partition
    for tree, about in trees.items():
        about["paths"] = _derive(about["size"], known[tree], about["own"])
        about["subroot"] = known[TOP][0, about["place"]] = known[tree][_height(about["size"]), 0]
    top = _derive(sources, known[TOP], [about["place"] for about in trees.values()])
    root = known[TOP][_height(sources), 0]
    out = []
    for about in trees.values():
        about["above"] = _beside(about["place"], top)
    for tree, pos, _, place, _, doc_id, leaf, claimed in rows:
        about = trees[tree]
        folded = _fold(_fold(claimed, pos, about["paths"]), place, top)
        out.append((doc_id, leaf, about["subroot"], root, _beside(pos, about["paths"]) + about["above"], folded))
    kinds = [pa.int64(), *[pa.string()] * 5]
    return pa.table([pa.array(c, kind) for c, kind in zip(zip(*out), kinds)], names=["doc_id", "leaf", "subroot", "root", "proof", "folded_root"])


def membership_proofs(leaves: DataFrame) -> DataFrame:
    """Prove for every row that it belongs to the dataset of all rows, and check a copy of it.

    ``leaves`` needs ``doc_id`` (an integer), ``source``, ``leaf`` (see
    :func:`leaf_hash`) and ``claimed``, the leaf hash of the copy.  Returns
    doc_id, leaf, subroot (of its source), root, proof (the hashes beside its
    path, lowest first, joined) and folded_root: what the root would be with the
    copy in the row's place, so it equals root only for a true copy.

    Sources stand in the order of their UTF-8 bytes, null first; rows in that of
    doc_id, repeated ones in that of their hash.  A dataset of one row has its
    leaf as root and an empty proof.  Other columns are ignored.
    """
    tree = F.coalesce(F.concat(F.lit("+"), F.col("source").cast("string")), F.lit(""))
    # sorting by range reads its input twice, so texts are hashed before
    leaves = written(leaves.select(tree.alias("tree"), F.col("doc_id").cast("long"), "leaf", "claimed"), "hashed-leaves")
    rows = _placed(leaves, ["doc_id", "leaf", "claimed"], "ordered-leaves")
    sources = rows.where("pos = 0").select("tree", F.lit(TOP).alias("top"))
    sources = _placed(sources.select(F.col("top").alias("tree"), F.col("tree").alias("name")), ["name"], "ordered-sources")
    sources = sources.select(F.col("name").alias("tree"), F.col("pos").alias("place"), F.col("size").alias("sources"))
    rows = written(rows.join(sources, "tree"), "leaves")

    nodes = _grown(rows, "nodes")
    subroots = written(_roots(nodes).join(sources, "tree").select(F.lit(TOP).alias("tree"), F.col("place").alias("pos"), F.col("sources").alias("size"), "leaf"), "subroots")
    nodes = nodes.unionAll(_grown(subroots, "top-nodes"))

    spans = rows.groupBy("part", "tree", "size", "place", "sources").agg(F.min("pos").alias("first"), F.max("pos").alias("last"))
    wanted = written(spans.groupBy("part").applyInArrow(_ask, "part long, tree string, level int, pos long"), "missing-nodes")
    node = F.struct("tree", "level", "pos")
    fetched = possible_matches(nodes.withColumn("node", node), "node", wanted.select(node)).drop("node").join(wanted, ["tree", "level", "pos"])
    return rows.groupBy("part").cogroup(written(fetched, "fetched-nodes").groupBy("part")).applyInArrow(_prove, _PROOFS)
