"""Membership proofs against a tree built directly."""

import hashlib

import pytest
from motionframe.llm import manifest
from motionframe.llm.manifest import leaf_hash, membership_proofs, missing_nodes


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(leaves):
    """The root, and for every leaf the hashes beside its path."""
    beside, groups, nodes = [[] for _ in leaves], [[k] for k in range(len(leaves))], leaves
    while len(nodes) > 1:
        for first in range(0, len(nodes), 3):
            for k in range(first, min(first + 3, len(nodes))):
                for leaf in groups[k]:
                    beside[leaf] += nodes[first:k] + nodes[k + 1 : first + 3]
        groups = [sum(groups[k : k + 3], []) for k in range(0, len(nodes), 3)]
        nodes = [digest("".join(nodes[k : k + 3])) for k in range(0, len(nodes), 3)]
    return nodes[0], beside


def expected(rows):
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    sources = sorted({s for _, s, _ in rows}, key=lambda s: (s is not None, (s or "").encode()))
    own = {s: sorted((r for r in rows if r[1] == s), key=lambda r: r[0]) for s in sources}
    leaves = {s: [digest("".join(map(field, r))) for r in own[s]] for s in sources}
    trees = {s: tree(leaves[s]) for s in sources}
    root, above = tree([trees[s][0] for s in sources])
    return {
        r[0]: (leaf, trees[s][0], root, "".join(beside + above[k]))
        for k, s in enumerate(sources)
        for r, leaf, beside in zip(own[s], leaves[s], trees[s][1])
    }


@pytest.mark.parametrize(("partition", "climb"), [(1 << 14, 9), (1 << 4, 2)])
def test_proofs_equal_a_tree_built_directly(spark, monkeypatch, partition, climb):
    monkeypatch.setattr(manifest, "PARTITION", partition)
    monkeypatch.setattr(manifest, "CLIMB", climb)
    monkeypatch.setattr(manifest, "SPAN", 3**climb)
    names = ["hot"] * 20 + [None, "", "é", "z", "Z", "two words"]
    rows = [(k * 7 % 1009 - 300, names[k % 26] if k > 3 else f"single {k}", None if k % 11 == 0 else f"téxt\n{k}") for k in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(5)
    altered = leaf_hash("doc_id", "source", docs.text.substr(2, 99))
    found = membership_proofs(docs.select("*", leaf_hash("doc_id", "source", "text").alias("leaf"), altered.alias("claimed"))).collect()
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof) for r in found} == expected(rows)
    texts = {r[0]: r[2] for r in rows}
    assert len(found) == 900 and all((r.folded_root == r.root) == (texts[r.doc_id] is None) for r in found)


def test_missing_nodes_are_the_fewest():
    assert missing_nodes(1, [0]) == []
    assert missing_nodes(9, range(9)) == []
    assert missing_nodes(10, [0]) == [(0, 1), (0, 2), (1, 1), (1, 2), (2, 1)]
    assert missing_nodes(10, [0, 1, 4]) == [(0, 2), (0, 3), (0, 5), (1, 2), (2, 1)]


def test_few_rows(spark):
    docs = spark.createDataFrame([(5, None, None)], "doc_id long, source string, text string")
    leaves = docs.select("*", leaf_hash("doc_id", "source", "text").alias("leaf"), leaf_hash("doc_id", "source", "text").alias("claimed"))
    only = membership_proofs(leaves).first()
    assert (only.subroot, only.root, only.folded_root, only.proof) == (digest("1:5--"),) * 3 + ("",)
    assert membership_proofs(leaves.where("false")).count() == 0
