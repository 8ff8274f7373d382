"""Removal of repeated passages and lines, decontamination and near duplicates, against direct versions."""

from collections import defaultdict

import numpy as np
import pytest
from motionframe.llm.components import components
from motionframe.llm.decontamination import contamination
from motionframe.llm.line_dedup import remove_repeated_lines
from motionframe.llm.ngram_join import near_duplicate_groups, sketch_keys
from motionframe.llm.substring_dedup import remove_repeated_passages
from texts import lowered, passages, split, table


def test_repeated_word_windows_go(spark):
    rows, seen, expected = passages(), set(), {}
    for doc_id, text in rows:
        own = split(text)
        gone = [False] * len(own)
        for k in range(len(own) - 7):
            window = tuple(own[k : k + 8])
            if window in seen:
                gone[k : k + 8] = [True] * 8
            seen.add(window)
        expected[doc_id] = (len(own), sum(gone), " ".join(w for w, g in zip(own, gone) if not g))
    found = remove_repeated_passages(table(spark, rows), length=8)
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in found.collect()} == expected


def test_repeated_line_windows_go(spark):
    lines = [(i, t and t.replace(" ro", "\nro")) for i, t in passages(2)]
    seen, expected = set(), {}
    for doc_id, text in lines:
        own = [] if text is None else text.split("\n")
        gone = [False] * len(own)
        for k in range(len(own) - 2):
            if tuple(own[k : k + 3]) in seen:
                gone[k : k + 3] = [True] * 3
            seen.add(tuple(own[k : k + 3]))
        expected[doc_id] = (len(own), sum(gone), None if text is None else "\n".join(w for w, g in zip(own, gone) if not g))
    found = remove_repeated_lines(table(spark, lines).withColumnRenamed("n_words", "n_lines"))
    assert {r.doc_id: (r.n_lines, r.n_removed, r.text) for r in found.collect()} == expected
    assert sum(n for _, n, _ in expected.values()) > 100


def test_benchmark_windows_are_found(spark):
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    docs = passages(3)
    items = [(i, " ".join(split(docs[k][1])[3 : 3 + n]).upper()) for i, (k, n) in enumerate([(9, 13), (12, 30), (20, 5), (21, 1), (30, 14), (12, 30)])]
    items += [(90, None), (91, ""), (92, "never seen anywhere")]
    windows, expected = defaultdict(set), {}
    for item, text in items:
        own = split(lowered(text), pattern)
        for k in range(max(1, len(own) - 12) if own else 0):
            windows[tuple(own[k : k + 13])].add(str(item))
    for doc_id, text in docs:
        own = split(lowered(text), pattern)
        hit, names = [0] * len(own), set()
        for n in range(1, 14):
            for k in range(len(own) - n + 1):
                if found := windows.get(tuple(own[k : k + n])):
                    names |= found
                    hit[k : k + n] = [1] * n
        expected[doc_id] = (len(own), sum(hit), sorted(names), sum(hit) > 0 and 20 * sum(hit) >= len(own))
    found = contamination(table(spark, docs), spark.createDataFrame(items, "item_id long, text string"))
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in found.collect()} == expected


def test_a_phrase_of_many_items_and_documents(spark):
    """Only whole windows count, however many texts share the phrase inside them."""
    phrase = "which of the following is true about the famous number"
    items = [(k, f"{phrase} {k} and then some more words of item {k}") for k in range(300)]
    docs = [(k, f"{phrase} x{k} and other words that no item has at all") for k in range(300)] + [(1000, f"So {items[7][1]}!"), (1001, "a " + phrase)]
    found = contamination(table(spark, docs), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r.doc_id: (r.n_hit, r["items"]) for r in found if r.n_hit} == {1000: (19, ["7"])}


@pytest.mark.parametrize(("length", "percent"), [(3, 90), (5, 80)])
def test_similar_documents_are_grouped(spark, length, percent):
    rows = []
    for doc_id, text in passages(4, 120):
        own = split(text)
        rows.append((doc_id, text))
        for k in (1, 2, 3):  # near copies with a few words changed
            changed = [w + "x" if (n * 7 + k) % 61 == 0 else w for n, w in enumerate(own)]
            rows.append((doc_id + 1000 * k, " ".join(changed).upper()))
    sets = {}
    for doc_id, text in rows:
        own = split(lowered(text))
        sets[doc_id] = {tuple(own[k : k + length]) for k in range(max(1, len(own) - length + 1))} if own else set()
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    found = near_duplicate_groups(table(spark, rows), length, percent)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("percent", [80, 90])
@pytest.mark.parametrize("size", [5, 8, 10, 20, 60, 150])
def test_similar_sets_share_a_key(percent, size):
    """Random pairs exactly at the threshold, or as near above it as their size allows."""
    draw = np.random.default_rng(size)
    pairs, apart = 20_000 * 10 // (size + 10), size * (100 - percent) // 100
    values = np.sort(draw.integers(0, 1 << 63, (pairs, size)).astype(np.uint64), axis=1)
    smaller = np.sort(draw.permuted(values, axis=1)[:, apart:], axis=1)  # similar by 1 - apart / size
    sizes = np.tile([size, size - apart], pairs)
    owners = np.repeat(np.arange(2 * pairs), sizes)
    hashes = np.concatenate([x for pair in zip(values, smaller) for x in pair])
    doc, keys = sketch_keys(owners, hashes, sizes, percent)
    own = np.unique(np.stack([doc.astype(np.uint64) // np.uint64(2), keys, doc.astype(np.uint64) % np.uint64(2)]), axis=1)
    both = (own[:2, 1:] == own[:2, :-1]).all(0)
    assert len(np.unique(own[0, 1:][both])) == pairs


def test_components_of_a_long_path(spark):
    path = [(k, k + 1) for k in range(40)] + [(50, 50), (60, 61), (61, 60)]
    found = {r.node: r.component for r in components(spark.createDataFrame(path, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 60: 60, 61: 60}


def test_empty_tables(spark):
    none = table(spark, [])
    items = spark.createDataFrame([], "item_id long, text string")
    for found in (remove_repeated_passages(none), remove_repeated_lines(none), near_duplicate_groups(none), contamination(none, items)):
        assert found.count() == 0
    assert contamination(table(spark, [(1, "a b")]), items).first().contaminated is False
