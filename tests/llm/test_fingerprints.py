"""Fingerprints against signatures found word by word."""

import math

import pyarrow as pa
from motionframe.llm.arrays import ALPHANUMERIC, words
from motionframe.llm.fingerprints import COMMON_WORDS, alike_documents, fingerprinted, likeness
from pyspark.sql import functions as F
from texts import lowered, passages, split, table

PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def spots(text):
    """Signatures as tuples of words."""
    own = split(lowered(text), PATTERN)
    chosen = [int(h) % 8 == 0 for h in words(pa.array([text or ""]), ALPHANUMERIC).hashes]
    out = {("", *(own[k] if k < len(own) else own[-1] for k in range(2)))} if own else set()
    for k, word in enumerate(own):
        following = [w for w in own[k + 1 :] if w not in COMMON_WORDS][:2]
        if (word in COMMON_WORDS or chosen[k]) and len(following) == 2:
            out.add((word, *following))
    return out


def made_up():
    """Passages with common words between others, and near copies."""
    rows = []
    for doc_id, text in passages(6, 90):
        own = [w for n, word in enumerate((text or "").split(" ")) for w in ((["the", "und", "la"][n % 3], word) if n % 4 == 1 else (word,))]
        rows.append((doc_id, None if text is None else " ".join(own)))
        rows.append((doc_id + 1000, " ".join(w + "x" if n % 83 == 5 else w for n, w in enumerate(own))))
    return rows


def test_fingerprints_and_their_likeness(spark):
    rows = made_up()
    sets = {doc_id: spots(text) for doc_id, text in rows}
    prints = fingerprinted(table(spark, rows), "text").withColumnRenamed("text", "fingerprint")
    found = {r.doc_id: r for r in prints.collect()}
    assert {i: len(r.fingerprint) for i, r in found.items()} == {i: len(s) for i, s in sets.items()}
    assert {r.n_words for r in found.values()} == {"extra"}

    other = prints.select((F.col("doc_id") - 1000).alias("doc_id"), F.col("fingerprint").alias("other"))
    share = lambda a, b: len(a & b) / len(a | b) if a | b else 1.0
    for r in prints.join(other, "doc_id").select("doc_id", likeness("fingerprint", "other").alias("near"), likeness("fingerprint", "other", 0.9).alias("high")).collect():
        exact = share(sets[r.doc_id], sets[r.doc_id + 1000])
        assert math.isclose(r.near, exact) and (r.high == r.near or exact < 0.9)

    first = {}
    for i in sorted(sets):
        first.setdefault(frozenset(sets[i]), i)
    asks = {s for s in first if any(i % 3 == 0 and sets[i] == s for i in sets)}
    expected = {(first[a], first[b]) for a in asks for b in first if a != b and a and b and share(a, b) >= 0.8}
    pairs = alike_documents(prints, "doc_id % 3 = 0").collect()
    assert {(r.query_id, r.doc_id) for r in pairs} == expected and len(pairs) == len(expected) > 20


def test_no_rows(spark):
    none = fingerprinted(table(spark, []), "text").withColumnRenamed("text", "fingerprint")
    assert none.count() == 0 and alike_documents(none, "true").count() == 0
