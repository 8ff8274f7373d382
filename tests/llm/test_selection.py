"""Mixing, quality rules and vector search."""

import math
from collections import Counter

import numpy as np
from motionframe.llm.mixing import mixture
from motionframe.llm.quality import STATISTICS, fit_rules, score_quality
from motionframe.llm.vector_search import nearest
from pyspark.sql import functions as F


def test_mixture_meets_weights_and_passes_shortages_to_siblings(spark):
    rows = []
    for domain, lang, source, docs in [("a", "en", "x", 40), ("a", "en", "y", 2), ("a", "de", "x", 40), ("b", "en", "x", 40), ("b", None, "z", 3)]:
        rows += [(len(rows) + k, " ".join(["w"] * 10), domain, lang, source, "old") for k in range(docs)]
    rows += [(900, None, "a", "en", "x", "old"), (901, " ", "a", "en", "x", "old")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string, lang string, source string, mix_extra string")
    levels = {c: F.col(c) for c in ("domain", "lang", "source")}
    found = mixture(docs, levels, {"domain": {"a": 3.0}, "lang": {"de": 0.0}}, share=0.4, epochs=2, seed=3).collect()
    taken = Counter()
    for r in found:
        taken[r.domain, r.lang, r.source] += r.mix_tokens * r.mix_epochs + r.mix_extra
    # 500 tokens: 375 for a, all in English, where y can give two epochs of its 20; 125 for b, of which 60 at most without a language
    assert taken == {("a", "en", "x"): 335, ("a", "en", "y"): 40, ("b", "en", "x"): 65, ("b", None, "z"): 60}
    assert max(Counter(r.doc_id for r in found).values()) == 1
    assert mixture(docs.where("false"), levels, {}).count() == 0


def test_mixture_with_unnamed_languages_and_any_columns(spark):
    names = ["place", "slice", "rest", "whole", "end", "end_slice", "end_tokens", "tokens", "upto", "needed", "budget", "total"]
    rows = [(k, "w " * 10, "en" if k < 50 else None if k < 100 else "xx", *(f"{n}{k}" for n in names)) for k in range(150)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, " + ", ".join(f"{n} string" for n in names))
    found = mixture(docs, {"lang": F.col("lang")}, {"lang": {"en": 0.8, None: 0.1}}, share=0.2, seed=1).collect()
    taken = Counter()
    for r in found:
        taken[r.lang] += r.mix_tokens * r.mix_epochs + r.mix_extra
        assert [r[n] for n in names] == [f"{n}{r.doc_id}" for n in names]
    assert taken == {"en": 240, None: 30, "xx": 30}


def test_quality_rules_separate_held_out_texts(spark):
    rows = []
    for k in range(600):
        words = [f"word{(k * 31 + n * n) % 97}" for n in range(20 + k % 50)]
        rows.append((k, " ".join(words) + "." if k % 3 else " ".join(w.upper() + "!!" for w in words), int(k % 3 > 0)))
    rows += [(900, None, None), (901, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    found = score_quality(docs.drop("quality"), docs.select("doc_id", "quality")).join(docs, "doc_id").collect()
    assert len(found) == 602 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found)
    judged = [r.predicted == r.quality for r in found if r.held_out and r.quality is not None]
    assert len(judged) > 100 and np.mean(judged) > 0.98
    unlabelled = score_quality(docs.drop("quality"), docs.select("doc_id", "quality").where("false"))
    assert {r.score for r in unlabelled.collect()} == {0.5}


def test_nearest_vectors(spark):
    draw = np.random.default_rng(1)
    points = draw.normal(size=(900, 16))
    points[5] = points[6] = points[7]
    rows = [(k, p.tolist()) for k, p in enumerate(points)]
    odd = [(1000, None), (1001, [0.0] * 16), (1002, [math.nan] * 16), (1003, [None] * 16), (1004, [1.0]), (1005, [math.inf] * 16)]
    found = nearest(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), "vec_id % 10 = 0 or vec_id = 6", k=5).collect()
    hits = total = 0
    for q in [6, *range(0, 900, 10)]:
        distance = np.sqrt(((points - points[q]) ** 2).sum(1))
        distance[q] = np.inf
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in own] == [1, 2, 3, 4, 5] and all(math.isclose(r.score, distance[r.vec_id], abs_tol=1e-12) for r in own)
        hits += len({r.vec_id for r in own} & set(np.lexsort((np.arange(900), distance))[:5].tolist()))
        total += 5
    assert hits / total > 0.9
    assert [r.vec_id for r in sorted((r for r in found if r.query_id == 6), key=lambda r: r.rank)][:2] == [5, 7]
    few = spark.createDataFrame(rows[:3], "vec_id long, embedding array<double>")
    assert nearest(few, "vec_id = 0").count() == 2
    assert nearest(few.where("false"), "vec_id = 0").count() == 0


def test_rules_do_not_depend_on_the_order_of_rows(spark):
    numbers = spark.range(600).select(
        "id", (F.col("id") % 7 < 3).cast("int").alias("label"), *(F.expr(f"(id * {k + 3}) % 11 / 11D + if(id % 7 < 3, 0.2D, 0D)").alias(s) for k, s in enumerate(STATISTICS))
    )
    first, second = (fit_rules(numbers.repartition(n).sortWithinPartitions(order)) for n, order in ((1, F.asc("id")), (7, F.desc("id"))))
    assert first.rules and first == second
