"""Text quality as a short list of weighted rules.

Shallow decision trees over text statistics propose rules: every path from a
root is a conjunction of thresholds.  A logistic regression with a lasso
penalty weighs the rules and drops most of them.  What is left is compiled into
one Spark column expression, so scoring a corpus needs its statistics alone.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motionframe.llm.arrays import AS_WRITTEN, pieces, words
from motionframe.llm.tables import read_table, written

#: Labelled rows used for fitting, at most about this many, chosen by a hash of the id.
TRAINING_ROWS = 40_000
#: Tasks that share these few rows: fitting makes many passes, and each should be short.
FITTING_TASKS = 4

_CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "stop": b".,",
    "mark": b"!?#$%&*@~^=+<>\\/_",
    "bar": b"|\t;:",
    "bracket": b"(){}[]\"'-",
    "line": b"\n",
}
STATISTICS = [*_CLASSES, "word_length", "log_words", "same_as_last", "distinct", "top_word", "ends_line", "words_a_line"]


def _tables() -> list[np.ndarray]:
    found = []
    for members in _CLASSES.values():
        table = np.zeros(256, np.uint8)
        table[list(members)] = 1
        found.append(table)
    return found


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches, "text"):
        texts = piece.column("text").cast(pa.string()).fill_null("")
        n = len(texts)
        found = words(texts, AS_WRITTEN)
        sizes = np.array([len(t.as_buffer() or b"") for t in texts], np.int64)
        raw = np.frombuffer(b"".join(t.as_buffer() or b"" for t in texts), np.uint8)
        bounds = np.concatenate(([0], np.cumsum(sizes)))

        def per_text(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
            sums = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
            return np.diff(sums[at]).astype(float)

        marks = [per_text(table[raw], bounds) for table in _tables()]
        chars, count = np.maximum(sizes, 1), np.maximum(found.counts, 1)
        doc, hashes = found.documents(), found.hashes
        same = np.zeros(len(hashes), bool)
        same[1:] = (hashes[1:] == hashes[:-1]) & (doc[1:] == doc[:-1])
        order = np.lexsort((hashes, doc))
        new = np.ones(len(order), bool)
        new[1:] = (hashes[order[1:]] != hashes[order[:-1]]) | (doc[order[1:]] != doc[order[:-1]])
        runs = np.flatnonzero(new)
        most = np.zeros(n)
        np.maximum.at(most, doc[order[runs]], np.diff(np.append(runs, len(order))))
        lines = marks[-1] + 1
        ends = np.zeros(len(raw), bool)
        ends[:-1] = np.isin(raw[:-1], list(b".!?")) & (raw[1:] == 10)
        columns = [m / chars for m in marks] + [
            (sizes - found.counts) / count,
            np.log1p(found.counts),
            per_text(same, found.starts) / count,
            np.bincount(doc[order[runs]], minlength=n) / count,
            most / count,
            per_text(ends, bounds) / lines,
            count / lines,
        ]
        yield pa.RecordBatch.from_arrays([piece.column("doc_id"), *(pa.array(c.astype(float)) for c in columns)], names=["doc_id", *STATISTICS])


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and the statistics of each text; a null text counts as an empty one."""
    return docs.select("doc_id", "text").mapInArrow(_statistics, "doc_id long, " + ", ".join(f"{s} double" for s in STATISTICS))


@dataclass
class RuleEnsemble:
    """Rules, each a tuple of (statistic, is_above, threshold), with logistic weights."""

    intercept: float
    rules: list[tuple[tuple[tuple[str, bool, float], ...], float]]

    def score(self) -> Column:
        """Probability of good quality, over the columns of :func:`text_statistics`."""
        terms = [f"{self.intercept!r}D", *(f"if({_condition(rule)}, {weight!r}D, 0D)" for rule, weight in self.rules)]
        return F.expr(f"1 / (1 + exp(-({' + '.join(terms)})))")


def _condition(rule: tuple[tuple[str, bool, float], ...]) -> str:
    return " and ".join(f"{statistic} {'>' if above else '<='} {threshold!r}D" for statistic, above, threshold in rule)


def _paths(node, rule: tuple = ()) -> Iterator[tuple]:
    """All conjunctions on the way from a tree's root to its nodes."""
    if rule:
        yield rule
    if node.numDescendants():
        split = node.split()
        test = STATISTICS[split.featureIndex()], split.threshold()
        yield from _paths(node.leftChild(), (*rule, (test[0], False, test[1])))
        yield from _paths(node.rightChild(), (*rule, (test[0], True, test[1])))


def fit_rules(labelled: DataFrame, trees: int = 24, depth: int = 3, penalty: float = 0.002) -> RuleEnsemble:
    """Fit rules on statistics with a 0/1 ``label``; a single class, no rows, or no useful split give a constant."""
    # trees draw rows by their place, so equal rows must be dealt and ordered alike in every run
    labelled = labelled.select("label", *STATISTICS).repartition(FITTING_TASKS, *STATISTICS).sortWithinPartitions("label", *STATISTICS).cache()
    counts = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    good, rows = counts.get(1, 0), sum(counts.values())
    constant = RuleEnsemble(math.log((good + 1) / (rows - good + 1)), [])
    if len(counts) < 2:
        labelled.unpersist()
        return constant
    assembled = VectorAssembler(inputCols=STATISTICS, outputCol="features").transform(labelled)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=17, subsamplingRate=0.7, minInstancesPerNode=5).fit(assembled)
    rules = list(dict.fromkeys(rule for tree in forest._java_obj.trees() for rule in _paths(tree.rootNode())))
    if not rules:
        labelled.unpersist()
        return constant
    met = F.expr(f"array({', '.join(f'double({_condition(rule)})' for rule in rules)})")
    # rows that meet the same rules count as one with a weight, so each of the many passes is one short task
    patterns = assembled.groupBy("label", met.alias("met")).agg(F.count("*").cast("double").alias("weight")).coalesce(1).sortWithinPartitions("label", "met")
    patterns = patterns.select("label", "weight", array_to_vector("met").alias("features")).cache()
    fitted = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60, standardization=False, weightCol="weight").fit(patterns)
    patterns.unpersist()
    labelled.unpersist()
    return RuleEnsemble(float(fitted.intercept), [(rule, float(w)) for rule, w in zip(rules, fitted.coefficients) if w])


def held_out(doc_id: str = "doc_id") -> Column:
    """The third of all documents whose labels are never learned from."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score (0 to 1, higher is better) and predicted (1 from a score of 0.5) for every document.

    ``docs`` needs doc_id and text, ``labels`` doc_id and quality (0 or 1; null
    labels are ignored).  Only labels of documents that are not held out are
    learned from.  Null and empty texts are scored by their statistics, all
    zero; without labels every score is 0.5.  Other columns are ignored.
    """
    statistics = written(text_statistics(docs), "text-statistics")
    known = labels.where("quality in (0, 1)").where(~held_out()).select("doc_id", F.col("quality").cast("int").alias("label"))
    share = min(1.0, TRAINING_ROWS / max(1, known.count()))
    known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    rules = fit_rules(statistics.join(known, "doc_id"))
    scored = statistics.select("doc_id", held_out().alias("held_out"), rules.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    return score_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
