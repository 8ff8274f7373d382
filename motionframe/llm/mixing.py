"""A training mixture with target weights over a tree of sources.

The token budget flows down the tree (domain, language, source): each node
splits what it gets among its children by weight.  A child that cannot use its
share, even when its documents are repeated for the allowed number of epochs,
takes what it can, and its siblings share the rest by weight.  Only what all
siblings together cannot use goes to the relatives further up.

Every leaf then reads its documents epoch by epoch, each epoch in its own
seeded order, and stops at its number of tokens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motionframe.llm.tables import read_table, written

#: A table of leaves up to this length is sent to every task; a longer one is joined by shuffling.
FEW_LEAVES = 100_000
#: Slices of an epoch's order whose token sums locate the end of the last epoch.
SLICES = 1 << 16


def word_count(text: Column) -> Column:
    """Words without ASCII white space in them; none in a null text."""
    parts = F.split(text, r"[\x20\x09-\x0D]+")
    edges = F.when(text.rlike(r"^[\x20\x09-\x0D]"), 1).otherwise(0) + F.when(text.rlike(r"[\x20\x09-\x0D]\z"), 1).otherwise(0)
    return F.when(text.isNull() | ~text.rlike(r"[^\x20\x09-\x0D]"), 0).otherwise(F.size(parts) - edges).cast("long")


def _weight(level: str, weights: dict[str, dict[str | None, float]]) -> Column:
    given = weights.get(level)
    if not given:
        return F.lit(1.0)
    other = F.lit(float(given.get(None, 1.0)))
    named = [F.lit(x) for name, weight in given.items() if name is not None for x in (name, float(weight))]
    return F.coalesce(F.element_at(F.create_map(*named), F.col(level)), other) if named else other


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: dict[str, dict[str | None, float]], budget: Column, epochs: int) -> DataFrame:
    """Add ``budget``, the tokens that each leaf contributes, to a table of leaves with their ``tokens``.

    ``budget`` may refer to ``total``, the tokens of all leaves.  A weight of 0 excludes a node.
    """
    usable = F.lit(True)
    for level in levels:
        usable &= _weight(level, weights) > 0
    leaves = leaves.withColumn("room", F.when(usable, F.col("tokens") * epochs).otherwise(0).cast("double"))
    parents = leaves.agg(F.sum("tokens").alias("total"), F.sum("room").alias("room")).select(F.least(budget, "room").alias("granted"))
    for depth, level in enumerate(levels):
        above = levels[:depth]
        nodes = leaves.groupBy(*above, level).agg(F.sum("room").alias("room")).where("room > 0").withColumn("weight", _weight(level, weights))
        nodes = nodes.join(parents, above) if above else nodes.join(parents)
        siblings = Window.partitionBy(*above) if above else Window.partitionBy(F.lit(0))
        by_need = siblings.orderBy(F.col("room") / F.col("weight"), level)
        # what each unit of weight gets if all siblings before this one are full
        rate = (F.col("granted") - F.coalesce(F.sum("room").over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))) / F.sum("weight").over(
            by_need.rowsBetween(0, Window.unboundedFollowing)
        )
        nodes = nodes.withColumn("rate", rate).withColumn("full", F.col("room") <= F.col("rate") * F.col("weight"))
        share = F.max(F.when(~F.col("full"), F.col("rate"))).over(siblings) * F.col("weight")
        parents = nodes.select(*above, level, F.when(F.col("full"), F.col("room")).otherwise(F.least("room", share)).alias("granted"))
    return leaves.drop("room").join(parents, levels, "left").withColumn("budget", F.coalesce(F.floor(F.col("granted") + 1e-6), F.lit(0)).cast("long")).drop("granted")


def mixture(
    docs: DataFrame,
    levels: dict[str, Column],
    weights: dict[str, dict[str | None, float]],
    share: float = 1.0,
    epochs: int = 4,
    seed: int = 0,
) -> DataFrame:
    """The documents of a mixture of ``share`` times the tokens of ``docs``.

    ``levels`` names the levels of the tree from the top and gives their
    values as string columns over ``docs``; a null value counts as an empty
    name.  ``weights`` gives target weights by level and name.  The weight under
    ``None`` is that of each name without one, 1 if it is absent.  Tokens are words.  Returns all columns of ``docs`` and:

    - mix_tokens: tokens in the document
    - mix_epochs: how often it is read as a whole
    - mix_extra: tokens read from its start once more, at the end of the leaf's last epoch

    Documents that contribute nothing are absent: those without words, and
    those of leaves without a budget.  ``doc_id`` must be unique and not null;
    columns of ``docs`` with one of these names are replaced.
    """
    names = list(levels)
    keys = [f"__{n}" for n in names]
    docs = docs.drop("mix_tokens", "mix_epochs", "mix_extra")
    keyed = docs.withColumns({k: F.coalesce(levels[n].cast("string"), F.lit("")) for k, n in zip(keys, names)})
    slim = written(keyed.select("doc_id", *keys, word_count(F.col("text")).alias("mix_tokens")).where("mix_tokens > 0"), "document-tokens")

    leaves = slim.groupBy(*keys).agg(F.sum("mix_tokens").alias("tokens"))
    budgets = leaf_budgets(leaves, keys, {f"__{n}": w for n, w in weights.items()}, F.col("total") * share, epochs).where("budget > 0")
    budgets = written(
        budgets.withColumn("whole", F.expr("budget div tokens")).withColumn("rest", F.expr("budget % tokens")).select(*keys, "whole", "rest"), "leaf-budgets"
    )
    to_all = F.broadcast if budgets.count() <= FEW_LEAVES else lambda leaf_table: leaf_table

    order = F.xxhash64(F.col("doc_id"), F.lit(seed), F.col("whole"))
    slice_of = F.expr(f"pmod(place, {SLICES})")
    last = slim.join(to_all(budgets), keys).withColumn("place", order).withColumn("slice", slice_of)
    leaf = Window.partitionBy(*keys)
    upto = F.sum("tokens").over(leaf.orderBy("slice"))
    ends = (
        last.groupBy(*keys, "slice", "rest")
        .agg(F.sum("mix_tokens").alias("tokens"))
        .withColumn("upto", upto)
        .where("upto >= rest and upto - tokens < rest")
        .select(*keys, F.col("slice").alias("end_slice"), (F.col("rest") - F.col("upto") + F.col("tokens")).alias("needed"))
    )
    inside = last.join(to_all(ends), keys).where("slice = end_slice").withColumn("upto", F.sum("mix_tokens").over(leaf.orderBy("place", "doc_id")))
    cut = inside.where("upto >= needed and upto - mix_tokens < needed").select(
        *keys, "end_slice", F.struct("place", "doc_id").alias("end"), (F.col("needed") - F.col("upto") + F.col("mix_tokens")).alias("end_tokens")
    )
    # from here on, columns of docs are around, which may have any name
    plan = budgets.join(cut, keys, "left").select(*keys, F.struct("whole", "end_slice", "end", "end_tokens").alias("__mix_plan"))
    whole, end_slice, end, end_tokens = (F.col(f"__mix_plan.{c}") for c in ("whole", "end_slice", "end", "end_tokens"))
    place = F.xxhash64(F.col("doc_id"), F.lit(seed), whole)
    here, in_slice = F.struct(place, F.col("doc_id")), F.pmod(place, F.lit(SLICES))
    earlier = (in_slice < end_slice) | ((in_slice == end_slice) & (here < end))
    extra = F.when(end.isNull(), 0).when(earlier, F.col("mix_tokens")).when(here == end, end_tokens).otherwise(0)
    return (
        keyed.withColumn("mix_tokens", word_count(F.col("text")))
        .where("mix_tokens > 0")
        .join(to_all(plan), keys)
        .select(*(f"`{c}`" for c in docs.columns), "mix_tokens", whole.alias("mix_epochs"), extra.cast("long").alias("mix_extra"))
        .where("mix_epochs > 0 or mix_extra > 0")
    )


#: Long texts and short ones are the two domains of the corpus.
LONG_TEXT = 4000
WEIGHTS = {
    "domain": {"long": 0.6, "short": 0.4},
    "lang": {"en": 0.5, "de": 0.2, "fr": 0.2, "es": 0.1, None: 0.02},
}


def corpus_mixture(docs: DataFrame) -> DataFrame:
    """The standard mixture: long and short texts, then languages by weight, then sources alike."""
    domain = F.when(F.length("text") >= LONG_TEXT, "long").otherwise("short")
    return mixture(docs, {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}, WEIGHTS)


def mixture_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents of the standard mixture, with how often and how far each is read."""
    return corpus_mixture(read_table(spark, tables_dir, "documents")).drop("text")
