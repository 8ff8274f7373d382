"""Fingerprints of documents from the words that follow common ones.

Common words such as articles are spread evenly over running text and rare in
menus and boilerplate.  Each occurrence is an anchor: it and the next content
words after it make one signature, and a document's fingerprint is the set of
its signatures.  An edit changes only the signatures around it, so documents
are as alike as their sets.

Every text has a fingerprint: its first words count as one signature, and one
word in eight, chosen by its hash, is an anchor too, which serves lists and
languages without listed words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from motionframe.llm.arrays import ALPHANUMERIC, Words, lists, mix, pieces, rolling, words
from motionframe.llm.tables import written
from motionframe.session import ship_package

#: Common words of English, German, French, Spanish, Italian, Portuguese and Dutch.
COMMON_WORDS = (
    "the of and to a in is was for on with "
    "der die das und ist ein eine den von zu nicht mit "
    "le la les et des du un une est que pour dans "
    "el los las y en por con para del se "
    "il di che per e o os da do em não het een van op dat"
).split()
#: Content words in a signature.
CHAIN = 2
#: One word in this many is an anchor whether common or not.
SPARE = 8

_COMMON = np.unique(words(pa.array([" ".join(COMMON_WORDS)]), ALPHANUMERIC).hashes)


def signatures(found: Words) -> tuple[np.ndarray, np.ndarray]:
    """(document, signature) of each distinct signature, in document order."""
    hashes, doc = found.hashes, found.documents()
    common = np.isin(hashes, _COMMON)
    content = np.flatnonzero(~common)
    chains = rolling(hashes[content], CHAIN)
    anchors = np.flatnonzero(common | (hashes % np.uint64(SPARE) == 0))
    after = np.searchsorted(content, anchors, side="right")
    anchors, after = anchors[after < len(chains)], after[after < len(chains)]
    whole = doc[content[after + CHAIN - 1]] == doc[anchors]
    anchors, after = anchors[whole], after[whole]

    full = np.flatnonzero(found.counts)
    opening = np.zeros(len(full), np.uint64)
    for k in range(CHAIN):
        at = np.minimum(found.starts[full] + k, found.starts[full + 1] - 1)
        opening = mix(opening + hashes[at])
    owners = np.concatenate([doc[anchors], full])
    values = (np.concatenate([mix(hashes[anchors] + chains[after]), opening]) >> np.uint64(32)).astype(np.uint32).view(np.int32)
    order = np.lexsort((values, owners))
    owners, values = owners[order], values[order]
    new = np.ones(len(order), bool)
    new[1:] = (owners[1:] != owners[:-1]) | (values[1:] != values[:-1])
    return owners[new], values[new]


def fingerprinted(docs: DataFrame, *columns: str) -> DataFrame:
    """``docs`` with each of the text ``columns`` replaced by its fingerprint, a sorted array of signatures.

    Words are runs of letters, digits and non-ASCII characters, A-Z lower-cased.
    A null, an empty text and one without words have an empty fingerprint.
    Equal texts have equal fingerprints in every table and session.  Other
    columns pass through.
    """
    ship_package(docs.sparkSession)
    schema = T.StructType([T.StructField(f.name, T.ArrayType(T.IntegerType())) if f.name in columns else f for f in docs.schema])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, columns[0]):
            for name in columns:
                owners, values = signatures(words(piece.column(name), ALPHANUMERIC))
                prints = lists(values, np.bincount(owners, minlength=piece.num_rows), pa.int32())
                piece = piece.set_column(piece.schema.get_field_index(name), name, prints)
            yield piece

    return docs.mapInArrow(run, schema)


def likeness(a: str | Column, b: str | Column, at_least: float = 0.0) -> Column:
    """Shared part of two fingerprints (0 to 1); two empty ones are alike.

    Sets whose sizes alone keep them under ``at_least`` count as 0 without a
    comparison.
    """
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    shared = F.size(F.array_intersect(a, b))
    within = F.least(F.size(a), F.size(b)) >= F.lit(at_least) * F.greatest(F.size(a), F.size(b))
    exact = F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(shared / (F.size(a) + F.size(b) - shared))
    return F.when(within, exact).otherwise(0.0)


def alike_documents(prints: DataFrame, is_query: str, at_least: float = 0.8) -> DataFrame:
    """For each query document, all documents whose fingerprints are alike by ``at_least`` or more.

    ``prints`` needs ``doc_id`` (unique, not null) and ``fingerprint``; the SQL
    condition ``is_query`` over doc_id marks the queries.  Documents with equal
    fingerprints are compared once: the smallest of them stands for all, as
    query_id and as doc_id.  Returns query_id, doc_id and likeness, without
    pairs of a document and itself.  Empty fingerprints are like nothing.

    Fingerprints are partitioned by size, such that alike ones lie in the same
    partition or the next.  Two alike sets also share one of their rarest
    signatures, of which ``1 - at_least`` of the set is enough, so only these
    are looked up.
    """
    sets = prints.where("size(fingerprint) > 0").groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"), F.bool_or(F.expr(is_query)).alias("asks"))
    size = F.size("fingerprint")
    by_length = F.floor(F.log(size) / -math.log(at_least) + 1e-9).cast("int")
    sets = written(sets.withColumns({"partition": by_length, "probes": size - F.ceil(size * at_least - 1e-9).cast("int") + 1}), "fingerprints")
    each = sets.select("doc_id", "asks", "partition", "probes", F.explode("fingerprint").alias("signature"))
    each = each.join(each.groupBy("signature").agg(F.count("*").alias("holders")), "signature")
    rarest = Window.partitionBy("doc_id").orderBy("holders", "signature")
    each = written(each.withColumn("place", F.row_number().over(rarest)).where("place <= probes and holders > 1").drop("place", "probes", "holders"), "signatures")

    asked = each.where("asks").select(F.col("doc_id").alias("query_id"), "signature", F.explode(F.expr("sequence(partition - 1, partition + 1)")).alias("partition"))
    pairs = asked.join(each, ["signature", "partition"]).where("query_id <> doc_id").select("query_id", "doc_id").distinct()
    left = sets.select(F.col("doc_id").alias("query_id"), F.col("fingerprint").alias("asked"))
    pairs = pairs.join(left, "query_id").join(sets.select("doc_id", "fingerprint"), "doc_id")
    return pairs.select("query_id", "doc_id", likeness("asked", "fingerprint", at_least).alias("likeness")).where(F.col("likeness") >= at_least)
