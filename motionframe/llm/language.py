"""The language of web pages, from all evidence at once.

A page's text gives a likelihood for each language.  Three more sources speak
for or against a language: what the markup declares, the suffix of the address
(with a language folder, if the path starts with one), and what the other pages
of the same host are written in.  How far each can be trusted is counted from
the pages themselves, always without the page in question.  Small hosts borrow
from their site, small sites from all pages.  Bayes' rule adds it all up.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motionframe.llm.arrays import pieces
from motionframe.llm.html_text import visible_text
from motionframe.llm.tables import read_table, written

#: Runs of four bytes are counted in this many slots.
SLOTS = 1 << 13
#: Languages counted at once by a task, which bounds its memory.
COUNTED = 256
#: Probabilities below this add nothing to a count of pages, beside what it borrows.
NOTHING = 1e-20
#: Runs that count as evidence: long texts say no more than this many independent ones.
MOST_RUNS = 60
#: Pages' worth of belief that a host takes from its site, a site from all pages, and any count from the average.
BORROWED = 2.0

_DECLARED = re.compile(r"<html\b[^>]*?\blang\s*=\s*[\"']?\s*([A-Za-z]{2,3})\b", re.I)
_FOLDER = re.compile(r"/([a-z]{2})(?:[-_][a-z]{2})?(?:/|$)", re.I)


def run_slots(text: bytes) -> np.ndarray:
    """Slots of all four-byte runs of a text, letters lower-cased and other ASCII as spaces."""
    raw = np.frombuffer(text.lower(), np.uint8)
    raw = np.where((raw >= 0x80) | ((raw >= 97) & (raw <= 122)), raw, 32).astype(np.uint32)
    if len(raw) < 4:
        return np.zeros(0, np.int64)
    runs = raw[:-3] | raw[1:-2] << 8 | raw[2:-1] << 16 | raw[3:] << 24
    return ((runs * np.uint32(2654435761)) >> np.uint32(32 - 13)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, slot, n) rows: how often the texts of a language have a slot."""
    totals: dict[str, np.ndarray] = {}

    def rows() -> Iterator[pa.RecordBatch]:
        for language, total in totals.items():
            slot = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(slot), pa.string()), pa.array(slot, pa.int32()), pa.array(total[slot])], names=["lang", "slot", "n"])
        totals.clear()

    for piece in pieces(batches, "text"):
        texts: dict[str, list[bytes]] = {}
        for language, text in zip(piece.column("lang").to_pylist(), piece.column("text")):
            texts.setdefault(language, []).append(text.as_buffer().to_pybytes())
        for language, own in texts.items():
            if language not in totals:
                if len(totals) == COUNTED:
                    yield from rows()
                totals[language] = np.zeros(SLOTS, np.int64)
            totals[language] += np.bincount(run_slots(b"\n".join(own)), minlength=SLOTS)
    yield from rows()


def learn_languages(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """All languages of the labelled documents and the log-probability of each slot in each."""
    docs = docs.where("lang is not null and text is not null").select("lang", "text")
    languages = sorted(r["lang"] for r in docs.select("lang").distinct().collect())
    counts = np.ones((len(languages), SLOTS), np.float32)
    found = docs.mapInArrow(_count, "lang string, slot int, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toArrow()
    named = found.column("lang").combine_chunks().dictionary_encode()
    place = {language: k for k, language in enumerate(languages)}
    k = np.array([place[x] for x in named.dictionary.to_pylist()], np.int64)[named.indices.to_numpy()]
    counts[k, found.column("slot").to_numpy()] += found.column("n").to_numpy()
    return languages, np.log(counts / counts.sum(1, keepdims=True, dtype=np.float64)).astype(np.float32)


def address_parts(url: str | None) -> tuple[str | None, str | None, str | None]:
    """Host, site (its last two labels) and suffix of an address, with the language folder if there is one."""
    try:
        parts = urlsplit(url or "")
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return None, None, None
    if not host:
        return None, None, None
    labels = host.split(".")
    folder = _FOLDER.match(parts.path)
    return host, ".".join(labels[-2:]), labels[-1] + (f"/{folder[1].lower()}" if folder else "")


def _read(model: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "html"):
            rows = []
            for html, url in zip(piece.column("html").to_pylist(), piece.column("url").to_pylist()):
                slots = run_slots((visible_text(html) or "").encode())
                seen, times = np.unique(slots, return_counts=True)
                mean = model[:, seen] @ (times / max(1, len(slots)))
                text = mean * min(len(slots), MOST_RUNS)
                text -= np.logaddexp.reduce(text)
                declared = _DECLARED.search(html or "")
                rows.append((*address_parts(url), declared[1].lower() if declared else None, text.tolist()))
            kinds = [pa.string()] * 4 + [pa.list_(pa.float64())]
            columns = [pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)]
            yield pa.RecordBatch.from_arrays([piece.column("page_id"), piece.column("url"), *columns], names=["page_id", "url", "host", "site", "suffix", "declared", "text"])

    return run


def _beliefs(pages: DataFrame, key: str) -> DataFrame:
    """Expected number of pages in each language (by its place), by the text alone, and of all, for each value of ``key``."""
    likely = pages.where(F.col(key).isNotNull()).select(key, F.posexplode("text").alias("k", "p")).withColumn("p", F.exp("p")).where(F.col("p") > NOTHING)
    counts = likely.groupBy(key, "k").agg(F.sum("p").alias("n"))
    return counts.groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct("k", "n"))).alias(f"{key}_pages"), F.sum("n").alias(f"{key}_total"))


def identify(pages: DataFrame, languages: list[str], model: np.ndarray) -> DataFrame:
    """The most likely language of each page.

    ``pages`` needs page_id, url and html.  Returns page_id, url, lang,
    confidence (its probability), text_lang (by the text alone) and declared.
    Evidence that is missing (a null page or address, no declaration) counts
    for nothing; with none at all the commonest language wins.  Ties go to the
    first language by name, and without any known language lang is null.
    Other columns are ignored.
    """
    if not languages:
        nothing = F.lit(None).cast("string")
        return pages.select("page_id", "url", nothing.alias("lang"), F.lit(0.0).alias("confidence"), nothing.alias("text_lang"), nothing.alias("declared"))
    n = len(languages)
    read = written(pages.select("page_id", "url", "html").mapInArrow(_read(model), "page_id long, url string, host string, site string, suffix string, declared string, text array<double>"), "page-evidence")
    counted = read.select(F.posexplode("text").alias("k", "p")).groupBy("k").agg(F.sum(F.exp("p")).alias("n")).collect()
    overall = {r["k"]: r["n"] for r in counted}
    total = sum(overall.values()) or 1.0
    shares = F.lit([(overall.get(k, 0.0) + 1) / (total + n) for k in range(n)])
    joined = read
    for key in ("host", "site", "suffix", "declared"):
        joined = joined.join(_beliefs(read, key), key, "left")

    def others(key: str, k: Column, own: Column) -> Column:
        return F.greatest(F.coalesce(F.col(f"{key}_pages")[k], F.lit(0.0)) - own, F.lit(0.0))

    def all_others(key: str) -> Column:
        return F.greatest(F.coalesce(F.col(f"{key}_total"), F.lit(0.0)) - 1, F.lit(0.0))

    def score(text: Column, k: Column) -> Column:
        share, own = F.get(shares, k), F.exp(text)
        site = (others("site", k, own) + BORROWED * share) / (all_others("site") + BORROWED)
        host = (others("host", k, own) + BORROWED * site) / (all_others("host") + BORROWED)
        found = text + F.log(host)
        for key in ("suffix", "declared"):
            # how much likelier this value is in the language than in general
            found += F.log((others(key, k, own) + BORROWED * share) / (all_others(key) + BORROWED) / share)
        return found

    best = lambda column: F.element_at(F.lit(languages), F.array_position(column, F.array_max(column)).cast("int"))
    return (
        joined.withColumn("scores", F.transform("text", score))
        .withColumn("confidence", 1 / F.aggregate("scores", F.lit(0.0), lambda total, s: total + F.exp(s - F.array_max("scores"))))
        .select("page_id", "url", best(F.col("scores")).alias("lang"), "confidence", best(F.col("text")).alias("text_lang"), "declared")
    )


def page_language_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every stored page, with text models learned from the labelled documents."""
    languages, model = learn_languages(read_table(spark, tables_dir, "documents"))
    return identify(read_table(spark, tables_dir, "pages"), languages, model)
