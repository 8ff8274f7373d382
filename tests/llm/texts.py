"""Made-up documents with repeats, odd spacing, empty and null texts."""

import random
import re

from pyspark.sql import functions as F

SPACE = r"[^\x20\x09-\x0D]+"


def split(text, pattern=SPACE):
    return re.findall(pattern, text or "")


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def passages(seed=1, count=160):
    """Texts that share passages with each other, in document order."""
    draw = random.Random(seed)
    vocabulary = [a + b for a in "ka ro mi tu Se É".split() for b in "lan dor vik pos rem".split()]
    shared = [draw.choices(vocabulary, k=draw.randint(3, 60)) for _ in range(12)]
    texts = [None, "", " \n\t ", "one", "one two", "nul\0byte in text"]
    while len(texts) < count:
        parts = [draw.choice(shared) if draw.random() < 0.5 else draw.choices(vocabulary, k=draw.randint(1, 40)) for _ in range(draw.randint(1, 5))]
        texts.append("".join(w + draw.choice([" ", " ", " ", "\n", "  ", "\t"]) for part in parts for w in part))
    texts += texts[10:20] + [" ".join(draw.choices(vocabulary, k=6000))]
    return list(enumerate(texts, start=5))


def table(spark, rows, schema="doc_id long, text string"):
    """A table with an extra column, in several partitions."""
    return spark.createDataFrame(rows, schema).withColumn("n_words", F.lit("extra")).repartition(3)
