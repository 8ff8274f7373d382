"""Sequence tables for the sequence models, built from clean samples.

Sequences are 512 consecutive clean rows of a segment with twelve channels
(rebased time, sampling interval, the nine smoothed axes and speed), labelled
with the activity code.  These jobs build, normalise, count, batch and score
them with array expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionframe.operators.dealing import tasks_for
from motionframe.operators.sampling import epoch_batches as batches
from motionframe.operators.sequences import (
    SEQUENCE_KEY,
    channel_latent,
    complete_sequence,
    kl_divergence,
    make_sequences as cut_sequences,
    normalize_sequences as normalize,
    reconstruction_error,
    sample_latent,
)
from motionframe.plans.cleaning import MOVING_ROWS_CTE, clean_frame, regular_rows
from motionframe.plans.labelled import encode_labels
from motionframe.schema import SEQUENCE_LENGTH
from motionframe.sources.tables import activity_codes, sensor_samples


def sequence_frame(spark: SparkSession, tables: str, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Labelled sequences of clean samples: ``recording, segment, chunk, values, label``."""
    raw = sensor_samples(spark, tables)
    seqs = cut_sequences(clean_frame(raw, smooth=True), length=length, tasks=tasks_for(raw))
    coded = encode_labels(seqs, activity_codes(spark, tables), label="activity")
    return coded.select(*SEQUENCE_KEY, "values", F.col("label_id").cast("int").alias("label"))


def sequence_keys(spark: SparkSession, tables: str, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Keys and labels of all sequences, counted from the regular rows without smoothing them."""
    rows = regular_rows(sensor_samples(spark, tables))
    sizes = rows.groupBy("recording", "segment").agg(F.first("activity").alias("activity"), F.count("*").alias("n")).where(F.col("n") >= length)
    coded = encode_labels(sizes, activity_codes(spark, tables), label="activity").withColumn("label", F.col("label_id").cast("int"))
    return coded.select("recording", "segment", F.explode(F.sequence(F.lit(0).cast("long"), F.expr(f"n div {length} - 1"))).alias("chunk"), "label")


def make_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Non-overlapping 512-row sequences of every cleaned segment."""
    return sequence_frame(spark, tables)


def normalize_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Sequences with each channel normalised within the sequence."""
    return normalize(sequence_frame(spark, tables))


def sequence_class_balance(spark: SparkSession, tables: str) -> DataFrame:
    """Sequences, recordings and segments per activity code."""
    seqs = sequence_keys(spark, tables)
    return seqs.groupBy("label").agg(
        F.count(F.lit(1)).alias("sequences"),
        F.count_distinct("recording").alias("recordings"),
        F.count_distinct("recording", "segment").alias("segments"),
    )


def vae_loss_frame(seqs: DataFrame) -> DataFrame:
    """Autoencoder loss with the normalised sequence as reconstruction and a stand-in latent.

    The latent mean and log-variance are four channel statistics of the
    sequence itself; the target is the sequence, the reconstruction its
    normalised copy.
    """
    seqs = seqs.where(complete_sequence(F.col("values")))
    pairs = normalize(seqs.select(*SEQUENCE_KEY, "values", F.col("values").alias("_target")))
    mu, logvar = channel_latent(F.col("_target"))
    out = pairs.select(
        *SEQUENCE_KEY,
        reconstruction_error(F.col("_target"), F.col("values")).alias("recon"),
        kl_divergence(mu, logvar).alias("kl"),
    )
    return out.withColumn("loss", F.col("recon") + F.col("kl"))


def vae_loss(spark: SparkSession, tables: str) -> DataFrame:
    """Reconstruction error plus KL divergence per complete sequence."""
    return vae_loss_frame(sequence_frame(spark, tables))


def sample_latent_codes(spark: SparkSession, tables: str, seed: int = 7) -> DataFrame:
    """A seeded latent draw from each complete sequence's stand-in mean and log-variance."""
    seqs = sequence_frame(spark, tables).where(complete_sequence(F.col("values")))
    mu, logvar = channel_latent(F.col("values"))
    return seqs.select(*SEQUENCE_KEY, sample_latent(mu, logvar, seed, SEQUENCE_KEY).alias("z"))


def epoch_batches(spark: SparkSession, tables: str, seed: int = 7, epoch: int = 0, size: int = 8) -> DataFrame:
    """One epoch's shuffled batches of eight labelled sequences."""
    seqs = sequence_keys(spark, tables).where("label is not null").select(*SEQUENCE_KEY)
    out = batches(seqs, SEQUENCE_KEY, seed, epoch, size)
    return out.select(*SEQUENCE_KEY, "batch", "position")


SEQUENCE_CLASS_BALANCE_SQL = f"""WITH {MOVING_ROWS_CTE},
s AS (SELECT recording, segment, any_value(activity) AS activity, count(*) // 512 AS chunks
      FROM regular GROUP BY recording, segment),
c AS (SELECT s.*, a.label_id FROM s LEFT JOIN activity_codes a ON s.activity = a.label WHERE chunks > 0)
SELECT label_id::INTEGER AS label, sum(chunks)::BIGINT AS sequences, count(DISTINCT recording) AS recordings,
       count(*) AS segments
FROM c GROUP BY label_id"""
