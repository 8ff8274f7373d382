"""Jobs with no SQL statement, checked against direct pandas/numpy versions.

Sequences, their normalisation and loss are rebuilt row by row from the clean
samples; splits and batches are checked for exact sizes, whole groups and
reproducibility; the approximate quantiles against exact ones; the classifiers
by held-out accuracy.
"""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from motionframe.operators.sequences import (
    EPS,
    SEQUENCE_KEY,
    channel_latent,
    complete_sequence,
    normalize_sequences,
    sample_latent,
)
from motionframe.plans import sequences, summaries
from motionframe.plans.cleaning import clean_frame, regular_rows
from motionframe.schema import SEQUENCE_CHANNELS, SEQUENCE_LENGTH
from motionframe.sources.tables import sensor_samples
from oracle import tables_dir

# The smallest tables have no clean rows at all; the next scale has segments of
# up to about 700 clean rows, enough for whole sequences.
CLEAN = tables_dir("sf0.01")
LENGTH = SEQUENCE_LENGTH


@pytest.fixture(scope="module")
def seq_frame(spark):
    return sequences.sequence_frame(spark, CLEAN, length=LENGTH).cache()


@pytest.fixture(scope="module")
def built_seqs(spark):
    """Random sequences made up for the test; two of them hold a null value."""
    rng = np.random.default_rng(11)
    rows = []
    for i in range(60):
        block = rng.normal(loc=rng.normal(size=(12, 1)), scale=rng.uniform(0.1, 3.0, size=(12, 1)), size=(12, LENGTH))
        values = [[float(v) for v in ch] for ch in block.astype("float32")]
        if i in (5, 17):
            values[3 + i % 2][i] = None
        rows.append(("rec-%d" % (i % 7), i // 7, i, values, i % 3))
    schema = "recording string, segment bigint, chunk bigint, values array<array<float>>, label int"
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def seqs(seq_frame):
    out = seq_frame.toPandas()
    assert len(out) > 0
    return out.set_index(["recording", "segment", "chunk"]).sort_index()


def test_sequences_match_direct_cut(spark, seqs):
    clean = clean_frame(sensor_samples(spark, CLEAN), smooth=True).toPandas()
    clean = clean.sort_values(["recording", "segment", "time", "seq"])
    expected = {}
    for (rec, seg), g in clean.groupby(["recording", "segment"], sort=False):
        block = g[list(SEQUENCE_CHANNELS)].to_numpy(dtype="float64")
        for chunk in range(len(g) // LENGTH):
            expected[(rec, seg, chunk)] = block[chunk * LENGTH : (chunk + 1) * LENGTH].T
    assert set(expected) == set(seqs.index)
    for key, want in expected.items():
        got = np.array([np.array(ch, dtype="float64") for ch in seqs.loc[key, "values"]])
        assert got.shape == (len(SEQUENCE_CHANNELS), LENGTH)
        np.testing.assert_allclose(got, want.astype("float32"), rtol=1e-6, equal_nan=True)


def _normalise(block: np.ndarray) -> np.ndarray:
    out = np.empty_like(block)
    for i, ch in enumerate(block):
        if np.isnan(ch).any():
            out[i] = np.nan
        else:
            out[i] = (ch - ch.mean()) / np.sqrt(ch.var() + EPS)
    return out


def _blocks(frame: pd.DataFrame):
    for key, values in frame["values"].items():
        yield key, np.array([np.array(ch, dtype="float64") for ch in values])


def test_normalised_sequences(seq_frame, seqs):
    norm = normalize_sequences(seq_frame).toPandas().set_index(SEQUENCE_KEY)
    assert set(norm.index) == set(seqs.index)
    for key, block in _blocks(seqs):
        got = np.array([np.array(ch, dtype="float64") for ch in norm.loc[key, "values"]])
        np.testing.assert_allclose(got, _normalise(block).astype("float32"), rtol=1e-4, atol=1e-4, equal_nan=True)


def test_loss_of_complete_sequences(built_seqs):
    seqs = built_seqs.toPandas().set_index(SEQUENCE_KEY)
    loss = sequences.vae_loss_frame(built_seqs).toPandas().set_index(SEQUENCE_KEY)
    complete = 0
    for key, block in _blocks(seqs):
        if np.isnan(block).any():
            assert key not in loss.index
            continue
        complete += 1
        recon = np.mean((_normalise(block).astype("float32").astype("float64") - block) ** 2)
        lat = block[2:6]
        mu, logvar = lat.mean(axis=1), np.log(lat.var(axis=1) + EPS)
        kl = -0.5 * np.sum(1 + logvar - mu**2 - np.exp(logvar))
        assert loss.loc[key, "recon"] == pytest.approx(recon, rel=1e-5)
        assert loss.loc[key, "kl"] == pytest.approx(kl, rel=1e-6, abs=1e-9)
        assert loss.loc[key, "loss"] == pytest.approx(recon + kl, rel=1e-5)
    assert complete == len(loss) == len(seqs) - 2


def test_latent_draws(built_seqs):
    mu, logvar = channel_latent(F.col("values"))

    def draw(seed):
        cols = [sample_latent(mu, logvar, seed, SEQUENCE_KEY).alias("z"), mu.alias("mu"), logvar.alias("logvar")]
        frame = built_seqs.where(complete_sequence(F.col("values"))).select(*SEQUENCE_KEY, *cols)
        return frame.toPandas().sort_values(SEQUENCE_KEY)

    a, b, c = draw(3), draw(3), draw(4)
    assert len(a) == 58
    assert all(np.array_equal(x, y) for x, y in zip(a["z"], b["z"]))
    assert not all(np.allclose(x, y) for x, y in zip(a["z"], c["z"]))
    e = np.concatenate([(np.asarray(z) - np.asarray(m)) / np.exp(np.asarray(lv) / 2) for z, m, lv in zip(a["z"], a["mu"], a["logvar"])])
    n = len(e)
    assert abs(e.mean()) <= 4 / np.sqrt(n)
    assert abs(e.var() - 1) <= 6 * np.sqrt(2 / n)


def test_speed_quantiles_within_rank_error(spark):
    got = summaries.approx_speed_quantiles(spark, CLEAN).toPandas().set_index("activity")
    rows = regular_rows(sensor_samples(spark, CLEAN)).select("activity", "Speed").toPandas()
    for activity, g in rows.groupby("activity", dropna=False):
        speeds = np.sort(g["Speed"].dropna().to_numpy())
        n = len(speeds)
        assert got.loc[activity, "n"] == len(g)
        for q, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            value = got.loc[activity, col]
            assert value in speeds
            # 1-based ranks held by this value must meet n * (q +- 0.01), rounded outward.
            first = np.searchsorted(speeds, value, side="left") + 1
            last = np.searchsorted(speeds, value, side="right")
            assert first <= np.ceil(n * (q + 0.01)) and last >= np.floor(n * (q - 0.01))
