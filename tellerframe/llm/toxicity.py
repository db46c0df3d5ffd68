"""Toxicity scores from a sparse logistic regression over hashed word n-grams.

Features of a text are the hashes of its words, of their first letters (so that
unseen endings of a known stem count), of neighbouring pairs, and of pairs with
one word skipped. The weights are learned by FTRL-proximal: each coordinate has
its own learning rate, and the L1 term keeps most weights at exactly zero. What
is left is a short list that every task gets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerframe.llm.labelled import fold, training_sample
from tellerframe.llm.storage import frugal
from tellerframe.llm.words import BASE, PUNCTUATION, mix, release_memory, slices, string_buffers, word_hashes
from tellerframe.sources.tables import read_table

BITS = 22  # of a feature's index
STEMS = (4, 5)  # bytes
SAMPLE = 16_000  # labelled texts to learn from, about
STEPS = 32_000  # texts seen while learning, repeats included
ALPHA, BETA, L1, L2 = 0.3, 1.0, 1.5, 1.0
THRESHOLD = 0.3
BIAS = 0  # index of the feature that every text has


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature indexes of all texts and the row of each; repeats within a text are kept."""
    data, bounds = string_buffers(pc.utf8_lower(texts))
    words, rows, stems = word_hashes(data, bounds, PUNCTUATION, STEMS)
    found = [(words, rows)] + [(mix(s + np.uint64(k + 1)), rows) for k, s in enumerate(stems)]
    for gap in (1, 2):
        same = rows[gap:] == rows[:-gap]
        found.append((mix(words[:-gap] * BASE + words[gap:] + np.uint64(gap))[same], rows[gap:][same]))
    index = np.concatenate([h >> np.uint64(64 - BITS) for h, _ in found]).astype(np.int64)
    return np.maximum(index, 1), np.concatenate([r for _, r in found])


def fit_ftrl(texts: list[np.ndarray], labels: np.ndarray, steps: int = STEPS) -> tuple[np.ndarray, np.ndarray]:
    """Weights of a logistic regression, by index where they aren't zero; ``texts`` holds each text's distinct feature indexes."""
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)

    def weights(i):
        return np.where(np.abs(z[i]) <= L1, 0.0, -(z[i] - np.sign(z[i]) * L1) / ((BETA + np.sqrt(n[i])) / ALPHA + L2))

    order = np.random.default_rng(7)
    for _ in range(-(-steps // max(1, len(texts)))):
        for at in order.permutation(len(texts)):
            i = texts[at]
            w = weights(i)
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - labels[at]
            grown = n[i] + g * g
            z[i] += g - (np.sqrt(grown) - np.sqrt(n[i])) / ALPHA * w
            n[i] = grown
    kept = np.flatnonzero((z > L1) | (z < -L1))
    return kept, weights(kept)


def _learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All features of the sample in, the weights that aren't zero out."""
    texts, labels = [], []
    for batch in batches:
        for one, label in zip(batch.column("features"), batch.column("label")):
            texts.append(np.frombuffer(one.as_py(), np.int32))
            labels.append(label.as_py())
    order = sorted(range(len(texts)), key=lambda k: hashlib.blake2b(texts[k], digest_size=16).digest())  # the order of arrival varies
    kept, weights = fit_ftrl([texts[k] for k in order], np.array(labels, float)[order])
    yield pa.RecordBatch.from_arrays([pa.array(kept, pa.int32()), pa.array(weights, pa.float64())], ["feature", "weight"])
    texts.clear()
    release_memory()


def _distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        index, rows = features(batch.column("text"))
        order = np.argsort(rows, kind="stable")
        cuts = np.searchsorted(rows[order], np.arange(1, batch.num_rows))
        sets = [np.unique(np.append(x, BIAS)).astype(np.int32).tobytes() for x in np.split(index[order], cuts)]
        yield pa.RecordBatch.from_arrays([pa.array(sets, pa.binary()), batch.column("label")], ["features", "label"])


def learn_weights(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Indexes and weights of the features that matter, from columns ``text`` and ``label``.

    The sample is bounded, so one task learns from all of it. There are at most
    ``2 ** BITS`` weights, and the L1 term leaves a small part of them. Without
    rows there are none, and every score is 0.5.
    """
    with frugal(sample.sparkSession):
        found = (sample.mapInArrow(_distinct, "features binary, label int").repartition(1)
                 .mapInArrow(_learn, "feature int, weight double").toPandas())
    return found["feature"].to_numpy(), found["weight"].to_numpy()


def score_texts(docs: DataFrame, weights: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row; a NULL text counts as empty."""
    kept = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << BITS)
        table[kept.value[0]] = kept.value[1]
        for batch in slices(batches, "text"):
            index, rows = features(batch.column("text"))
            matter = table[index] != 0
            pairs = np.unique((rows[matter] << BITS) | index[matter])
            total = table[BIAS] + np.bincount(pairs >> BITS, table[pairs & ((1 << BITS) - 1)], batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(total, -500, 500))))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(run, "doc_id long, score double")


def toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document; labels of ``held_out`` rows are not used.

    Returns ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from a
    score of 0.3), one row per row of ``docs``. A NULL or empty text gets the
    score of a text without words; a NULL id is never a labelled one and its
    ``held_out`` is false. Only ``doc_id`` and ``text`` are read.
    """
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    weights = learn_weights(training_sample(docs, labels.filter(~held_out), "toxic", SAMPLE))
    return (score_texts(docs, weights).withColumn("held_out", held_out)
            .select("doc_id", "held_out", "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    return toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
