"""Text quality from a small convolutional network over bytes, in numpy.

A text is cut into chunks that overlap by one filter width, so that every run of
bytes is seen whole. Learned filters slide over each chunk; a filter's largest
response in the chunk is kept. The chunks' responses go through one hidden layer
and their mean gives one probability for the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerframe.llm.labelled import fold, training_sample
from tellerframe.llm.storage import frugal
from tellerframe.llm.words import slices, string_buffers
from tellerframe.sources.tables import read_table

WIDTH, STRIDE = 8, 4  # bytes under a filter, and from one place to the next
PLACES = 48  # of a filter in a chunk
CHUNK = PLACES * STRIDE  # bytes from one chunk's start to the next
FILTERS, HIDDEN = 24, 16
SAMPLE = 6_000  # labelled texts to learn from, about
STEPS, BATCH, RATE = 1200, 32, 0.01
THRESHOLD = 0.3


def _bytes() -> np.ndarray:
    """Eight fixed numbers per byte: its kind, and random ones that tell bytes apart."""
    b = np.arange(256)
    table = np.random.default_rng(3).normal(0, 0.5, (256, 8)).astype(np.float32)
    kinds = [(b >= 97) & (b <= 122), (b >= 65) & (b <= 90), b == 32, (b > 32) & (b < 127) & ~np.isin(b, [*range(48, 58), *range(65, 91), *range(97, 123)])]
    for k, kind in enumerate(kinds):
        table[:, k] = kind
    table[0] = 0
    return table


BYTES = _bytes()
Network = dict[str, np.ndarray]


def chunk_starts(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each chunk begins and the row it belongs to; an empty row has one chunk."""
    count = np.maximum(1, -(-np.diff(bounds) // CHUNK))
    rows = np.repeat(np.arange(len(count)), count)
    return bounds[rows] + (np.arange(len(rows)) - np.repeat(np.cumsum(count) - count, count)) * CHUNK, rows


def windows(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The bytes' numbers under each place of a filter: chunks x places x (WIDTH * 8)."""
    size = CHUNK + WIDTH - STRIDE
    at = starts[:, None] + np.arange(size)
    text = np.where(at < ends[:, None], data[np.minimum(at, len(data) - 1)], 0) if len(data) else np.zeros(at.shape, np.uint8)
    x = BYTES[text]
    shape = (len(starts), PLACES, WIDTH * 8)
    return np.lib.stride_tricks.as_strided(x, shape, (x.strides[0], STRIDE * x.strides[1], x.strides[2]), writeable=False)


def _forward(net: Network, x: np.ndarray, rows: np.ndarray, texts: int):
    response = x.reshape(-1, WIDTH * 8) @ net["filters"]
    response = response.reshape(len(x), PLACES, FILTERS)
    best = response.max(1)
    pooled = np.maximum(best + net["offsets"], 0)
    hidden = np.tanh(pooled @ net["inner"] + net["inner_offset"])
    share = 1 / np.maximum(np.bincount(rows, minlength=texts), 1)
    mean = np.stack([np.bincount(rows, h, texts) for h in hidden.T], 1) * share[:, None]
    return response, pooled, hidden, share, mean, mean @ net["outer"] + net["outer_offset"]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def fit_network(texts: list[bytes], labels: np.ndarray, steps: int = STEPS) -> Network:
    """Learn the network by Adam on small batches of whole texts."""
    rng = np.random.default_rng(11)
    net = {"filters": rng.normal(0, 0.2, (WIDTH * 8, FILTERS)), "offsets": np.zeros(FILTERS), "inner": rng.normal(0, 0.3, (FILTERS, HIDDEN)),
           "inner_offset": np.zeros(HIDDEN), "outer": rng.normal(0, 0.3, HIDDEN), "outer_offset": np.zeros(1)}
    net = {k: v.astype(np.float32) for k, v in net.items()}
    speed = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in net.items()}
    step = 0
    while step < steps:
        order = rng.permutation(len(texts))
        for at in range(0, len(order), BATCH):
            chosen = order[at:at + BATCH]
            data = np.frombuffer(b"".join(texts[k] for k in chosen), np.uint8)
            bounds = np.concatenate([[0], np.cumsum([len(texts[k]) for k in chosen])])
            starts, rows = chunk_starts(bounds)
            x = windows(data, starts, bounds[rows + 1])
            response, pooled, hidden, share, mean, out = _forward(net, x, rows, len(chosen))
            g_out = (_sigmoid(out) - labels[chosen]) / len(chosen)
            g_hidden = (g_out * share)[rows, None] * net["outer"] * (1 - hidden ** 2)
            g_pooled = (g_hidden @ net["inner"].T) * (pooled > 0)
            place = response.argmax(1)
            g_filters = np.stack([g_pooled[:, f] @ x[np.arange(len(x)), place[:, f]] for f in range(FILTERS)], 1)
            grads = {"filters": g_filters, "offsets": g_pooled.sum(0), "inner": pooled.T @ g_hidden, "inner_offset": g_hidden.sum(0),
                     "outer": mean.T @ g_out, "outer_offset": g_out.sum(keepdims=True)}
            step += 1
            for k, g in grads.items():
                first, second = speed[k]
                first += 0.1 * (g - first)
                second += 0.001 * (g * g - second)
                net[k] -= (RATE * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)).astype(np.float32)
    return net


def _learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = sorted((t.encode(), y) for b in batches for t, y in zip(b.column("text").to_pylist(), b.column("label").to_pylist()))
    net = fit_network([t for t, _ in rows], np.array([y for _, y in rows], np.float32)) if rows else {}
    yield pa.RecordBatch.from_arrays([pa.array(list(net), pa.string()), pa.array([v.astype(np.float32).tobytes() for v in net.values()], pa.binary())], ["name", "numbers"])


def learn_network(sample: DataFrame) -> Network:
    """The network for columns ``text`` and ``label``; the sample is bounded, so one task learns from all of it."""
    shapes = {"filters": (WIDTH * 8, FILTERS), "inner": (FILTERS, HIDDEN)}
    with frugal(sample.sparkSession):
        found = sample.select("text", "label").repartition(1).mapInArrow(_learn, "name string, numbers binary").collect()
    return {name: np.frombuffer(numbers, np.float32).reshape(shapes.get(name, -1)) for name, numbers in found}


def score_texts(docs: DataFrame, net: Network) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row; 0.5 where there was nothing to learn from."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, bounds = string_buffers(batch.column("text"))
            starts, rows = chunk_starts(bounds)
            total = np.zeros(batch.num_rows)
            for at in range(0, len(starts), 512) if net else ():
                part = rows[at:at + 512]
                hidden = _forward(net, windows(data, starts[at:at + 512], bounds[part + 1]), part - part[0], int(part[-1] - part[0]) + 1)[2]
                total += np.bincount(part, hidden @ net["outer"], batch.num_rows)
            score = _sigmoid(total / np.bincount(rows, minlength=batch.num_rows) + (net["outer_offset"][0] if net else 0))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(run, "doc_id long, score double")


def quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document (1: good); labels of ``held_out`` rows are not used.

    Returns ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from a
    score of 0.3), one row per row of ``docs``. A NULL text counts as empty; a
    NULL id is never a labelled one and its ``held_out`` is false. Only
    ``doc_id`` and ``text`` are read.
    """
    held_out = F.coalesce(fold("doc_id", 5) == 0, F.lit(False))
    net = learn_network(training_sample(docs, labels.filter(~held_out), "quality", SAMPLE))
    return (score_texts(docs, net).withColumn("held_out", held_out)
            .select("doc_id", "held_out", "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document."""
    return quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
