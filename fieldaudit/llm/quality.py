"""Text quality classifier on random-indexing word vectors.

Every word gets a fixed random index vector. Its word vector adds the index
vectors of its neighbours over the whole corpus, summed in hashed rows so that
the table has one size whatever the vocabulary. A document is the mean of its
words' vectors, and a small two-layer network turns it into a probability,
calibrated by a temperature on labelled rows that training did not use.

Punctuation counts as words, and a word that repeats its predecessor is read as
one special word. A null or empty text is the zero vector and gets a score like
any other. Repeated rows get equal scores; an empty table gives an empty
result. Without labels every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldaudit.llm.hashing import hashed_words, mix, slices
from fieldaudit.runtime import materialize, run_dir

ROWS, WIDTH = 1 << 14, 32
#: Labelled documents that the network is trained and calibrated on at most.
TRAINING_ROWS = 30_000
_CHUNKS = 16


def _index_vectors() -> np.ndarray:
    return np.random.default_rng(11).choice(np.array([-1, 0, 0, 1], np.float32), (ROWS, WIDTH))


def _rows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashed row of every word and its text; row 0 stands for a repeated word."""
    h, doc = hashed_words(texts)
    again = np.zeros(len(h), bool)
    again[1:] = (h[1:] == h[:-1]) & (doc[1:] == doc[:-1])
    return np.where(again, 0, 1 + (mix(h) % np.uint64(ROWS - 1)).astype(np.int64)), doc


def _spaced(text: Column) -> Column:
    """The text with blanks around punctuation."""
    return F.regexp_replace(text, r"([^\p{L}\p{N}\s]+)", " $1 ")


def word_vectors(texts: DataFrame) -> np.ndarray:
    """Word vectors from the neighbours of every word in ``texts``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, total = _index_vectors(), np.zeros((ROWS, WIDTH))
        for batch in slices(batches, "text"):
            row, doc = _rows(batch.column("text"))
            side = np.flatnonzero(doc[1:] == doc[:-1])
            a, b = row[side], row[side + 1]
            for k in range(WIDTH):
                total[:, k] += np.bincount(a, index[b, k], ROWS) + np.bincount(b, index[a, k], ROWS)
        parts = total.reshape(_CHUNKS, -1)
        yield pa.RecordBatch.from_arrays([pa.array(range(_CHUNKS), pa.int32()), pa.array([p.tobytes() for p in parts])], ["chunk", "sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, x in zip(batch.column("chunk").to_pylist(), batch.column("sums").to_pylist()):
                sums[chunk] = sums.get(chunk, 0) + np.frombuffer(x)
        if sums:
            yield pa.RecordBatch.from_arrays([pa.array([*sums], pa.int32()), pa.array([s.tobytes() for s in sums.values()])], ["chunk", "sums"])

    kind = "chunk int, sums binary"
    chunks = texts.mapInArrow(count, kind).repartitionById(_CHUNKS, "chunk").mapInArrow(add, kind).collect()
    context = np.zeros((_CHUNKS, ROWS * WIDTH // _CHUNKS))
    for c in chunks:
        context[c["chunk"]] = np.frombuffer(c["sums"])
    context = context.reshape(ROWS, WIDTH)
    length = np.linalg.norm(context, axis=1, keepdims=True)
    return (_index_vectors() + context / np.maximum(length, 1)).astype(np.float32)


class Network:
    """Two layers in NumPy, with standardised inputs and a calibrated temperature."""

    def __init__(self, x: np.ndarray, y: np.ndarray, hidden: int = 32, steps: int = 3000) -> None:
        rng = np.random.default_rng(5)
        self.mean, self.spread = (x.mean(0), x.std(0) + 1e-6) if len(x) else (np.zeros(WIDTH), np.ones(WIDTH))
        self.w = [rng.normal(0, 0.2, (WIDTH, hidden)), np.zeros(hidden), np.zeros((hidden, 1)), np.zeros(1)]
        self.w[2] = rng.normal(0, 0.2, (hidden, 1)) if len(x) else self.w[2]
        self.temperature = 1.0
        if not len(x):
            return
        check = np.arange(len(x)) % 5 == 0
        tx, ty = self._scaled(x[~check]), y[~check, None]
        m, v = [0 * w for w in self.w], [0 * w for w in self.w]
        for t in range(1, steps + 1 if len(tx) else 1):
            pick = rng.integers(0, len(tx), 256)
            a, b = tx[pick], ty[pick]
            h = np.tanh(a @ self.w[0] + self.w[1])
            error = (1 / (1 + np.exp(-(h @ self.w[2] + self.w[3]))) - b) / len(a)
            back = (error @ self.w[2].T) * (1 - h * h)
            for k, g in enumerate((a.T @ back, back.sum(0), h.T @ error, error.sum(0))):
                m[k], v[k] = 0.9 * m[k] + 0.1 * g, 0.999 * v[k] + 0.001 * g * g
                self.w[k] = self.w[k] - 0.005 * (m[k] / (1 - 0.9**t)) / (np.sqrt(v[k] / (1 - 0.999**t)) + 1e-8)
        z, c = self._logit(x[check]), y[check]
        loss = lambda s: np.mean(np.logaddexp(0, -np.where(c > 0, z, -z) / s))
        self.temperature = float(min(np.geomspace(0.25, 8, 60), key=loss))

    def _scaled(self, x: np.ndarray) -> np.ndarray:
        return (x - self.mean) / self.spread

    def _logit(self, x: np.ndarray) -> np.ndarray:
        return (np.tanh(self._scaled(x) @ self.w[0] + self.w[1]) @ self.w[2] + self.w[3])[:, 0]

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self._logit(x) / self.temperature, -50, 50)))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``score``, the probability that a text is good.

    ``labels`` holds ``doc_id`` and ``quality`` (0 or 1) of the documents to
    learn from; up to ``TRAINING_ROWS`` of them, chosen by hash, are used.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), _spaced(F.col("text")).alias("text"))
    vectors = spark.sparkContext.broadcast(word_vectors(texts.select("text")))

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            row, doc = _rows(batch.column("text"))
            n = np.maximum(np.bincount(doc, minlength=batch.num_rows), 1)
            x = np.stack([np.bincount(doc, vectors.value[row, k], batch.num_rows) / n for k in range(WIDTH)], 1)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([v.tobytes() for v in x], pa.binary())], ["doc_id", "pooled"])

    pooled = materialize(texts.mapInArrow(pool, "doc_id long, pooled binary"), f"{run_dir(spark, 'quality')}/pooled")
    known = labels.where("quality is not null").select("doc_id", "quality").dropDuplicates(["doc_id"])
    sample = pooled.join(known, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS).select("pooled", "quality").collect()
    x = np.array([np.frombuffer(r["pooled"]) for r in sample]).reshape(-1, WIDTH)
    network = Network(x, np.array([float(r["quality"]) for r in sample]))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array([np.frombuffer(v) for v in batch.column("pooled").to_pylist()]).reshape(-1, WIDTH)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(network.probability(x))], ["doc_id", "score"])

    return pooled.mapInArrow(apply, "doc_id long, score double")
