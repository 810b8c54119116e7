"""Text quality from random-indexing word vectors and a two-layer network.

Every word has a sparse random index vector that follows from its hash. A
word's context vector is the sum of its neighbours' index vectors over the
whole corpus, which Spark adds up with one row per word bucket and task. A
text is described by the mean of its words' vectors and by how much neighbouring
words agree; a small numpy network turns that into a probability, and a
temperature fitted on texts kept out of the training calibrates it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adsift.llm.textblock import BLOCK_BYTES, LETTERS_AND_SYMBOLS, SMALL_BLOCK_BYTES, TextBlock, blocks

BUCKET_BITS = 13
WIDTH = 32
_NONZEROS = 4


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Positions and signs of the nonzero entries of every bucket's index vector."""
    rng = np.random.default_rng(7)
    positions = rng.random((1 << BUCKET_BITS, WIDTH)).argsort(axis=1)[:, :_NONZEROS]
    return positions, rng.choice([-1.0, 1.0], positions.shape)


def _buckets(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, docs = block.runs(LETTERS_AND_SYMBOLS)
    return (block.hashes(starts, ends) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), docs


def _context_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    positions, signs = _index_vectors()
    sums = np.zeros((1 << BUCKET_BITS) * WIDTH)
    for batch in batches:
        for _, block in blocks(batch.column(0)):
            words, docs = _buckets(block)
            for gap in (1, 2):
                near = np.flatnonzero(docs[gap:] == docs[:-gap]) if len(docs) > gap else np.empty(0, np.int64)
                for word, other in ((words[near], words[near + gap]), (words[near + gap], words[near])):
                    for k in range(_NONZEROS):
                        sums += np.bincount(word * WIDTH + positions[other, k], signs[other, k], minlength=len(sums))
    table = sums.reshape(-1, WIDTH)
    used = np.flatnonzero(table.any(axis=1))
    columns = [pa.array(used)] + [pa.array(table[used, k]) for k in range(WIDTH)]
    yield pa.RecordBatch.from_arrays(columns, names=["bucket", *(f"v{k}" for k in range(WIDTH))])


def word_vectors(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Unit context vectors of all word buckets, from every text of ``docs``.

    The result has ``2**BUCKET_BITS`` rows whatever the corpus; buckets without
    a neighbour anywhere stay zero.
    """
    schema = "bucket long, " + ", ".join(f"v{k} double" for k in range(WIDTH))
    sums = docs.select(text).mapInArrow(_context_sums, schema).groupBy("bucket")
    rows = sums.agg(*[F.sum(f"v{k}").alias(f"v{k}") for k in range(WIDTH)]).toArrow()
    table = np.zeros((1 << BUCKET_BITS, WIDTH), np.float32)
    if rows.num_rows:
        table[rows["bucket"].to_numpy()] = np.stack([rows[f"v{k}"].to_numpy() for k in range(WIDTH)], axis=1)
    seen = table.any(axis=1)
    # The mean direction is shared by all words and tells nothing.
    unit = table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)
    if seen.any():
        unit[seen] -= unit[seen].mean(axis=0)
    return unit / np.maximum(np.linalg.norm(unit, axis=1, keepdims=True), 1e-9)


def pooled(texts: pa.Array, vectors: np.ndarray, block_bytes: int = BLOCK_BYTES) -> np.ndarray:
    """One row per text: mean word vector, its length, and neighbours' agreement.

    The row of a text without words is zero.
    """
    out = np.zeros((len(texts), WIDTH + 5), np.float32)
    for start, block in blocks(texts, block_bytes=block_bytes):
        words, docs = _buckets(block)
        if not len(words):
            continue
        first = np.flatnonzero(np.diff(docs, prepend=-1))
        owner = docs[first]
        count = np.diff(np.append(first, len(docs)))[:, None]
        found = vectors[words]
        mean = np.add.reduceat(found, first, axis=0) / count
        rows = np.zeros((len(owner), WIDTH + 5), np.float32)
        rows[:, :WIDTH] = mean * 3
        rows[:, WIDTH] = np.linalg.norm(mean, axis=1) * 3
        for k, gap in enumerate((1, 2, 3)):
            agree = np.zeros(len(words), np.float32)
            same = docs[gap:] == docs[:-gap]
            agree[gap:] = np.where(same, np.einsum("ij,ij->i", found[gap:], found[:-gap]), 0)
            rows[:, WIDTH + 1 + k] = np.add.reduceat(agree, first) / count[:, 0] * 3
        rows[:, WIDTH + 4] = np.log1p(count[:, 0]) / 5
        out[start + owner] = rows
    return out


@dataclass(frozen=True)
class QualityModel:
    """Word vectors, both layers, the inputs' scale and the temperature."""

    vectors: np.ndarray
    center: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    output: np.ndarray
    temperature: float

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        scaled = (inputs - self.center) / self.scale
        layer = np.tanh(np.column_stack([scaled, np.ones(len(scaled))]) @ self.hidden)
        return np.column_stack([layer, np.ones(len(layer))]) @ self.output


def _probability(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -35, 35)))


def fit(
    texts: pa.Array, labels: np.ndarray, vectors: np.ndarray, units: int = 24, epochs: int = 60, seed: int = 5
) -> QualityModel:
    """Train on labelled texts (label 1: good); every fifth text is kept for calibration.

    Without rows of both labels the model gives every text the share of label 1
    (0.5 without any row).
    """
    inputs, labels = pooled(texts, vectors, SMALL_BLOCK_BYTES), np.asarray(labels, np.float64)
    width = inputs.shape[1]
    rng = np.random.default_rng(seed)
    hidden = rng.normal(0, 1 / np.sqrt(width), (width + 1, units))
    output = np.zeros(units + 1)
    if not len(labels) or labels.min() == labels.max():
        prior = float(np.clip(labels.mean(), 1e-6, 1 - 1e-6)) if len(labels) else 0.5
        output[-1] = np.log(prior / (1 - prior))
        return QualityModel(vectors, np.zeros(width), np.ones(width), hidden, output, 1.0)
    kept_out = np.arange(len(labels)) % 5 == 4
    train, truth = inputs[~kept_out].astype(np.float64), labels[~kept_out]
    center, scale = train.mean(axis=0), train.std(axis=0) + 1e-3
    train = np.column_stack([(train - center) / scale, np.ones(len(train))])
    # Adam on the mean log loss with a small weight decay.
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in (hidden, output)]
    step = 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(train)), max(1, len(train) // 128)):
            step += 1
            layer = np.column_stack([np.tanh(train[rows] @ hidden), np.ones(len(rows))])
            error = (_probability(layer @ output) - truth[rows]) / len(rows)
            back = np.outer(error, output[:-1]) * (1 - layer[:, :-1] ** 2)
            for weights, gradient, moment in zip((hidden, output), (train[rows].T @ back, layer.T @ error), moments):
                gradient = gradient + 1e-4 * weights
                moment[0] = 0.9 * moment[0] + 0.1 * gradient
                moment[1] = 0.999 * moment[1] + 0.001 * gradient**2
                weights -= 0.01 * (moment[0] / (1 - 0.9**step)) / (np.sqrt(moment[1] / (1 - 0.999**step)) + 1e-8)
    model = QualityModel(vectors, center, scale, hidden, output, 1.0)
    logits, truth = model.logits(inputs[kept_out]), labels[kept_out]
    candidates = np.geomspace(0.5, 8, 41)
    losses = [np.logaddexp(0, np.where(truth == 1, -1, 1) * logits / t).sum() for t in candidates]
    temperature = float(candidates[int(np.argmin(losses))]) if len(truth) else 1.0
    return QualityModel(vectors, center, scale, hidden, output, temperature)


def score_texts(texts: pa.Array, model: QualityModel) -> np.ndarray:
    """Calibrated probability of label 1 for each text; null counts as empty."""
    return _probability(model.logits(pooled(texts, model.vectors)) / model.temperature)


def quality(spark: SparkSession, text: Column, model: QualityModel) -> Column:
    """Each text's probability of being good, as a column (double, never null)."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(score_texts(column, shared.value))

    return score(text)
