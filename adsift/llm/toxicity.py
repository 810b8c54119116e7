"""Toxicity scores from FTRL-proximal logistic regression.

Features are hashed words, their stems (first four to eight bytes, so that
inflected forms share evidence), word pairs and skip pairs (one word left out),
each counted once per text. Training gives every weight its own learning rate and
an L1 penalty, which leaves most weights at exactly zero. The rest is a small
table of indices and weights that is broadcast to the scoring tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from adsift.llm.textblock import LETTERS, SMALL_BLOCK_BYTES, TextBlock, blocks, mix, windows

STEM_BYTES = (4, 5, 6, 7, 8)


@dataclass(frozen=True)
class ToxicityModel:
    """Nonzero weights by feature index, below ``2**bits``."""

    bits: int
    bias: float
    indices: np.ndarray
    weights: np.ndarray

    def dense(self) -> np.ndarray:
        table = np.zeros(1 << self.bits, np.float32)
        table[self.indices] = self.weights
        return table


def _features(block: TextBlock, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Feature index and document of every word, stem, word pair and skip pair."""
    starts, ends, docs = block.runs(LETTERS)
    words = block.hashes(starts, ends)
    hashed, owner = [words], [docs]
    for length in STEM_BYTES:
        longer = np.flatnonzero(ends - starts > length)
        stems = block.hashes(starts[longer], starts[longer] + length)
        hashed.append(mix(stems + np.uint64(length)))
        owner.append(docs[longer])
    for skip in (0, 1):
        pairs, first = windows(words, docs, 2, skip)
        hashed.append(pairs)
        owner.append(docs[first])
    return (np.concatenate(hashed) >> np.uint64(64 - bits)).astype(np.int64), np.concatenate(owner)


def _examples(texts: pa.Array, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The distinct features of some texts at a time, and where each but the first text's begin."""
    for _, block in blocks(texts, fold_case=True, block_bytes=SMALL_BLOCK_BYTES):
        index, docs = _features(block, bits)
        keys = np.unique((docs << bits) | index)
        yield (keys & ((1 << bits) - 1)).astype(np.int32), np.searchsorted(keys, np.arange(1, block.n_docs) << bits)


def fit(
    texts: pa.Array,
    labels: np.ndarray,
    bits: int = 20,
    alpha: float = 1.0,
    beta: float = 1.0,
    l1: float = 5.0,
    l2: float = 0.0,
    epochs: int = 4,
    min_texts: int = 3,
    prior: float | None = None,
) -> ToxicityModel:
    """Learn from labelled texts (label 1: toxic), in the order given.

    A feature seen in fewer than ``min_texts`` of them is ignored. ``prior`` is the share
    of label 1 where the texts were drawn from, if the sample has another one.
    Without rows of both labels there is nothing to tell apart; the model then
    gives every text the share of label 1 (0.5 without any row).
    """
    labels = np.asarray(labels, np.float64)
    if not len(labels) or labels.min() == labels.max():
        prior = float(np.clip(labels.mean(), 1e-6, 1 - 1e-6)) if len(labels) else 0.5
        return ToxicityModel(bits, float(np.log(prior / (1 - prior))), np.empty(0, np.int64), np.empty(0, np.float32))
    bias_at = 1 << bits
    # Features are found twice, so that those of few texts, which are most, are never held together.
    seen = np.zeros(bias_at, np.int32)
    for features, cuts in _examples(texts, bits):
        for example in np.split(features, cuts):
            seen[example] += 1
    common = seen >= min_texts
    examples = [example[common[example]] for found in _examples(texts, bits) for example in np.split(*found)]
    gradients, squares = np.zeros(bias_at + 1), np.zeros(bias_at + 1)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        z, n = gradients[at], squares[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - l1, 0)
        return -shrunk / ((beta + np.sqrt(n)) / alpha + l2)

    for _ in range(epochs):
        for example, label in zip(examples, labels):
            at = np.append(example, bias_at)
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            old = squares[at]
            new = old + gradient * gradient
            gradients[at] += gradient - (np.sqrt(new) - np.sqrt(old)) / alpha * w
            squares[at] = new
    learned = weights(slice(None)).astype(np.float32)
    kept = np.flatnonzero(learned[:-1])
    bias = float(learned[-1])
    if prior is not None:
        odds = lambda share: np.log(share / (1 - share))
        bias += float(odds(np.clip(prior, 1e-6, 1 - 1e-6)) - odds(labels.mean()))
    return ToxicityModel(bits, bias, kept, learned[kept])


def score_texts(texts: pa.Array, model: ToxicityModel, table: np.ndarray | None = None) -> np.ndarray:
    """Probability of label 1 for each text; a null or empty text gets the bias alone."""
    table = model.dense() if table is None else table
    scores = np.full(len(texts), model.bias)
    for start, block in blocks(texts, fold_case=True):
        index, docs = _features(block, model.bits)
        counted = table[index] != 0
        pairs = np.unique((docs[counted] << model.bits) | index[counted])
        sums = np.bincount(pairs >> model.bits, table[pairs & (len(table) - 1)], minlength=block.n_docs)
        scores[start : start + block.n_docs] += sums
    return 1 / (1 + np.exp(-np.clip(scores, -35, 35)))


def toxicity(spark: SparkSession, text: Column, model: ToxicityModel) -> Column:
    """Each text's probability of being toxic, as a column (double, never null)."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(score_texts(column, shared.value))

    return score(text)
