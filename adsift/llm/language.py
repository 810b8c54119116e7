"""Language identification by the nearest of several centroids per language.

A text is a normalised TF-IDF vector of its hashed byte trigrams. Document
frequencies come from every training text; spherical k-means over a bounded
sample gives each language a few centroids, so that its registers need not
share one. The nearest centroid by cosine decides. A text that lies farther from it
than nearly all of the texts it was learnt from is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adsift.llm.samples import one_array
from adsift.llm.textblock import LETTERS, TextBlock, blocks

GRAM_BITS = 12
_LETTER = regex.compile(r"\p{L}")
UNKNOWN = "und"
#: A cluster's own distances count in full once it has many more texts than this.
_BORROWED = 20


def _gram_counts(block: TextBlock) -> np.ndarray:
    """Trigram counts of each text (rows); a run of non-letters counts as one blank."""
    data = np.where(LETTERS[block.data] == 1, block.data, 32).astype(np.uint32)
    docs = np.repeat(np.arange(block.n_docs), np.diff(block.offsets))
    keep = np.ones(len(data), bool)
    keep[1:] = (data[1:] != 32) | (data[:-1] != 32)
    data, docs = data[keep], docs[keep]
    if len(data) < 3:
        return np.zeros((block.n_docs, 1 << GRAM_BITS), np.float32)
    code = (data[:-2] * 65536 + data[1:-1] * 256 + data[2:]) * np.uint32(2654435761)
    inside = docs[:-2] == docs[2:]
    keys = (docs[:-2][inside] << GRAM_BITS) + (code[inside] >> np.uint32(32 - GRAM_BITS))
    counts = np.bincount(keys, minlength=block.n_docs << GRAM_BITS)
    return counts.reshape(block.n_docs, -1).astype(np.float32)


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, n_docs = np.zeros(1 << GRAM_BITS, np.int64), 0
    for batch in batches:
        for _, block in blocks(batch.column(0), fold_case=True):
            total += (_gram_counts(block) > 0).sum(axis=0)
            n_docs += block.n_docs
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.append(used, -1)), pa.array(np.append(total[used], n_docs))], names=["gram", "n"]
    )


@dataclass(frozen=True)
class LanguageModel:
    """Inverse document frequencies, unit centroids, and the language and rejection distance of each."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: tuple[str, ...]
    limits: np.ndarray
    sharpness: float = 12.0
    slack: float = 0.03


def _vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    weighted = np.log1p(counts) * idf
    return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-9)


def _limits(vectors: np.ndarray, names: np.ndarray, centroids: np.ndarray, languages: list[str], quantile: float) -> np.ndarray:
    """For each centroid, the distance that only a few of its texts exceed.

    Texts nearest to another language's centroid say nothing about their own. A small
    cluster takes part of its limit from all texts.
    """
    if not len(vectors):
        return np.ones(len(centroids))
    cosines = vectors @ centroids.T
    nearest = cosines.argmax(axis=1)
    own = np.array(languages, object)[nearest] == names
    nearest, distance = nearest[own], 1 - cosines.max(axis=1)[own]
    usual = np.quantile(distance, quantile)
    limits = []
    for k in range(len(centroids)):
        members = distance[nearest == k]
        limit = np.quantile(members, quantile) if len(members) else usual
        limits.append((len(members) * limit + _BORROWED * usual) / (len(members) + _BORROWED))
    return np.array(limits)


def fit(
    training: DataFrame, per_language: int = 400, clusters: int = 4, rounds: int = 8, min_share: float = 0.1, quantile: float = 0.99
) -> LanguageModel:
    """Learn from the columns ``doc_id``, ``text`` and ``lang`` (rows with a null are left out).

    Every text counts for the document frequencies. The centroids come from
    about ``per_language`` texts of each language, chosen by a hash of the id. A cluster
    with less than ``min_share`` of them is dropped as mislabelled where it lies closer to
    the largest cluster of another language than to that of its own. ``quantile`` of a
    centroid's texts lie within its rejection distance.
    """
    training = training.select("doc_id", "text", "lang").dropna()
    grams = training.select("text").mapInArrow(_document_frequencies, "gram long, n long")
    frequencies = {r["gram"]: r["n"] for r in grams.groupBy("gram").agg(F.sum("n").alias("n")).collect()}
    n_docs = frequencies.pop(-1, 0)
    idf = np.zeros(1 << GRAM_BITS, np.float32)
    for gram, n in frequencies.items():
        idf[gram] = np.log((1 + n_docs) / (1 + n)) + 0.1
    shares = {r["lang"]: min(1.0, per_language / r["n"]) for r in training.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    centroids, languages, found = [], [], []
    names, vectors = np.empty(0, object), np.empty((0, 1 << GRAM_BITS), np.float32)
    if shares:
        share = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])[F.col("lang")]
        spread = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
        sample = training.where(spread < share).select(spread.alias("spread"), "text", "lang").toArrow().sort_by("spread")
        names = np.array(sample["lang"].to_pylist(), object)
        vectors = np.concatenate(
            [vectors, *(_vectors(_gram_counts(b), idf) for _, b in blocks(one_array(sample["text"]), fold_case=True))]
        )
        for language in sorted(shares):
            own = vectors[names == language]
            centers = own[:clusters]
            for _ in range(rounds):
                nearest = (own @ centers.T).argmax(axis=1) if len(own) else np.empty(0, int)
                sums = np.stack([own[nearest == k].sum(axis=0) for k in range(len(centers))]) if len(own) else centers
                centers = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
            if len(own):
                members = np.bincount((own @ centers.T).argmax(axis=1), minlength=len(centers))
                found.append((language, centers[members > 0], members[members > 0]))
    largest = [centers[members.argmax()] for _, centers, members in found]
    for k, (language, centers, members) in enumerate(found):
        at_home = (centers @ np.stack(largest).T).argmax(axis=1) == k
        centers = centers[at_home | (members >= min(min_share * members.sum(), members.max()))]
        centroids.append(centers)
        languages += [language] * len(centers)
    table = np.concatenate(centroids) if centroids else np.zeros((0, len(idf)), np.float32)
    return LanguageModel(idf, table, tuple(languages), _limits(vectors, names, table, languages, quantile))


def identify_texts(texts: pa.Array, model: LanguageModel) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """Language, its share of the evidence (0 to 1), cosine distance and rejection of each text.

    A text that is null or has no letter is ``und`` with share 0 and distance 1, and
    rejected. So is every text when nothing was learnt.
    """
    names = sorted(set(model.languages))
    found, share, distance = [UNKNOWN] * len(texts), np.zeros(len(texts)), np.ones(len(texts))
    rejected = np.ones(len(texts), bool)
    if not names:
        return found, share, distance, rejected
    of_centroid = np.array([names.index(x) for x in model.languages])
    for start, block in blocks(texts, fold_case=True):
        cosines = _vectors(_gram_counts(block), model.idf) @ model.centroids.T
        best = np.stack([cosines[:, of_centroid == k].max(axis=1) for k in range(len(names))], axis=1)
        limit = model.limits[cosines.argmax(axis=1)]
        odds = np.exp(model.sharpness * (best - best.max(axis=1, keepdims=True)))
        for i, text in enumerate(texts.slice(start, block.n_docs).to_pylist()):
            if text and _LETTER.search(text):
                k = int(best[i].argmax())
                found[start + i] = names[k]
                share[start + i] = odds[i, k] / odds[i].sum()
                distance[start + i] = 1 - min(1.0, float(best[i, k]))
                rejected[start + i] = distance[start + i] > limit[i] + model.slack
    return found, share, distance, rejected


def language(spark: SparkSession, text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang``, ``score``, ``distance`` and ``rejected`` for each text.

    ``rejected`` marks texts farther from the nearest centroid than its own texts are;
    ``lang`` still names its language.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double, distance: double, rejected: boolean>")
    def identify(column: pa.Array) -> pa.Array:
        lang, score, distance, rejected = identify_texts(column, shared.value)
        return pa.StructArray.from_arrays(
            [pa.array(lang, pa.string()), pa.array(score), pa.array(distance), pa.array(rejected)],
            names=["lang", "score", "distance", "rejected"],
        )

    return identify(text)
