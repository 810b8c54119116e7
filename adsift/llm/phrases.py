"""Phrases whose words occur together far more often than apart, per language.

Every task indexes its texts in shards. A shard's index is an FM-index over word ids: the
suffixes in order, the word before each (the Burrows-Wheeler transform) and the mapping from a
suffix to the one that starts a word earlier. A phrase is an interval of that order. Extending
all intervals by the word before them gives every phrase one word longer, with its count
and the intervals of its first and its last words. Spark adds the counts of all shards.

Few phrases are frequent, and a frequent phrase has only frequent pairs of words. So pairs are
counted first, by hash. A bit set of fixed size tells every task which pairs may be frequent, and only
phrases made of these are extended further and counted by their text. The bit set
saves work and decides nothing: final counts are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adsift.llm.textblock import TextBlock, blocks, byte_classes, mix

SHARD_BYTES = 500_000
#: Bits that tell frequent pairs of words from others: 16 MB in every task.
PAIR_BITS = 27

# Words end at a space or tab, phrases also at these marks.
_ENDS = byte_classes(".,;:!?\n\v\f\r")
_WORDS = np.where(_ENDS == 0, 1, 0).astype(np.uint8)
_WORDS[[0x20, 0x09]] = 0


@dataclass
class Level:
    """All phrases of one length in a shard, in the order of the index.

    ``at`` is where each occurs first in the index, ``count`` how often it occurs. ``first`` and ``last`` are
    its parts without the last and without the first word, as numbers of the level before.
    """

    at: np.ndarray
    count: np.ndarray
    first: np.ndarray
    last: np.ndarray


class WordIndex:
    """FM-index over word ids from 1; 0 separates pieces and ends the sequence.

    Suffixes are ordered by their first ``depth`` words, which is enough for phrases up to that length.
    """

    def __init__(self, words: np.ndarray, depth: int):
        self.words = words
        rank, known = words.astype(np.int64), 1
        while known < depth:
            key = rank * (int(rank.max(initial=0)) + 1)
            key[:-known] += rank[known:]
            self.order = np.argsort(key, kind="stable")
            ordered = key[self.order]
            rank = np.empty(len(key), np.int64)
            rank[self.order] = np.cumsum(np.append(False, ordered[1:] != ordered[:-1]))
            known *= 2
        before = words[self.order - 1]
        # Suffix number k is the word before suffix number ``tail[k]``, and that suffix.
        self.tail = np.argsort(before, kind="stable")
        self.head = words[self.order]

    def levels(self, depth: int) -> Iterator[Level]:
        """The phrases of one word, two words and so on, as long as the caller goes on."""
        label = np.zeros(len(self.words), np.int64)
        for _ in range(depth):
            tail = label[self.tail]
            new = np.ones(len(tail), bool)
            new[1:] = (self.head[1:] != self.head[:-1]) | (tail[1:] != tail[:-1])
            at = np.flatnonzero(new)
            yield Level(at, np.diff(np.append(at, len(new))), label[at], tail[at])
            label = np.cumsum(new) - 1


class Shard:
    """Words of some texts: ids in order, and hash, place and language of each id."""

    def __init__(self, block: TextBlock, langs: pa.Array):
        starts, ends, docs = block.runs(_WORDS)
        self.langs = langs.dictionary_encode()
        seeds = [int.from_bytes(blake2b(lang.encode(), digest_size=8).digest()) for lang in self.langs.dictionary.to_pylist()]
        lang = self.langs.indices.to_numpy()[docs]
        hashes = mix(block.hashes(starts, ends) + np.array(seeds, np.uint64)[lang])
        self.hashes, place, ids = np.unique(hashes, return_index=True, return_inverse=True)
        self.block, self.starts, self.ends, self.lang = block, starts[place], ends[place], lang[place]
        # A piece ends with its text or at a mark.
        marks = np.cumsum(_ENDS[block.data], dtype=np.int64)[starts]
        new = np.ones(len(starts), bool)
        new[1:] = (docs[1:] != docs[:-1]) | (marks[1:] != marks[:-1])
        self.words = np.zeros(len(starts) + int(new.sum()) + 1, np.int64)
        self.words[np.arange(len(starts)) + np.cumsum(new)] = ids + 1

    def texts(self, ids: np.ndarray) -> pa.Array:
        used, place = np.unique(ids - 1, return_inverse=True)
        data = self.block.data.tobytes()
        words = [data[s:e].decode() for s, e in zip(self.starts[used].tolist(), self.ends[used].tolist())]
        return pa.array(words, pa.string()).take(pa.array(place))


def _shards(batch: pa.RecordBatch) -> Iterator[Shard]:
    texts = batch.column("text")
    langs = pc.fill_null(batch.column("lang").cast(pa.string()), "und")
    for start, block in blocks(texts, fold_case=True, block_bytes=SHARD_BYTES):
        shard = Shard(block, langs.slice(start, block.n_docs))
        if len(shard.hashes):
            yield shard


def _pair_keys(shard: Shard, index: WordIndex, level: Level) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each pair of words, 0 where it is none, and the words' places in the sequence."""
    place = index.order[level.at]
    one, other = shard.words[place], shard.words[np.minimum(place + 1, len(shard.words) - 1)]
    keys = mix(shard.hashes[one - 1] * np.uint64(0x9E3779B97F4A7C15) + shard.hashes[other - 1]) | np.uint64(1 << 63)
    return np.where((one > 0) & (other > 0), keys, 0), place


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard in _shards(batch):
            index = WordIndex(shard.words, 2)
            _, pairs = index.levels(2)
            keys, _ = _pair_keys(shard, index, pairs)
            yield pa.RecordBatch.from_arrays([pa.array(keys[keys > 0].view(np.int64)), pa.array(pairs.count[keys > 0])], names=["pair", "n"])


def _frequent_pairs(texts: DataFrame, least: int) -> np.ndarray:
    """A bit set over hashes of pairs; every pair that occurs ``least`` times in a language has its bit."""
    counts = texts.mapInArrow(_count_pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    bit = F.col("pair").bitwiseAND((1 << PAIR_BITS) - 1) + 1
    chunks = counts.where(F.col("n") >= least).groupBy(F.bitmap_bucket_number(bit).alias("chunk")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")
    )
    found = np.zeros((1 << PAIR_BITS) // 8, np.uint8)
    for chunk, bits in chunks.collect():  # at most 2 ** PAIR_BITS bits in all
        found[(chunk - 1) * len(bits) : chunk * len(bits)] = np.frombuffer(bits, np.uint8)
    return found


def phrase_counts(texts: DataFrame, longest: int, least: int) -> DataFrame:
    """``lang, words, phrase, count`` of the phrases that occur at least ``least`` times in a language.

    The number of all its words is the count of a row with ``words`` 0.
    """
    frequent = texts.sparkSession.sparkContext.broadcast(_frequent_pairs(texts, least))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in _shards(batch):
                index = WordIndex(shard.words, longest)
                possible = np.ones(1, bool)
                for length, level in enumerate(index.levels(longest), 1):
                    if length == 1:
                        possible = index.head[level.at] > 0
                    elif length == 2:
                        keys, _ = _pair_keys(shard, index, level)
                        bits = (keys & np.uint64((1 << PAIR_BITS) - 1)).astype(np.int64)
                        possible = (keys > 0) & (frequent.value[bits >> 3] >> (bits & 7) & 1).astype(bool)
                    else:
                        possible = possible[level.first] & possible[level.last]
                    place, n = index.order[level.at[possible]], level.count[possible]
                    words = [shard.texts(shard.words[place + k]) for k in range(length)]
                    lang = shard.langs.dictionary.take(pa.array(shard.lang[shard.words[place] - 1]))
                    phrase = pc.binary_join_element_wise(*words, " ") if length > 1 else words[0]
                    yield pa.RecordBatch.from_arrays(
                        [lang, pa.array(np.full(len(n), length, np.int32)), phrase, pa.array(n)], names=["lang", "words", "phrase", "count"]
                    )

    found = texts.mapInArrow(count, "lang string, words int, phrase string, count long")
    counted = found.groupBy("lang", "words", "phrase").agg(F.sum("count").alias("count")).checkpoint()
    totals = counted.where("words = 1").groupBy("lang").agg(F.sum("count").alias("count"))
    return counted.where(F.col("count") >= least).unionByName(
        totals.select("lang", F.lit(0).alias("words"), F.lit("").alias("phrase"), "count")
    )


def _exact(count: str) -> Column:
    """A count whose products may pass 64 bits."""
    return F.col(count).cast("decimal(19,0)")


def collocations(docs: DataFrame, least: int = 30, longest: int = 4, covered: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language in ``docs`` (``text, lang``) whose words belong together.

    Phrases have 2 to ``longest`` words of one piece of text, which ends at any of ``.,;:!?`` and at line
    breaks. They occur ``a >= least`` times; overlapping occurrences count. A phrase is cut where its parts, which occur
    ``l`` and ``r`` times, hold together least; the score of a cut is 2,000,000 * a / (l + r), rounded down. A
    phrase inside a longer one that occurs in ``covered`` percent of its places is left out.

    Returns ``lang, rank, phrase, a, l, r, n, score``; ``n`` is the number of the language's words. A-Z count as
    a-z. Texts without a language are those of ``und``, null texts are empty, repeated rows count again and
    other columns are ignored. Needs a checkpoint folder.
    """
    counts = phrase_counts(docs.select("text", "lang"), longest, least).checkpoint()
    phrases = counts.where("words > 0")
    found = phrases.where("words > 1").select("lang", "words", "phrase", F.col("count").alias("a"))

    cuts = found.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.withColumn("head", F.expr("substring_index(phrase, ' ', k)")).withColumn("rest", F.expr("substring(phrase, length(head) + 2)"))
    heads = phrases.select("lang", F.col("phrase").alias("head"), F.col("count").alias("l"))
    rests = phrases.select("lang", F.col("phrase").alias("rest"), F.col("count").alias("r"))
    scored = cuts.join(heads, ["lang", "head"]).join(rests, ["lang", "rest"]).withColumns({"_a": _exact("a"), "_l": _exact("l"), "_r": _exact("r")})
    score = F.expr("(2000000 * _a) div (_l + _r)").cast("long")
    weakest = scored.select("lang", "phrase", "a", F.struct(score.alias("score"), "k", "l", "r").alias("cut"))
    weakest = weakest.groupBy("lang", "phrase").agg(F.max("a").alias("a"), F.min("cut").alias("cut"))

    # Every shorter phrase inside a phrase, with the count of the most frequent one around it.
    word = F.split("phrase", " ")
    spans = F.expr(
        "flatten(transform(sequence(2, words - 1), size -> transform(sequence(1, words - size + 1), start -> array_join(slice(word, start, size), ' '))))"
    )
    around = found.where("words > 2").withColumn("word", word).select("lang", F.explode(spans).alias("phrase"), F.col("a").alias("around"))
    around = around.groupBy("lang", "phrase").agg(F.max("around").alias("around"))
    kept = weakest.join(around, ["lang", "phrase"], "left").where(
        F.col("around").isNull() | (100 * _exact("around") < covered * _exact("a"))
    )

    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    rows = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score", F.spark_partition_id().alias("part"))
    # First the best of every partition, so that no task sorts all phrases of a language.
    best = rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    totals = counts.where("words = 0").select("lang", F.col("count").alias("n"))
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
