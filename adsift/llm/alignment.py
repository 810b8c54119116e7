"""Tokens of two tokenizers aligned by the bytes they cover.

Both tokenizers cut the same bytes. Every token points to the farthest-right token of the other side
that it overlaps; a token that ends where the other side ends too points to itself. Doubling
these pointers leads every token to the end of its group within a few steps, however long the
group: the shortest stretch of text that both tokenizers cut off alike.

Links are all pairs of overlapping tokens. Their counts over the corpus are summed by
Spark. The most frequent id pairs, a table of bounded size, are sent to all tasks; links of any
other pair meet their counts in a join.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from adsift.session import fresh_run_dir

#: Id pairs whose counts every task holds, at 13 bytes each.
FREQUENT_PAIRS = 1 << 20
BLOCK_CHARACTERS = 500_000

# How the byte-level vocabulary splits a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Tokenizers:
    """A byte-level BPE (A) and a SentencePiece model (B), with the bytes of each id."""

    def __init__(self, folder: str):
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.a = tiktoken.Encoding("a", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(pieces)
        ]
        self.a_length = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            self.a_length[rank] = len(token)
        self.b_length = np.array([len(token) for token in self.b_bytes], np.int64)
        # Each id as text with what may follow it: another of its kind, or the other side (A), or the next group (B).
        self.a_text = [f"{i}{mark}" for mark in ",|" for i in range(len(self.a_length))]
        self.b_text = [f"{i}{mark}" for mark in ",;" for i in range(len(self.b_length))]
        self.text = self.a_text + self.b_text

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a space and ``text`` on both sides; none if a side does not keep the bytes."""
        nothing = np.empty(0, np.int64)
        whole = (" " + text).encode()
        b = self.b.encode(text)
        if not text or b"".join([self.b_bytes[i] for i in b]) != whole:
            return nothing, nothing
        return self.a.encode_to_numpy(" " + text, disallowed_special=()).astype(np.int64), np.array(b, np.int64)


@lru_cache(maxsize=1)
def tokenizers(folder: str) -> Tokenizers:
    """The tokenizers in ``folder``, once per process."""
    return Tokenizers(folder)


def group_ends(a_ends: np.ndarray, b_ends: np.ndarray) -> np.ndarray:
    """For every A token, then every B token: the B token that ends its group.

    Both sides are the end offsets of tokens that cover the same bytes.
    """
    n = len(a_ends)
    follow = np.concatenate([n + np.searchsorted(b_ends, a_ends), np.searchsorted(a_ends, b_ends)])
    own = np.arange(n, n + len(b_ends))
    follow[n:] = np.where(a_ends[follow[n:]] > b_ends, follow[n:], own)
    while True:
        further = follow[follow]
        if np.array_equal(further, follow):
            return follow - n
        follow = further


def _aligned(texts: list[str], folder: str) -> Iterator[tuple[int, int, int, int, str, bytes]]:
    """Tokens of A and B, groups, links, digest of the groups and the links' id pairs of each text."""
    both = tokenizers(folder)
    encoded = [both.encode(text) for text in texts]
    n_a, n_b = (np.array([len(pair[side]) for pair in encoded]) for side in (0, 1))
    a, b = (np.concatenate([pair[side] for pair in encoded]) for side in (0, 1))
    if not len(a):
        yield from [(0, 0, 0, 0, "", b"")] * len(texts)
        return
    a_ends, b_ends = np.cumsum(both.a_length[a]), np.cumsum(both.b_length[b])
    last = group_ends(a_ends, b_ends)
    closes_b = np.zeros(len(b), bool)
    closes_b[last] = True
    group_b = np.cumsum(closes_b) - closes_b
    group_a = group_b[last[: len(a)]]
    closes_a = np.append(group_a[1:] != group_a[:-1], True)

    # The groups in order, each with its A ids before its B ids.
    codes = np.empty(len(a) + len(b), np.int64)
    codes[np.arange(len(a)) + np.searchsorted(group_b, group_a)] = a + closes_a * len(both.a_length)
    codes[np.arange(len(b)) + np.searchsorted(group_a, group_b, side="right")] = len(both.a_text) + b + closes_b * len(both.b_length)
    # Between two neighbouring ends of either side lies one link.
    ends = np.union1d(a_ends, b_ends)
    pairs = (a[np.searchsorted(a_ends, ends)] << 16 | b[np.searchsorted(b_ends, ends)]).astype("<u4")

    a_to, b_to = np.cumsum(n_a), np.cumsum(n_b)
    groups_to = np.concatenate([[0], np.cumsum(closes_b)])[b_to]
    links_to = np.searchsorted(ends, np.concatenate([[0], a_ends])[a_to], side="right")
    at = (0, 0, 0)
    for k in range(len(texts)):
        tokens, groups, links = int(a_to[k] + b_to[k]), int(groups_to[k]), int(links_to[k])
        written = "".join([both.text[code] for code in codes[at[0] : tokens].tolist()])[:-1]
        digest = sha256(written.encode()).hexdigest() if written else ""
        yield int(n_a[k]), int(n_b[k]), groups - at[1], links - at[2], digest, pairs[at[2] : links].tobytes()
        at = tokens, groups, links


def _blocks(texts: pa.Array) -> Iterator[list[str]]:
    block, size = [], 0
    for text in texts:
        block.append(text.as_py() or "")
        size += len(block[-1])
        if size > BLOCK_CHARACTERS:
            yield block
            block, size = [], 0
    if block:
        yield block


def aligned(docs: DataFrame, folder: str) -> DataFrame:
    """Groups and links of each row of ``docs`` (``doc_id, text``), without corpus counts.

    ``row`` numbers the rows. ``pairs`` has four bytes for each link: its A id times 65536, plus its B id.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            at = 0
            for texts in _blocks(batch.column("text")):
                columns = zip(*_aligned(texts, folder))
                rows = np.arange(row, row + len(texts))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows), batch.column("doc_id").slice(at, len(texts)), *map(pa.array, columns)],
                    names=["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs"],
                )
                at, row = at + len(texts), row + len(texts)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"row long, doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs binary"
    return docs.select("doc_id", "text").mapInArrow(align, schema)


def _all_pairs(column: pa.Array) -> np.ndarray:
    """The id pairs of all rows, one after another."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view("<u4") if data else np.empty(0, "<u4")


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs, counts = np.unique(_all_pairs(batch.column("pairs")), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(counts)], names=["pair", "n"])


def pair_counts(links: DataFrame) -> DataFrame:
    """How many links of the corpus hold each id pair, and whether no pair of its B id has more."""
    counts = links.select("pairs").mapInArrow(_count_pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("count"))
    best = counts.groupBy(F.col("pair").bitwiseAND(0xFFFF).alias("b")).agg(F.max("count").alias("most"))
    return counts.join(best, F.col("pair").bitwiseAND(0xFFFF) == F.col("b")).select(
        "pair", "count", (F.col("count") == F.col("most")).alias("best")
    )


def _most_frequent(counts: DataFrame, limit: int) -> pa.Table:
    """All pairs from some count on, at most ``limit`` of them, in order."""
    size = F.floor(F.log2("count")).cast("int")
    # At most 64 rows.
    sizes = {row["size"]: row["pairs"] for row in counts.groupBy(size.alias("size")).agg(F.count("*").alias("pairs")).collect()}
    least, taken = 64, 0
    for power in sorted(sizes, reverse=True):
        taken += sizes[power]
        if taken > limit:
            break
        least = power
    return counts.where(size >= least).toArrow().sort_by("pair")


def align_tokens(docs: DataFrame, folder: str | None = None, frequent: int = FREQUENT_PAIRS) -> DataFrame:
    """Every row of ``docs`` (``doc_id, text``) with the alignment of its tokens.

    ``folder`` (by default ``$TOKENIZER_DIR``) holds the tokenizers. A is the byte-level BPE of a
    space and the text, B the SentencePiece ids of the text. Special tokens are plain text.

    Returns ``doc_id``, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links``, ``n_best`` (links whose count in the
    corpus is the highest of their B id), ``count_sum`` (these counts, added up over the links) and
    ``groups_sha256``, the digest of the groups as ``a1,a2|b1;a3|b2,b3``. Null and empty texts, and
    those that the SentencePiece model does not keep byte by byte, have zeros and an empty digest. Repeated rows
    count and stay. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = folder or os.environ["TOKENIZER_DIR"]
    path = f"{fresh_run_dir(spark, 'alignment')}/links"
    aligned(docs, folder).write.option("compression", "zstd").parquet(path)
    links = spark.read.parquet(path)
    counts = pair_counts(links).checkpoint()
    table = _most_frequent(counts, frequent)
    known = spark.sparkContext.broadcast(
        (table["pair"].to_numpy().astype("<u4"), table["count"].to_numpy(), table["best"].to_numpy().astype(np.int64))
    )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row per document with its frequent links, and one for each other pair that it has."""
        pairs, count, best = known.value
        for batch in batches:
            rows = batch.column("row").to_numpy()
            n_links = batch.column("n_links").to_numpy()
            own = _all_pairs(batch.column("pairs"))
            of_row = np.repeat(np.arange(len(rows)), n_links)
            place = np.minimum(np.searchsorted(pairs, own), max(len(pairs) - 1, 0))
            found = pairs[place] == own if len(pairs) else np.zeros(len(own), bool)
            sums = np.zeros((2, len(rows)), np.int64)
            for total, values in zip(sums, (count, best)):
                running = np.zeros(len(own) + 1, np.int64)
                np.cumsum(np.where(found, values[place], 0) if len(pairs) else 0 * own, out=running[1:])
                to = np.cumsum(n_links)
                total[:] = running[to] - running[to - n_links]
            rest, times = np.unique(of_row[~found].astype(np.int64) << 32 | own[~found], return_counts=True)
            n, none = len(rows), np.zeros(len(rest), np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([rows, rows[rest >> 32]])),
                    pa.array(np.concatenate([-1 - rows, rest & 0xFFFFFFFF])),  # a document's own row matches no pair
                    pa.array(np.concatenate([np.zeros(n, np.int64), times])),
                    pa.array(np.concatenate([sums[0], none])),
                    pa.array(np.concatenate([sums[1], none])),
                ],
                names=["row", "pair", "times", "count_sum", "n_best"],
            )

    scored = links.select("row", "n_links", "pairs").mapInArrow(score, "row long, pair long, times long, count_sum long, n_best long")
    joined = scored.join(counts, "pair", "left")
    more = F.coalesce(F.col("times") * F.col("count"), F.lit(0))
    best = F.when(F.col("best"), F.col("times")).otherwise(0)
    sums = joined.groupBy("row").agg(
        F.sum(F.col("count_sum") + more).alias("count_sum"), F.sum(F.col("n_best") + best).alias("n_best")
    )
    return links.drop("pairs").join(sums, "row").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
