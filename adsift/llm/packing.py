"""Best-fit packing of tokenised documents into fixed-length sequences.

Packing proceeds in bulk rounds, longest documents first. In each round the
documents of one length are matched with the open gaps by a successor sweep (the
smallest gap that still fits comes first), documents and gaps of equal
size pair up by rank, and the gaps shrink. Lengths are bounded by the sequence length, so the
sorted lists of documents and gaps are kept as runs of equal size: the sweeps touch a few thousand
runs whatever the number of documents, and only the lookup of each
document's run and rank is done per row, on the cluster.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

_CACHE_ENTRIES = 1_200_000
#: Longer words (in bytes) seldom come up again and would fill the memory.
_LONGEST_KNOWN = 40
#: Between a letter and a mark. A blank put there changes no ids, and makes words come up again.
_WORD_END = re.compile(rb"(?<=[a-z])(?=[!-&(-/:-@\[-`{-~])")


class WordTokenizer:
    """Token ids of a text as little-endian 32-bit bytes, with known words remembered.

    For tokenizers that ignore white space and ASCII case, and never join text across a
    blank or from a letter to a mark other than the apostrophe. A text's ids are then
    those of its words. A text that may hold a special token is only cut at blanks.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on each core
        self._tokenizer = Tokenizer.from_file(path)
        self._known: dict[bytes, bytes] = {b"": b""}

    def encode(self, texts: list[str]) -> list[bytes]:
        split = []
        for text in texts:
            data = text.encode()
            if b"<|" not in data:
                data = _WORD_END.sub(b" ", data.lower())
            split.append(data.replace(b"\n", b" ").split(b" "))
        known = self._known
        if len(known) > _CACHE_ENTRIES:
            known = self._known = {b"": b""}
        new = list({word for words in split for word in words if word not in known})
        found = self._tokenizer.encode_batch_fast([word.decode() for word in new], add_special_tokens=False)
        for word, encoding in zip(new, found):
            known[word] = array("I", encoding.ids).tobytes()
        found = [b"".join(map(known.__getitem__, words)) for words in split]
        for word in new:
            if len(word) > _LONGEST_KNOWN:
                del known[word]
        return found


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer at ``path``, with its known words, once per process."""
    return WordTokenizer(path)


def _slices(texts: pa.Array, characters: int) -> Iterator[list[str]]:
    """The column as lists of texts of about ``characters`` in total; null as empty."""
    group, size = [], 0
    for text in texts:
        value = text.as_py() or ""
        group.append(value)
        size += len(value)
        if size > characters:
            yield group
            group, size = [], 0
    if group:
        yield group


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 0) -> DataFrame:
    """Documents (``doc_id, text``) as pieces of at most ``capacity`` tokens.

    Each document is its token ids and then ``end_id``. Returns ``doc_id, piece, start, length,
    ids_crc32`` and, for the packing, ``part`` and ``rank``: the piece is number ``rank`` of
    its length in task ``part``. A null text is an empty one: a single ``end_id``.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokenizer(tokenizer)
        part, seen = TaskContext.get().partitionId(), [0] * (capacity + 1)
        for batch in batches:
            rows: list[tuple] = []
            at = 0
            for texts in _slices(batch.column("text"), 2_000_000):
                for ids in encoder.encode(texts):
                    ids += end
                    for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                        own = ids[start : start + 4 * capacity]
                        length = len(own) // 4
                        rows.append((at, piece, start // 4, length, zlib.crc32(own), part, seen[length]))
                        seen[length] += 1
                    at += 1
            numbers = np.array(rows, np.int64).reshape(-1, 7)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(numbers[:, 0]))]
                + [pa.array(numbers[:, k].astype(np.int32 if k in (1, 5) else np.int64)) for k in range(1, 7)],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "part", "rank"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, part int, rank long"
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


@dataclass(frozen=True)
class PackingPlan:
    """Runs of equally long pieces, sorted by length and first rank.

    Ranks ``first, first + 1, ...`` of a run go to consecutive sequences from ``sequence``
    on, ``per_sequence`` to each, one behind the other from ``offset`` on.
    """

    length: np.ndarray
    first: np.ndarray
    sequence: np.ndarray
    per_sequence: np.ndarray
    offset: np.ndarray
    n_sequences: int

    def place(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces with these lengths and ranks."""
        run = np.empty(len(length), np.int64)
        for size in np.unique(length):
            low, high = np.searchsorted(self.length, [size, size + 1])
            own = length == size
            run[own] = low + np.searchsorted(self.first[low:high], rank[own], side="right") - 1
        within = rank - self.first[run]
        per = self.per_sequence[run]
        return self.sequence[run] + within // per, self.offset[run] + within % per * length


def plan_packing(counts: dict[int, int], capacity: int) -> PackingPlan:
    """Best-fit decreasing for ``counts[length]`` pieces of each length up to ``capacity``."""
    gaps: list[tuple[int, int, int]] = []  # size, first sequence, number of sequences; sorted
    runs: list[tuple[int, int, int, int, int]] = []
    opened = 0
    for length in sorted((n for n, count in counts.items() if count), reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(gaps, (length, -1, -1))
            if at < len(gaps):
                size, sequence, number = gaps.pop(at)
            else:
                size, sequence, number = capacity, opened, -(-left // (capacity // length))
                opened += number
            per = size // length
            full = min(number, left // per)
            if full:
                runs.append((length, rank, sequence, per, capacity - size))
                rank, left = rank + full * per, left - full * per
                if size > per * length:
                    insort(gaps, (size - per * length, sequence, full))
            if full < number and left:  # fewer pieces than this gap could take
                runs.append((length, rank, sequence + full, left, capacity - size))
                insort(gaps, (size - left * length, sequence + full, 1))
                full, left = full + 1, 0
            if full < number:
                insort(gaps, (size, sequence + full, number - full))
    table = np.array(sorted(runs), np.int64).reshape(-1, 5)
    return PackingPlan(*table.T, n_sequences=opened)


def pack(docs: DataFrame, tokenizer: str | None = None, capacity: int = 2048) -> DataFrame:
    """Place every piece of every document (``doc_id, text``) in a sequence.

    ``tokenizer`` is the path of a ``tokenizers`` file, by default ``word_bpe_49k.json`` in
    ``$TOKENIZER_DIR``; every executor must be able to read it. Returns ``doc_id, piece, start, length,
    ids_crc32, sequence_id, offset``. Repeated rows are packed each time they occur.

    Needs a checkpoint folder: the pieces' short rows are written once, so that
    ranks stay the same when a task runs again.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_pieces(docs, path, capacity).checkpoint()
    per_task = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = per_task.withColumn("base", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    # One row per possible length: at most ``capacity``.
    counts = {r["length"]: r["n"] for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = docs.sparkSession.sparkContext.broadcast(plan_packing(counts, capacity))

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        found = plan.value.place(length.to_numpy(zero_copy_only=False), rank.to_numpy(zero_copy_only=False))
        return pa.StructArray.from_arrays([pa.array(x) for x in found], names=["sequence_id", "offset"])

    ranked = pieces.join(bases.select("length", "part", "base"), ["length", "part"])
    placed = ranked.withColumn("at", place("length", F.col("rank") + F.col("base")))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "at.sequence_id", "at.offset")
