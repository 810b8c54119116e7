"""Whole-batch text processing on UTF-8 bytes.

An Arrow string column is one byte buffer with offsets. The helpers here find
words and hash them with a few array operations over that buffer, so a text
costs nanoseconds per byte and no Python object per word. Blocks are cut
between documents at about ``BLOCK_BYTES``, which bounds the working memory
by the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2_000_000
#: For models fitted beside a Spark driver, whose memory is small.
SMALL_BLOCK_BYTES = 200_000

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20_011).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


def byte_classes(*groups: str | range, rest: int = 0) -> np.ndarray:
    """A class per byte value: bytes of the first group are 1, of the second 2, ..."""
    classes = np.full(256, rest, np.uint8)
    for number, group in enumerate(groups, 1):
        classes[[ord(c) if isinstance(c, str) else c for c in group]] = number
    return classes


#: Words are runs of anything but ASCII white space.
WORDS = byte_classes(rest=1)
WORDS[[0x20, *range(0x09, 0x0E)]] = 0
#: Runs of letters and digits (every non-ASCII character counts as a letter).
LETTERS = byte_classes("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", range(128, 256))
LETTERS[LETTERS > 1] = 1
#: Runs of letters, and runs of symbols, as separate words.
LETTERS_AND_SYMBOLS = np.where(WORDS == 0, 0, np.where(LETTERS == 1, 1, 2)).astype(np.uint8)
#: Lines are runs of anything but a line feed.
LINES = byte_classes(rest=1)
LINES[0x0A] = 0

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32


class _Powers:
    """Powers of the hash multiplier and of its inverse, grown on demand."""

    forward = np.ones(1, np.uint64)
    backward = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.forward) < n:
            size = n * 5 // 4
            for name, factor in (("forward", _MULTIPLIER), ("backward", _INVERSE)):
                steps = np.full(size, factor, np.uint64)
                steps[0] = 1
                setattr(cls, name, np.cumprod(steps, dtype=np.uint64))
        return cls.forward[:n], cls.backward[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit hashes over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class TextBlock:
    """Some documents' texts as one byte array; a null text is an empty one."""

    def __init__(self, texts: pa.Array, fold_case: bool = False):
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        _, offsets, data = texts.buffers()
        self.offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
        first, last = int(self.offsets[0]), int(self.offsets[-1])
        self.data = np.frombuffer(data, np.uint8)[first:last] if last > first else np.empty(0, np.uint8)
        self.offsets = self.offsets - first
        if fold_case:
            self.data = _FOLD[self.data]
        self.n_docs = len(texts)
        self._sums: np.ndarray | None = None

    def runs(self, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and document of every run of bytes of one class above 0."""
        if not len(self.data):
            none = np.empty(0, np.int64)
            return none, none, none
        of_byte = classes[self.data]
        new = np.empty(len(of_byte), bool)
        new[0] = True
        np.not_equal(of_byte[1:], of_byte[:-1], out=new[1:])
        inner = self.offsets[(self.offsets > 0) & (self.offsets < len(of_byte))]
        new[inner] = True
        edges = np.append(np.flatnonzero(new), len(of_byte))
        inside = of_byte[edges[:-1]] > 0
        starts, ends = edges[:-1][inside], edges[1:][inside]
        return starts, ends, np.searchsorted(self.offsets, starts, side="right") - 1

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each span of bytes, equal for equal bytes."""
        if not len(starts):
            return np.empty(0, np.uint64)
        forward, backward = _Powers.upto(len(self.data))
        if self._sums is None:
            self._sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum(_BYTE_CODES[self.data] * forward, out=self._sums[1:])
        return mix((self._sums[ends] - self._sums[starts]) * backward[starts])


def blocks(texts: pa.Array, fold_case: bool = False, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, TextBlock]]:
    """The column in blocks of about ``block_bytes``, each with its first row's number."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        done = sizes[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(sizes, done + block_bytes, side="right")))
        yield start, TextBlock(texts.slice(start, stop - start), fold_case)
        start = stop


def windows(hashes: np.ndarray, docs: np.ndarray, size: int, skip: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each window of ``size`` words of one document, and its first word.

    ``skip`` leaves out that many words after the first of the window.
    """
    span = size + skip
    n = len(hashes) - span + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    first = np.flatnonzero(docs[:n] == docs[span - 1 :])
    combined = hashes[first].copy()
    for k in range(1 + skip, span):
        combined = combined * np.uint64(_MULTIPLIER) + hashes[first + k]
    return mix(combined + np.uint64(size * 64 + skip)), first


def repeated(docs: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which (document, key) pairs occur more than once, and which follow an equal one."""
    if not len(keys):
        return np.zeros(0, bool), np.zeros(0, bool)
    spread = keys + mix(docs.astype(np.uint64))  # one sort key for both
    order = np.argsort(spread, kind="stable")
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = spread[order][1:] == spread[order][:-1]
    later, twice = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order] = same[:-1]
    twice[order] = same[:-1] | same[1:]
    return twice, later
