"""SentencePiece BPE with seeded merge dropout, and its exact inverse.

Encoding works through an agenda of candidate merges, best first. Each candidate is
skipped with the same probability, drawn anew for every word of every text, so a word is
cut differently from place to place. The draws follow from the text's key, from which its
segmentation can be had again. Without dropout the ids are those of the SentencePiece library. Any segmentation decodes to the
original text: characters outside the vocabulary become byte tokens, and so does the
character that stands for a space, where a text contains it.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property, lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain, count, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from adsift.llm.textblock import mix

_SPACE = "▁"
#: No piece of the vocabulary joins text across the start of such a chunk.
_CHUNKS = re.compile(r"\n| *[^ \n]+| +")
_CACHE_ENTRIES = 1_200_000
#: Longer chunks seldom meet the same skips twice, so only their usual segmentation is kept.
SHORT = 12
#: Nothing is kept of chunks beyond this length.
LONGEST_KNOWN = 40
_NEVER = 1 << 60
_MASK = (1 << 64) - 1
_PLACES = np.arange(1, 257, dtype=np.uint64)
#: Characters of the longest chunk that is merged side by side with those of other texts.
_WIDTH = 16
#: With fewer texts than this, merging side by side is slower than one text after the other.
_FEWEST = 12
#: Characters of the texts that are merged side by side.
_BLOCK = 32_000_000
#: More merges than any gap between skips has, so that no longer chunk is passed over.
_LONG_MERGES = 1 << 40
_NO_PAIR = np.int32(2**31 - 1)
_BITS = np.arange(1 << _WIDTH)
#: The lowest and the highest bit set in a number, ``_WIDTH`` if there is none.
_LOWEST = np.where(_BITS, np.log2(np.maximum(_BITS & -_BITS, 1)), _WIDTH).astype(np.int64)
_HIGHEST = np.where(_BITS, np.log2(np.maximum(_BITS, 1)), _WIDTH).astype(np.int64)

#: How many bits are set in a number.
_WIDTH_OF = np.bitwise_count(_BITS).astype(np.int64)
#: A chunk met so often is also merged with one skip at each place.
_FREQUENT = 5
#: Distinct chunks that are merged at once: few enough for the processor's cache.
_SLICE = 4096


def _starts(seed: int, keys: list[int]) -> np.ndarray:
    """Where the hashed places of each text's skips begin."""
    return mix(mix(np.array([seed & _MASK], np.uint64)) + np.array([key & _MASK for key in keys], np.uint64))


def _drawn(places: np.ndarray, dropout: float) -> np.ndarray:
    """How many candidates are merged before the skips at ``places``."""
    return (np.log(((mix(places) >> np.uint64(11)) + 1.0) * 2.0**-53) * (1 / np.log1p(-dropout))).astype(np.int64)


def _gaps(dropout: float, seed: int, key: int, first: int = 0) -> Iterator[int]:
    """How many candidates are merged before each one that is skipped, without end.

    The numbers come from a hash of the candidate's place under ``seed`` and ``key``. The
    ``first`` ones are left out.
    """
    if not dropout:
        return repeat(_NEVER)
    start = _starts(seed, [key]) + np.uint64(first)
    return chain.from_iterable(_drawn(start + _PLACES + np.uint64(turn * len(_PLACES)), dropout).tolist() for turn in count())


class _Pairs:
    """Which piece two neighbouring ones join to, for many pairs at once.

    A hash table without collisions: each of its small buckets has a factor that sends its
    pairs to places of their own.
    """

    _SPREAD = np.uint64(0x9E3779B97F4A7C15)

    def __init__(self, left: np.ndarray, right: np.ndarray, joined: np.ndarray):
        bits = max(4, int(len(left)).bit_length() + 1)
        self._bucket, self._place = np.uint64(64 - bits + 1), np.uint64(64 - bits)
        self._keys, self._joined = np.full(1 << bits, _MASK, np.uint64), np.full(1 << bits, _NO_PAIR)
        self._factor = np.ones(1 << (bits - 1), np.uint64)
        keys = self._key(left, right)
        bucket = (keys * self._SPREAD) >> self._bucket
        rng = np.random.default_rng(0)
        while len(keys):
            self._factor[np.unique(bucket)] = rng.integers(1 << 62, size=len(np.unique(bucket)), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
            place = self._places(keys)
            _, which, times = np.unique(place, return_inverse=True, return_counts=True)
            clash = (self._keys[place] != _MASK) | (times[which] > 1)
            again = np.isin(bucket, bucket[clash])
            self._keys[place[~again]], self._joined[place[~again]] = keys[~again], joined[~again]
            keys, bucket, joined = keys[again], bucket[again], joined[again]

    @staticmethod
    def _key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return ((left.astype(np.int64) << 32) | right).view(np.uint64)

    def _places(self, keys: np.ndarray) -> np.ndarray:
        spread = keys * self._SPREAD
        return (((spread ^ (spread >> np.uint64(29))) * self._factor[spread >> self._bucket]) >> self._place).view(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = self._key(left, right)
        place = self._places(keys)
        return np.where(self._keys[place] == keys, self._joined[place], _NO_PAIR)


class _Table:
    """The vocabulary in numbers that sort as its merges do.

    The last ``ties`` bits tell pieces of equal rank apart. Numbers from ``others`` on stand for
    characters outside the vocabulary.
    """

    def __init__(self, order: dict[str, int], ids: dict[str, int], byte_ids: list[int]):
        _, rank, equal = np.unique(list(order.values()), return_inverse=True, return_counts=True)
        self.ties, self.others = int(equal.max()).bit_length(), len(equal) << int(equal.max()).bit_length()
        seen = [0] * len(equal)
        numbers: dict[str, int] = {}
        for text, at in zip(order, rank.tolist()):
            numbers[text] = (at << self.ties) + seen[at]
            seen[at] += 1
        self._ids, self._byte_ids = np.zeros(self.others, np.int32), np.array(byte_ids, np.int32)
        self._ids[list(numbers.values())] = list(map(ids.__getitem__, numbers))
        self._characters = np.arange(0x110000, dtype=np.int32) + np.int32(self.others)
        for text, number in numbers.items():
            if len(text) == 1:
                self._characters[ord(text)] = number
        part = lambda text: numbers.get(text, self.others + ord(text) if len(text) == 1 else None)
        splits = [(part(text[:k]), part(text[k:]), number) for text, number in numbers.items() for k in range(1, len(text))]
        left, right, joined = np.array([split for split in splits if None not in split] or [(0, 0, _NO_PAIR)], np.int32).T
        self.pairs = _Pairs(left, right, joined)

    def lanes(self, chunks: list[str]) -> _Lanes:
        """These chunks before their first merge; those that are too long are left empty."""
        short = [chunk if len(chunk) <= _WIDTH else "" for chunk in chunks]
        size = np.fromiter(map(len, short), np.int64, len(short))
        parts, joined = np.full((2, len(short), _WIDTH + 1), _NO_PAIR)
        there = np.arange(_WIDTH) < size[:, None]
        parts[:, :-1][there] = self._characters[np.array(short, f"<U{_WIDTH}").view(np.uint32).reshape(-1, _WIDTH)[there]]
        for at in range(_WIDTH - 1):
            lane = np.flatnonzero(size > at + 1)
            joined[lane, at] = self.pairs(parts[lane, at], parts[lane, at + 1])
        return _Lanes(parts, joined, (1 << size) - 1, self)

    def ids(self, pieces: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of chunks of ``sizes`` pieces, and how many each chunk has."""
        other = pieces >= self.others
        if not other.any():
            return self._ids[pieces], sizes
        code = pieces[other] - self.others
        width = np.ones(len(pieces), np.int64)
        width[other] += (code >= 0x80).astype(np.int64) + (code >= 0x800) + (code >= 0x10000)
        found = np.repeat(self._ids[np.where(other, 0, pieces)], width)
        found[np.repeat(other, width)] = self._byte_ids[np.frombuffer("".join(map(chr, code.tolist())).encode(), np.uint8)]
        ends = np.concatenate([[0], np.cumsum(width)])[np.concatenate([[0], np.cumsum(sizes)])]
        return found, np.diff(ends)


class _Lanes:
    """Chunks of at most ``_WIDTH`` characters that are merged side by side, one in each lane.

    A part stands where its first character stood, and so does the piece it would join to with
    the next part. ``taken`` has a bit for each part. The last column stays empty.
    """

    def __init__(self, parts: np.ndarray, joined: np.ndarray, taken: np.ndarray, table: _Table):
        self.parts, self.joined, self.taken, self._table = parts, joined, taken, table

    def best(self, lanes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each lane's best candidate: its place, counted through all lanes, and the joined piece."""
        at = lanes * (_WIDTH + 1) + (self.joined[lanes] >> self._table.ties).argmin(axis=1)
        return at, self.joined.ravel()[at]

    def merge(self, lanes: np.ndarray, at: np.ndarray, piece: np.ndarray) -> None:
        parts, joined, begin = self.parts.ravel(), self.joined.ravel(), lanes * (_WIDTH + 1)
        place, taken = at - begin, self.taken[lanes]
        second = place + 1 + _LOWEST[taken >> (place + 1)]
        taken ^= 1 << second
        self.taken[lanes] = taken
        after = begin + np.minimum(place + 1 + _LOWEST[taken >> (place + 1)], _WIDTH)
        before = begin + _HIGHEST[taken & ((1 << place) - 1)]
        parts[at], joined[begin + second] = piece, _NO_PAIR
        found = self._table.pairs(np.concatenate([parts[before], piece]), np.concatenate([piece, parts[after]]))
        joined[before], joined[at] = found[: len(at)], found[len(at) :]

    def copy(self, lanes: np.ndarray | slice) -> _Lanes:
        return _Lanes(self.parts[lanes].copy(), self.joined[lanes].copy(), self.taken[lanes].copy(), self._table)

    def finished(self) -> tuple[np.ndarray, np.ndarray]:
        """The ``pieces`` of all lanes after their remaining merges."""
        every = live = np.arange(len(self.taken))
        while len(live):
            at, piece = self.best(live)
            more = piece != _NO_PAIR
            live = live[more]
            self.merge(live, at[more], piece[more])
        return self.pieces(every)

    def pieces(self, lanes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The parts of these lanes one after the other, and how many each has."""
        there = (self.taken[lanes, None] >> np.arange(_WIDTH + 1)) & 1 == 1
        return self.parts[lanes][there], there.sum(axis=1)


class Subwords:
    """Encoder and decoder for one SentencePiece BPE model file with byte fallback."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        self._ids: dict[str, int] = {}
        self._order: dict[str, int] = {}
        self._bytes: list[int] = [0] * 256
        self._pieces: list[bytes] = []
        for number in range(model.get_piece_size()):
            piece = model.id_to_piece(number)
            if model.is_byte(number):
                self._bytes[int(piece[3:5], 16)] = number
                self._pieces.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(number) or model.is_unknown(number) or model.is_unused(number):
                self._pieces.append(b"")
            else:
                text = piece.replace(_SPACE, " ")
                self._ids[text] = number
                self._order[text] = round(-model.get_score(number))
                self._pieces.append(text.encode())
        self._known: dict[str | tuple[str | int, ...], tuple[bytes, int, bytes]] = {}

    def _merged(self, chunk: str, left: int, gaps: Iterator[int], usual: bytes, places: list[int]) -> tuple[list[str], int, int]:
        """The pieces of a word-sized chunk after working through its agenda of merges.

        ``left`` candidates are merged before one is skipped, then as many as ``gaps`` says
        next. What is left of the last gap and the number of skips are returned too. The agenda
        is a plain list, which is fastest for a few characters.

        ``usual`` has the places of the chunk's merges without a skip, as far as known: up to the
        first skip they are repeated without an agenda. ``places`` receives those of all others.
        """
        parts, order, skipped = list(chunk), self._order.get, 0
        for at in usual[:left]:
            parts[at] += parts.pop(at + 1)
        left -= min(left, len(usual))
        agenda = [order(a + b, _NEVER) for a, b in zip(parts, parts[1:])]
        while agenda and (rank := min(agenda)) != _NEVER:
            at = agenda.index(rank)
            if not left:
                agenda[at] = _NEVER
                left, skipped = next(gaps), skipped + 1
                continue
            left -= 1
            places.append(at)
            parts[at] += parts.pop(at + 1)
            del agenda[at]
            if at < len(agenda):
                agenda[at] = order(parts[at] + parts[at + 1], _NEVER)
            if at:
                agenda[at - 1] = order(parts[at - 1] + parts[at], _NEVER)
        return parts, left, skipped

    def _merged_long(self, chunk: str, left: int, gaps: Iterator[int]) -> tuple[list[str], int, int]:
        """``_merged`` with a heap as agenda, for chunks of any length."""
        parts: list[str] = list(chunk)
        order, n, skipped = self._order.get, len(parts), 0
        following, preceding = list(range(1, n + 1)), list(range(-1, n - 1))
        pairs = map(str.__add__, parts, parts[1:])
        agenda = [(rank, at, pair) for at, pair in enumerate(pairs) if (rank := order(pair)) is not None]
        heapify(agenda)
        while agenda:
            rank, at, pair = heappop(agenda)
            after = following[at]
            if after >= n or not parts[at] or len(parts[at]) + len(parts[after]) != len(pair):
                continue  # one side has been merged meanwhile
            if not left:
                left, skipped = next(gaps), skipped + 1
                continue
            left -= 1
            parts[at], parts[after] = pair, ""
            end = following[at] = following[after]
            if end < n:
                preceding[end] = at
                longer = pair + parts[end]
                if (rank := order(longer)) is not None:
                    heappush(agenda, (rank, at, longer))
            before = preceding[at]
            if before >= 0:
                longer = parts[before] + pair
                if (rank := order(longer)) is not None:
                    heappush(agenda, (rank, before, longer))
        return [part for part in parts if part], left, skipped

    def _ids_of(self, parts: list[str]) -> bytes:
        ids = list(map(self._ids.get, parts))
        if None in ids:
            ids = [i for part, own in zip(parts, ids) for i in ([self._bytes[b] for b in part.encode()] if own is None else [own])]
        return array("i", ids).tobytes()

    def _known_ids(self, chunk: str, left: int, gaps: Iterator[int]) -> tuple[bytes, int]:
        """The ids of a chunk, looked up by the gaps between its skips where these were met before.

        Kept with the ids are the number of merges after the last skip and, for the segmentation
        without skips, the places of its merges. What is left of the last gap is returned too.
        """
        known, path = self._known, (chunk,)
        found = usual = known.get(chunk)
        if len(chunk) <= SHORT:
            while found and left < found[1]:
                path += (left,)
                left = next(gaps)
                found = known.get(path)
            if found:
                return found[0], left - found[1]
        first, *others = *path[1:], left
        places: list[int] = []
        parts, rest, skipped = self._merged(chunk, first, chain(others, gaps), usual[2] if usual else b"", places)
        ids = self._ids_of(parts)
        if not skipped:
            known[chunk] = ids, left - rest, bytes(places)
        elif skipped == len(others) and len(chunk) <= SHORT:
            known[path] = ids, left - rest, b""
        return ids, rest

    def encode(self, text: str, dropout: float = 0.0, seed: int = 0, key: int = 0) -> np.ndarray:
        """Token ids of ``text``; ``seed`` and ``key`` pick the segmentation when ``dropout`` is above 0."""
        if not text:
            return np.empty(0, np.int32)
        known = self._known
        if len(known) > _CACHE_ENTRIES:
            known.clear()
        gaps = _gaps(dropout, seed, key)
        left, found = next(gaps), []
        for chunk in _CHUNKS.findall(" " + text):
            usual = known.get(chunk)
            if usual and left >= usual[1]:
                ids, left = usual[0], left - usual[1]
            elif len(chunk) <= LONGEST_KNOWN:
                ids, left = self._known_ids(chunk, left, gaps)
            else:
                parts, left, _ = self._merged_long(chunk, left, gaps)
                ids = self._ids_of(parts)
            found.append(ids)
        return np.frombuffer(b"".join(found), np.int32)

    @cached_property
    def _table(self) -> _Table:
        return _Table(self._order, self._ids, self._bytes)

    def encode_all(self, texts: list[str], dropout: float, seed: int, keys: list[int]) -> Iterator[np.ndarray]:
        """What ``encode`` gives for each of ``texts`` under its key, faster where there are many."""
        if len(texts) < _FEWEST or not 0.001 <= dropout < 1:
            return (self.encode(text, dropout, seed, key) for text, key in zip(texts, keys))
        numbers: dict[str, int] = defaultdict(count().__next__)
        rows = [array("i", map(numbers.__getitem__, _CHUNKS.findall(" " + text))) if text else array("i") for text in texts]
        return _Block(self, list(numbers), rows, dropout, seed, keys).encoded()

    def decode(self, ids: np.ndarray) -> str:
        """The text that ``ids`` came from."""
        return b"".join(map(self._pieces.__getitem__, ids.tolist()))[1:].decode()


class _Block:
    """Texts that are encoded side by side.

    Every distinct chunk is first merged without a skip, and frequent ones with one skip at each place.
    The number of its merges tells where in each text the next skip falls. Each text goes
    through its chunks with a skip in their order, as the merges that one leaves of a gap go on
    into the next. Only rare chunks and those with several skips are merged again.
    """

    def __init__(self, model: Subwords, chunks: list[str], rows: list[array], dropout: float, seed: int, keys: list[int]):
        self._model, self._chunks, self._dropout, self._seed, self._keys = model, chunks, dropout, seed, keys
        self._word = np.frombuffer(b"".join(rows), np.int32)
        self._end = np.cumsum(list(map(len, rows)))
        self._fresh = model._table.lanes(chunks)
        self._long = self._fresh.taken == 0
        #: Token ids of segmentations one after the other, and how many each has. Number 0, which
        #: is empty, stands for a segmentation that is not known.
        self._ids: list[np.ndarray] = []
        self._sizes: list[np.ndarray] = [np.zeros(1, np.int64)]
        self._count = 1
        #: Each chunk's segmentations by the merges before their only skip; the last column is without one.
        self._cut = np.zeros((len(chunks), _WIDTH + 1), np.int32)
        #: The places of chunks with skips in the texts, and their segmentations.
        self._places: list[np.ndarray] = []
        self._chosen: list[np.ndarray] = []
        self._frequent = np.bincount(self._word, minlength=len(chunks)) >= _FREQUENT
        merges = [self._cut_once(begin) for begin in range(0, len(chunks), _SLICE)]
        #: Merges that follow the skip of each of these segmentations, or all merges if it has none.
        self._rest = np.concatenate([[_NEVER], *(part for parts in merges for part in parts)])
        usual = self._rest[self._cut[:, _WIDTH]]
        #: Merges in all texts before each chunk, if none were skipped.
        self._before = np.concatenate([[0], np.cumsum(np.where(self._long, _LONG_MERGES, usual)[self._word])])
        self._start = _starts(seed, keys) + np.uint64(1)
        self._turn, self._left = np.ones(len(rows), np.uint64), _drawn(self._start, dropout)
        self._now = self._end - list(map(len, rows))

    def _keep(self, ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Add segmentations; returns their numbers."""
        self._ids.append(ids)
        self._sizes.append(sizes)
        self._count += len(sizes)
        return np.arange(self._count - len(sizes), self._count)

    def _cut_once(self, begin: int) -> list[np.ndarray]:
        """Segment some of the distinct chunks without a skip and with one; returns the merges after it."""
        table, some, rest = self._model._table, slice(begin, begin + _SLICE), []
        lanes = self._fresh.copy(some)
        cut, live = self._cut[some], np.arange(len(lanes.taken))
        for merged in range(_WIDTH):
            at, piece = lanes.best(live)
            more = piece != _NO_PAIR
            live, at, piece = live[more], at[more], piece[more]
            if not len(live):
                break
            frequent = self._frequent[some][live]
            some_live = live[frequent]
            skipping = lanes.copy(some_live)
            skipping.joined[np.arange(len(some_live)), at[frequent] - some_live * (_WIDTH + 1)] = _NO_PAIR
            pieces, sizes = skipping.finished()
            rest.append(_WIDTH_OF[lanes.taken[some_live]] - sizes)
            cut[some_live, merged] = self._keep(*table.ids(pieces, sizes))
            lanes.merge(live, at, piece)
        pieces, sizes = lanes.finished()
        cut[:, _WIDTH] = self._keep(*table.ids(pieces, sizes))
        return [*rest, _WIDTH_OF[self._fresh.taken[some]] - sizes]

    def _seek(self, texts: np.ndarray) -> np.ndarray:
        """Go on to each text's next chunk with a skip; returns the texts that have one."""
        goal = self._before[self._now[texts]] + self._left[texts]
        self._now[texts] = now = self._before.searchsorted(goal, side="right") - 1
        self._left[texts] = goal - self._before[now]
        return texts[now < self._end[texts]]

    def _choose(self, texts: np.ndarray, chosen: np.ndarray) -> None:
        """Take these segmentations for the chunks that the texts have come to."""
        self._places.append(self._now[texts])
        self._chosen.append(chosen)
        self._now[texts] += 1

    def _one_by_one(self, text: int, to_the_end: bool) -> None:
        """Merge a text's next chunks with skips by themselves: the long ones, or all."""
        model, now, left, turn = self._model, int(self._now[text]), int(self._left[text]), int(self._turn[text])
        gaps, end = _gaps(self._dropout, self._seed, self._keys[text], turn), self._end[text]
        while now < end and (to_the_end or self._long[self._word[now]]):
            chunk = self._chunks[self._word[now]]
            if len(chunk) <= LONGEST_KNOWN:
                parts, left, skips = model._merged(chunk, left, gaps, b"", [])
            else:
                parts, left, skips = model._merged_long(chunk, left, gaps)
            ids = np.frombuffer(model._ids_of(parts), np.int32)
            self._places.append(np.array([now]))
            self._chosen.append(self._keep(ids, np.array([len(ids)])))
            turn += skips
            goal = self._before[now + 1] + left
            now = int(self._before.searchsorted(goal, side="right")) - 1
            left = int(goal - self._before[now])
        self._now[text], self._left[text], self._turn[text] = now, left, turn

    def _draw(self, texts: np.ndarray) -> np.ndarray:
        return _drawn(self._start[texts] + self._turn[texts], self._dropout)

    def _enter(self, lanes: _Lanes, texts: np.ndarray, few: bool) -> tuple[np.ndarray, np.ndarray]:
        """Take each text's next chunk with a skip, or put it into the text's lane if it has several.

        Returns the texts that go on behind the chunk and those with a chunk in their lane.
        """
        texts = self._seek(texts)
        alone = texts if few else texts[self._long[self._word[self._now[texts]]]]
        if len(alone):
            for text in alone.tolist():
                self._one_by_one(text, few)
            texts = texts[self._now[texts] < self._end[texts]]
        word = self._word[self._now[texts]]
        chosen = self._cut[word, self._left[texts]]
        left = self._draw(texts) - self._rest[chosen]
        once = left >= 0
        through, several, word = texts[once], texts[~once], word[~once]
        self._left[through] = left[once]
        self._turn[through] += np.uint64(1)
        self._choose(through, chosen[once])
        lanes.parts[several], lanes.joined[several], lanes.taken[several] = self._fresh.parts[word], self._fresh.joined[word], self._fresh.taken[word]
        return through, several

    def _merge_with_skips(self) -> None:
        n, table = len(self._end), self._model._table
        lanes = _Lanes(*np.full((2, n, _WIDTH + 1), _NO_PAIR), np.zeros(n, np.int64), table)
        joined = lanes.joined.ravel()
        free, live = np.arange(n), np.arange(0)
        while len(free) or len(live):
            free, entered = self._enter(lanes, free, len(free) + len(live) < _FEWEST)
            live = np.concatenate([live, entered])
            at, piece = lanes.best(live)
            more = piece != _NO_PAIR
            done = live[~more]
            if len(done):
                self._choose(done, self._keep(*table.ids(*lanes.pieces(done))))
                free = np.concatenate([free, done])
                live, at, piece = live[more], at[more], piece[more]
            left = self._left[live]
            self._left[live] = left - 1
            skip = left == 0
            texts = live[skip]
            joined[at[skip]] = _NO_PAIR
            self._left[texts] = self._draw(texts)
            self._turn[texts] += np.uint64(1)
            lanes.merge(live[~skip], at[~skip], piece[~skip])

    def encoded(self) -> Iterator[np.ndarray]:
        """The token ids of each text."""
        self._merge_with_skips()
        del self._fresh, self._before, self._rest, self._chunks
        ids, sizes = np.concatenate([np.empty(0, np.int32), *self._ids]), np.concatenate(self._sizes)
        chosen = self._cut[:, _WIDTH][self._word]
        if self._places:
            chosen[np.concatenate(self._places)] = np.concatenate(self._chosen)
        del self._ids, self._sizes, self._cut, self._places, self._chosen
        begin = np.cumsum(sizes) - sizes
        for own in np.split(chosen, self._end[:-1]):
            size = sizes[own]
            every = np.repeat(begin[own] - np.cumsum(size) + size, size)
            yield ids[every + np.arange(len(every))]


@lru_cache(maxsize=2)
def subwords(path: str) -> Subwords:
    """The model at ``path``, loaded once per process."""
    return Subwords(path)


def _blocks(texts: pa.Array, keys: pa.Array) -> Iterator[tuple[list[str], list[int]]]:
    """The texts and their keys in groups of about ``_BLOCK`` characters, which bounds the memory they take."""
    size = np.cumsum(pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    ends = np.searchsorted(size, np.arange(_BLOCK, size[-1] if len(size) else 0, _BLOCK), side="left") + 1
    for begin, end in pairwise(np.unique([0, *ends, len(texts)]).tolist()):
        some = slice(begin, end)
        yield [text or "" for text in texts[some].to_pylist()], [key or 0 for key in keys[some].to_pylist()]


def encoded(text: Column, row_key: Column, model: str | None = None, dropout: float = 0.1, seed: int = 1) -> Column:
    """A struct of ``ids`` and ``restored`` for each text; null counts as empty.

    ``row_key`` (a number) picks the segmentation. Words are cut differently from text to text and
    within a text; ``seed`` gives new segmentations for each epoch. ``restored`` says whether the
    ids decode to the same text. ``model`` is a path that every executor can read, by
    default ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR``.
    """
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    @F.arrow_udf("struct<ids: array<int>, restored: boolean>")
    def encode(texts: pa.Array, keys: pa.Array) -> pa.Array:
        model = subwords(path)
        found, restored = [], []
        for some, numbers in _blocks(texts, keys):
            for text, ids in zip(some, model.encode_all(some, dropout, seed, numbers)):
                found.append(ids)
                restored.append(model.decode(ids) == text)
        offsets = np.concatenate([[0], np.cumsum([len(ids) for ids in found])]).astype(np.int32)
        values = np.concatenate([np.empty(0, np.int32), *found])
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(offsets, values), pa.array(restored, pa.bool_())], names=["ids", "restored"]
        )

    return encode(text, row_key)
