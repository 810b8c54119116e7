"""Language-model scores: a small causal self-attention model over subword ids.

The model predicts a text word by word, each word through its subword ids. Several
subword distributions (each stands for a language or style), each one's part of the corpus word counts, and a copy of earlier words are
mixed. Causal self-attention over the preceding words sets the mixture weights, and says where to
copy from. Weights are trained in numpy by gradient descent.

Long texts are read in overlapping windows: every token is scored once, and all but
the first window start with tokens that only serve as context.

Everything is learnt from every training text. Soft k-means over all texts finds the styles, and
each text adds its words and subwords to the counts of its styles. Attention is trained in a few
rounds, each over other texts: every task trains on its own part, and the weights of all tasks are
averaged. Only words above a fixed share of the corpus are broadcast (at most ``FREQUENT`` of them,
whatever its size); the counts of the others are joined to the texts by Spark.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from adsift.llm.textblock import WORDS, TextBlock, blocks

#: A word with at least one ``FREQUENT``-th of all tokens is frequent.
FREQUENT = 1 << 20
WINDOW, STRIDE = 48, 36
_EXPERTS = 6
_WIDTH = 8
_END_PIECE = 2
#: Texts are told apart by how often they use the words of each bucket of hashes.
_BUCKETS = 1 << 10
#: Clustering starts with more groups of texts than there are experts; the closest are then merged.
_GROUPS, _GROUP_ROUNDS, _EXPERT_ROUNDS = 12, 5, 2
#: Windows worked on at once, few enough for a processor cache, and steps of the first round of training.
_STEP, _FIRST_STEPS = 32, 600
#: Windows of text in the first round of training; the second has up to ``_SECOND_TASKS`` times as many.
_FIRST_WINDOWS, _SECOND_TASKS = 10_000, 16
#: Blocks whose words wait to be spelt together; more of them save time and take more memory.
_PENDING_BLOCKS = 4
#: Words whose probabilities are kept from block to block (32 bytes each).
_KEPT_WORDS = 300_000
#: Attention and gate take scores within these bounds, so their exponentials need no maximum.
_BOUND = np.float32(40)


@dataclass(frozen=True)
class WordCounts:
    """Totals of the training corpus, and its frequent words (sorted hashes) with their counts.

    ``pieces`` counts the first and later ids of words under each expert, if texts were assigned.
    """

    n_tokens: int
    n_types: int
    n_texts: int
    words: np.ndarray
    counts: np.ndarray
    n_single: int = 0
    pieces: np.ndarray | None = None

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """The counts of these words, 0 for those that are not frequent."""
        if not len(self.words) or not len(hashes):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, self.counts[at], 0)

    @property
    def usual(self) -> float:
        """The average count of a word that isn't frequent."""
        return float((self.n_tokens - self.n_texts - self.counts.sum()) / max(self.n_types - 1 - len(self.words), 1))

    @property
    def novelty(self) -> float:
        """How likely a token that isn't frequent is to be a word that no other text has."""
        single = self.n_single - np.count_nonzero(self.counts == 1)
        return float(single / max(self.n_tokens - self.n_texts - self.counts.sum(), 1))

    @property
    def log_total(self) -> float:
        """log10 of the denominator of a smoothed word probability."""
        return float(np.log10(max(self.n_tokens + 0.5 * (self.n_types + 1), 0.5)))


@dataclass(frozen=True)
class Styles:
    """What tells the experts apart: how often their texts use the words of each bucket.

    ``log_p`` has a row for each bucket of word hashes and a column for each expert,
    ``log_share`` each expert's part of the texts.
    """

    log_p: np.ndarray
    log_share: np.ndarray

    def parts(self, buckets: np.ndarray, docs: np.ndarray, n_docs: int) -> np.ndarray:
        """Each text's part in every expert; ``buckets`` are those of the words of the texts ``docs``."""
        fit = np.tile(self.log_share, (n_docs, 1))
        for expert in range(_EXPERTS):
            fit[:, expert] += np.bincount(docs, self.log_p[buckets, expert], n_docs)
        return _softened(fit)


def _softened(fit: np.ndarray) -> np.ndarray:
    share = np.exp((fit - fit.max(axis=1, keepdims=True)) / 4)
    return share / share.sum(axis=1, keepdims=True)


def _flat(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ids of all words in a row, 1 for all but the first of each word, and the words' lengths."""
    length = np.fromiter(map(len, ids), np.int64, len(ids))
    flat = np.fromiter(chain.from_iterable(ids), np.int64, int(length.sum()))
    later = np.ones(len(flat), np.int64)
    later[np.cumsum(length) - length] = 0
    return flat, later, length


#: Parts of a text are added up as whole numbers of this unit, so their order does not matter.
_UNIT = 1_000


def _word_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each block of texts: how many buckets each text uses, which, and how often."""
    for batch in batches:
        for _, block in blocks(batch.column(0), fold_case=True):
            starts, ends, docs = block.runs(WORDS)
            keys, times = np.unique(docs * _BUCKETS + _bucket(block.hashes(starts, ends)), return_counts=True)
            used = np.bincount(keys // _BUCKETS, minlength=block.n_docs)
            columns = [used.astype(np.int32), (keys % _BUCKETS).astype(np.int16), times.astype(np.int32)]
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), pa.array(c)) for c in columns],
                names=["used", "bucket", "times"],
            )


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(_BUCKETS)).astype(np.int64)


def _bucket_totals(styles: Styles, batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    """How often each expert's texts use every bucket; the last row has its number of texts."""
    totals, log_p = np.zeros((_BUCKETS + 1, len(styles.log_share))), styles.log_p.astype(np.float32)
    for batch in batches:
        for row in range(batch.num_rows):
            used, bucket, times = (column[row].values.to_numpy() for column in batch.columns)
            stop = np.cumsum(used)
            for low in range(0, len(used), 512):  # a full table of some texts at a time
                own = slice(stop[low] - used[low], stop[low : low + 512][-1])
                number = np.repeat(np.arange(len(used[low : low + 512])), used[low : low + 512])
                table = np.zeros((len(used[low : low + 512]), _BUCKETS), np.float32)
                table[number, bucket[own]] = times[own]
                parts = _softened(table @ log_p + styles.log_share)
                totals[:-1] += table.T @ parts.astype(np.float32)
                totals[-1] += parts.sum(axis=0)
    return totals


def _merged(totals: np.ndarray) -> np.ndarray:
    """The groups of texts merged into as many as there are experts, each time the two that lose least."""
    groups = list(totals.T)

    def fit(group: np.ndarray) -> float:
        words = group[:-1] + 1e-9
        return float(words @ np.log(words / words.sum()))

    while len(groups) > _EXPERTS:
        fits = [fit(group) for group in groups]
        pairs = [(i, j) for j in range(len(groups)) for i in range(j)]
        i, j = min(pairs, key=lambda pair: fits[pair[0]] + fits[pair[1]] - fit(groups[pair[0]] + groups[pair[1]]))
        groups[i] = groups[i] + groups.pop(j)
    return np.stack(groups, axis=1)


def _clustered(totals_of: Callable[[Styles], np.ndarray], seed: int) -> Styles:
    """Soft k-means: ``totals_of`` assigns all texts to given styles and adds up their buckets."""
    styles = Styles(np.random.default_rng(seed).normal(0, 0.3, (_BUCKETS, _GROUPS)), np.zeros(_GROUPS))
    for step in range(1, _GROUP_ROUNDS + _EXPERT_ROUNDS + 1):
        totals = totals_of(styles)
        if step == _GROUP_ROUNDS:
            totals = _merged(totals)
        topics = totals[:-1] + 0.1
        styles = Styles(np.log(topics / topics.sum(axis=0)), np.log(totals[-1] / max(totals[-1].sum(), 1) + 1e-6))
    return styles


def find_styles(training: DataFrame, seed: int = 3) -> Styles:
    """Cluster all texts of the column ``text`` by their words."""
    used = training.select("text").mapInArrow(_word_buckets, "used array<int>, bucket array<short>, times array<int>").checkpoint()

    def totals_of(styles: Styles) -> np.ndarray:
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = np.rint(_bucket_totals(styles, batches).ravel() * _UNIT).astype(np.int64)
            at = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(found[at])], names=["at", "n"])

        rows = used.mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
        totals = np.zeros((_BUCKETS + 1) * len(styles.log_share))
        totals[rows["at"].to_numpy()] = rows["n"].to_numpy() / _UNIT
        return totals.reshape(_BUCKETS + 1, -1)

    return _clustered(totals_of, seed)


def _counter(styles: Styles | None, tokenizer: str | None):
    """Rows of every word with its count (expert 0), and of every expert's ids (from 1 on) with theirs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_pieces = _pieces(tokenizer).get_piece_size() if styles else 0
        totals = np.zeros((_EXPERTS if styles else 0, 2 * n_pieces))
        words, counts, pending = np.empty(0, np.uint64), np.empty(0, np.int64), []

        def merged() -> tuple[np.ndarray, np.ndarray]:
            every, place = np.unique(np.concatenate([words, *(p[0] for p in pending)]), return_inverse=True)
            return every, np.bincount(place, np.concatenate([counts, *(p[1] for p in pending)]), len(every)).astype(np.int64)

        def spell() -> None:
            """Add the subwords of the pending words to the experts' totals."""
            if not styles or not pending:
                return
            every, first, place = np.unique(np.concatenate([p[0] for p in pending]), return_index=True, return_inverse=True)
            spelling = list(chain.from_iterable(p[2] for p in pending))
            ids = _pieces(tokenizer).encode([spelling[i].decode() for i in first], num_threads=1) if len(first) else []
            flat, later, length = _flat(ids)
            keys = flat + later * n_pieces
            weights = np.concatenate([p[3] for p in pending])
            for expert in range(_EXPERTS):
                weight = np.bincount(place, weights[:, expert], len(every))
                totals[expert] += np.bincount(keys, np.repeat(weight, length), totals.shape[1])

        def rows(expert: int, keys: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
            columns = [pa.array(np.full(len(keys), expert, np.int32)), pa.array(keys), pa.array(n)]
            return pa.RecordBatch.from_arrays(columns, names=["expert", "word", "n"])

        for batch in batches:
            for _, block in blocks(batch.column(0), fold_case=True):
                starts, ends, docs = block.runs(WORDS)
                own, first, place, times = np.unique(
                    block.hashes(starts, ends), return_index=True, return_inverse=True, return_counts=True
                )
                spelling, weights = [], None
                if styles:
                    parts = styles.parts(_bucket(own)[place], docs, block.n_docs).astype(np.float32)
                    totals[:, _END_PIECE] += parts.sum(axis=0)
                    weights = np.stack([np.bincount(place, parts[docs, e], len(own)).astype(np.float32) for e in range(_EXPERTS)], axis=1)
                    data = block.data.tobytes()
                    spelling = [data[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())]
                pending.append((own, times, spelling, weights))
                if len(pending) == _PENDING_BLOCKS:
                    spell()
                    words, counts = merged()
                    pending = []
            if len(words) > 4_000_000:  # Spark adds up what is sent in parts
                yield rows(0, words.view(np.int64), counts)
                words, counts = np.empty(0, np.uint64), np.empty(0, np.int64)
        spell()
        words, counts = merged()
        yield rows(0, words.view(np.int64), counts)
        for expert, total in enumerate(np.rint(totals * _UNIT).astype(np.int64), 1):
            used = np.flatnonzero(total)
            yield rows(expert, used, total[used])

    return count


def count_words(training: DataFrame, styles: Styles | None = None, tokenizer: str | None = None) -> tuple[DataFrame, WordCounts]:
    """Counts of every lower-cased word (by hash) in the column ``text``, and their summary.

    The end of each text counts as one more token, of one more type. With ``styles``, the summary
    also has each expert's subwords under ``tokenizer``, to which every text contributes.
    """
    found = training.select("text").mapInArrow(_counter(styles, tokenizer), "expert int, word long, n long")
    found = found.groupBy("expert", "word").agg(F.sum("n").alias("n")).checkpoint()
    counts = found.where("expert = 0").select("word", "n")
    total, types, single = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("n") == 1)).first()
    n_texts = training.count()
    total, types = total + n_texts, types + (n_texts > 0)
    frequent = counts.where(F.col("n") * FREQUENT >= total).toArrow()
    words = frequent["word"].to_numpy().view(np.uint64)
    order = np.argsort(words)
    pieces = None
    if styles:  # at most one row for each expert and entry of the vocabulary, twice
        pieces = _piece_counts(found.where("expert > 0").toArrow(), tokenizer)
    return counts, WordCounts(total, types, n_texts, words[order], frequent["n"].to_numpy()[order], single, pieces)


def _piece_counts(rows: pa.Table, tokenizer: str) -> np.ndarray:
    """The counts of first and later ids under each expert, from the rows of a counter."""
    pieces = np.zeros((_EXPERTS, 2 * _pieces(tokenizer).get_piece_size()))
    pieces[rows["expert"].to_numpy() - 1, rows["word"].to_numpy()] = rows["n"].to_numpy() / _UNIT
    return pieces.reshape(_EXPERTS, 2, -1)


@lru_cache(maxsize=1)
def _pieces(path: str) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=path)


@dataclass
class AttentionModel:
    """Subword distributions and the attention that mixes them.

    ``pieces[0]`` and ``pieces[1]`` hold log probabilities of a word's first and later ids
    under each expert, ``go_on`` the probability of another id, and ``weights`` the trained matrices
    by name. A word is split among the experts by what they explain of it, given ``prior``;
    ``share`` is each expert's part of all tokens that results.
    """

    tokenizer: str
    pieces: np.ndarray
    go_on: float
    prior: np.ndarray
    share: np.ndarray
    weights: dict[str, np.ndarray]
    counts: WordCounts

    def __post_init__(self):
        self._kept = np.empty(0, np.uint64), np.empty((0, _EXPERTS), np.float32)

    def word_table(self, hashes: np.ndarray, spelling: Callable[[np.ndarray], list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Each word under every expert: its log probability, and the factor by which the
        expert's own part of the corpus favours it. The last row is the end of a text.

        ``hashes`` are sorted, and ``spelling`` gives the words at some places among them.
        """
        kept, rows = self._kept
        place = np.searchsorted(kept, hashes)
        new = np.ones(len(hashes), bool)
        inside = place < len(kept)
        new[inside] = kept[place[inside]] != hashes[inside]
        table = np.empty((len(hashes) + 1, _EXPERTS), np.float32)
        table[-1] = self.pieces[0, _END_PIECE]
        table[:-1][~new] = rows[place[~new]]
        if new.any():
            at = np.flatnonzero(new)
            flat, later, length = _flat(_pieces(self.tokenizer).encode(spelling(at), num_threads=1))
            spelt = np.add.reduceat(self.pieces[later, flat], np.cumsum(length) - length, axis=0)
            spelt += ((length - 1) * np.log(self.go_on) + np.log(1 - self.go_on))[:, None].astype(np.float32)
            table[at] = spelt
            if len(kept) + len(at) <= _KEPT_WORDS:
                self._kept = np.insert(kept, place[at], hashes[at]), np.insert(rows, place[at], spelt, axis=0)
        split = np.exp(table - table.max(axis=1, keepdims=True)) * self.prior
        return table, split / split.sum(axis=1, keepdims=True) / self.share


def _inputs(split: np.ndarray, share: np.ndarray) -> np.ndarray:
    """What attention sees of each word: which experts explain it. The last row: start of a text."""
    out = np.zeros((len(split) + 1, _FEATURES), np.float32)
    out[:-1, :_EXPERTS] = split * share
    out[:-1, -2] = 1
    out[-1, -1] = 1
    return out


_UNSEEN = -60  # log of next to nothing
_REPEATS = _EXPERTS  # column of the inputs: the word equals the one before it
_FEATURES = _EXPERTS + 3
_SOURCES = 2 * _EXPERTS + 1  # subword experts, their parts of the corpus, and copying


@dataclass
class _Batch:
    """Windows of tokens: ``x`` are the inputs before each target, ``same[i, j]`` says whether
    input j is target i. ``p`` has the probability of each target under all sources but copying,
    times ``exp(-top)``."""

    x: np.ndarray
    same: np.ndarray
    p: np.ndarray
    top: np.ndarray
    valid: np.ndarray


def _attend(weights: dict[str, np.ndarray], batch: _Batch) -> dict[str, np.ndarray]:
    """Masked attention over windows, and every source's probability of the targets (times ``exp(-top)``).

    ``a / total`` is the attention.
    """
    x = batch.x
    n = x.shape[1]
    q, k, v = x @ weights["query"], x @ weights["key"], x @ weights["value"]
    gap = np.arange(n)[:, None] - np.arange(n)
    scores = q @ k.transpose(0, 2, 1)
    np.clip(scores, -_BOUND, _BOUND, out=scores)
    place = np.clip(weights["place"], -_BOUND, _BOUND)
    scores += np.where(gap >= 0, place[np.maximum(gap, 0)], np.float32(-1e9))
    attention = np.exp(scores, out=scores)
    summed = attention @ np.concatenate([v, np.ones((*v.shape[:2], 1), np.float32)], axis=2)
    total = summed[..., -1]
    context = summed[..., :-1] / total[..., None]
    gate = np.exp(np.clip(context @ weights["gate"] + weights["bias"], -_BOUND, _BOUND))
    gate /= gate @ np.ones((_SOURCES, 1), np.float32)
    copied = np.einsum("bij,bij->bi", attention, batch.same) / total
    log_copied = np.log(np.maximum(copied, np.float32(1e-30)))
    top = np.maximum(batch.top, log_copied)
    p = np.empty((*copied.shape, _SOURCES), np.float32)
    np.multiply(batch.p, np.exp(batch.top - top)[..., None], out=p[..., :-1])
    p[..., -1] = np.exp(log_copied - top)
    return {"q": q, "k": k, "v": v, "a": attention, "total": total, "copied": copied, "c": context, "gate": gate, "p": p, "top": top}


def _gradients(weights: dict[str, np.ndarray], batch: _Batch) -> dict[str, np.ndarray]:
    """Gradients of the mean negative log probability of the valid targets."""
    f, x = _attend(weights, batch), batch.x
    total = np.einsum("bie,bie->bi", f["gate"], f["p"])
    scale = batch.valid / np.maximum(total, np.float32(1e-30)) / np.float32(batch.valid.sum())
    toward = -f["p"] * scale[..., None]
    d_gate = f["gate"] * (toward - np.einsum("bie,bie->bi", f["gate"], toward)[..., None])
    d_context = d_gate @ weights["gate"].T
    d_copied = -f["gate"][..., -1] * scale * np.exp(np.minimum(-f["top"], 60))
    # The mean of a row of d_scores under its attention; it is taken off, since attention adds up to 1.
    mean = np.einsum("bid,bid->bi", f["c"], d_context) + f["copied"] * d_copied
    d_scores = d_context @ f["v"].transpose(0, 2, 1)
    d_scores += d_copied[..., None] * batch.same
    d_scores -= mean[..., None]
    d_scores *= f["a"]
    d_scores /= f["total"][..., None]
    flat = lambda a, b: a.reshape(-1, a.shape[2]).T @ b.reshape(-1, b.shape[2])
    gap = np.arange(x.shape[1])[:, None] - np.arange(x.shape[1])
    return {
        "query": flat(x, d_scores @ f["k"]),
        "key": flat(x, d_scores.transpose(0, 2, 1) @ f["q"]),
        "value": flat(x, f["a"].transpose(0, 2, 1) @ (d_context / f["total"][..., None])),
        "gate": flat(f["c"], d_gate),
        "bias": d_gate.sum(axis=(0, 1)),
        "place": np.bincount(gap[gap >= 0], d_scores.sum(axis=0)[gap >= 0], minlength=WINDOW),
    }


class _Windows:
    """The tokens of a block's texts, cut into overlapping windows.

    With ``learning``, the words that only these texts have count as unseen, as they would in a new text,
    and windows do not overlap, so each token is learnt from once.
    """

    def __init__(self, block: TextBlock, model: AttentionModel, learning: bool = False):
        starts, ends, docs = block.runs(WORDS)
        self.hashes = block.hashes(starts, ends)
        _, first, place = np.unique(self.hashes, return_index=True, return_inverse=True)
        data, begin, end = block.data.tobytes(), starts[first], ends[first]
        known = model.counts.lookup(self.hashes[first])
        self.known = known[place]
        table, self.split = model.word_table(
            self.hashes[first], lambda at: [data[a:b].decode() for a, b in zip(begin[at].tolist(), end[at].tolist())]
        )
        self.inputs = _inputs(self.split, model.share)
        # A word that isn't frequent counts as an average one until its own count is joined.
        counts = np.append(np.where(known > 0, known, model.counts.usual), model.counts.n_texts)
        self.log_corpus = (np.log(counts + 0.5) - model.counts.log_total * np.log(10)).astype(np.float32)
        if learning:
            drawn = self.hashes[first] % np.uint64(1 << 20) < model.counts.novelty * (1 << 20)
            self.log_corpus[:-1][np.where(known > 0, known == 1, drawn)] = _UNSEEN
        self.top = np.maximum(table.max(axis=1), self.log_corpus)
        corpus = self.split * np.exp(self.log_corpus - self.top)[:, None]
        self.p = np.concatenate([np.exp(table - self.top[:, None]), corpus], axis=1)
        self.docs = docs
        # One end token after the words of each text.
        self.size = np.bincount(docs, minlength=block.n_docs) + 1
        stop = np.cumsum(self.size)
        self.tokens = np.full(int(stop[-1]), len(first), np.int32)
        self.tokens[np.arange(len(docs)) + docs] = place
        stride = WINDOW if learning else STRIDE
        number = 1 + np.maximum(0, -(-(self.size - WINDOW) // stride))
        self.owner = np.repeat(np.arange(block.n_docs), number)
        nth = np.arange(len(self.owner)) - np.repeat(np.cumsum(number) - number, number)
        self.begin = (stop - self.size)[self.owner]
        self.start = self.begin + nth * stride
        self.length = np.minimum(stop[self.owner] - self.start, WINDOW)
        self.fresh = np.where(nth > 0, WINDOW - stride, 0)

    def batch(self, rows: np.ndarray) -> _Batch:
        width = int(self.length[rows].max())
        at = self.start[rows][:, None] + np.arange(width)
        valid = (np.arange(width) < self.length[rows][:, None]) & (np.arange(width) >= self.fresh[rows][:, None])
        at = np.minimum(at, len(self.tokens) - 1)
        target = self.tokens[at]
        begin = self.begin[rows][:, None]
        nothing = len(self.inputs) - 1
        before = np.where(at > begin, self.tokens[at - 1], nothing)
        earlier = np.where(at > begin + 1, self.tokens[at - 2], nothing)
        x = self.inputs.take(before, axis=0)
        x[..., _REPEATS] = (before == earlier) & (before != nothing)
        same = (target[:, :, None] == before[:, None, :]).astype(np.float32)
        return _Batch(x, same, self.p.take(target, axis=0), self.top.take(target), valid)


def _log_pieces(found: np.ndarray) -> np.ndarray:
    """Smoothed log probabilities of first and later ids under each expert, from their counts."""
    whole = found.sum(axis=0) + 0.05
    whole /= whole.sum(axis=1, keepdims=True)
    found = (found + 2_000 * whole) / (found.sum(axis=2, keepdims=True) + 2_000)
    return np.log(found).transpose(1, 2, 0).astype(np.float32)


def _untrained(counts: WordCounts, tokenizer: str, seed: int) -> AttentionModel:
    """The experts of ``counts``, mixed at random; without any text all experts are uniform."""
    rng = np.random.default_rng(seed)
    found = counts.pieces
    pieces, go_on = _log_pieces(found), (found[:, 1].sum() + 0.5) / (found.sum() + 1)
    shape = {"query": (_FEATURES, _WIDTH), "key": (_FEATURES, _WIDTH), "value": (_FEATURES, _WIDTH), "gate": (_WIDTH, _SOURCES)}
    weights = {name: rng.normal(0, 0.5, size).astype(np.float32) for name, size in shape.items()}
    weights |= {"bias": np.zeros(_SOURCES, np.float32), "place": np.zeros(WINDOW, np.float32)}
    prior = found[:, 0].sum(axis=1) + 1
    prior = (prior / prior.sum()).astype(np.float32)
    return AttentionModel(tokenizer, pieces, go_on, prior, prior, weights, counts)


def _train(model: AttentionModel, texts: Iterable[pa.Array], rate: float, steps: int = 0) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Train attention on every token of ``texts``, and on if that takes fewer than ``steps``.

    Returns how many tokens each expert explains, and the new weights.
    """
    rng = np.random.default_rng(0)
    weights = {name: w.copy() for name, w in model.weights.items()}
    moments = {name: [np.zeros_like(w), np.zeros_like(w)] for name, w in weights.items()}
    explained, step, kept = np.zeros(_EXPERTS), 0, []

    def learn(windows: _Windows) -> None:
        nonlocal step
        order = rng.permutation(len(windows.start))
        order = order[np.argsort(windows.length[order], kind="stable")]  # short windows together waste no padding
        for low in rng.permutation(np.arange(0, len(order), _STEP)):
            step += 1
            now = rate / (1 + step / 50)
            for name, gradient in _gradients(weights, windows.batch(order[low : low + _STEP])).items():
                first, second = moments[name]
                first += 0.1 * (gradient - first)
                second += 0.01 * (gradient**2 - second)
                weights[name] -= (now * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)).astype(np.float32)

    for column in texts:
        for _, block in blocks(column, fold_case=True):
            windows = _Windows(block, model, learning=True)
            explained += np.bincount(windows.tokens, minlength=len(windows.split)) @ (windows.split * model.share)
            learn(windows)
            if steps:
                kept.append(windows)
    while kept and step < steps:
        for windows in kept:
            learn(windows)
    return explained, weights


def _share(explained: np.ndarray) -> np.ndarray:
    """Each expert's part of the tokens, such that the parts it explains add up to just that."""
    return np.maximum(explained / explained.sum(), 1e-6).astype(np.float32)


def fit(texts: pa.Array, counts: WordCounts, tokenizer: str, steps: int = 400, seed: int = 3) -> AttentionModel:
    """Train a model on texts in memory. The experts' subwords are those of ``counts`` or, if it has none, of the texts."""
    if counts.pieces is None:
        batch = pa.record_batch([texts], names=["text"])
        used = list(_word_buckets(iter([batch])))
        styles = _clustered(lambda styles: _bucket_totals(styles, iter(used)), seed)
        rows = pa.Table.from_batches(_counter(styles, tokenizer)(iter([batch])))
        counts = replace(counts, pieces=_piece_counts(rows.filter(pc.field("expert") > 0), tokenizer))
    model = _untrained(counts, tokenizer, seed)
    explained, weights = _train(model, [texts], 0.05, steps)
    return replace(model, share=_share(explained), weights=weights) if explained.any() else model


def fit_all(training: DataFrame, counts: WordCounts, tokenizer: str, seed: int = 3) -> AttentionModel:
    """Train a model on every text of ``training`` (``doc_id, text``), whose ``counts`` have the experts' subwords.

    Each text belongs to one of three rounds: a short one in a single task finds the direction, one
    in a few tasks and one over all other texts follow it. After a round, the weights of its tasks are
    averaged by their number of tokens.
    """
    model = _untrained(counts, tokenizer, seed)
    whole = 1 << 30
    spread = F.pmod(F.xxhash64("doc_id", "text"), F.lit(whole))
    first = _FIRST_WINDOWS / max(counts.n_tokens / WINDOW + counts.n_texts / 2, 1)
    ends = [0, *(int(min(1.0, part) * whole) for part in (first, first * _SECOND_TASKS, 1.0))]
    explained = np.zeros(_EXPERTS)
    for low, high, tasks, rate, steps in zip(ends, ends[1:], (1, _SECOND_TASKS, None), (0.05, 0.01, 0.005), (_FIRST_STEPS, 0, 0)):
        if low == high:
            continue
        texts = training.select("text", spread.alias("spread")).where((F.col("spread") >= low) & (F.col("spread") < high))
        if tasks:  # in an order that does not depend on the shuffle
            texts = texts.repartition(tasks).sortWithinPartitions("spread")
        shared = training.sparkSession.sparkContext.broadcast(model)

        def train(batches: Iterator[pa.RecordBatch], shared: Broadcast = shared, rate: float = rate, steps: int = steps) -> Iterator[pa.RecordBatch]:
            explained, weights = _train(shared.value, (batch.column(0) for batch in batches), rate, steps)
            if explained.any():
                flat = np.concatenate([w.ravel() for w in weights.values()]).astype(np.float64)
                yield pa.RecordBatch.from_arrays([pa.array([explained]), pa.array([flat])], names=["explained", "weights"])

        # A few hundred numbers for each task.
        rows = texts.mapInArrow(train, "explained array<double>, weights array<double>").toArrow()
        if not rows.num_rows:
            continue
        parts, flat = (np.array(rows[name].to_pylist()) for name in ("explained", "weights"))
        explained += parts.sum(axis=0)
        mean = np.average(flat, axis=0, weights=parts.sum(axis=1)).astype(np.float32)
        cuts = np.cumsum([w.size for w in model.weights.values()])[:-1]
        weights = {name: new.reshape(w.shape) for (name, w), new in zip(model.weights.items(), np.split(mean, cuts))}
        model = replace(model, share=_share(explained), weights=weights)
    return model


def score_block(block: TextBlock, model: AttentionModel) -> tuple[_Windows, np.ndarray, np.ndarray]:
    """Two parts of every token's probability in a case-folded block.

    The first is log10 of what all sources but the corpus counts give. The second is the
    factor to apply to the token's share of the corpus before adding it.
    """
    windows = _Windows(block, model)
    others, factor = np.empty(len(windows.tokens)), np.empty(len(windows.tokens))
    order = np.argsort(windows.length, kind="stable")  # short windows together waste no padding
    for low in range(0, len(order), _STEP):
        rows = order[low : low + _STEP]
        batch = windows.batch(rows)
        found = _attend(model.weights, batch)
        gate, p = found["gate"], found["p"]
        rest = np.einsum("bie,bie->bi", gate[..., :_EXPERTS], p[..., :_EXPERTS]) + gate[..., -1] * p[..., -1]
        at = (windows.start[rows][:, None] + np.arange(p.shape[1]))[batch.valid]
        others[at] = ((np.log(np.maximum(rest, 1e-37)) + found["top"]) / np.log(10))[batch.valid]
        factor[at] = np.einsum("bie,bie->bi", gate[..., _EXPERTS:-1], batch.p[..., _EXPERTS:])[batch.valid]
    factor *= np.exp(windows.top - windows.log_corpus)[windows.tokens]
    return windows, others, factor


_RESULT = (
    "struct<n_tokens: long, n_known: long, base: double, score: double, "
    "rare: array<struct<word: long, others: float, factor: float>>>"
)


def _text_scores(docs: DataFrame, model: AttentionModel) -> Column:
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(_RESULT)
    def score(column: pa.Array) -> pa.Array:
        model, parts = shared.value, []
        for _, block in blocks(column, fold_case=True):
            windows, others, factor = score_block(block, model)
            n, end = block.n_docs, np.cumsum(windows.size) - 1
            owner = np.repeat(np.arange(n), windows.size)
            counts = np.zeros(len(owner))
            words = np.ones(len(owner), bool)
            words[end] = False
            counts[words] = windows.known
            counts[end] = model.counts.n_texts
            known = counts > 0
            known[end] = True  # also without any training text
            smoothed = np.log10(counts + 0.5)
            score = np.log10(10.0**others + factor * 10.0 ** (smoothed - model.counts.log_total) + 1e-300)
            rare = pa.StructArray.from_arrays(
                [
                    pa.array(windows.hashes[windows.known == 0].view(np.int64)),
                    pa.array(others[~known].astype(np.float32)),
                    pa.array(factor[~known].astype(np.float32)),
                ],
                names=["word", "others", "factor"],
            )
            offsets = np.concatenate([[0], np.cumsum(np.bincount(owner[~known], minlength=n))]).astype(np.int32)
            sums = [np.bincount(owner[known], values[known], minlength=n) for values in (smoothed, score)]
            n_known = np.bincount(owner[counts > 0], minlength=n)
            columns = [pa.array(windows.size), pa.array(n_known), *map(pa.array, sums), pa.ListArray.from_arrays(offsets, rare)]
            parts.append(pa.StructArray.from_arrays(columns, names=["n_tokens", "n_known", "base", "score", "rare"]))
        return pa.concat_arrays(parts)

    return score("text")


def language_model_scores(docs: DataFrame, learn: Column, tokenizer: str | None = None) -> DataFrame:
    """Score every text of ``docs`` (``doc_id, text``) with a model learnt where ``learn`` holds.

    Returns ``doc_id, held_out`` (not learnt from), ``n_tokens`` (lower-cased words and one end),
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (log10 probability
    under smoothed word counts) and ``score`` (under the attention model). A null text is
    an empty one. Styles, counts and attention are learnt from all training texts. Rows that repeat
    an id are scored one by one.

    ``tokenizer`` is the path of a SentencePiece model with byte fallback, by default
    ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR``. Needs a checkpoint folder.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = docs.select("doc_id", "text")
    training = docs.where(learn)
    counts, summary = count_words(training, find_styles(training), path)
    model = fit_all(training, summary, path)

    scored = docs.select("doc_id", (~learn).alias("held_out"), _text_scores(docs, model).alias("s"))
    # Written once: the rare words of each row go through a join of their own.
    scored = scored.select("doc_id", "held_out", "s.*").checkpoint().withColumn("row", F.monotonically_increasing_id())
    rare = scored.select("row", F.inline("rare")).join(counts, "word", "left")
    smoothed = F.coalesce(F.col("n"), F.lit(0)) + 0.5
    # A word that no training text has is spelt by its subwords alone, so all words together have at most probability 1.
    seen = F.when(F.col("n").isNotNull(), F.col("factor") * smoothed / 10**summary.log_total).otherwise(F.lit(0.0))
    probability = F.pow(F.lit(10.0), "others") + seen
    rare = rare.groupBy("row").agg(
        F.sum(F.log10(smoothed)).alias("more"),
        F.sum(F.log10(probability)).alias("more_score"),
        F.count("n").alias("more_known"),
    )
    total = scored.drop("rare").join(rare, "row", "left")
    return total.select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(summary.n_tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more", F.lit(0.0)) - F.col("n_tokens") * summary.log_total).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", F.lit(0.0))).alias("score"),
    )
