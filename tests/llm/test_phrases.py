"""Phrase mining against a plain count."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from adsift.llm import phrases
from tests.llm.rows import SCHEMA, documents


def plain(rows, least, longest=4, covered=80, top=2000):
    """Phrases of (text, lang) rows by counting all of them."""
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        kept = []
        for p, a in found.items():
            if any(len(q) > len(p) and 100 * b >= covered * a and any(q[i : i + len(p)] == p for i in range(len(q))) for q, b in found.items()):
                continue
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(kept)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(result)


@pytest.mark.parametrize("top", [2000, 7])
def test_phrases_equal_a_plain_count(spark, monkeypatch, top):
    rng = random.Random(3)
    stock = ["der Rat", "in the end", "A b, c d", "x\ty  z w", "é  ß", "one two three four five"]
    rows = [(" ".join(rng.choices(stock + list("pqrs"), k=rng.randint(1, 40))) + rng.choice([".", "\n", ""]), rng.choice(["aa", "bb", None])) for _ in range(150)]
    rows += [(None, "aa"), ("", "cc"), ("word", None), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(5)
    monkeypatch.setattr(phrases, "SHARD_BYTES", 700)
    found = phrases.collocations(docs, least=6, top=top)
    want = plain(rows, 6, top=top)
    assert sorted(map(tuple, found.collect())) == want and len(want) > 15


def test_odd_rows_and_empty_tables(spark):
    rows = [*documents(), *documents()]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert sorted(map(tuple, phrases.collocations(docs, least=4).collect())) == plain([(r[1], r[2]) for r in rows], 4)
    assert phrases.collocations(docs.limit(0)).collect() == []


def test_the_index_lists_every_phrase_with_its_parts():
    rng = np.random.default_rng(1)
    words = np.append(rng.integers(0, 4, 300), 0)
    index = phrases.WordIndex(words, 4)
    before = None
    for size, level in enumerate(index.levels(4), 1):
        texts = [tuple(words[p : p + size]) for p in index.order[level.at]]
        plain_counts = Counter(tuple(words[i : i + size]) for i in range(len(words)))
        inner = {t: n for t, n in zip(texts, level.count) if 0 not in t}
        assert inner == {t: n for t, n in plain_counts.items() if 0 not in t}
        if before:
            for text, first, last in zip(texts, level.first, level.last):
                assert 0 in text or (before[first], before[last]) == (text[:-1], text[1:])
        before = texts
