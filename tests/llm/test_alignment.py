"""Alignment of two tokenizers against a plain count over bytes."""

from __future__ import annotations

import os
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
import sentencepiece
import tokenizers

from adsift.llm import alignment
from tests.llm.rows import SCHEMA, documents


def plain(texts):
    """The same figures from the tokenizers' own libraries, token by token."""
    folder = os.environ["TOKENIZER_DIR"]
    bpe = tokenizers.Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    bpe.encode_special_tokens = True
    model = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    letters = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in letters} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in letters)}
    rows = []
    for text in texts:
        whole = (" " + (text or "")).encode()
        a = [(i, bytes(byte_of[c] for c in bpe.id_to_token(i))) for i in bpe.encode(whole.decode(), add_special_tokens=False).ids]
        b = []
        for i in model.encode(text or ""):
            piece = model.id_to_piece(i)
            b.append((i, bytes([int(piece[3:5], 16)]) if piece.startswith("<0x") else piece.replace("▁", " ").encode()))
        if not text or any(b"".join(t for _, t in side) != whole for side in (a, b)):
            rows.append((0, 0, [], []))
            continue
        spans = []
        for side in (a, b):
            at, found = 0, []
            for i, token in side:
                found.append((i, at, at + len(token)))
                at += len(token)
            spans.append(found)
        links = [(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e] if len(whole) < 3000 else None
        groups, start = [], 0
        for cut in sorted({e for _, _, e in spans[0]} & {e for _, _, e in spans[1]}):
            groups.append("|".join(",".join(str(i) for i, s, e in side if start <= s and e <= cut) for side in spans))
            start = cut
        rows.append((len(a), len(b), groups, links))
    return rows


@pytest.mark.parametrize("frequent", [1 << 20, 40, 0])
def test_alignment_equals_a_plain_count(spark, frequent):
    docs = [r for r in documents() if len(r[1] or "") < 3000]
    docs += [(900, " two  spaces\n\n\ttab   ", *docs[0][2:]), (901, "▁ kept? <s> <0x41> \U0001f600", *docs[0][2:])]
    found = alignment.align_tokens(spark.createDataFrame(docs, SCHEMA), frequent=frequent).collect()
    expected = plain([r[1] for r in docs])
    counts = Counter(link for row in expected for link in row[3])
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(n, most.get(b, 0))
    want = [
        (r[0], n_a, n_b, len(groups), len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links),
         sha256(";".join(groups).encode()).hexdigest() if groups else "")
        for r, (n_a, n_b, groups, links) in zip(docs, expected)
    ]
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, want))
    assert sum(row[1] > 0 for row in want) > 40 and sum(row[1] == 0 for row in want) > 3


def test_long_chains_end_at_the_common_cut():
    a_ends, b_ends = np.append(np.arange(2, 1000, 2), 1001), np.append(np.arange(3, 1000, 2), 1001)
    assert set(alignment.group_ends(a_ends, b_ends)) == {len(b_ends) - 1}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert alignment.align_tokens(docs).collect() == []
    assert alignment.align_tokens(spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")).count() == 2
