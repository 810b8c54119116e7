import re

import numpy as np
import pyarrow as pa

from adsift.llm.textblock import WORDS, TextBlock, blocks, repeated, windows
from tests.llm.rows import documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TEXTS = [row[1] for row in documents()]


def test_words_of_a_block_are_those_of_a_regular_expression():
    found = []
    for _, block in blocks(pa.array(TEXTS), block_bytes=5_000):
        starts, ends, docs = block.runs(WORDS)
        spans = [[] for _ in range(block.n_docs)]
        for a, b, doc in zip(starts, ends, docs):
            spans[doc].append(block.data[a:b].tobytes().decode())
        found += spans
    assert found == [WORD.findall(text or "") for text in TEXTS]


def test_hashes_are_equal_exactly_for_equal_words():
    block = TextBlock(pa.array(TEXTS))
    starts, ends, docs = block.runs(WORDS)
    words = [block.data[a:b].tobytes() for a, b in zip(starts, ends)]
    hashes = block.hashes(starts, ends)
    assert len(set(zip(words, hashes.tolist()))) == len(set(words)) == len(set(hashes.tolist()))
    pairs, first = windows(hashes, docs, 2)
    assert len(set(pairs.tolist())) == len({(words[i], words[i + 1]) for i in first})


def test_repeated_keys_count_within_one_document():
    twice, later = repeated(np.array([0, 0, 1, 1]), np.array([5, 5, 5, 6], np.uint64))
    assert twice.tolist() == [True, True, False, False]
    assert later.tolist() == [False, True, False, False]
