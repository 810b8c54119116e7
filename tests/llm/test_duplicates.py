import hashlib
import re
from collections import defaultdict

import numpy as np

from adsift.llm import copies, similar
from adsift.llm.graphs import components
from tests.llm.rows import SCHEMA, documents, sentence


def normal(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_copies_match_a_plain_grouping(spark):
    rows = documents() + [(900 + k, "the same text", None, None, 0, "", "") for k in range(700)]
    found = copies.mark_copies(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    groups = defaultdict(list)
    for row in rows:
        groups[normal(row[1])].append(row[0])
    assert len(found) == len(rows)
    for r in found:
        ids = groups[normal(r.text)]
        known = [i for i in ids if i is not None]
        assert (r.keep_id, r.group_size) == (min(known) if known else None, len(ids))
        assert r.text_sha256 == hashlib.sha256(normal(r.text).encode()).hexdigest()
        assert r.row == "own" or r.doc_id >= 900  # other columns come along
    kept = [r for r in found if r.kept]
    assert sorted(normal(r.text) for r in kept) == sorted(groups)
    assert all(r.doc_id == r.keep_id for r in kept)
    assert copies.mark_copies(spark.createDataFrame([], SCHEMA)).count() == 0


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def test_similar_texts_match_brute_force(spark):
    import random

    rng = random.Random(8)
    base = sentence(rng, 200).split(" ")
    rows = [row for row in documents(30) if row[0] is not None and row[0] != 4]
    for k in range(150):  # a large group of near copies, some of them just too different
        words = list(base)
        for _ in range(rng.randint(0, 5)):
            words[rng.randrange(200)] = f"w{rng.random()}"
        rows.append((1_000 + k, " ".join(words), None, None, 0, "", ""))
    settings = similar.JoinSettings(block_rows=40, small_bucket=16)  # several blocks even here
    found = {r.doc_id: r for r in similar.similar_texts(spark.createDataFrame(rows, SCHEMA), settings).collect()}
    sets = defaultdict(set)
    for row in rows:
        sets[shingle_set(row[1])].add(row[0])
    keys = list(sets)
    links = [[b for b in keys if a and b and a != b and len(a & b) >= 0.8 * len(a | b)] for a in keys]
    root = {key: min(sets[key]) for key in keys}
    for _ in keys:
        root = {a: min([root[a], *(root[b] for b in near)]) for a, near in zip(keys, links)}
    for key, near in zip(keys, links):
        for doc_id in sets[key]:
            assert (found[doc_id].class_id, found[doc_id].n_links) == (root[key], len(near))


def test_similarity_of_odd_tables(spark):
    found = similar.similar_texts(spark.createDataFrame(documents(5), SCHEMA)).collect()
    assert len(found) == len(documents(5))
    assert [tuple(r) for r in found if r.doc_id is None] == [(None, None, 0, 1)]
    assert similar.similar_texts(spark.createDataFrame([], SCHEMA)).count() == 0


def test_shared_counts_of_frequent_and_rare_elements():
    rng = np.random.default_rng(2)
    sets = [np.unique(np.append(rng.integers(0, 4_000, 150), rng.integers(0, 40, 20))).astype(np.uint64) for _ in range(60)]
    expected = [[len(np.intersect1d(a, b)) for b in sets] for a in sets]
    off_diagonal = ~np.eye(60, dtype=bool)
    assert np.array_equal(similar.shared_counts(sets)[off_diagonal], np.array(expected)[off_diagonal])


def test_components_of_a_path_a_star_and_a_cycle(spark):
    edges = [(k, k + 1) for k in range(30)] + [(100, k) for k in range(101, 140)] + [(200, 201), (201, 202), (202, 200)]
    edges += [(5, 5), (None, 3), (7, 6)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "u long, v long")).collect()}
    assert found == {**{k: 0 for k in range(31)}, **{k: 100 for k in range(100, 140)}, 200: 200, 201: 200, 202: 200}
