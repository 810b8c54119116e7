import os
import random
import re
import zlib
from collections import Counter, defaultdict
from math import log10

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from adsift.llm import lm, packing, subwords
from adsift.llm.textblock import TextBlock
from tests.llm.rows import SCHEMA, documents, sentence

TEXTS = [row[1] or "" for row in documents()] + ["  two  blanks\t", "It's HE'LL, a.b,c $a$ <|startoftext|>,", "y" * 90 + " z"]


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_subwords_without_dropout_are_the_librarys():
    path = tokenizer_file("piece_bpe_32k.model")
    own, library = subwords.subwords(path), SentencePieceProcessor(model_file=path)
    for text in TEXTS:
        if "▁" not in text:
            assert own.encode(text).tolist() == library.encode(text)


def test_every_segmentation_decodes_to_its_text():
    own = subwords.subwords(tokenizer_file("piece_bpe_32k.model"))
    text = sentence(random.Random(1), 300)
    found = [own.encode(text, 0.2, seed, variant) for seed in (1, 2) for variant in (0, 1)]
    assert len({ids.tobytes() for ids in found}) == 4
    assert own.encode(text, 0.2, 1, 1).tobytes() == found[1].tobytes()
    for value in [text, *TEXTS]:
        assert own.decode(own.encode(value, 0.5, 3)) == value


def test_merge_dropout_cuts_a_word_anew_each_time(spark):
    own = subwords.subwords(tokenizer_file("piece_bpe_32k.model"))
    whole = own.encode("government").tolist()
    assert len(whole) == 1
    cut = [own.encode("government " * 30, 0.1, 1, key).tolist() for key in range(40)]
    assert len({tuple(ids) for ids in cut}) == 40
    single = own.encode("a").tolist()  # one merge, of the blank and the letter
    merged = sum(own.encode("a " * 30, 0.1, 1, key).tolist().count(single[0]) for key in range(100)) / 3000
    assert len(single) == 1 and abs(merged - 0.9) < 0.025
    docs = spark.range(200).select(subwords.encoded(F.lit("government"), F.col("id"), tokenizer_file("piece_bpe_32k.model")).alias("e"))
    found = [tuple(r.e.ids) for r in docs.collect() if r.e.restored]
    assert len(found) == 200 and len(set(found)) > 8


def test_merge_dropout_is_that_of_a_plain_agenda():
    model = subwords.Subwords(tokenizer_file("piece_bpe_32k.model"))
    text = "The weather stations were  measuring wind\nand temperature, internationalisation notwithstanding. " * 3
    for key in range(60):
        gaps = subwords._gaps(0.2, 5, key)
        left, expected = next(gaps), []
        for chunk in re.findall(r"\n| *[^ \n]+| +", " " + text):
            parts, skipped = list(chunk), set()
            while True:
                begin = np.cumsum([0, *map(len, parts)]).tolist()
                pairs = [(model._order.get(a + b), k) for k, (a, b) in enumerate(zip(parts, parts[1:]))]
                pairs = [(rank, k) for rank, k in pairs if rank is not None and tuple(begin[k : k + 3]) not in skipped]
                if not pairs:
                    break
                k = min(pairs)[1]
                if left:
                    left -= 1
                    parts[k : k + 2] = [parts[k] + parts[k + 1]]
                else:
                    left = next(gaps)
                    skipped.add(tuple(begin[k : k + 3]))
            expected += parts
        ids = model.encode(text, 0.2, 5, key).tolist()
        assert b"".join(model._pieces[i] for i in ids).decode() == " " + text
        assert [model._pieces[i].decode() for i in ids if i not in model._bytes] == [p for p in expected if p != "\n"]


def test_skips_come_at_the_asked_rate():
    gaps = subwords._gaps(0.1, 1, 7)
    drawn = np.array([next(gaps) for _ in range(20_000)])
    assert drawn.min() == 0 and abs(drawn.mean() - 9) < 0.3
    assert drawn[:50].tolist() != drawn[256:306].tolist()


def test_kept_segmentations_are_those_worked_out_anew(monkeypatch):
    text = sentence(random.Random(2), 400)
    kept = subwords.Subwords(tokenizer_file("piece_bpe_32k.model"))
    first, again = (kept.encode(text, 0.2, 1, 5).tolist() for _ in range(2))
    monkeypatch.setattr(subwords, "SHORT", 0)
    anew = subwords.Subwords(tokenizer_file("piece_bpe_32k.model"))
    assert first == again == anew.encode(text, 0.2, 1, 5).tolist()


def test_texts_encoded_side_by_side_are_those_encoded_alone():
    model = subwords.Subwords(tokenizer_file("piece_bpe_32k.model"))
    rng = random.Random(3)
    odd = ["", " " * 40, "a\0b\0", "\n\n  x\n", "▁ 漢字𝒳é🙂 ", "https://example.org/" + "path/" * 9, "漢字かな交じり文" * 30, *TEXTS]
    texts = odd + [sentence(rng, rng.randint(1, 200)) for _ in range(80)] + [sentence(rng, 3_000)]
    keys = [rng.getrandbits(64) - (1 << 63) for _ in texts]
    for dropout in (0.0, 0.1, 0.6):
        found = list(model.encode_all(texts, dropout, 4, keys))
        assert len(found) == len(texts)
        for text, key, ids in zip(texts, keys, found):
            assert ids.tolist() == model.encode(text, dropout, 4, key).tolist()
            assert model.decode(ids) == text
    assert [len(ids) for ids in model.encode_all([""] * 20, 0.1, 4, keys[:20])] == [0] * 20
    assert len(list(model.encode_all([], 0.1, 4, []))) == 0


def test_subwords_do_not_depend_on_the_block(spark, monkeypatch):
    path = tokenizer_file("piece_bpe_32k.model")
    texts, keys = pa.array([*TEXTS, None, "a b"] * 3), pa.array([*range(len(TEXTS)), 5, None] * 3)
    monkeypatch.setattr(subwords, "_BLOCK", 2_000)
    blocks = list(subwords._blocks(texts, keys))
    assert len(blocks) > 1 and sum((own for own, _ in blocks), []) == [text or "" for text in texts.to_pylist()]
    assert sum((own for _, own in blocks), []) == [key or 0 for key in keys.to_pylist()]
    model = subwords.subwords(path)
    docs = spark.createDataFrame(list(zip(texts.to_pylist(), keys.to_pylist())), "text string, key long").coalesce(1)
    for row in docs.select("text", "key", subwords.encoded(F.col("text"), F.col("key"), path).alias("e")).collect():
        assert row.e.restored and row.e.ids == model.encode(row.text or "", 0.1, 1, row.key or 0).tolist()


def test_packing_places_every_token_once(spark):
    path, capacity = tokenizer_file("word_bpe_49k.json"), 256
    found = packing.pack(spark.createDataFrame(documents(), SCHEMA).repartition(3), path, capacity).collect()
    reference, expected = Tokenizer.from_file(path), []
    for row in documents():
        ids = reference.encode(row[1] or "", add_special_tokens=False).ids + [0]
        for start in range(0, len(ids), capacity):
            part = np.array(ids[start : start + capacity], "<u4")
            expected.append((row[0], start // capacity, start, len(part), zlib.crc32(part.tobytes())))
    assert Counter(tuple(r[:5]) for r in found) == Counter(expected)
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity
    assert packing.pack(spark.createDataFrame([], SCHEMA), path).count() == 0


@pytest.mark.parametrize("seed", range(5))
def test_packing_plan_is_best_fit_decreasing(seed):
    rng, capacity = np.random.default_rng(seed), 100
    lengths = sorted(rng.integers(1, 101, 400).tolist(), reverse=True)
    gaps = []
    for length in lengths:  # one by one, each into the smallest gap that takes it
        fitting = [gap for gap in gaps if gap >= length]
        gap = min(fitting, default=capacity)
        if fitting:
            gaps.remove(gap)
        gaps.append(gap - length)
    counts = Counter(lengths)
    plan = packing.plan_packing(counts, capacity)
    assert plan.n_sequences == len(gaps)
    length = np.repeat(list(counts), list(counts.values()))
    rank = np.concatenate([np.arange(n) for n in counts.values()])
    sequence, offset = plan.place(length, rank)
    used = np.zeros((len(gaps), capacity), int)
    for s, o, n in zip(sequence, offset, length):
        used[s, o : o + n] += 1
    assert used.max() == 1 and used.sum() == sum(lengths)


def test_language_model_counts_and_beats_them(spark):
    rows = documents(400)
    docs = spark.createDataFrame(rows, SCHEMA)
    learn = F.coalesce(F.col("doc_id") % 5 != 1, F.lit(True))
    found = lm.language_model_scores(docs, learn, tokenizer_file("piece_bpe_32k.model")).collect()
    lower = str.maketrans({chr(65 + k): chr(97 + k) for k in range(26)})
    tokens = [re.findall(r"[^\x20\x09-\x0D]+", (row[1] or "").translate(lower)) + [None] for row in rows]
    held_out = [row[0] is not None and row[0] % 5 == 1 for row in rows]
    counts = Counter(t for own, out in zip(tokens, held_out) if not out for t in own)
    total = sum(counts.values())
    base = lambda own: sum(log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in own)
    expected = sorted((str(r[0]), out, len(t), sum(x in counts for x in t), total, round(base(t), 3)) for r, out, t in zip(rows, held_out, tokens))
    assert sorted((str(r[0]), *r[1:5], round(r.base_score, 3)) for r in found) == expected
    unseen = [r for r in found if r.held_out]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)
    nothing = spark.createDataFrame([], SCHEMA)
    assert lm.language_model_scores(nothing, learn).count() == 0
    assert lm.language_model_scores(docs.limit(3), F.lit(False)).count() == 3


def test_language_model_learns_from_every_text(spark, monkeypatch):
    monkeypatch.setattr(lm, "_FIRST_WINDOWS", 6)  # so few texts go through all rounds, too
    rng = random.Random(4)
    texts = [sentence(rng, rng.randint(0, 90), rng.choice(["aa", "bb"])) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    path = tokenizer_file("piece_bpe_32k.model")
    styles = lm.find_styles(docs)
    _, counts = lm.count_words(docs, styles, path)
    words = sum(len(text.split()) for text in texts)
    assert abs(counts.pieces[:, 0].sum() - words - len(texts)) < 1
    model = lm.fit_all(docs, counts, path)
    windows = lm._Windows(TextBlock(pa.array(texts), fold_case=True), model)
    explained = (windows.split * model.share)[windows.tokens]
    assert len(explained) == words + len(texts)
    assert np.allclose(explained.mean(axis=0), model.share, atol=1e-5)
    assert not np.allclose(model.weights["gate"], lm._untrained(counts, path, 3).weights["gate"], atol=1e-3)


def test_next_words_share_one_probability(spark):
    rng = random.Random(2)
    texts = [sentence(rng, 40, rng.choice(["aa", "bb"])) for _ in range(300)]
    _, counts = lm.count_words(spark.createDataFrame([(t,) for t in texts], "text string"))
    model = lm.fit(pa.array(texts), counts, tokenizer_file("piece_bpe_32k.model"), steps=100)
    words = {word.lower() for text in texts for word in text.split()}
    words |= {"".join(rng.choices("abdehiklmoqruwxyz", k=rng.randint(1, 6))) for _ in range(5_000)}
    for start in (texts[0].split()[:20], texts[1].split()[:3], []):
        block = TextBlock(pa.array([" ".join([*start, word]) for word in sorted(words)]), fold_case=True)
        windows, others, factor = lm.score_block(block, model)
        known = windows.known[np.cumsum(windows.size - 1) - 1]
        at = np.cumsum(windows.size) - 2
        seen = np.where(known > 0, factor[at] * (known + 0.5) / 10**counts.log_total, 0)
        assert (known == 0).sum() > 3_000 and 0.5 < (10 ** others[at] + seen).sum() < 1.01


def test_long_words_do_not_stay_in_memory():
    folder = os.environ["TOKENIZER_DIR"]
    words = ["".join(chr(0x4E00 + (7 * k + n) % 5000) for n in range(500)) for k in range(300)]
    encoder, model = packing.WordTokenizer(f"{folder}/word_bpe_49k.json"), subwords.Subwords(f"{folder}/piece_bpe_32k.model")
    assert len(encoder.encode([" ".join(words)])[0]) > 4 * 500 * 300
    assert model.decode(model.encode(" ".join(words))) == " ".join(words)
    assert len(encoder._known) < 10 and len(model._known) < 10
