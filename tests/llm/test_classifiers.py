import collections
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from adsift.llm import language, quality, rules, samples, toxicity
from tests.llm.rows import SCHEMA, documents, sentence


def test_toxicity_finds_inflected_marker_words():
    rng = random.Random(3)
    stems = [f"grubn{ending}" for ending in ("as", "er", "ol", "um", "ix", "en")]  # stands for insults
    labels = np.array([k % 4 == 0 for k in range(600)], int)
    texts = [sentence(rng, 30) + (f" {rng.choice(stems)}, " if label else " ") + sentence(rng, 30) for label in labels]
    model = toxicity.fit(pa.array(texts[:400]), labels[:400])
    scores = toxicity.score_texts(pa.array([*texts[400:], None, ""]), model)
    assert ((scores[:-2] >= 0.5) == labels[400:]).mean() > 0.97
    assert scores[-1] == scores[-2] < 0.5
    assert len(model.indices) < 1_000


def test_classifiers_are_fitted_in_little_memory():
    rng = random.Random(6)
    texts = pa.array([sentence(rng, 500) for _ in range(800)])
    labels, vectors = np.arange(800) % 2, np.ones((1 << quality.BUCKET_BITS, quality.WIDTH), np.float32)
    fits = [(lambda: toxicity.fit(texts, labels, epochs=1), 80e6), (lambda: quality.fit(texts, labels, vectors, epochs=1), 30e6)]
    for fit, most in fits:
        tracemalloc.start()
        fit()
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert peak < most


def test_quality_separates_prose_from_repetition(spark):
    rng = random.Random(4)
    labels = np.array([k % 3 != 0 for k in range(450)], int)
    texts = [sentence(rng, 60) if label else " ".join([sentence(rng, 1)] * 60) for label in labels]
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    model = quality.fit(pa.array(texts[:300]), labels[:300], quality.word_vectors(table))
    scores = quality.score_texts(pa.array([*texts[300:], None, ""]), model)
    assert ((scores[:-2] >= 0.5) == labels[300:]).mean() > 0.97
    assert scores[-1] == scores[-2] and 0 <= scores[-1] <= 1


@pytest.mark.parametrize("operator", [toxicity, quality])
@pytest.mark.parametrize("labels", [[], [1, 1]])
def test_one_sided_labels_give_their_share(operator, labels):
    extra = [np.zeros((1 << quality.BUCKET_BITS, quality.WIDTH), np.float32)] if operator is quality else []
    model = operator.fit(pa.array(["a b"] * len(labels), pa.string()), np.array(labels), *extra)
    score = operator.score_texts(pa.array(["a b c"]), model)[0]
    assert score == pytest.approx(1 if labels else 0.5, abs=1e-3)


def test_language_by_nearest_centroid(spark):
    docs = spark.createDataFrame(documents(200), SCHEMA)
    model = language.fit(docs.where("doc_id % 5 != 0 or doc_id is null"))
    found = docs.select("*", language.language(spark, F.col("text"), model).alias("found")).collect()
    plain = [r for r in found if r.doc_id is not None and r.doc_id < 200 and r.doc_id % 5 == 0]
    assert all(r.found.lang == r.lang and r.found.score > 0.5 for r in plain)
    unknown = {r.text for r in found if r.found.lang == "und"}
    assert unknown == {None, "", " \n ", "1234 ***"}
    empty = language.fit(docs.limit(0))
    assert docs.select(language.language(spark, F.col("text"), empty).alias("l")).where("l.lang != 'und'").count() == 0


def test_language_keeps_small_registers_but_not_mislabelled_texts(spark):
    rng = random.Random(5)

    def register():  # stands for a second script of language aa, with a few of its usual words
        return " ".join("".join(rng.choices("κλμνξπρστ", k=5)) for _ in range(40)) + " " + sentence(rng, 6)

    rows = [(k, sentence(rng, 60, "bb" if k % 2 else "aa"), "bb" if k % 2 else "aa") for k in range(400)]
    rows += [(400 + k, register(), "aa") for k in range(14)] + [(500 + k, sentence(rng, 60, "aa"), "bb") for k in range(14)]
    model = language.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    new = [register() for _ in range(20)] + [sentence(rng, 60) for _ in range(20)]
    found, _, distance, _ = language.identify_texts(pa.array(new), model)
    assert found == ["aa"] * 40
    assert distance[:20].max() < 0.6


def test_texts_of_an_unlearnt_language_are_rejected_at_any_length(spark):
    rng = random.Random(6)
    rows = [(k, sentence(rng, rng.randint(30, 300), "bb" if k % 2 else "aa"), "bb" if k % 2 else "aa") for k in range(600)]
    model = language.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    sizes = [40, 400, 4_000] * 8
    known = pa.array([sentence(rng, n, "aa") for n in sizes])
    other = pa.array([" ".join("".join(rng.choices("qwxyzjkvf", k=6)) for _ in range(n)) for n in sizes])  # stands for a third language
    assert language.identify_texts(known, model)[3].mean() < 0.1
    assert language.identify_texts(other, model)[3].all()


def brute_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    seen, copies = set(), 0
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            copies += line in seen
            seen.add(line)
    grams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    times = collections.Counter(grams)
    repeats = {k for i, gram in enumerate(grams) if times[gram] > 1 for k in range(i, i + 5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), copies, len(repeats)


def test_rules_measure_like_brute_force_and_keep_normal_texts(spark):
    rows = documents(120) + [(500 + k, "### " * 40 + sentence(random.Random(k), 40), "aa", "s1", 0, "", "") for k in range(3)]
    found = rules.quality_rules(spark.createDataFrame(rows, SCHEMA), language_weight=20).collect()
    expected = sorted((str(row[0]), *brute_measures(row[1])) for row in rows)
    assert sorted((str(r.doc_id), *(r[name] for name in rules.MEASURES)) for r in found) == expected
    for r in found:
        assert r.base_failed == (r.n_words < 10 or 5 * r.n_repeat_words > r.n_words)
    kept = {r.doc_id for r in found if r.kept}
    assert set(range(3, 120)) - {4} <= kept and not kept & {500, 501, 502}
    assert rules.quality_rules(spark.createDataFrame([], SCHEMA)).count() == 0


def test_rules_reject_outliers_of_their_own_group(spark):
    def text(k, n_symbols):
        return sentence(random.Random(k), 60).replace(" ", "# ", n_symbols)

    rows = [(k, text(k, 0), "aa", "plain") for k in range(60)] + [(100 + k, text(k, 20 + k % 5), "aa", "code") for k in range(60)]
    phrase = sentence(random.Random(7), 5)
    rows += [(200, text(200, 22), "aa", "plain"), (201, f"{phrase} {text(201, 0)} {phrase}", "aa", "plain")]
    found = rules.quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), language_weight=1)
    found = {r.doc_id: r for r in found.collect()}
    assert not found[200].base_failed and not found[200].kept
    assert not found[201].base_failed and not found[201].kept  # a seventh of its words, where others repeat none
    assert all(r.kept for k, r in found.items() if k < 200)


@pytest.mark.parametrize("size", [5, 199, 200, 201])
def test_rule_thresholds_equal_exact_quartiles(spark, size):
    def text(k, marks):
        return sentence(random.Random(k), 60).replace(" ", "# ", marks)

    rows = [(k, text(k, k % 7), "aa", "small") for k in range(size)] + [(1000 + k, text(k, 3 * (k % 3)), "aa", "large") for k in range(400)]
    rows += [(2000 + marks, text(marks, marks), "aa", "small") for marks in range(8, 50)]
    found = rules.quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    ratio = {r.doc_id: r.n_symbols / r.word_chars for r in found}
    own = [ratio[row[0]] for row in rows if row[3] == "small"]
    quartiles = [(len(own) * np.quantile(own, q) + 200 * np.quantile(list(ratio.values()), q)) / (len(own) + 200) for q in (0.25, 0.75)]
    cut = quartiles[1] + max(6 * (quartiles[1] - quartiles[0]), rules.MARGIN)
    for r in found:
        if r.doc_id < 1000 or r.doc_id >= 2000:
            assert r.base_failed or r.kept == (ratio[r.doc_id] <= cut) or abs(ratio[r.doc_id] - cut) < 0.15 * cut


def test_sample_is_bounded_and_keeps_to_its_fold(spark):
    docs = spark.createDataFrame([(k, f"text {k}") for k in range(300)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(300)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    sample = samples.labelled_texts(docs, labels, "toxic", samples.fold(F.col("doc_id"), 5) != 0, 20)
    assert sample.num_rows == 40 and sum(sample["label"].to_pylist()) == 20
    held_out = {r.text for r in docs.where(samples.fold(F.col("doc_id"), 5) == 0).collect()}
    assert not held_out & set(sample["text"].to_pylist())
