"""The corpus pipeline on made-up documents."""

from __future__ import annotations

import random
import re

import corpus_pipeline
from tests.llm.rows import SCHEMA, documents, sentence


def test_exact_copies_go_and_own_columns_stay(spark):
    rows = documents()
    names = "doc_id long, text string, lang string, source string, group_size int, kept string, keep_id string"
    docs = spark.createDataFrame(rows, names)
    kept = corpus_pipeline.drop_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert {tuple(r)[4:] for r in kept.collect()} == {(7, "own", None)}
    normal = lambda text: re.sub(r"[\x20\x09-\x0D]+", " ", text or "")
    texts = sorted(normal(r.text) for r in kept.collect())
    assert texts == sorted({normal(row[1]) for row in rows})


def test_stages_run_over_all_documents(spark, scratch):
    rng = random.Random(9)
    texts = [sentence(rng, 40) for _ in range(60)]
    rows = [(k, text, "aa", "s", 1, "", "") for k, text in enumerate([*texts, texts[0], texts[1] + " more"])]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    labels = [(k, k % 2, int(k % 7 == 0)) for k in range(60)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    packed = corpus_pipeline.run(spark, scratch)
    assert {"doc_id", "sequence_id", "offset"} <= set(packed.columns)
    assert {r.doc_id for r in packed.collect()} <= set(range(62))
