"""From raw documents to packed training sequences.

``STAGES`` run in order. Each stage takes all documents its predecessor kept and
returns those it keeps, with the same columns; the last one returns the packed
pieces. Results are written as Parquet between the stages, so a lost executor or a
restart costs one stage at most.

    python -c "from adsift.session import build_session; import corpus_pipeline; \
        corpus_pipeline.run(build_session(), '/data/tables').write.parquet('/data/packed')"
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adsift.llm import copies, jobs, packing, quality, similar, toxicity
from adsift.session import ensure_checkpoint_dir, fresh_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score is below one half."""
    model = jobs.toxicity_model(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(toxicity.toxicity(spark, F.col("text"), model) < 0.5)


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose quality score is at least one half."""
    model = jobs.quality_model(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(quality.quality(spark, F.col("text"), model) >= 0.5)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    ensure_checkpoint_dir(spark)
    # The whole row travels as one column, since documents may have columns named like the verdict's.
    rows = docs.select("doc_id", "text", F.struct(*docs.columns).alias("document"))
    return copies.mark_copies(rows, ["doc_id", "document"]).where("kept").select("document.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of similar texts; those without an id stay."""
    ensure_checkpoint_dir(spark)
    superseded = similar.similar_texts(docs).where("doc_id != class_id").select("doc_id")
    return docs.join(superseded, "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document's pieces, placed in sequences of at most 2048 tokens."""
    ensure_checkpoint_dir(spark)
    return packing.pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` of ``folder``; ``labels`` lies beside it."""
    target = fresh_run_dir(spark, "corpus")
    result = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{target}/stage-{number}"
        stage(spark, result, folder).write.parquet(path)
        result = spark.read.parquet(path)
    return result
