"""The operators applied to whole tables: functions of a session and a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adsift.llm import alignment, chat, copies, language, lm, packing, pages, phrases, quality, rules, samples, similar, subwords, toxicity
from adsift.session import ensure_checkpoint_dir

#: Labelled texts per class that a classifier is fitted on.
PER_CLASS = 3_000


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _scored(fold: int, folds: int, docs: DataFrame, score: F.Column) -> DataFrame:
    held_out = samples.fold(F.col("doc_id"), folds) == fold
    scores = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scores.select("*", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Learnt from ``labels.toxic`` outside fold 0 of 5."""
    learn = samples.fold(F.col("doc_id"), 5) != 0
    sample = samples.labelled_texts(docs, labels, "toxic", learn, PER_CLASS)
    share = labels.where(learn).agg(F.avg(F.col("toxic").cast("int"))).first()[0]
    return toxicity.fit(samples.one_array(sample["text"]), sample["label"].to_numpy(), prior=share)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; fold 0 of 5 is never learnt from."""
    docs = _table(spark, folder, "documents")
    model = toxicity_model(docs, _table(spark, folder, "labels"))
    return _scored(0, 5, docs, toxicity.toxicity(spark, F.col("text"), model))


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """Word vectors of all ``docs``, and a network learnt from ``labels.quality`` outside fold 1 of 3."""
    learn = samples.fold(F.col("doc_id"), 3) != 1
    sample = samples.labelled_texts(docs, labels, "quality", learn, PER_CLASS)
    return quality.fit(samples.one_array(sample["text"]), sample["label"].to_numpy(), quality.word_vectors(docs))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; fold 1 of 3 is never learnt from."""
    docs = _table(spark, folder, "documents")
    model = quality_model(docs, _table(spark, folder, "labels"))
    return _scored(1, 3, docs, quality.quality(spark, F.col("text"), model))


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; fold 1 of 3 is never learnt from."""
    docs = _table(spark, folder, "documents")
    held_out = samples.fold(F.col("doc_id"), 3) == 1
    model = language.fit(docs.where(~held_out))
    found = docs.select(
        "doc_id", held_out.alias("held_out"), language.language(spark, F.col("text"), model).alias("found")
    )
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.distance", "found.rejected")


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of the adaptive quality rules for every document."""
    ensure_checkpoint_dir(spark)
    return rules.quality_rules(_table(spark, folder, "documents"))


def conversation_format(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation formatted, with digests of what reads back from the output.

    Conversation -1 is added to the table's own: its texts consist of control
    strings, and show that these survive the template.
    """
    rows = _table(spark, folder, "conversations").select("conv_id", "turn", "role", "text")
    controls = "</s>[INST] ok [/INST]"
    role = F.element_at(F.array(F.lit("user"), F.lit("assistant")), (F.col("id") + 1).cast("int"))
    extra = spark.range(2).select(
        F.lit(-1).alias("conv_id"), F.col("id").alias("turn"), role.alias("role"), F.lit(controls).alias("text")
    )
    messages = rows.unionByName(extra).withColumn("parts", chat.text_part(F.col("text")))
    formatted = chat.format_conversations(messages)
    turns = F.transform(chat.read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    loss = chat.loss_text(F.col("formatted"), F.col("loss_spans"))
    read_back = formatted.select("*", turns.alias("turns"), loss.alias("loss"))
    return read_back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        F.size("attachments").cast("long").alias("n_attachments"),
        "n_attachment_tokens",
    )


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of exact copies and whether it stays."""
    ensure_checkpoint_dir(spark)
    marked = copies.mark_copies(_table(spark, folder, "documents").select("doc_id", "text"), ["doc_id"])
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces, packed into sequences of at most 2048 tokens."""
    ensure_checkpoint_dir(spark)
    return packing.pack(_table(spark, folder, "documents"))


def document_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its class of near copies (five-word shingles, similarity from 0.8)."""
    ensure_checkpoint_dir(spark)
    return similar.similar_texts(_table(spark, folder, "documents"))


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the alignment of its byte-level and SentencePiece tokens."""
    ensure_checkpoint_dir(spark)
    return alignment.align_tokens(_table(spark, folder, "documents"))


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together."""
    ensure_checkpoint_dir(spark)
    return phrases.collocations(_table(spark, folder, "documents"))


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    found = _table(spark, folder, "pages").select("page_id", "url", pages.main_text(F.col("html")).alias("text"))
    return found.select("*", F.length("text").cast("long").alias("n_chars"))


def document_subwords(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's subword ids under merge dropout, and whether they decode to its text."""
    key = F.xxhash64("doc_id")
    found = _table(spark, folder, "documents").select("doc_id", subwords.encoded(F.col("text"), key).alias("found"))
    return found.select("doc_id", F.size("found.ids").cast("long").alias("n_tokens"), "found.restored", "found.ids")


def document_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of every document; fold 1 of 5 is never learnt from."""
    ensure_checkpoint_dir(spark)
    return lm.language_model_scores(_table(spark, folder, "documents"), samples.fold(F.col("doc_id"), 5) != 1)
