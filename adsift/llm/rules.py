"""Quality rules whose thresholds adapt to each language and source.

One pass measures every text. Mergeable KLL quantile sketches of the measures,
one per language and source, are merged upwards per language, and a fence
beyond the upper quartile replaces a fixed cutoff: a text is rejected only where it
stands far outside its own group. A group's quartiles are blended with those of its
language, which weigh less the more texts the group has.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from adsift.llm.textblock import LINES, WORDS, blocks, repeated, windows

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
WINDOW = 5
_SYMBOLS = np.zeros(256, np.int64)
_SYMBOLS[[ord(c) for c in "#*$%&|<>"]] = 1
#: Texts this little above their group's upper quartile are no outliers, even where most texts are alike.
MARGIN = 0.05


def measure_texts(texts: pa.Array) -> dict[str, np.ndarray]:
    """The five measures of each text; all are 0 for a null text or one without words."""
    out = {name: np.zeros(len(texts), np.int64) for name in MEASURES}
    for start, block in blocks(texts):
        rows = slice(start, start + block.n_docs)
        n = block.n_docs
        starts, ends, docs = block.runs(WORDS)
        if not len(starts):
            continue
        characters = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])
        out["n_words"][rows] = np.bincount(docs, minlength=n)
        out["word_chars"][rows] = np.bincount(docs, characters[ends] - characters[starts], minlength=n)
        symbols = np.concatenate([[0], np.cumsum(_SYMBOLS[block.data])])
        out["n_symbols"][rows] = symbols[block.offsets[1:]] - symbols[block.offsets[:-1]]
        line_starts, line_ends, line_docs = block.runs(LINES)
        filled = np.searchsorted(starts, line_starts) < np.searchsorted(starts, line_ends)
        _, later = repeated(line_docs[filled], block.hashes(line_starts[filled], line_ends[filled]))
        out["n_dup_lines"][rows] = np.bincount(line_docs[filled][later], minlength=n)
        keys, first = windows(block.hashes(starts, ends), docs, WINDOW)
        twice, _ = repeated(docs[first], keys)
        covered = np.zeros(len(starts) + WINDOW, np.int64)
        np.add.at(covered, first[twice], 1)
        np.add.at(covered, first[twice] + WINDOW, -1)
        out["n_repeat_words"][rows] = np.bincount(docs[np.cumsum(covered)[: len(docs)] > 0], minlength=n)
    return out


@F.arrow_udf(StructType([StructField(name, LongType()) for name in MEASURES]))
def text_measures(column: pa.Array) -> pa.Array:
    """``measure_texts`` as a column function."""
    found = measure_texts(column)
    return pa.StructArray.from_arrays([pa.array(found[name]) for name in MEASURES], names=list(MEASURES))


def _ratios() -> dict[str, Column]:
    per = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    return {
        "symbols": per("n_symbols", "word_chars"),
        "duplicate_lines": per("n_dup_lines", "n_words") * WINDOW,
        "repeated_words": per("n_repeat_words", "n_words"),
    }


def quality_rules(docs: DataFrame, language_weight: int = 200, reach: float = 6.0) -> DataFrame:
    """Measures and verdict of every row of ``docs`` (``doc_id, text, lang, source``).

    Adds ``n_words`` and the other measures, ``base_failed`` (under 10 words, or over a
    fifth of the words repeated) and ``kept``. A ratio fails where it exceeds the upper
    quartile q3 of its language and source by more than ``reach * (q3 - q1)`` and more than
    ``MARGIN``. Both quartiles are averages of the group's own and its language's, where the
    language counts like ``language_weight`` texts. Null languages and sources are groups of
    their own. Rows are never merged, so a repeated id is judged each time it occurs.
    """
    measured = docs.select("doc_id", "lang", "source", text_measures("text").alias("m"))
    # Both the sketches and the verdict need the measures; the short rows are
    # written once instead of reading every text twice.
    measured = measured.select("doc_id", "lang", "source", "m.*").checkpoint()
    ratios = _ratios()
    judged = F.col("n_words") >= 10
    by_group = measured.where(judged).groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(ratio).alias(name) for name, ratio in ratios.items()]
    )
    by_language = by_group.groupBy("lang").agg(*[F.kll_merge_agg_double(name).alias(f"{name}_all") for name in ratios])

    def fence(name: str) -> Column:
        def quartile(q: float) -> Column:
            own, general = (F.kll_sketch_get_quantile_double(F.col(c), F.lit(q)) for c in (name, f"{name}_all"))
            return (F.col("n") * own + language_weight * general) / (F.col("n") + language_weight)

        low, high = quartile(0.25), quartile(0.75)
        return high + F.greatest(reach * (high - low), F.lit(MARGIN))

    thresholds = (
        by_group.alias("g")
        .join(by_language.alias("l"), F.col("g.lang").eqNullSafe(F.col("l.lang")))
        .select(F.col("g.lang").alias("of_lang"), "source", *[fence(name).alias(f"{name}_cut") for name in ratios])
        .withColumnRenamed("source", "of_source")
    )
    joined = measured.join(
        thresholds, F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source")), "left"
    )
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    beyond = reduce(Column.__or__, [F.coalesce(ratio > F.col(f"{name}_cut"), F.lit(False)) for name, ratio in ratios.items()])
    return joined.select("doc_id", *MEASURES, base_failed.alias("base_failed"), (~base_failed & ~beyond).alias("kept"))
