"""Filter documents by quality rules whose thresholds come from the corpus itself.

What is normal differs between languages and sources, so no cutoff is fixed:
Spark's mergeable quantile summaries (``percentile_approx``) describe each
measure within every language and source, and a document fails a rule when
it lies far beyond its own group's middle half. The summaries are built per
partition and merged, so a source with most of the documents is no burden.

Null and empty texts have no words and fail. Documents without lang or source
form groups of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfold.llm import text_arrays as ta
from snapfold.llm.text_measures import counts
from snapfold.settings import ensure_checkpoint_dir
from snapfold.sources.parquet import read_table

COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
# Each rule's measure, and how far beyond the group's upper quartile it may always be. In most groups over three
# quarters of the documents have no symbol or repetition at all, so the quartiles say nothing about these shares, and
# a single symbol would reject a document. Word lengths always vary; theirs only matters in groups of a few documents.
RULES = {
    "symbols": ("n_symbols / greatest(word_chars, 1)", 0.05),
    "repeated_lines": ("n_dup_lines / greatest(n_lines, 1)", 0.25),
    "repeated_words": ("n_repeat_words / greatest(n_words, 1)", 0.25),
    "word_length": ("word_chars / greatest(n_words, 1)", 1.5),
}


def measure(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source and the counts of every document's text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.slices(batches):
            found = counts(batch.column("text"))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "lang", "source")), *(pa.array(found[c]) for c in COUNTS)], ["doc_id", "lang", "source", *COUNTS])

    return docs.selectExpr("CAST(doc_id AS long) AS doc_id", "lang", "source", "text").mapInArrow(run, "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in COUNTS))


def adaptive_verdicts(docs: DataFrame, spread: float = 8.0, min_words: int = 50, max_repeated: float = 0.5) -> DataFrame:
    """The counts of every document, ``base_failed``, ``failed_rules`` (names) and ``kept``.

    A document fails a rule when its measure exceeds its group's upper quartile
    by more than ``spread`` times the distance between the quartiles, and by
    more than the rule's least distance. ``base_failed`` holds for under ``min_words`` words, or a share of
    over ``max_repeated`` in repeated windows; these documents don't shape the thresholds.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    base_failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    measured = measure(docs).withColumn("base_failed", base_failed).checkpoint()
    quartiles = [F.percentile_approx(F.expr(value), [0.25, 0.75], 1000).alias(rule) for rule, (value, _) in RULES.items()]
    limits = measured.filter("NOT base_failed").groupBy(F.col("lang").alias("of_lang"), F.col("source").alias("of_source")).agg(*quartiles)
    limits = limits.select("of_lang", "of_source", *(
        (F.col(rule)[1] + F.greatest(spread * (F.col(rule)[1] - F.col(rule)[0]), F.lit(least))).alias(f"most_{rule}") for rule, (_, least) in RULES.items()
    )).checkpoint()
    joined = measured.join(limits, F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source")), "left")
    failed = F.array_compact(F.array(*(F.when(F.expr(value) > F.col(f"most_{rule}"), F.lit(rule)) for rule, (value, _) in RULES.items())))
    return joined.select("doc_id", "lang", "source", *COUNTS, "base_failed", failed.alias("failed_rules")).withColumn(
        "kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether every document passes the fixed base rules and the thresholds of its language and source."""
    verdicts = adaptive_verdicts(read_table(spark, data_dir, "documents"))
    return verdicts.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rules")
