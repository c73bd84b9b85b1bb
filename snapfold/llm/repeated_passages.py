"""Remove passages of words that an earlier document already has.

Seed and extend: documents are joined on winnowed anchors (seeds), anchors are
extended both ways to whole windows of ``size`` words, and the union of the
repeated windows is each document's set of maximal repeats of ``size`` words or
more. A word goes if such a window covers it and a document with a smaller
doc_id has the same words in a row. Documents are judged as they came in, so
the result does not depend on the order of the work.

Null and empty texts have no words. A row without doc_id takes no words from
others and loses none. Rows with equal doc_id don't take words from each other.
Only the columns doc_id and text are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfold.llm import repeats
from snapfold.llm import text_arrays as ta
from snapfold.operators.joins import shuffled_apart
from snapfold.settings import ensure_checkpoint_dir
from snapfold.sources.parquet import read_table


def remove_repeated_passages(docs: DataFrame, size: int = 50, gram: int = 8) -> DataFrame:
    """doc_id, kept_text (the words left, joined by one space), n_words and n_removed of every row of ``docs``.

    ``gram`` is the length of a seed in words; it changes the cost, never the result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    w = repeats.Windows(size, gram, repeats.word_units)
    keyed = repeats.with_row_key(docs)
    seeds = repeats.repeated_runs(keyed, w)
    spans = repeats.spans_of(_repeats_of_earlier(keyed, seeds, w))
    return ta.pack(keyed).join(spans, repeats.ROW, "left").mapInArrow(_cut, "doc_id long, kept_text string, n_words long, n_removed long")


def _repeats_of_earlier(keyed: DataFrame, seeds: DataFrame, w: repeats.Windows) -> DataFrame:
    """Spans of words whose windows also start in a document with a smaller doc_id."""
    owners = seeds.groupBy("anchor", "context").agg(F.min("doc_id").alias("owner"))
    varied = owners.groupBy("anchor").agg((F.count("*") > 1).alias("varied"))
    owners = owners.join(shuffled_apart(varied), "anchor").checkpoint()
    seeds = seeds.join(owners, ["anchor", "context"]).filter("owner < doc_id OR varied AND owner = doc_id")
    seeds = repeats.stored(seeds.select(repeats.ROW, "doc_id", "lo", "hi", (F.col("owner") < F.col("doc_id")).alias("whole")))
    whole = seeds.filter("whole").select(repeats.ROW, F.col("lo").alias("start"), (F.col("hi") + w.size).alias("end"))
    # the first document with a context stands for it: does a still earlier one share some of its windows?
    windows = repeats.extend_runs(keyed, seeds.filter("NOT whole"), w)
    first = windows.groupBy("window").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"))
    first = first.filter("owner < last").select("window", "owner").checkpoint()
    part = windows.join(first, "window").filter("owner < doc_id")
    return whole.unionAll(part.select(repeats.ROW, F.col("at").alias("start"), (F.col("at") + w.size).alias("end")))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in ta.unpack(batches):
        texts = ta.text_bytes(batch.column("text"))
        words = ta.split_words(texts)
        gone = ta.covered(words.first, batch.column("spans"))
        n_gone = np.diff(np.concatenate(([0], np.cumsum(gone)))[words.first])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), ta.join_words(words, ~gone, texts.offsets), pa.array(np.diff(words.first)), pa.array(n_gone)],
            ["doc_id", "kept_text", "n_words", "n_removed"],
        )


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 50 words that an earlier document has."""
    cut = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
