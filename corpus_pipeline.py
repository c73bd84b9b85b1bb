"""Turn a table of raw documents into packed training sequences, stage by stage.

Each stage takes what the one before kept, and is written as Parquet and read
again before the next. A run that is given a folder goes on there after the last
stage that an earlier run finished. All stages but the last return the columns
of ``documents``, whatever these are named.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfold.llm import benchmark_overlap, quality_model, secret_scan, sequence_packing, shingle_groups
from snapfold.llm.repeats import stored
from snapfold.operators.columns import free_name
from snapfold.settings import new_work_dir
from snapfold.sources.parquet import read_table
from snapfold.sources.storage import exists, list_names


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality model scores under 0.7."""
    model = quality_model.train(docs, read_table(spark, data_dir, "labels"))
    score = free_name(docs, "quality_score")
    return quality_model.with_scores(docs, model, score).filter(F.col(score) >= 0.7).drop(score)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of every group of near duplicates, the one with the smallest doc_id.

    Rows are told apart by a number of their own, as a doc_id can be missing or
    repeated. It is stored with them, so that a task that runs again can't
    number them anew. Texts without words group by doc_id alone.
    """
    row = free_name(docs, "row")
    rows = stored(docs.withColumn(row, F.monotonically_increasing_id()))
    groups = shingle_groups.near_duplicate_groups(rows.select(F.col(row).alias("doc_id"), "text"))
    groups = groups.select(F.col("doc_id").alias(row), "component_id", (F.col("n_shingles") == 0).alias("blank"))
    placed = rows.select(row, "doc_id").join(groups, row)
    same_id = F.when(F.col("blank"), F.col("doc_id"))
    group = F.struct(same_id.alias("blank_id"), F.when(same_id.isNull(), F.col("component_id")).alias("component"))
    first = placed.groupBy(group.alias("group")).agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", row)).alias("first"))
    return rows.join(first.select(f"first.{row}"), row, "left_semi").drop(row)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a passage of the benchmark."""
    overlaps = free_name(docs, "overlaps")
    found = benchmark_overlap.with_overlaps(docs, read_table(spark, data_dir, "benchmark"), overlaps)
    return found.filter(F.size(overlaps) == 0).drop(overlaps)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials by a mark; every document stays."""
    return secret_scan.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize what is left and pack it into sequences of 1024 tokens."""
    return sequence_packing.pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_text),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", redact_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """All stages, one after another, on the whole documents table.

    Stages finished in ``folder`` by an earlier run over the same tables are read, not repeated.
    """
    docs, folder = read_table(spark, data_dir, "documents"), folder or new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        attempts = [f"{folder}/{name}" for name in list_names(spark, folder) if name.startswith(f"{number}-")]
        path = next((p for p in attempts if exists(spark, f"{p}/_SUCCESS")), f"{folder}/{number}-{len(attempts)}")
        if path not in attempts:
            stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
