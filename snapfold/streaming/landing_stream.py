"""Streaming ingestion of raw extract files: typing, validation and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapfold.operators.landing import LANDING_SCHEMA, LINE_KEY, rejected_lines, type_landing, valid_lines
from snapfold.plans import tables as T
from snapfold.settings import new_work_dir
from snapfold.sources.streams import parquet_stream
from snapfold.streaming.feed_streams import run_to_end


def landing_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw extract as a stream of files, read with its declared text schema."""
    return parquet_stream(spark, data_dir, T.LANDING, LANDING_SCHEMA, max_files_per_trigger)


def ingest_landing(raw: DataFrame, valid_sink: str, quarantine_sink: str, checkpoint: str) -> None:
    """Type every streamed line once; append valid lines and quarantined lines to two Parquet sinks.

    A line loaded twice (same file and line number) is typed once: the seen
    line keys live in each query's checkpointed state. Both sinks are Spark's
    exactly-once file sinks, so a restart neither loses nor repeats a line.
    """
    typed = type_landing(raw.dropDuplicates(list(LINE_KEY)))
    run_to_end(valid_lines(typed).writeStream.format("parquet").option("path", valid_sink), f"{checkpoint}/valid")
    run_to_end(
        rejected_lines(typed).writeStream.format("parquet").option("path", quarantine_sink), f"{checkpoint}/quarantine"
    )


def streaming_landing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines of the raw extract, ingested as a stream; bad lines go to a quarantine sink."""
    work = new_work_dir(spark, "stream_landing")
    raw = landing_stream(spark, data_dir)
    ingest_landing(raw, f"{work}/valid", f"{work}/quarantine", f"{work}/checkpoint")
    return spark.read.schema(valid_lines(type_landing(raw)).schema).parquet(f"{work}/valid")
