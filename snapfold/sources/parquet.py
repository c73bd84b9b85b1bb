"""Parquet inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read every column of a Parquet dataset by path, without a catalog.

    The scan is lazy: later projections and filters are pushed into it.
    """
    return spark.read.parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of ``<name>.parquet`` datasets."""
    return scan_parquet(spark, table_path(data_dir, name))
