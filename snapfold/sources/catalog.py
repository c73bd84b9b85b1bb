"""Catalog tables: views, typed appends, restartable appends, upserts, bucketing.

These work with any Spark catalog (the built-in one or a Hive metastore) and
plain Parquet tables; no table format beyond Parquet is assumed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType

from snapfold.functions.text import col
from snapfold.operators.columns import SchemaMismatchError
from snapfold.sources import storage


def scan_table_as_view(spark: SparkSession, table: str, view: str) -> DataFrame:
    """Expose catalog table ``table`` to SQL under the session name ``view``."""
    df = spark.table(table)
    df.createOrReplaceTempView(view)
    return df


def register_view(df: DataFrame, view: str) -> DataFrame:
    """Expose ``df`` to SQL under the session name ``view``; returns the view."""
    df.createOrReplaceTempView(view)
    return df.sparkSession.table(view)


def create_table_if_absent(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """Create an empty Parquet catalog table with ``schema`` unless it exists."""
    if not spark.catalog.tableExists(table):
        spark.catalog.createTable(table, source="parquet", schema=schema)
    return spark.table(table)


def fit_to_table(df: DataFrame, target: StructType) -> DataFrame:
    """Bind ``df`` to a table layout by position, after checking names and order.

    Decimals are rounded half away from zero to the target scale. A value that
    does not fit the target precision fails the job (whatever the session's
    ANSI setting), so an append either fits completely or writes nothing.
    """
    names, wanted = df.columns, [f.name for f in target.fields]
    if names != wanted:
        raise SchemaMismatchError(f"columns {names} do not match the table's {wanted} by name and order")
    out = []
    for name, field in zip(names, target.fields, strict=True):
        value = col(name)
        if isinstance(field.dataType, DecimalType):
            rounded = F.round(value, field.dataType.scale)
            fitted = rounded.try_cast(field.dataType)
            value = F.when(
                value.isNotNull() & fitted.isNull(),
                F.raise_error(
                    F.concat(F.lit(f"value does not fit {field.dataType.simpleString()} in {name}: "),
                             value.cast("string"))
                ).cast(field.dataType),
            ).otherwise(fitted)
        else:
            value = value.cast(field.dataType)
        out.append(value.alias(name))
    return df.select(out)


def insert_into_table(df: DataFrame, table: str) -> None:
    """Append ``df`` to catalog table ``table``, binding columns by position.

    Names and order are checked first, so reordered columns cannot be
    swapped silently; decimals are fitted as in :func:`fit_to_table`.
    """
    spark = df.sparkSession
    fit_to_table(df, spark.table(table).schema).write.insertInto(table)


def append_once(
    df: DataFrame,
    table: str,
    run_id: str,
    interrupt: Callable[[str], None] | None = None,
) -> bool:
    """Append ``df`` to ``table`` at most once per ``run_id``, across stops and restarts.

    The rows are first written to a folder beside the table. Once that is
    complete, a small ledger table ``<table>__runs`` records it as 'staged';
    then its files are moved into the table one by one, under the names they
    have, and the run is recorded as 'committed'. A stop before 'staged' leaves
    the table unchanged; after it, a restart moves the files that are still
    missing. Returns True when this call appended rows. Assumes a single
    writer per table and an unpartitioned Parquet table.
    """
    spark = df.sparkSession
    ledger = f"{table}__runs"
    create_table_if_absent(
        spark, ledger, StructType.fromJson({"type": "struct", "fields": [
            {"name": "run_id", "type": "string", "nullable": False, "metadata": {}},
            {"name": "phase", "type": "string", "nullable": False, "metadata": {}},
            {"name": "staged_at", "type": "string", "nullable": True, "metadata": {}},
        ]})
    )
    spark.catalog.refreshTable(ledger)
    runs = spark.table(ledger).filter(F.col("run_id") == run_id)
    phases = {r["phase"]: r["staged_at"] for r in runs.select("phase", "staged_at").collect()}
    if "committed" in phases:
        return False
    tell = interrupt or (lambda step: None)
    record = lambda phase, at: spark.createDataFrame([(run_id, phase, at)], spark.table(ledger).schema).write.insertInto(ledger)
    location = table_location(spark, table).rstrip("/")
    staged_at = phases.get("staged")
    if staged_at is None:
        tell("started")
        staged_at = f"{location}__staged/{uuid.uuid4().hex}"
        fit_to_table(df, spark.table(table).schema).write.parquet(staged_at)
        record("staged", staged_at)
        tell("staged")
    for name in storage.list_names(spark, staged_at):
        if name.startswith("part-"):
            storage.rename(spark, f"{staged_at}/{name}", f"{location}/{name}")
            tell("moved")
    spark.catalog.refreshTable(table)
    tell("appended")
    record("committed", None)
    return True


def table_location(spark: SparkSession, table: str) -> str:
    """The storage location of a catalog table."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").filter(F.col("col_name") == "Location").collect()
    if not rows:
        raise ValueError(f"table {table} has no location")
    return rows[0]["data_type"]


def create_table_from(df: DataFrame, table: str, location: str) -> DataFrame:
    """Create Parquet table ``table`` at ``location`` holding the rows of ``df``."""
    spark = df.sparkSession
    df.write.format("parquet").option("path", f"{location}/v-{uuid.uuid4().hex[:12]}").saveAsTable(table)
    return spark.table(table)


def replace_table_contents(new_rows: DataFrame, table: str) -> DataFrame:
    """Point ``table`` at a freshly written version of its rows, in one catalog change.

    The new version is written next to the current one; readers see either
    the old or the new version, never a mix. The old files are left in place.
    """
    spark = new_rows.sparkSession
    current = table_location(spark, table).rstrip("/")
    parent = current.rsplit("/", 1)[0]
    target = f"{parent}/v-{uuid.uuid4().hex[:12]}"
    new_rows.write.parquet(target)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{target}'")
    spark.catalog.refreshTable(table)
    return spark.table(table)


def save_bucketed_table(df: DataFrame, table: str, key: str, buckets: int = 100) -> DataFrame:
    """Save ``df`` as a new Parquet table bucketed on ``key``; an existing table is refused.

    Rows are first rebalanced on the key into a multiple of the bucket count,
    so each shuffle partition holds a single bucket and tasks write few files.
    A rebalance (unlike a plain repartition) lets adaptive execution split a
    partition that a hot key has made too large across several tasks, which
    then write several files of that bucket, and merge partitions that are
    too small.
    """
    spark = df.sparkSession
    if spark.catalog.tableExists(table):
        raise FileExistsError(f"table {table} already exists")
    shuffle_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    partitions = buckets * max(1, -(-shuffle_parts // buckets))
    (
        df.hint("rebalance", partitions, key)
        .write.format("parquet")
        .bucketBy(buckets, key)
        .mode("errorifexists")
        .saveAsTable(table)
    )
    return spark.table(table)
