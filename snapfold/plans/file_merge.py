"""Apply an increment to a stored snapshot of many files, writing only the files that it changes."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfold.functions.text import col
from snapfold.operators.columns import check_same_layout
from snapfold.operators.merge import increment_wins, merge_latest
from snapfold.plans import tables as T
from snapfold.settings import ensure_checkpoint_dir, new_work_dir
from snapfold.sources.file_table import FILE_NAME, FileTable


class Applied(NamedTuple):
    """The new version, and the names of the files it keeps, leaves out and adds."""

    version: int
    kept: list[str]
    replaced: list[str]
    added: list[str]


def apply_increment(table: FileTable, inc: DataFrame, version: str = T.VERSION) -> Applied:
    """The next version of ``table``: for every pair of equal keys the whole later row, as :func:`merge_latest` has it.

    Of the snapshot, only key and version are read at first, and only from
    files whose key range the increment touches. A file changes if one of its
    rows loses to an increment row, or meets several and so multiplies. All
    other files belong to the new version as they are. Rows of the increment
    that lose to a row in such a file are dropped, new keys go to new files.
    """
    ensure_checkpoint_dir(table.spark)
    check_same_layout(table.read(), inc)
    held, key = table.files(), table.key
    incoming = inc.filter(col(key).isNotNull()).groupBy(col(key)).agg(F.count(F.lit(1)).alias("n"), F.max(col(version)).alias("latest"))
    incoming = incoming.checkpoint()
    stored = table.rows_of(table.files_with(incoming.select(col(key)), held), with_file_name=True).select(col(key), col(version), FILE_NAME)
    changes = (F.col("n") > 1) | increment_wins(col(version), F.col("latest"))
    met = stored.join(incoming, key).select(col(key), FILE_NAME, changes.alias("changes")).checkpoint()
    changed = met.filter("changes").select(FILE_NAME).distinct().checkpoint()
    names = {row[0] for row in changed.collect()}  # at most the table's files

    to_write = met.join(changed, FILE_NAME, "left_semi").select(col(key)).distinct()
    settled = met.select(col(key)).distinct().join(to_write, key, "left_anti")  # held by files that stay as they are
    rest = inc.join(settled, key, "left_anti")
    replaced = [file for file in held if file.name in names]
    added = []
    if replaced or not rest.isEmpty():
        added = table.write_files(merge_latest(table.rows_of(replaced), rest, [key], version))
    kept = [file for file in held if file.name not in names]
    number = table.publish([*kept, *added])
    return Applied(number, *([file.name for file in files] for files in (kept, replaced, added)))


def merge_affected_files(spark: SparkSession, data_dir: str, least_files: int = 16, rows_per_file: int = 1_000_000) -> DataFrame:
    """The snapshot, stored as a table of many files, after the increment replaced only files with changed records."""
    base, inc = T.snapshot_and_increment(spark, data_dir)
    table = FileTable(spark, new_work_dir(spark, "file_merge"), base.schema, T.HASH_KEY)
    table.publish(table.write_files(base, max(least_files, base.count() // rows_per_file)))
    apply_increment(table, inc)
    return table.read()
