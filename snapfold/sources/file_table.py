"""A table of Parquet files whose versions share the files that did not change.

``<root>/data/<write>/`` holds the rows, ``<root>/versions/<n>/`` the list of
files that make up version n, with the smallest and greatest key in each. A new
version is a new list, published by one rename once its files are complete; it
names old files it keeps and new ones. Earlier versions stay readable, and two
writers can't publish the same version. Nothing is deleted.

Files are cut along the order of the key, so that rows with near keys share a
file. A key with very many rows is cut as well. The driver holds the list of
files, never rows.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from snapfold.functions.text import col
from snapfold.settings import new_work_dir
from snapfold.sources import storage
from snapfold.sources.runs import is_complete

FILE_NAME = "__snapfold_file"
LOOKED_UP = 10_000


class StoredFile(NamedTuple):
    """A file of a version: its name and folder, its rows, and its smallest and greatest key (None without keys)."""

    name: str
    folder: str
    rows: int
    first_key: str | None
    last_key: str | None


class FileTable:
    """The table below ``root``, with rows laid out like ``schema``; ``key`` is a text column."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType, key: str = "hash_key"):
        self.spark, self.root, self.schema, self.key = spark, root.rstrip("/"), schema, key

    def latest_version(self) -> int | None:
        """The newest complete version, or None for a table without any."""
        folder = f"{self.root}/versions"
        found = sorted((int(n) for n in storage.list_names(self.spark, folder) if n.isdigit()), reverse=True)
        return next((n for n in found if is_complete(self.spark, f"{folder}/{n}")), None)

    def files(self, version: int | None = None) -> list[StoredFile]:
        """The files of ``version`` (default: the latest)."""
        version = self.latest_version() if version is None else version
        if version is None:
            return []
        listed = self.spark.read.parquet(f"{self.root}/versions/{version}").select(*StoredFile._fields)
        return [StoredFile(*row) for row in listed.collect()]

    def rows_of(self, files: Sequence[StoredFile], with_file_name: bool = False) -> DataFrame:
        """The rows of the given files, and the name of each one's file if asked for."""
        if not files:
            none = self.spark.createDataFrame([], self.schema)
            return none.withColumn(FILE_NAME, F.lit("")) if with_file_name else none
        rows = self.spark.read.schema(self.schema).parquet(*(f"{f.folder}/{f.name}" for f in files))
        return rows.withColumn(FILE_NAME, F.col("_metadata.file_name")) if with_file_name else rows

    def read(self, version: int | None = None) -> DataFrame:
        """All rows of ``version`` (default: the latest)."""
        return self.rows_of(self.files(version))

    def files_with(self, keys: DataFrame, files: Sequence[StoredFile]) -> list[StoredFile]:
        """Those of ``files`` that may hold one of ``keys``, a table of one column.

        Up to 10,000 keys are compared with every file's range, more only by their smallest and greatest.
        """
        name = keys.columns[0]
        few = sorted(row[0] for row in keys.filter(col(name).isNotNull()).limit(LOOKED_UP + 1).collect())
        if len(few) > LOOKED_UP:
            few = None
            least, most = keys.agg(F.min(col(name)), F.max(col(name))).first()

        def may_hold(file: StoredFile) -> bool:
            if file.first_key is None:
                return False
            if few is None:
                return file.first_key <= most and file.last_key >= least
            at = bisect_left(few, file.first_key)
            return at < len(few) and few[at] <= file.last_key

        return [file for file in files if may_hold(file)]

    def write_files(self, rows: DataFrame, files: int | None = None) -> list[StoredFile]:
        """Write ``rows`` to new files, which belong to no version yet. ``files`` is their number; by default Spark sizes them."""
        folder = new_work_dir(self.spark, "write").rsplit("/", 1)[1]
        folder = f"{self.root}/data/{folder}"
        plain = [col(f.name) for f in self.schema if f.name != self.key]
        order = (col(self.key), F.xxhash64(*plain)) if plain else (col(self.key),)  # so that a key's rows can be cut, too
        spread = rows.repartitionByRange(files, *order) if files else rows.repartitionByRange(*order)
        spread.write.parquet(folder)
        written = self.spark.read.schema(self.schema).parquet(folder).select(F.col("_metadata.file_name").alias("name"), col(self.key).alias("key"))
        described = written.groupBy("name").agg(F.count(F.lit(1)).alias("rows"), F.min("key").alias("first"), F.max("key").alias("last"))
        return [StoredFile(r.name, folder, r.rows, r.first, r["last"]) for r in described.collect()]

    def publish(self, files: Sequence[StoredFile]) -> int:
        """Make ``files`` the next version; returns its number."""
        number = (self.latest_version() or 0) + 1
        staging = f"{self.root}/_staging/{new_work_dir(self.spark, 'version').rsplit('/', 1)[1]}"
        kind = "name string, folder string, rows long, first_key string, last_key string"
        self.spark.createDataFrame(list(files), kind).coalesce(1).write.parquet(staging)
        storage.rename(self.spark, staging, f"{self.root}/versions/{number}")
        return number
