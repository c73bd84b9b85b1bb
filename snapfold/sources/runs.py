"""Run folders: one new output folder per run, published only when complete.

A run writes into a fresh staging folder ``<root>/_staging/<run_id>-<attempt>``
and, once every part carries Spark's ``_SUCCESS`` marker, renames that folder
to ``<root>/<run_id>``. The final folder therefore only ever appears
complete. A stopped run leaves at most an unpublished staging folder (ignored
by readers because of its leading underscore) and a restart with the same
``run_id`` simply writes a new attempt. A complete run folder is never
replaced; a folder at the run path that lacks its markers (left by some other
writer) is moved aside to ``<root>/_incomplete/`` before the new attempt is
published. Nothing is deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from snapfold.sources import storage

# Marker file Spark's committer writes into a completed output folder.
SUCCESS_MARKER = "_SUCCESS"
# Default run folder name: the UTC minute the run started, yyyyMMddHHmm.
RUN_ID_FORMAT = "%Y%m%d%H%M"


class RunExistsError(FileExistsError):
    """The run folder is already complete; a run is never written twice."""


class InputOverwriteError(ValueError):
    """The output folder would overlap a folder the job reads."""


def default_run_id() -> str:
    """The current UTC minute as ``yyyyMMddHHmm``, taken once per run."""
    return datetime.now(timezone.utc).strftime(RUN_ID_FORMAT)


def _part_path(folder: str, part: str) -> str:
    return folder if part == "" else f"{folder}/{part}"


def is_complete(spark: SparkSession, folder: str, parts: Sequence[str] = ("",)) -> bool:
    """True when every part of ``folder`` carries Spark's success marker."""
    return all(storage.exists(spark, f"{_part_path(folder, p)}/{SUCCESS_MARKER}") for p in parts)


def _location(path: str) -> tuple[str, str, str]:
    """(scheme, authority, path) of a qualified path, so ``file:/x`` and ``file:///x`` compare equal."""
    parts = urlsplit(path)
    return parts.scheme, parts.netloc, parts.path.rstrip("/")


def check_not_input(spark: SparkSession, target: str, inputs: Sequence[DataFrame]) -> None:
    """Fail if any file read by ``inputs`` lies inside the folder ``target``."""
    scheme, authority, folder = _location(storage.qualify(spark, target))
    for df in inputs:
        for f in df.inputFiles():
            s, a, p = _location(f)
            if s == scheme and a == authority and (p + "/").startswith(folder + "/"):
                raise InputOverwriteError(f"run folder {target} holds an input file {f}")


class RunFolder:
    """The output folder of one run: ``<root>/<run_id>``, with named parts.

    ``parts`` lists the sub-folders that must each be complete; ``("",)``
    means the run folder itself is one Parquet or text output.
    """

    def __init__(self, spark: SparkSession, root: str, run_id: str | None = None, parts: Sequence[str] = ("",)):
        self.spark = spark
        self.root = root.rstrip("/")
        self.run_id = run_id or default_run_id()
        self.parts = tuple(parts)
        self.path = f"{self.root}/{self.run_id}"
        self.staging = f"{self.root}/_staging/{self.run_id}-{uuid.uuid4().hex[:12]}"

    def part(self, name: str = "") -> str:
        """Where this attempt writes part ``name`` (inside the staging folder)."""
        return _part_path(self.staging, name)

    def begin(self) -> RunFolder:
        """Refuse a complete run; set aside a foreign incomplete folder at the run path."""
        if storage.exists(self.spark, self.path):
            if is_complete(self.spark, self.path, self.parts):
                raise RunExistsError(f"run folder {self.path} is already complete")
            aside = f"{self.root}/_incomplete/{self.run_id}-{uuid.uuid4().hex[:12]}"
            storage.rename(self.spark, self.path, aside)
        return self

    def publish(self) -> str:
        """Make the finished attempt the run folder, in one rename."""
        if not is_complete(self.spark, self.staging, self.parts):
            raise RuntimeError(f"attempt {self.staging} is not complete; nothing published")
        storage.rename(self.spark, self.staging, self.path)
        return self.path


def write_run(
    spark: SparkSession,
    root: str,
    run_id: str | None,
    writers: dict[str, Callable[[str], None]],
    inputs: Sequence[DataFrame] = (),
    interrupt: Callable[[str], None] | None = None,
) -> str:
    """Write all parts of a run and publish it; returns the run folder.

    ``writers`` maps each part name to a function that writes it to the path
    it is given. ``interrupt``, if given, is called with a step name after
    each part and before publishing; raising there stops the run the way a
    lost driver would, which is how restarts are exercised.
    """
    run = RunFolder(spark, root, run_id, parts=tuple(writers))
    check_not_input(spark, run.path, inputs)
    run.begin()
    for name, write in writers.items():
        write(run.part(name))
        if interrupt is not None:
            interrupt(f"wrote:{name or 'data'}")
    if interrupt is not None:
        interrupt("before-publish")
    return run.publish()


def sink_parquet_snapshot(
    df: DataFrame,
    root: str,
    run_id: str | None = None,
    inputs: Sequence[DataFrame] = (),
    partition_by: Sequence[str] = (),
    interrupt: Callable[[str], None] | None = None,
) -> str:
    """Write ``df`` as Parquet to the new run folder ``<root>/<run_id>``; returns the folder.

    ``run_id`` defaults to the current UTC minute. A complete run folder is
    refused; ``inputs`` are the DataFrames the rows were computed from, and
    none of their files may lie inside the run folder. With ``partition_by``
    the rows are first rebalanced on those columns, so each task writes into
    few partition folders (instead of every task into every folder) while
    adaptive execution still splits a partition value that holds most rows.
    """

    def write(path: str) -> None:
        if partition_by:
            df.hint("rebalance", *partition_by).write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
        else:
            df.write.mode("errorifexists").parquet(path)

    return write_run(df.sparkSession, root, run_id, {"": write}, inputs=inputs, interrupt=interrupt)
