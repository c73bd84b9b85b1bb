"""Where jobs keep their own files on shared storage.

Run folders of the registered queries and lineage cuts (``checkpoint()``) go
to the folder the session names in ``spark.checkpoint.dir``. A session that
names none falls back to a folder under the SQL warehouse, which a cluster
also keeps on shared storage. Nothing here ever points at a machine-local
temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

_FALLBACK_SUBDIR = "_snapfold"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for this session's job files, without a trailing slash."""
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/" + _FALLBACK_SUBDIR
    return folder.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable; only sets a folder when none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    folder = spark.conf.get("spark.checkpoint.dir", None) or shared_dir(spark) + "/checkpoints"
    sc.setCheckpointDir(folder)
    return folder


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never-used folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def new_database(spark: SparkSession, label: str) -> str:
    """Create a fresh catalog database for one run, located on shared storage."""
    name = f"{label}_{uuid.uuid4().hex[:12]}"
    location = f"{shared_dir(spark)}/databases/{name}.db"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{location}'")
    return name
