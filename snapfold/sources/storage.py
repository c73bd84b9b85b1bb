"""Folder operations on the cluster file system (HDFS, object stores, local).

Paths are handled with Hadoop's FileSystem API through the session, so the
same code works for ``hdfs://``, ``s3a://`` and ``file:`` paths. Nothing here
deletes: jobs publish by renaming folders they wrote themselves.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def qualify(spark: SparkSession, path: str) -> str:
    """The fully qualified form of ``path`` (scheme and authority included)."""
    fs, p = _fs_and_path(spark, path)
    return str(fs.makeQualified(p).toString())


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs_and_path(spark, path)
    fs.mkdirs(p)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``; ``target`` must not exist yet."""
    fs, src = _fs_and_path(spark, source)
    _, dst = _fs_and_path(spark, target)
    if fs.exists(dst):
        raise FileExistsError(target)
    parent = dst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(src, dst):
        raise OSError(f"could not rename {source} to {target}")


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside folder ``path`` ([] if it does not exist)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))
