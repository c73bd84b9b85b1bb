"""Which stored versions a retention job may remove."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfold.plans import tables as T

# Reference SQL (DuckDB): versions that a newer complete version has replaced.
SUPERSEDED_VERSIONS_REPORT_SQL = """
WITH v AS (
  SELECT table_nm, area_cd, version_nbr, coalesce(bool_or(file_nm = '_SUCCESS'), FALSE) AS is_complete,
         count(*) AS file_count, CAST(sum(file_size) AS BIGINT) AS total_bytes
  FROM (SELECT DISTINCT ON (file_id) * FROM stored_files) GROUP BY ALL)
SELECT table_nm, area_cd, version_nbr, is_complete,
       (SELECT max(n.version_nbr) FROM v n WHERE n.is_complete AND n.table_nm = v.table_nm AND n.area_cd = v.area_cd) AS replaced_by,
       file_count, total_bytes
FROM v WHERE replaced_by > version_nbr
"""


def superseded_versions(files: DataFrame) -> DataFrame:
    """Versions in a listing of stored files that have a newer complete version; nothing is deleted."""
    versions = files.dropDuplicates(["file_id"]).groupBy("table_nm", "area_cd", "version_nbr").agg(
        F.coalesce(F.bool_or(F.col("file_nm") == "_SUCCESS"), F.lit(False)).alias("is_complete"),
        F.count(F.lit(1)).alias("file_count"),
        F.sum("file_size").alias("total_bytes"),
    )
    newest = versions.filter("is_complete").groupBy("table_nm", "area_cd").agg(F.max("version_nbr").alias("replaced_by"))
    replaced = versions.join(newest, ["table_nm", "area_cd"]).filter("version_nbr < replaced_by")
    return replaced.select("table_nm", "area_cd", "version_nbr", "is_complete", "replaced_by", "file_count", "total_bytes")


def superseded_versions_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run folders, staging attempts and state-table versions that a newer complete version has replaced."""
    return superseded_versions(T.read_table(spark, data_dir, T.STORED_FILES))
