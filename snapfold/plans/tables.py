"""Names and loaders of the consumer change-data tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapfold.sources.parquet import read_table

SNAPSHOT = "consumer_base"
INCREMENT = "consumer_delta"
LANDING = "consumer_landing"
CHANGES = "consumer_changes"
SOURCE_SYSTEMS = "source_systems"
MATCH_REVIEWS = "match_reviews"
PREMIUM_TXN = "premium_txn"
OPERATIONS = "consumer_ops"
STORED_FILES = "stored_files"

HASH_KEY = "hash_key"
VERSION = "cdc_ts"
CHANGE_ID = "change_seq"
# The four-column natural key of a source record, in key order.
NATURAL_KEY = ("partn_nbr", "cnsm_id", "src_cd", "lgcy_src_id")
# Columns of a change-feed record state, in output order.
FEED_STATE_COLUMNS = (
    "hash_key", "partn_nbr", "cnsm_id", "src_cd", "lgcy_src_id", "cdc_ts",
    "first_nm", "last_nm", "email_addr", "mbr_sts_cd", "prem_amt", "rmk_txt",
)
# Payload of a change: what a change says about the record.
CHANGE_PAYLOAD = ("first_nm", "last_nm", "email_addr", "mbr_sts_cd", "prem_amt", "rmk_txt")


def snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SNAPSHOT)


def increment(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, INCREMENT)


def snapshot_and_increment(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return snapshot(spark, data_dir), increment(spark, data_dir)


def landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LANDING)


def operations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, OPERATIONS)


def changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CHANGES)
