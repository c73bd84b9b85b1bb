"""Jobs over the change feed: state rebuilds, history, feed health and hot keys.

A change is one version of a record; redelivered copies share their
change_seq and every value, so they are collapsed (or are harmless, for
"latest" rebuilds, where a copy can never beat its original).
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapfold.functions.text import col
from snapfold.functions.timestamps import utc_date
from snapfold.operators.history import with_max_before, with_next_in_order
from snapfold.operators.latest import distinct_changes, latest_per_key
from snapfold.plans import tables as T

DEFAULT_AS_OF = datetime(2017, 4, 1, tzinfo=timezone.utc)
DEFAULT_LOAD_ID = 20170315
LATE_AFTER_MICROS = 24 * 3_600_000_000

# Reference SQL (DuckDB): latest state of every record from snapshot and feed.
MULTI_INCREMENT_COMPACTION_SQL = """
WITH c AS (
  SELECT hash_key, partn_nbr, cnsm_id, src_cd, lgcy_src_id, cdc_ts, first_nm, last_nm, email_addr,
         mbr_sts_cd, prem_amt, rmk_txt, CAST(NULL AS BIGINT) AS change_seq, 1 AS prio FROM consumer_base
  UNION ALL
  SELECT DISTINCT hash_key, partn_nbr, cnsm_id, src_cd, lgcy_src_id, cdc_ts, first_nm, last_nm, email_addr,
         mbr_sts_cd, prem_amt, rmk_txt, change_seq, 0 AS prio FROM consumer_changes)
SELECT * EXCLUDE (prio, rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY hash_key ORDER BY cdc_ts DESC NULLS LAST, prio DESC,
                                 change_seq DESC NULLS LAST) AS rn FROM c)
WHERE rn = 1
"""

# Reference SQL (DuckDB): type-2 history of every record.
SCD2_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT * FROM consumer_changes)
SELECT change_seq, hash_key, cdc_ts AS valid_from,
       lead(cdc_ts) OVER w AS valid_to,
       lead(change_seq) OVER w IS NULL AS is_current,
       first_nm, last_nm, email_addr, mbr_sts_cd, prem_amt, rmk_txt
FROM d WINDOW w AS (PARTITION BY hash_key ORDER BY cdc_ts, change_seq)
"""

# Reference SQL (DuckDB): state as of 2017-04-01 00:00 UTC.
AS_OF_SNAPSHOT_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT hash_key, partn_nbr, cnsm_id, src_cd, lgcy_src_id, cdc_ts, first_nm, last_nm, email_addr,
         mbr_sts_cd, prem_amt, rmk_txt, change_seq,
         row_number() OVER (PARTITION BY hash_key ORDER BY cdc_ts DESC, change_seq DESC) AS rn
  FROM consumer_changes WHERE cdc_ts <= TIMESTAMPTZ '2017-04-01 00:00:00+00')
WHERE rn = 1
"""

# Reference SQL (DuckDB): changes per UTC day of version and source.
DAILY_CHANGE_COUNTS_SQL = """
SELECT CAST(timezone('UTC', cdc_ts) AS DATE) AS change_date, src_cd,
       COUNT(DISTINCT change_seq) AS change_count, COUNT(DISTINCT hash_key) AS record_count,
       COUNT(DISTINCT cnsm_id) AS consumer_count
FROM consumer_changes GROUP BY 1, 2
"""

# Reference SQL (DuckDB): volume, version range and lateness of every load.
LOAD_FRESHNESS_SQL = """
WITH d AS (SELECT DISTINCT * FROM consumer_changes)
SELECT load_id, COUNT(*) AS change_count, MIN(cdc_ts) AS min_cdc_ts, MAX(cdc_ts) AS max_cdc_ts,
       MAX(epoch_us(load_ts) - epoch_us(cdc_ts)) AS max_lag_us,
       COUNT(*) FILTER (WHERE epoch_us(load_ts) - epoch_us(cdc_ts) > 86400000000) AS late_count
FROM d GROUP BY load_id
"""

# Reference SQL (DuckDB): the twenty most changed records.
TOP_CHANGED_KEYS_SQL = """
WITH k AS (SELECT hash_key, COUNT(DISTINCT change_seq) AS change_count FROM consumer_changes GROUP BY 1),
     t AS (SELECT COUNT(DISTINCT change_seq) AS total FROM consumer_changes)
SELECT CAST(row_number() OVER (ORDER BY change_count DESC, hash_key) AS INTEGER) AS key_rank,
       hash_key, change_count, change_count / total AS share
FROM k, t ORDER BY change_count DESC, hash_key LIMIT 20
"""

# Reference SQL (DuckDB): changes loaded after a later version of their record.
OUT_OF_ORDER_CHANGES_SQL = """
WITH d AS (SELECT DISTINCT * FROM consumer_changes),
     m AS (SELECT change_seq, hash_key, cdc_ts, load_ts,
                  max(cdc_ts) OVER (PARTITION BY hash_key ORDER BY load_ts, change_seq
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_prior_cdc_ts
           FROM d)
SELECT * FROM m WHERE max_prior_cdc_ts > cdc_ts
"""

# Reference SQL (DuckDB): versions sent more than once with different payloads.
CONFLICTING_VERSIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM consumer_changes)
SELECT hash_key, cdc_ts, COUNT(*) AS change_count,
       COUNT(DISTINCT (first_nm, last_nm, email_addr, mbr_sts_cd, prem_amt, rmk_txt)) AS payload_variants,
       MAX(change_seq) AS max_change_seq
FROM d GROUP BY hash_key, cdc_ts
HAVING COUNT(DISTINCT (first_nm, last_nm, email_addr, mbr_sts_cd, prem_amt, rmk_txt)) >= 2
"""

# Reference SQL (DuckDB): latest non-NULL e-mail address of every consumer.
LATEST_NON_NULL_EMAIL_SQL = """
SELECT cnsm_id, email_addr, cdc_ts, src_cd, change_seq FROM (
  SELECT cnsm_id, email_addr, cdc_ts, src_cd, change_seq,
         row_number() OVER (PARTITION BY cnsm_id ORDER BY cdc_ts DESC, change_seq DESC) AS rn
  FROM consumer_changes WHERE email_addr IS NOT NULL)
WHERE rn = 1
"""

# Reference SQL (DuckDB): the daily increment of load 20170315.
DAILY_INCREMENT_FROM_FEED_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT hash_key, partn_nbr, cnsm_id, src_cd, lgcy_src_id, cdc_ts, first_nm, last_nm, email_addr,
         mbr_sts_cd, prem_amt, rmk_txt, change_seq,
         row_number() OVER (PARTITION BY hash_key ORDER BY cdc_ts DESC, change_seq DESC) AS rn
  FROM consumer_changes WHERE load_id = 20170315)
WHERE rn = 1
"""

# Reference SQL (DuckDB): feed records the snapshot does not hold.
FEED_ORPHAN_RECORDS_SQL = """
WITH d AS (SELECT DISTINCT * FROM consumer_changes
           WHERE hash_key NOT IN (SELECT hash_key FROM consumer_base WHERE hash_key IS NOT NULL))
SELECT hash_key, arg_max(src_cd, change_seq) AS src_cd, arg_max(cnsm_id, change_seq) AS cnsm_id,
       COUNT(*) AS change_count, MIN(cdc_ts) AS first_cdc_ts
FROM d GROUP BY hash_key
"""


def feed_state_columns(df: DataFrame, change_seq=None) -> list:
    seq = col(T.CHANGE_ID) if change_seq is None else change_seq
    return [*[col(c) for c in T.FEED_STATE_COLUMNS], seq.alias(T.CHANGE_ID)]


def apply_feed(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Latest state of every record from a snapshot and any number of changes.

    Latest ``cdc_ts`` wins (NULL earliest); on equal versions a snapshot row
    beats a change and a greater change_seq beats a smaller one.
    """
    snap = base.select(*feed_state_columns(base, F.lit(None).cast("bigint")), F.lit(1).alias("__snapfold_prio"))
    feed = changes.select(*feed_state_columns(changes), F.lit(0).alias("__snapfold_prio"))
    state = latest_per_key(
        snap.unionAll(feed), [T.HASH_KEY], [col(T.VERSION), F.col("__snapfold_prio"), col(T.CHANGE_ID)]
    )
    return state.drop("__snapfold_prio")


def multi_increment_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole change feed applied to the snapshot: latest known state of every record."""
    return apply_feed(T.snapshot(spark, data_dir), T.changes(spark, data_dir))


def latest_change_per_record(changes: DataFrame) -> DataFrame:
    """Per hash_key, the change with the latest cdc_ts (greater change_seq on ties)."""
    state = changes.select(*feed_state_columns(changes))
    return latest_per_key(state, [T.HASH_KEY], [col(T.VERSION), col(T.CHANGE_ID)])


def as_of_snapshot(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """State of every record as of ``as_of``, rebuilt from the change feed (load time ignored)."""
    feed = T.changes(spark, data_dir)
    return latest_change_per_record(feed.filter(col(T.VERSION) <= F.lit(as_of)))


def daily_increment_from_feed(spark: SparkSession, data_dir: str, load_id: int = DEFAULT_LOAD_ID) -> DataFrame:
    """One daily increment cut from the feed: the latest change per record within load ``load_id``."""
    feed = T.changes(spark, data_dir)
    return latest_change_per_record(feed.filter(F.col("load_id") == F.lit(load_id)))


def scd2_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 history: every change with the period in which it was its record's current version."""
    keyed = T.changes(spark, data_dir).select(T.CHANGE_ID, T.HASH_KEY, T.VERSION, *T.CHANGE_PAYLOAD)
    with_next = with_next_in_order(
        keyed.withColumn("__snapfold_order", F.struct(col(T.VERSION), col(T.CHANGE_ID))),
        T.HASH_KEY, [T.VERSION, T.CHANGE_ID], "__snapfold_order", "__snapfold_next", distinct_on=T.CHANGE_ID,
    )
    return with_next.select(
        T.CHANGE_ID,
        T.HASH_KEY,
        col(T.VERSION).alias("valid_from"),
        F.col("__snapfold_next.cdc_ts").alias("valid_to"),
        F.col("__snapfold_next").isNull().alias("is_current"),
        *T.CHANGE_PAYLOAD,
    )


def out_of_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes loaded after a later version of the same record had already been loaded."""
    feed = T.changes(spark, data_dir).select(T.CHANGE_ID, T.HASH_KEY, T.VERSION, "load_ts")
    marked = with_max_before(
        feed, T.HASH_KEY, ["load_ts", T.CHANGE_ID], T.VERSION, "max_prior_cdc_ts", distinct_on=T.CHANGE_ID
    )
    return marked.filter(F.col("max_prior_cdc_ts") > col(T.VERSION)).select(
        T.CHANGE_ID, T.HASH_KEY, T.VERSION, "load_ts", "max_prior_cdc_ts"
    )


def daily_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes, changed records and changed consumers per UTC day of version and source."""
    feed = T.changes(spark, data_dir)
    return feed.groupBy(utc_date(col(T.VERSION)).alias("change_date"), col("src_cd")).agg(
        F.count_distinct(T.CHANGE_ID).alias("change_count"),
        F.count_distinct(T.HASH_KEY).alias("record_count"),
        F.count_distinct("cnsm_id").alias("consumer_count"),
    )


def load_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per daily load: volume, version range, largest lag and count of changes over a day late."""
    feed = distinct_changes(T.changes(spark, data_dir))
    lag = F.unix_micros(F.col("load_ts")) - F.unix_micros(col(T.VERSION))
    return feed.groupBy("load_id").agg(
        F.count(F.lit(1)).alias("change_count"),
        F.min(T.VERSION).alias("min_cdc_ts"),
        F.max(T.VERSION).alias("max_cdc_ts"),
        F.max(lag).alias("max_lag_us"),
        F.count_if(lag > F.lit(LATE_AFTER_MICROS)).alias("late_count"),
    )


def top_changed_keys(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` most often changed records, with their share of all distinct changes."""
    feed = T.changes(spark, data_dir)
    per_key = feed.groupBy(T.HASH_KEY).agg(F.count_distinct(T.CHANGE_ID).alias("change_count"))
    total = feed.agg(F.count_distinct(T.CHANGE_ID).alias("total"))
    ranked = per_key.orderBy(F.col("change_count").desc(), col(T.HASH_KEY).asc()).limit(top)
    in_order = Window.orderBy(F.col("change_count").desc(), col(T.HASH_KEY).asc())
    return ranked.select(
        F.row_number().over(in_order).cast("int").alias("key_rank"),
        T.HASH_KEY,
        "change_count",
        (F.col("change_count") / total.scalar()).alias("share"),
    )


def conflicting_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record versions delivered more than once with different payloads."""
    feed = distinct_changes(T.changes(spark, data_dir))
    grouped = feed.groupBy(T.HASH_KEY, T.VERSION).agg(
        F.count(F.lit(1)).alias("change_count"),
        F.count_distinct(F.struct(*[col(c) for c in T.CHANGE_PAYLOAD])).alias("payload_variants"),
        F.max(T.CHANGE_ID).alias("max_change_seq"),
    )
    return grouped.filter(F.col("payload_variants") >= 2)


def latest_non_null_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest known e-mail address of every consumer, from the latest change carrying one."""
    feed = T.changes(spark, data_dir).filter(F.col("email_addr").isNotNull())
    best = feed.groupBy("cnsm_id").agg(
        F.max_by(
            F.struct("email_addr", T.VERSION, "src_cd", T.CHANGE_ID), F.struct(T.VERSION, T.CHANGE_ID)
        ).alias("best")
    )
    return best.select("cnsm_id", "best.email_addr", "best.cdc_ts", "best.src_cd", "best.change_seq")


def feed_orphan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records the feed changes but the snapshot does not hold, with their change counts."""
    feed = T.changes(spark, data_dir)
    held = T.snapshot(spark, data_dir).select(T.HASH_KEY).filter(col(T.HASH_KEY).isNotNull()).distinct()
    per = feed.groupBy(T.HASH_KEY).agg(
        F.max_by(F.struct("src_cd", "cnsm_id"), col(T.CHANGE_ID)).alias("last"),
        F.count_distinct(T.CHANGE_ID).alias("change_count"),
        F.min(T.VERSION).alias("first_cdc_ts"),
    )  # one row per key before the join, so that a hot key costs it no more than any other
    orphans = per.join(held, T.HASH_KEY, "left_anti")
    return orphans.select(T.HASH_KEY, "last.src_cd", "last.cnsm_id", "change_count", "first_cdc_ts")


def update_lag_percentiles(spark: SparkSession, data_dir: str, accuracy: int = 100_000) -> DataFrame:
    """Approximate median, 95th and 99th percentile of load lag (seconds) per source system."""
    feed = distinct_changes(T.changes(spark, data_dir))
    lag = (F.unix_micros(F.col("load_ts")) - F.unix_micros(col(T.VERSION))) / F.lit(1_000_000.0)
    per = feed.groupBy("src_cd").agg(
        F.count(F.lit(1)).alias("change_count"),
        F.percentile_approx(lag, [0.5, 0.95, 0.99], accuracy).alias("p"),
    )
    return per.select(
        "src_cd", "change_count",
        F.col("p")[0].alias("p50_lag_s"), F.col("p")[1].alias("p95_lag_s"), F.col("p")[2].alias("p99_lag_s"),
    )


def approx_distinct_changed_consumers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct consumers changed per UTC day (HyperLogLog++), and exact row counts."""
    feed = T.changes(spark, data_dir)
    return feed.groupBy(utc_date(col(T.VERSION)).alias("change_date")).agg(
        F.approx_count_distinct("cnsm_id", rsd=0.01).cast("double").alias("approx_consumers"),
        F.count(F.lit(1)).alias("change_rows"),
    )
