"""What applying an increment would do: outcome counts, diffs, no-ops, stale rows, fan-out.

All of these pair snapshot and increment rows on exact hash_key text exactly
as the compaction does (NULL keys never pair, m x n pairs for duplicate keys).
Counting reports pair per-version row counts instead of rows, so a key
repeated on both sides adds a product of counts, not of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfold.functions.text import col
from snapfold.operators.merge import OUTCOMES, increment_wins, outcome_counts
from snapfold.operators.pairing import BASE_PRESENT, pair_rows
from snapfold.plans import tables as T

# Reference SQL (DuckDB) over views named after the tables: outcome counts.
CHANGE_SUMMARY_SQL = """
WITH b AS (SELECT *, TRUE AS in_b FROM consumer_base),
     i AS (SELECT *, TRUE AS in_i FROM consumer_delta),
     p AS (
       SELECT CASE WHEN b.in_b IS NULL THEN 'inserted'
                   WHEN i.in_i IS NULL THEN 'untouched'
                   WHEN b.cdc_ts = i.cdc_ts OR (b.cdc_ts IS NULL AND i.cdc_ts IS NULL) THEN 'tie'
                   WHEN i.cdc_ts > b.cdc_ts OR b.cdc_ts IS NULL THEN 'updated'
                   ELSE 'stale' END AS outcome
       FROM b FULL OUTER JOIN i ON b.hash_key = i.hash_key)
SELECT o.outcome, COUNT(p.outcome) AS row_count
FROM (VALUES ('inserted'), ('updated'), ('stale'), ('tie'), ('untouched')) o(outcome)
LEFT JOIN p ON p.outcome = o.outcome
GROUP BY o.outcome
"""

# Reference SQL (DuckDB): outcome counts per source system.
CHANGE_SUMMARY_BY_SOURCE_SQL = """
WITH b AS (SELECT *, TRUE AS in_b FROM consumer_base),
     i AS (SELECT *, TRUE AS in_i FROM consumer_delta)
SELECT CASE WHEN i.in_i IS NULL THEN b.src_cd ELSE i.src_cd END AS src_cd,
       CASE WHEN b.in_b IS NULL THEN 'inserted'
            WHEN i.in_i IS NULL THEN 'untouched'
            WHEN b.cdc_ts = i.cdc_ts OR (b.cdc_ts IS NULL AND i.cdc_ts IS NULL) THEN 'tie'
            WHEN i.cdc_ts > b.cdc_ts OR b.cdc_ts IS NULL THEN 'updated'
            ELSE 'stale' END AS outcome,
       COUNT(*) AS row_count
FROM b FULL OUTER JOIN i ON b.hash_key = i.hash_key
GROUP BY 1, 2
"""

# Reference SQL (DuckDB): changed payload columns of every update the increment wins.
COLUMN_LEVEL_DIFF_SQL = """
WITH p AS (
  SELECT b.hash_key, b.cdc_ts AS base_cdc_ts, i.cdc_ts AS inc_cdc_ts,
    [CASE WHEN b.partn_nbr IS DISTINCT FROM i.partn_nbr THEN 'partn_nbr' END,
     CASE WHEN b.cnsm_id IS DISTINCT FROM i.cnsm_id THEN 'cnsm_id' END,
     CASE WHEN b.src_cd IS DISTINCT FROM i.src_cd THEN 'src_cd' END,
     CASE WHEN b.lgcy_src_id IS DISTINCT FROM i.lgcy_src_id THEN 'lgcy_src_id' END,
     CASE WHEN b.first_nm IS DISTINCT FROM i.first_nm THEN 'first_nm' END,
     CASE WHEN b.last_nm IS DISTINCT FROM i.last_nm THEN 'last_nm' END,
     CASE WHEN b.brth_dt IS DISTINCT FROM i.brth_dt THEN 'brth_dt' END,
     CASE WHEN b.gdr_cd IS DISTINCT FROM i.gdr_cd THEN 'gdr_cd' END,
     CASE WHEN b.addr IS DISTINCT FROM i.addr THEN 'addr' END,
     CASE WHEN b.phone_nbrs IS DISTINCT FROM i.phone_nbrs THEN 'phone_nbrs' END,
     CASE WHEN b.email_addr IS DISTINCT FROM i.email_addr THEN 'email_addr' END,
     CASE WHEN b.mbr_sts_cd IS DISTINCT FROM i.mbr_sts_cd THEN 'mbr_sts_cd' END,
     CASE WHEN b.cov_eff_dt IS DISTINCT FROM i.cov_eff_dt THEN 'cov_eff_dt' END,
     CASE WHEN b.prem_amt IS DISTINCT FROM i.prem_amt THEN 'prem_amt' END,
     CASE WHEN b.rmk_txt IS DISTINCT FROM i.rmk_txt THEN 'rmk_txt' END] AS cols
  FROM consumer_base b JOIN consumer_delta i ON b.hash_key = i.hash_key
  WHERE i.cdc_ts > b.cdc_ts OR (b.cdc_ts IS NULL AND i.cdc_ts IS NOT NULL))
SELECT hash_key, base_cdc_ts, inc_cdc_ts, column_name
FROM (SELECT hash_key, base_cdc_ts, inc_cdc_ts, unnest(cols) AS column_name FROM p)
WHERE column_name IS NOT NULL
"""

# Reference SQL (DuckDB): pairs equal in every column but the version.
NOOP_UPDATES_SQL = """
SELECT b.hash_key, b.cdc_ts AS base_cdc_ts, i.cdc_ts AS inc_cdc_ts
FROM consumer_base b JOIN consumer_delta i ON b.hash_key = i.hash_key
WHERE b.partn_nbr IS NOT DISTINCT FROM i.partn_nbr AND b.cnsm_id IS NOT DISTINCT FROM i.cnsm_id
  AND b.src_cd IS NOT DISTINCT FROM i.src_cd AND b.lgcy_src_id IS NOT DISTINCT FROM i.lgcy_src_id
  AND b.first_nm IS NOT DISTINCT FROM i.first_nm AND b.last_nm IS NOT DISTINCT FROM i.last_nm
  AND b.brth_dt IS NOT DISTINCT FROM i.brth_dt AND b.gdr_cd IS NOT DISTINCT FROM i.gdr_cd
  AND b.addr IS NOT DISTINCT FROM i.addr AND b.phone_nbrs IS NOT DISTINCT FROM i.phone_nbrs
  AND b.email_addr IS NOT DISTINCT FROM i.email_addr AND b.mbr_sts_cd IS NOT DISTINCT FROM i.mbr_sts_cd
  AND b.cov_eff_dt IS NOT DISTINCT FROM i.cov_eff_dt AND b.prem_amt IS NOT DISTINCT FROM i.prem_amt
  AND b.rmk_txt IS NOT DISTINCT FROM i.rmk_txt
"""

# Reference SQL (DuckDB): increment rows that lose to a later snapshot row.
STALE_INCREMENT_ROWS_SQL = """
SELECT i.*, b.cdc_ts AS base_cdc_ts
FROM consumer_base b JOIN consumer_delta i ON b.hash_key = i.hash_key
WHERE b.cdc_ts > i.cdc_ts OR (i.cdc_ts IS NULL AND b.cdc_ts IS NOT NULL)
"""

# Reference SQL (DuckDB): keys whose rows multiply in the join.
JOIN_FANOUT_REPORT_SQL = """
WITH bc AS (SELECT hash_key, COUNT(*) AS base_rows FROM consumer_base WHERE hash_key IS NOT NULL GROUP BY 1),
     ic AS (SELECT hash_key, COUNT(*) AS inc_rows FROM consumer_delta WHERE hash_key IS NOT NULL GROUP BY 1)
SELECT hash_key, base_rows, inc_rows, base_rows * inc_rows AS joined_rows
FROM bc JOIN ic USING (hash_key)
WHERE base_rows * inc_rows > 1
"""


def all_outcomes(counts: DataFrame) -> DataFrame:
    """Outcome counts with every outcome present (0 when absent)."""
    sums = counts.agg(
        *[F.sum(F.when(F.col("outcome") == F.lit(o), F.col("row_count"))).alias(o) for o in OUTCOMES]
    )
    pairs = ", ".join(f"'{o}', coalesce({o}, 0L)" for o in OUTCOMES)
    return sums.select(F.expr(f"stack({len(OUTCOMES)}, {pairs}) AS (outcome, row_count)"))


def change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of inserted, updated, stale, tied and untouched rows when the increment is applied."""
    base, inc = T.snapshot_and_increment(spark, data_dir)
    return all_outcomes(outcome_counts(base, inc))


def change_summary_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome counts per source system (the increment's src_cd, the snapshot's for untouched)."""
    base, inc = T.snapshot_and_increment(spark, data_dir)
    return outcome_counts(base, inc, extra=["src_cd"]).select("src_cd", "outcome", "row_count")


def _won_updates(base: DataFrame, inc: DataFrame):
    p = pair_rows(base, inc, [T.HASH_KEY])
    bv, iv = col(p.base_prefix + T.VERSION), col(p.inc_prefix + T.VERSION)
    pairs = p.with_increment.filter(col(BASE_PRESENT).isNotNull())
    return p, pairs.filter(increment_wins(bv, iv))


def column_level_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every pair the increment wins, one row per payload column whose value changed."""
    base, inc = T.snapshot_and_increment(spark, data_dir)
    p, won = _won_updates(base, inc)
    payload = [c for c in p.base_columns if c not in (T.HASH_KEY, T.VERSION)]
    changed = F.array(
        *[
            F.when(~col(p.base_prefix + c).eqNullSafe(col(p.inc_prefix + c)), F.lit(c))
            for c in payload
        ]
    )
    return won.select(
        col(p.base_prefix + T.HASH_KEY).alias("hash_key"),
        col(p.base_prefix + T.VERSION).alias("base_cdc_ts"),
        col(p.inc_prefix + T.VERSION).alias("inc_cdc_ts"),
        F.explode(F.filter(changed, lambda x: x.isNotNull())).alias("column_name"),
    )


def noop_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs whose rows are equal in every column except the version: changes that change nothing."""
    base, inc = T.snapshot_and_increment(spark, data_dir)
    p = pair_rows(base, inc, [T.HASH_KEY])
    same = [
        col(p.base_prefix + c).eqNullSafe(col(p.inc_prefix + c)) for c in p.base_columns if c != T.VERSION
    ]
    condition = col(BASE_PRESENT).isNotNull()
    for s in same:
        condition = condition & s
    return p.with_increment.filter(condition).select(
        col(p.base_prefix + T.HASH_KEY).alias("hash_key"),
        col(p.base_prefix + T.VERSION).alias("base_cdc_ts"),
        col(p.inc_prefix + T.VERSION).alias("inc_cdc_ts"),
    )


def stale_increment_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Increment rows that lose to a strictly later snapshot row, with the snapshot's version."""
    base, inc = T.snapshot_and_increment(spark, data_dir)
    p = pair_rows(base, inc, [T.HASH_KEY])
    bv, iv = col(p.base_prefix + T.VERSION), col(p.inc_prefix + T.VERSION)
    stale = (bv > iv) | (iv.isNull() & bv.isNotNull())
    return p.with_increment.filter(col(BASE_PRESENT).isNotNull() & stale).select(
        *[col(p.inc_prefix + c).alias(c) for c in p.inc_columns], bv.alias("base_cdc_ts")
    )


def join_fanout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys present on both sides whose rows would multiply (base_rows x inc_rows > 1)."""
    base, inc = T.snapshot_and_increment(spark, data_dir)
    bc = base.filter(col(T.HASH_KEY).isNotNull()).groupBy(T.HASH_KEY).agg(F.count(F.lit(1)).alias("base_rows"))
    ic = inc.filter(col(T.HASH_KEY).isNotNull()).groupBy(T.HASH_KEY).agg(F.count(F.lit(1)).alias("inc_rows"))
    both = bc.join(ic, T.HASH_KEY)
    return both.select(
        T.HASH_KEY, "base_rows", "inc_rows", (F.col("base_rows") * F.col("inc_rows")).alias("joined_rows")
    ).filter(F.col("joined_rows") > 1)
