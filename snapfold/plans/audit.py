"""Jobs for audits of the change feed: what was known when."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapfold.functions.text import col
from snapfold.operators.bitemporal import known_history
from snapfold.plans import tables as T

# Reference SQL (DuckDB): every change's end at each time at which one of its record's changes was loaded.
BITEMPORAL_HISTORY_SQL = """
WITH c AS (SELECT DISTINCT ON (change_seq) * FROM consumer_changes),
later AS (
  SELECT a.change_seq, b.load_ts, b.cdc_ts FROM c a
  JOIN c b ON a.hash_key = b.hash_key AND (b.cdc_ts, b.change_seq) > (a.cdc_ts, a.change_seq)),
times AS (
  SELECT change_seq, load_ts AS t FROM c
  UNION SELECT l.change_seq, l.load_ts FROM later l JOIN c USING (change_seq) WHERE l.load_ts > c.load_ts),
ends AS (
  SELECT t.change_seq, t.t, min(l.cdc_ts) AS valid_to
  FROM times t LEFT JOIN later l ON l.change_seq = t.change_seq AND l.load_ts <= t.t GROUP BY ALL),
spans AS (
  SELECT change_seq, valid_to, min(t) AS known_from, lead(min(t)) OVER (PARTITION BY change_seq ORDER BY min(t)) AS known_to
  FROM ends GROUP BY change_seq, valid_to)
SELECT change_seq, hash_key, cdc_ts AS valid_from, valid_to, known_from, known_to,
       first_nm, last_nm, email_addr, mbr_sts_cd, prem_amt, rmk_txt
FROM spans JOIN c USING (change_seq) WHERE valid_to IS DISTINCT FROM cdc_ts
"""


def bitemporal_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change with the periods in which it held, as known from one load to another."""
    changes = T.changes(spark, data_dir).select(T.CHANGE_ID, T.HASH_KEY, T.VERSION, "load_ts", *T.CHANGE_PAYLOAD)
    history = known_history(changes, T.HASH_KEY, T.VERSION, T.CHANGE_ID, "load_ts")
    return history.select(T.CHANGE_ID, T.HASH_KEY, "valid_from", "valid_to", "known_from", "known_to", *[col(c) for c in T.CHANGE_PAYLOAD])
