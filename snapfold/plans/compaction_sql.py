"""Reference SQL (DuckDB) for the compaction and reconciliation jobs.

Each statement restates a job's result without a full outer join: the
unpaired rows of each side plus, for every pair, the winning side's row. The
tests compare the jobs with these statements over the same tables.
"""

from __future__ import annotations

# Snapshot layout, in column order.
SNAPSHOT_COLUMNS = (
    "hash_key", "partn_nbr", "cnsm_id", "src_cd", "lgcy_src_id", "cdc_ts", "first_nm", "last_nm",
    "brth_dt", "gdr_cd", "addr", "phone_nbrs", "email_addr", "mbr_sts_cd", "cov_eff_dt", "prem_amt", "rmk_txt",
)
NATURAL_KEY = ("partn_nbr", "cnsm_id", "src_cd", "lgcy_src_id")


def _merge_sql(on: str, inc_wins: str, select: str = "{side}.*") -> str:
    """Unpaired snapshot rows, unpaired increment rows, and the winner of every pair."""
    b_sel, i_sel = select.format(side="b"), select.format(side="i")
    return f"""
SELECT {b_sel} FROM consumer_base b WHERE NOT EXISTS (SELECT 1 FROM consumer_delta i WHERE {on})
UNION ALL
SELECT {i_sel} FROM consumer_delta i WHERE NOT EXISTS (SELECT 1 FROM consumer_base b WHERE {on})
UNION ALL
SELECT {i_sel} FROM consumer_base b JOIN consumer_delta i ON {on} WHERE coalesce({inc_wins}, FALSE)
UNION ALL
SELECT {b_sel} FROM consumer_base b JOIN consumer_delta i ON {on} WHERE NOT coalesce({inc_wins}, FALSE)
"""


_ON_HASH_KEY = "b.hash_key = i.hash_key"
_ON_NATURAL_KEY = " AND ".join(f"b.{c} = i.{c}" for c in NATURAL_KEY)
_ON_JSON_KEY = (
    "to_json([CAST(b.partn_nbr AS VARCHAR), CAST(b.cnsm_id AS VARCHAR), b.src_cd, b.lgcy_src_id]) = "
    "to_json([CAST(i.partn_nbr AS VARCHAR), CAST(i.cnsm_id AS VARCHAR), i.src_cd, i.lgcy_src_id])"
)
_LATER = "(i.cdc_ts > b.cdc_ts OR (b.cdc_ts IS NULL AND i.cdc_ts IS NOT NULL))"
_NOT_EARLIER = "NOT (coalesce(b.cdc_ts > i.cdc_ts, FALSE) OR (i.cdc_ts IS NULL AND b.cdc_ts IS NOT NULL))"
_LATER_SECOND = (
    "(date_trunc('second', i.cdc_ts) > date_trunc('second', b.cdc_ts) OR (b.cdc_ts IS NULL AND i.cdc_ts IS NOT NULL))"
)

# Next snapshot on hash_key, the snapshot winning ties.
COMPACT_JOB_SQL = _merge_sql(_ON_HASH_KEY, _LATER)
# Next snapshot on hash_key, the increment winning ties.
COMPACT_JOB_PREFER_INCREMENT_SQL = _merge_sql(_ON_HASH_KEY, _NOT_EARLIER)
# Next snapshot on the four natural-key columns.
COMPACT_JOB_NATURAL_KEY_SQL = _merge_sql(_ON_NATURAL_KEY, _LATER)
# Next snapshot on the JSON text of the natural key.
COMPACT_JOB_COMPOSITE_KEY_SQL = _merge_sql(_ON_JSON_KEY, _LATER)
# Next snapshot comparing versions to the whole second.
COMPACT_AT_SECOND_PRECISION_SQL = _merge_sql(_ON_HASH_KEY, _LATER_SECOND)

# Rows per partition number of the next snapshot, and how many came from the increment.
SNAPSHOT_COUNTS_BY_PARTITION_SQL = (
    "SELECT partn_nbr, COUNT(*) AS row_count, CAST(SUM(from_inc) AS BIGINT) AS from_increment FROM ("
    + _merge_sql(_ON_HASH_KEY, _LATER, select="{side}.partn_nbr, CASE WHEN '{side}' = 'i' THEN 1 ELSE 0 END AS from_inc")
    + ") GROUP BY partn_nbr"
)

_PREFIXED = ", ".join(
    [f"b.{c} AS df1_{c}" for c in SNAPSHOT_COLUMNS] + [f"i.{c} AS df2_{c}" for c in SNAPSHOT_COLUMNS]
)

# Side-by-side full outer join on hash_key.
RECONCILE_JOB_SQL = f"SELECT {_PREFIXED} FROM consumer_base b FULL OUTER JOIN consumer_delta i ON {_ON_HASH_KEY}"
# Side-by-side full outer join on the natural key.
RECONCILE_NATURAL_KEY_SQL = (
    f"SELECT {_PREFIXED} FROM consumer_base b FULL OUTER JOIN consumer_delta i ON {_ON_NATURAL_KEY}"
)

# Presence of every hash_key pairing.
CLASSIFY_PRESENCE_SQL = """
SELECT coalesce(b.hash_key, i.hash_key) AS hash_key,
       CASE WHEN b.in_b IS NULL THEN 'increment_only' WHEN i.in_i IS NULL THEN 'base_only' ELSE 'both' END AS presence
FROM (SELECT *, TRUE AS in_b FROM consumer_base) b
FULL OUTER JOIN (SELECT *, TRUE AS in_i FROM consumer_delta) i ON b.hash_key = i.hash_key
"""

# The increment side of the side-by-side join.
SLICE_INCREMENT_SIDE_SQL = "SELECT i.* FROM consumer_delta i LEFT JOIN consumer_base b ON b.hash_key = i.hash_key"

# Increment rows in the snapshot's column order.
CONFORM_INCREMENT_SCHEMA_SQL = f"SELECT {', '.join(SNAPSHOT_COLUMNS)} FROM consumer_delta"

# The next snapshot on the natural key, rows with a blank hash_key counting as absent.
_BLANK = r"coalesce(regexp_full_match({side}.hash_key, '[\x00-\x20]*'), TRUE)"
_BASE_BLANK, _INC_BLANK = _BLANK.format(side="b"), _BLANK.format(side="i")
COMPACT_JOB_BLANK_MARKER_SQL = _merge_sql(
    _ON_NATURAL_KEY,
    f"CASE WHEN {_BASE_BLANK} <> {_INC_BLANK} THEN {_BASE_BLANK} ELSE {_LATER} END",
)
