"""Apply the feed's daily loads to a snapshot, with a report of each, and back a faulty load out again.

A record's state is its latest version: the greatest cdc_ts (NULL earliest), a
snapshot row before a change of equal cdc_ts, then the greatest change_seq.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapfold.functions.text import col
from snapfold.operators.joins import shuffled_apart
from snapfold.operators.latest import distinct_changes
from snapfold.plans import tables as T
from snapfold.plans.feed import apply_feed, feed_state_columns
from snapfold.settings import new_work_dir
from snapfold.sources import storage
from snapfold.sources.runs import is_complete, write_run

FAULTY_LOAD = 20170615
STATE, REPORT = "state", "report"

# Reference SQL (DuckDB): what each load did, from every version's rank among those known at the time.
APPLY_DAILY_LOADS_SQL = """
WITH c AS (SELECT DISTINCT load_id, change_seq, hash_key, cdc_ts FROM consumer_changes),
l AS (SELECT load_id, hash_key, count(*) AS n, max(cdc_ts) AS ts, arg_max(change_seq, (cdc_ts, change_seq)) AS seq FROM c GROUP BY ALL),
b AS (SELECT hash_key, max(cdc_ts) AS ts FROM consumer_base GROUP BY ALL),
k AS (SELECT l.*, b.hash_key IS NOT NULL OR EXISTS (FROM l p WHERE p.hash_key = l.hash_key AND p.load_id < l.load_id) AS known,
             coalesce(b.ts >= l.ts, FALSE) OR EXISTS (FROM l p WHERE p.hash_key = l.hash_key AND p.load_id < l.load_id
                                                      AND (p.ts > l.ts OR p.ts = l.ts AND p.seq > l.seq)) AS beaten
      FROM l LEFT JOIN b USING (hash_key)),
r AS (SELECT load_id, CAST(sum(n) AS BIGINT) AS change_count, count(*) FILTER (NOT known) AS new_records,
             count(*) FILTER (known AND NOT beaten) AS updated_records, count(*) FILTER (known AND beaten) AS stale_records
      FROM k GROUP BY ALL)
SELECT *, CAST((SELECT count(*) FROM b) + sum(new_records) OVER (ORDER BY load_id) AS BIGINT) AS record_count FROM r
"""

# Reference SQL (DuckDB): records whose state came from the load of 15 June 2017, with their state without it.
BACK_OUT_LOAD_SQL = """
WITH v AS (
  SELECT hash_key, partn_nbr, cnsm_id, src_cd, lgcy_src_id, cdc_ts, first_nm, last_nm, email_addr,
         mbr_sts_cd, prem_amt, rmk_txt, CAST(NULL AS BIGINT) AS change_seq, 0 AS load_id FROM consumer_base
  UNION ALL
  SELECT DISTINCT hash_key, partn_nbr, cnsm_id, src_cd, lgcy_src_id, cdc_ts, first_nm, last_nm, email_addr,
         mbr_sts_cd, prem_amt, rmk_txt, change_seq, load_id FROM consumer_changes),
s AS (SELECT DISTINCT ON (hash_key) hash_key, change_seq, load_id FROM v
      ORDER BY hash_key, cdc_ts DESC NULLS LAST, change_seq DESC NULLS FIRST),
r AS (SELECT DISTINCT ON (hash_key) * FROM v WHERE load_id <> 20170615
      ORDER BY hash_key, cdc_ts DESC NULLS LAST, change_seq DESC NULLS FIRST)
SELECT CASE WHEN r.hash_key IS NULL THEN 'D' ELSE 'U' END AS op_cd, s.hash_key, r.* EXCLUDE (hash_key, load_id),
       s.change_seq AS backed_out_seq
FROM s LEFT JOIN r USING (hash_key) WHERE s.load_id = 20170615
"""


def _precedence() -> Column:
    """Orders the versions of a record; the state is the greatest."""
    return F.struct(col(T.VERSION), col(T.CHANGE_ID).isNull().alias("from_snapshot"), col(T.CHANGE_ID))


def load_report(state: DataFrame, changes: DataFrame) -> DataFrame:
    """What each load in ``changes`` does to ``state`` when they are applied in load_id order.

    All loads are judged in one pass: per record and load only the best version
    counts, and it is compared with the best of all earlier loads. A record has at most
    one such row a load, so even one that changes all the time stays small.
    """
    loaded = distinct_changes(changes).groupBy("load_id", T.HASH_KEY).agg(F.count("*").alias("changes"), F.max(_precedence()).alias("best"))
    held = state.select(F.lit(None).cast("int").alias("load_id"), T.HASH_KEY, F.lit(0).cast("long").alias("changes"), _precedence().alias("best"))
    earlier = Window.partitionBy(T.HASH_KEY).orderBy(F.col("load_id").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    judged = held.unionAll(loaded).withColumn("before", F.max("best").over(earlier)).filter(F.col("load_id").isNotNull())
    new, wins = F.col("before").isNull(), F.col("best") > F.col("before")
    report = judged.groupBy("load_id").agg(
        F.sum("changes").alias("change_count"), F.count_if(new).alias("new_records"),
        F.count_if(~new & wins).alias("updated_records"), F.count_if(~new & ~wins).alias("stale_records"),
    )
    so_far = Window.orderBy("load_id")  # one row a load
    return report.withColumn("record_count", F.lit(state.count()) + F.sum("new_records").over(so_far))


def applied_loads(spark: SparkSession, root: str) -> list[int]:
    """The last load_id of every complete run under ``root``, in order."""
    runs = [int(name) for name in storage.list_names(spark, root) if name.isdigit()]
    return sorted(n for n in runs if is_complete(spark, f"{root}/{n}", (STATE, REPORT)))


def catch_up(base: DataFrame, changes: DataFrame, root: str, loads_per_run: int = 60, interrupt: Callable[[str], None] | None = None) -> DataFrame:
    """Apply every load not yet applied, and return the report of all loads under ``root``.

    Each run applies up to ``loads_per_run`` loads and publishes the new state with
    their report as one folder, named after its last load. That name is the only
    record of progress: a run that stops leaves nothing behind, the next call goes
    on after the last published load, and no load counts twice. Loads must arrive
    in load_id order. The first run starts from ``base``, the later ones from the stored state.
    """
    spark, root = base.sparkSession, root.rstrip("/")
    done = applied_loads(spark, root)
    pending = changes.filter(F.col("load_id") > done[-1]) if done else changes
    loads = sorted(r[0] for r in pending.select("load_id").distinct().collect())  # one number a day
    for first in range(0, len(loads), loads_per_run):
        part = loads[first : first + loads_per_run]
        state = spark.read.parquet(f"{root}/{done[-1]}/{STATE}") if done else apply_feed(base, changes.limit(0))
        now = changes.filter(F.col("load_id").between(part[0], part[-1]))
        writers = {
            STATE: lambda path, state=state, now=now: apply_feed_to_state(state, now).write.parquet(path),
            REPORT: lambda path, state=state, now=now: load_report(state, now).coalesce(1).write.parquet(path),
        }
        write_run(spark, root, str(part[-1]), writers, inputs=[base, changes], interrupt=interrupt)
        done.append(part[-1])
    if not done:
        return load_report(apply_feed(base, changes), changes)
    return spark.read.parquet(*[f"{root}/{n}/{REPORT}" for n in done])


def apply_feed_to_state(state: DataFrame, changes: DataFrame) -> DataFrame:
    """The state after ``changes``; rows that came from the snapshot keep their precedence."""
    rows = state.unionAll(changes.select(*feed_state_columns(changes)))
    best = rows.groupBy(T.HASH_KEY).agg(F.max_by(F.struct(*rows.columns), _precedence()).alias("best"))
    return best.select("best.*")


def apply_daily_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """New, updated and stale records of every daily load, applied in order to the snapshot."""
    return catch_up(T.snapshot(spark, data_dir), T.changes(spark, data_dir), new_work_dir(spark, "daily_loads"))


def restored_states(base: DataFrame, changes: DataFrame, load_id: int) -> DataFrame:
    """Operations that undo load ``load_id``: U with the state to restore, D for records known from it alone.

    Only records of that load are read further. One aggregation finds both their
    state and the one without the load, combined before anything is shuffled.
    """
    faulty = F.col("load_id") == load_id
    keys = shuffled_apart(changes.filter(faulty).select(T.HASH_KEY).distinct())
    versions = base.select(*feed_state_columns(base, F.lit(None).cast("long")), F.lit(False).alias("faulty")).unionAll(
        changes.select(*feed_state_columns(changes), faulty.alias("faulty"))).join(keys, T.HASH_KEY, "left_semi")
    columns = [c for c in versions.columns if c not in (T.HASH_KEY, "faulty")]
    order = _precedence()
    found = versions.groupBy(T.HASH_KEY).agg(
        F.max_by(F.struct("faulty", T.CHANGE_ID), order).alias("state"),
        F.max_by(F.struct(*columns), F.when(~F.col("faulty"), order)).alias("restored"),  # a NULL order never wins
    )
    return found.filter("state.faulty").select(
        F.when(F.col("restored").isNull(), "D").otherwise("U").alias("op_cd"), T.HASH_KEY,
        *[F.col(f"restored.{c}").alias(c) for c in columns], F.col(f"state.{T.CHANGE_ID}").alias("backed_out_seq"))


def back_out_load(spark: SparkSession, data_dir: str, load_id: int = FAULTY_LOAD) -> DataFrame:
    """Every record whose current state came from one faulty load, with the state to restore."""
    return restored_states(T.snapshot(spark, data_dir), T.changes(spark, data_dir), load_id)
