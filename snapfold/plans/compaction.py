"""Compaction and reconciliation jobs: the next snapshot and the side-by-side view.

``compact_snapshot`` and ``reconcile_snapshot`` are the jobs proper; they take
DataFrames and an output root. The ``(spark, data_dir)`` functions below run
them on the consumer tables and return what was written.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfold.functions.keys import composite_key
from snapfold.functions.text import col
from snapfold.operators.columns import (
    check_same_layout,
    conform_schema,
    prefix_columns,
    require_columns,
    slice_columns,
    strip_prefix,
    with_composite_key,
)
from snapfold.operators.latest import latest_per_key
from snapfold.operators.layout import cache_increment, persisted, repartition_by_key
from snapfold.operators.merge import merge_latest, winner_counts
from snapfold.operators.pairing import BASE_PREFIX, INC_PREFIX, classify_presence, full_outer_join
from snapfold.plans import tables as T
from snapfold.settings import new_database, new_work_dir, shared_dir
from snapfold.sources import catalog
from snapfold.sources.runs import RunExistsError, sink_parquet_snapshot, write_run
from snapfold.sources.text import sink_text_rows

COMPOSITE_KEY = "__snapfold_nk"


def _validate_inputs(base: DataFrame, inc: DataFrame, keys: Sequence[str], version: str) -> None:
    require_columns(base, [*keys, version], "snapshot")
    require_columns(inc, [*keys, version], "increment")
    check_same_layout(base, inc)


def next_snapshot(
    base: DataFrame,
    inc: DataFrame,
    keys: Sequence[str] = (T.HASH_KEY,),
    version: str = T.VERSION,
    on_tie: str = "base",
    precision: str = "microsecond",
    key_encoding: str | None = None,
    presence_col: str | None = None,
) -> DataFrame:
    """The merged snapshot (not written). ``key_encoding`` pairs on one composite text key.

    A row whose ``presence_col`` is blank counts as absent beside one where it isn't.
    """
    _validate_inputs(base, inc, keys, version)
    if key_encoding is None:
        return merge_latest(base, inc, keys, version, on_tie=on_tie, precision=precision, presence_col=presence_col)
    k = composite_key(keys, key_encoding)
    merged = merge_latest(
        base.withColumn(COMPOSITE_KEY, k), inc.withColumn(COMPOSITE_KEY, k), [COMPOSITE_KEY], version,
        on_tie=on_tie, precision=precision, presence_col=presence_col,
    )
    return merged.drop(COMPOSITE_KEY)


def compact_snapshot(
    spark: SparkSession,
    base: DataFrame,
    inc: DataFrame,
    root: str,
    run_id: str | None = None,
    keys: Sequence[str] = (T.HASH_KEY,),
    version: str = T.VERSION,
    on_tie: str = "base",
    precision: str = "microsecond",
    key_encoding: str | None = None,
    presence_col: str | None = None,
    partition_by: Sequence[str] = (),
    interrupt: Callable[[str], None] | None = None,
) -> str:
    """Write the next snapshot as Parquet to the new run folder ``<root>/<run_id>``.

    Fails if a key or version column is missing, if the increment's names or
    types differ from the snapshot's, if the run folder is already complete,
    or if the run folder would hold an input. Returns the run folder.
    """
    merged = next_snapshot(base, inc, keys, version, on_tie, precision, key_encoding, presence_col)
    return sink_parquet_snapshot(
        merged, root, run_id, inputs=[base, inc], partition_by=partition_by, interrupt=interrupt
    )


def reconcile_snapshot(
    spark: SparkSession,
    base: DataFrame,
    inc: DataFrame,
    root: str,
    run_id: str | None = None,
    keys: Sequence[str] = (T.HASH_KEY,),
    inc_keys: Sequence[str] | None = None,
    interrupt: Callable[[str], None] | None = None,
) -> tuple[str, DataFrame]:
    """Write the side-by-side join and a verbatim copy of the increment as text lines.

    Output: ``<root>/<run_id>/joined`` and ``<root>/<run_id>/increment``; the
    run counts as complete only when both are. The increment is read once and
    kept in executor storage for both outputs. Returns the run folder and the
    joined table (``df1_`` snapshot columns, then ``df2_`` increment columns).
    """
    with persisted(inc) as kept:
        joined = full_outer_join(base, kept, keys, inc_keys)
        once = new_work_dir(spark, "joined")  # the join is needed as text and as the returned table
        joined.write.parquet(once)
        joined = spark.read.schema(joined.schema).parquet(once)
        path = write_run(
            spark,
            root,
            run_id,
            {
                "joined": lambda p: sink_text_rows(joined, p),
                "increment": lambda p: sink_text_rows(kept, p),
            },
            inputs=[base, inc],
            interrupt=interrupt,
        )
    return path, joined


def _read_run(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    back = spark.read.schema(like.schema).parquet(path)
    return back.select(*[col(c) for c in like.columns])


# ---------------------------------------------------------------- jobs on the consumer tables


def compact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next full snapshot: per hash_key the whole later row, the snapshot winning ties,
    written as Parquet to a new run folder and read back."""
    base, inc = T.snapshot_and_increment(spark, data_dir)
    path = compact_snapshot(spark, base, inc, new_work_dir(spark, "compact_job"))
    return _read_run(spark, path, base)


def compact_job_prefer_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next full snapshot where the increment wins equal versions."""
    base, inc = T.snapshot_and_increment(spark, data_dir)
    path = compact_snapshot(spark, base, inc, new_work_dir(spark, "compact_prefer_inc"), on_tie="increment")
    return _read_run(spark, path, base)


def compact_job_natural_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next full snapshot matched on the four-column natural key; NULL parts never pair."""
    base, inc = T.snapshot_and_increment(spark, data_dir)
    path = compact_snapshot(spark, base, inc, new_work_dir(spark, "compact_natural_key"), keys=T.NATURAL_KEY)
    return _read_run(spark, path, base)


def compact_job_blank_marker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next full snapshot matched on the natural key, where a row with a blank hash_key never displaces a good one."""
    base, inc = T.snapshot_and_increment(spark, data_dir)
    folder = new_work_dir(spark, "compact_blank_marker")
    path = compact_snapshot(spark, base, inc, folder, keys=T.NATURAL_KEY, presence_col=T.HASH_KEY)
    return _read_run(spark, path, base)


def compact_job_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next snapshot matched on one JSON text key of the natural-key parts (NULL parts pair)."""
    base, inc = T.snapshot_and_increment(spark, data_dir)
    return next_snapshot(base, inc, keys=T.NATURAL_KEY, key_encoding="json")


def compact_at_second_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next snapshot comparing versions to the whole second; written versions keep full precision."""
    base, inc = T.snapshot_and_increment(spark, data_dir)
    return next_snapshot(base, inc, precision="second")


def compact_job_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """A compaction stopped before publishing and started again with the same run_id.

    The second start publishes exactly one complete snapshot; a third start
    is refused and leaves the folder unchanged.
    """
    base, inc = T.snapshot_and_increment(spark, data_dir)
    root, run_id = new_work_dir(spark, "compact_rerun"), "restart"

    def stop(step: str) -> None:
        if step == "before-publish":
            raise InterruptedError(step)

    try:
        compact_snapshot(spark, base, inc, root, run_id, interrupt=stop)
    except InterruptedError:
        pass
    path = compact_snapshot(spark, base, inc, root, run_id)
    try:
        compact_snapshot(spark, base, inc, root, run_id)
        raise AssertionError("a complete run folder was written twice")
    except RunExistsError:
        pass
    return _read_run(spark, path, base)


def reconcile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Side-by-side reconciliation on hash_key, written as text lines with a copy of the increment."""
    base, inc = T.snapshot_and_increment(spark, data_dir)
    _, joined = reconcile_snapshot(spark, base, inc, new_work_dir(spark, "reconcile_job"))
    return joined


def reconcile_job_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reconciliation stopped after its joined folder was written, then started again."""
    base, inc = T.snapshot_and_increment(spark, data_dir)
    root, run_id = new_work_dir(spark, "reconcile_rerun"), "restart"

    def stop(step: str) -> None:
        if step == "wrote:joined":
            raise InterruptedError(step)

    try:
        reconcile_snapshot(spark, base, inc, root, run_id, interrupt=stop)
    except InterruptedError:
        pass
    _, joined = reconcile_snapshot(spark, base, inc, root, run_id)
    try:
        reconcile_snapshot(spark, base, inc, root, run_id)
        raise AssertionError("a complete run folder was written twice")
    except RunExistsError:
        pass
    return joined


def reconcile_natural_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Side-by-side full outer join on the four-column natural key, both sides prefixed."""
    base, inc = T.snapshot_and_increment(spark, data_dir)
    return full_outer_join(base, inc, T.NATURAL_KEY)


def slice_increment_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut the increment side back out of the side-by-side join, with its own column names."""
    base, inc = T.snapshot_and_increment(spark, data_dir)
    joined = full_outer_join(base, inc, [T.HASH_KEY], with_markers=True)
    carrying = joined.filter(F.col("__snapfold_inc_present"))
    side = slice_columns(carrying, len(base.columns), len(inc.columns))
    return strip_prefix(side, INC_PREFIX)


def conform_increment_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Increment rows in the snapshot's column names, order and types; fails on missing or extra columns."""
    base, inc = T.snapshot_and_increment(spark, data_dir)
    return conform_schema(inc, base.schema, "increment")


def classify_presence_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hash_key pairing labelled 'both', 'base_only' or 'increment_only'."""
    base, inc = T.snapshot_and_increment(spark, data_dir)
    return classify_presence(base, inc, [T.HASH_KEY])


def partitioned_snapshot_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next snapshot written as Parquet with one sub-folder per partn_nbr, read back."""
    base, inc = T.snapshot_and_increment(spark, data_dir)
    path = compact_snapshot(spark, base, inc, new_work_dir(spark, "partitioned_snapshot"), partition_by=["partn_nbr"])
    return _read_run(spark, path, base)


def bucketed_snapshot_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next snapshot saved as a new catalog table bucketed on hash_key into 100 buckets."""
    base, inc = T.snapshot_and_increment(spark, data_dir)
    db = new_database(spark, "snapshots")
    table = catalog.save_bucketed_table(next_snapshot(base, inc), f"{db}.consumer_snapshot", T.HASH_KEY, 100)
    return table.select(*[col(c) for c in base.columns])


def upsert_increment(spark: SparkSession, table: str, inc: DataFrame) -> DataFrame:
    """Apply an increment to catalog table ``table`` in one catalog change.

    The increment is first reduced to its latest row per hash_key (NULL
    versions earliest). Target rows whose key it holds are replaced by that
    row when it is later (or only the target's version is NULL); keys the
    target lacks are inserted once. Returns the table afterwards.
    """
    target = spark.table(table)
    check_same_layout(target, inc)
    latest = latest_per_key(inc, [T.HASH_KEY], [col(T.VERSION)])
    return catalog.replace_table_contents(merge_latest(target, latest, [T.HASH_KEY], T.VERSION), table)


def upsert_into_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create catalog table consumer_current from the snapshot, then upsert the increment into it."""
    base, inc = T.snapshot_and_increment(spark, data_dir)
    db = new_database(spark, "upserts")
    table = f"{db}.consumer_current"
    catalog.create_table_from(base, table, f"{shared_dir(spark)}/tables/{db}/consumer_current")
    return upsert_increment(spark, table, inc)


def snapshot_counts_by_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per partn_nbr of the next snapshot, and how many of them came from the increment."""
    base, inc = T.snapshot_and_increment(spark, data_dir)
    return winner_counts(base, inc, [T.HASH_KEY], T.VERSION, extra=["partn_nbr"])


# ------------------------------------------------- the building blocks, each run on the tables


def scan_parquet_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot read by path with every column."""
    return T.snapshot(spark, data_dir)


def prefix_columns_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot with every column prefixed ``df1_``."""
    return prefix_columns(T.snapshot(spark, data_dir), BASE_PREFIX)


def full_outer_join_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot and increment joined side by side on hash_key."""
    base, inc = T.snapshot_and_increment(spark, data_dir)
    return full_outer_join(base, inc, [T.HASH_KEY])


def merge_latest_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next snapshot on hash_key, the snapshot winning ties (not written)."""
    base, inc = T.snapshot_and_increment(spark, data_dir)
    return next_snapshot(base, inc)


def merge_latest_prefer_increment_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next snapshot on hash_key, the increment winning ties (not written)."""
    base, inc = T.snapshot_and_increment(spark, data_dir)
    return next_snapshot(base, inc, on_tie="increment")


def repartition_by_key_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot hash-partitioned on hash_key into 100 partitions."""
    return repartition_by_key(T.snapshot(spark, data_dir), [T.HASH_KEY], 100)


def cache_increment_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The increment, partitioned on hash_key and kept in executor storage while it is written as Parquet and as text, then released."""
    inc = T.increment(spark, data_dir)
    with cache_increment(repartition_by_key(inc, [T.HASH_KEY])) as kept:
        writers = {"rows": lambda path: kept.write.parquet(path), "text": lambda path: sink_text_rows(kept, path)}
        run = write_run(spark, new_work_dir(spark, "kept_increment"), None, writers, inputs=[inc])
    return spark.read.schema(inc.schema).parquet(f"{run}/rows")


def slice_columns_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot side of the side-by-side join, cut out by position."""
    base, inc = T.snapshot_and_increment(spark, data_dir)
    return slice_columns(full_outer_join(base, inc, [T.HASH_KEY]), 0, len(base.columns))


def conform_schema_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The increment conformed to the snapshot's layout."""
    return conform_increment_schema(spark, data_dir)


def with_composite_key_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot keyed by the JSON text of its natural-key parts."""
    return with_composite_key(T.snapshot(spark, data_dir), T.NATURAL_KEY, "nk_json")


def sink_text_rows_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The increment written as ``[v1,...]`` text lines to a new folder, read back."""
    path = new_work_dir(spark, "text_rows")
    sink_text_rows(T.increment(spark, data_dir), path)
    return spark.read.text(path)


def sink_parquet_snapshot_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next snapshot written to a run-stamped Parquet folder (default run_id), read back."""
    return compact_job(spark, data_dir)


def scan_table_as_view_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot saved as a catalog table, then read back through a session view."""
    db = new_database(spark, "views")
    T.snapshot(spark, data_dir).write.format("parquet").saveAsTable(f"{db}.consumer_base")
    view = f"{db}_consumer_base_view"
    catalog.scan_table_as_view(spark, f"{db}.consumer_base", view)
    return spark.sql(f"SELECT * FROM {view}")


def insert_into_table_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The increment appended to an empty catalog table with the snapshot's layout."""
    base, inc = T.snapshot_and_increment(spark, data_dir)
    db = new_database(spark, "inserts")
    table = f"{db}.consumer_copy"
    catalog.create_table_if_absent(spark, table, base.schema)
    catalog.insert_into_table(conform_schema(inc, base.schema, "increment"), table)
    return spark.table(table)
