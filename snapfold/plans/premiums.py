"""Premium postings: catalog copies with two-place amounts, restarts, audits, orphans."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType, TimestampType

from snapfold.functions.text import col
from snapfold.operators.history import with_max_before
from snapfold.operators.joins import shuffled_apart
from snapfold.plans import tables as T
from snapfold.settings import new_database
from snapfold.sources import catalog

COPY_TABLE = "premium_txn_copy"
AMOUNTS = ("prem_amt", "adj_amt")
TWO_PLACES = DecimalType(12, 2)

# Layout of the two-place copy of premium postings.
COPY_SCHEMA = StructType([
    StructField("txn_id", LongType(), True),
    StructField("cnsm_id", LongType(), True),
    StructField("src_cd", StringType(), True),
    StructField("txn_ts", TimestampType(), True),
    StructField("txn_typ_cd", StringType(), True),
    StructField("prem_amt", TWO_PLACES, True),
    StructField("adj_amt", TWO_PLACES, True),
    StructField("memo_txt", StringType(), True),
])

# Reference SQL (DuckDB): the two-place copy of every posting.
CATALOG_TABLE_COPY_SQL = """
SELECT txn_id, cnsm_id, src_cd, txn_ts, txn_typ_cd,
       CAST(round(prem_amt, 2) AS DECIMAL(12,2)) AS prem_amt,
       CAST(round(adj_amt, 2) AS DECIMAL(12,2)) AS adj_amt, memo_txt
FROM premium_txn
"""

# Reference SQL (DuckDB): every posting with the record version current at its time.
POSTINGS_WITH_RECORD_VERSION_SQL = """
SELECT p.txn_id, p.cnsm_id, p.src_cd, p.txn_ts, p.txn_typ_cd, p.prem_amt, c.change_seq, c.hash_key, c.cdc_ts, c.mbr_sts_cd
FROM (SELECT DISTINCT ON (txn_id) * FROM premium_txn) p
LEFT JOIN consumer_changes c ON c.cnsm_id = p.cnsm_id AND c.src_cd = p.src_cd AND c.cdc_ts <= p.txn_ts
QUALIFY row_number() OVER (PARTITION BY p.txn_id ORDER BY c.cdc_ts DESC NULLS LAST, c.change_seq DESC) = 1
"""

# Reference SQL (DuckDB): amounts that lose digits in the two-place copy.
PREMIUM_ROUNDING_AUDIT_SQL = """
SELECT txn_id, 'prem_amt' AS column_name, prem_amt AS original_amt,
       CAST(round(prem_amt, 2) AS DECIMAL(12,2)) AS rounded_amt
FROM premium_txn WHERE prem_amt IS NOT NULL AND prem_amt <> round(prem_amt, 2)
UNION ALL
SELECT txn_id, 'adj_amt', adj_amt, CAST(round(adj_amt, 2) AS DECIMAL(12,2))
FROM premium_txn WHERE adj_amt IS NOT NULL AND adj_amt <> round(adj_amt, 2)
"""

# Reference SQL (DuckDB): postings whose consumer is in neither snapshot nor increment.
ORPHAN_PREMIUM_POSTINGS_SQL = """
SELECT * FROM premium_txn p
WHERE NOT EXISTS (SELECT 1 FROM consumer_base b WHERE b.cnsm_id = p.cnsm_id)
  AND NOT EXISTS (SELECT 1 FROM consumer_delta d WHERE d.cnsm_id = p.cnsm_id)
"""


def copy_postings(spark: SparkSession, postings: DataFrame, table: str, view: str) -> DataFrame:
    """Expose ``postings`` as session view ``view`` and append it to ``table`` with two-place amounts.

    The table is created empty if absent. Columns bind by position after
    their names and order are checked; an amount that does not fit fails the
    job before anything is appended.
    """
    catalog.register_view(postings, view)
    catalog.create_table_if_absent(spark, table, COPY_SCHEMA)
    catalog.insert_into_table(spark.table(view), table)
    return spark.table(table)


def copy_postings_once(
    spark: SparkSession,
    postings: DataFrame,
    table: str,
    view: str,
    run_id: str,
    interrupt: Callable[[str], None] | None = None,
) -> bool:
    """As :func:`copy_postings`, but restartable: run ``run_id`` is appended at most once."""
    catalog.register_view(postings, view)
    catalog.create_table_if_absent(spark, table, COPY_SCHEMA)
    return catalog.append_once(spark.table(view), table, run_id, interrupt=interrupt)


def catalog_table_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Premium postings appended to a new catalog table premium_txn_copy with two-place amounts."""
    db = new_database(spark, "premiums")
    return copy_postings(spark, T.read_table(spark, data_dir, T.PREMIUM_TXN), f"{db}.{COPY_TABLE}", f"{db}_postings")


def catalog_copy_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The copy stopped after its append but before recording it, then run again with the same id.

    The restart recognises the landed append and does not repeat it; a
    further start of the completed run appends nothing either.
    """
    db = new_database(spark, "premiums")
    table, view, run_id = f"{db}.{COPY_TABLE}", f"{db}_postings", "restart"
    postings = T.read_table(spark, data_dir, T.PREMIUM_TXN)

    def stop(step: str) -> None:
        if step == "appended":
            raise InterruptedError(step)

    try:
        copy_postings_once(spark, postings, table, view, run_id, interrupt=stop)
    except InterruptedError:
        pass
    copy_postings_once(spark, postings, table, view, run_id)
    copy_postings_once(spark, postings, table, view, run_id)
    spark.catalog.refreshTable(table)
    return spark.table(table)


def premium_rounding_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amounts with digits beyond the second decimal place, and the two-place value they become."""
    postings = T.read_table(spark, data_dir, T.PREMIUM_TXN)
    parts = []
    for name in AMOUNTS:
        amount = col(name)
        parts.append(
            postings.filter(amount.isNotNull() & (amount != F.round(amount, 2))).select(
                "txn_id",
                F.lit(name).alias("column_name"),
                amount.alias("original_amt"),
                F.round(amount, 2).try_cast(TWO_PLACES).alias("rounded_amt"),
            )
        )
    return parts[0].unionAll(parts[1])


def orphan_premium_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings whose cnsm_id appears in neither the snapshot nor the increment."""
    postings = T.read_table(spark, data_dir, T.PREMIUM_TXN)
    base, inc = T.snapshot_and_increment(spark, data_dir)
    known = base.select("cnsm_id").unionAll(inc.select("cnsm_id")).filter(col("cnsm_id").isNotNull()).distinct()
    return postings.join(shuffled_apart(known), "cnsm_id", "left_anti").select(*[col(c) for c in postings.columns])


def with_record_version(postings: DataFrame, changes: DataFrame) -> DataFrame:
    """Each posting with the latest change of its consumer and source at or before its time (NULLs if none).

    Postings and changes form one timeline per consumer and source, along which
    the latest version is carried forward in chunks of time, so neither a busy
    consumer nor a long history is joined pair by pair.
    """
    of = F.when(col("cnsm_id").isNotNull() & col("src_cd").isNotNull(), F.struct("cnsm_id", "src_cd")).alias("of")
    version = F.struct(col(T.VERSION), col(T.CHANGE_ID), col(T.HASH_KEY), col("mbr_sts_cd"))
    columns = ("txn_id", "cnsm_id", "src_cd", "txn_ts", "txn_typ_cd", "prem_amt")
    made = changes.select(of, col(T.VERSION).alias("at"), F.struct(F.lit(0).alias("kind"), col(T.CHANGE_ID).alias("id")).alias("event"),
                          version.alias("version")).filter("of IS NOT NULL AND at IS NOT NULL")
    posted = postings.select(of, col("txn_ts").alias("at"), F.struct(F.lit(1).alias("kind"), col("txn_id").alias("id")).alias("event"),
                             F.struct(*columns).alias("posting"))
    timeline = made.unionByName(posted, allowMissingColumns=True)
    found = with_max_before(timeline, "of", ["at", "event"], "version", "current", distinct_on="event")
    return found.filter("event.kind = 1").select("posting.*", *[F.col(f"current.{c}") for c in (T.CHANGE_ID, T.HASH_KEY, T.VERSION, "mbr_sts_cd")])


def postings_with_record_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every premium posting with the version of the consumer's record that was current when it was posted."""
    return with_record_version(T.read_table(spark, data_dir, T.PREMIUM_TXN), T.changes(spark, data_dir))
