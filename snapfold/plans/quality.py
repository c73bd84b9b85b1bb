"""Key and data-quality reports on the snapshot, the increment and the raw extract.

Counting reports group on the key and let Spark combine rows map-side, so a
key repeated a billion times still reaches its reducer as one partial row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from snapfold.functions.keys import composite_key
from snapfold.functions.text import col, is_blank
from snapfold.operators.joins import broadcast_if_small
from snapfold.operators.latest import drop_exact_duplicates, latest_per_key
from snapfold.plans import tables as T

_SNAPSHOT_COLUMNS = (
    "hash_key", "partn_nbr", "cnsm_id", "src_cd", "lgcy_src_id", "cdc_ts", "first_nm", "last_nm",
    "brth_dt", "gdr_cd", "addr", "phone_nbrs", "email_addr", "mbr_sts_cd", "cov_eff_dt", "prem_amt", "rmk_txt",
)

# Reference SQL (DuckDB): repeated hash_keys of the snapshot.
DUPLICATE_KEYS_BASE_SQL = """
WITH n AS (SELECT hash_key, COUNT(*) AS row_count FROM consumer_base WHERE hash_key IS NOT NULL GROUP BY 1),
     d AS (SELECT hash_key, COUNT(*) AS distinct_rows FROM (SELECT DISTINCT * FROM consumer_base) GROUP BY 1)
SELECT hash_key, row_count, distinct_rows FROM n JOIN d USING (hash_key) WHERE row_count > 1
"""

# Reference SQL (DuckDB): repeated hash_keys of the increment, with their versions.
DUPLICATE_KEYS_INCREMENT_SQL = """
WITH n AS (SELECT hash_key, COUNT(*) AS row_count, COUNT(DISTINCT cdc_ts) AS distinct_versions
           FROM consumer_delta WHERE hash_key IS NOT NULL GROUP BY 1),
     d AS (SELECT hash_key, COUNT(*) AS distinct_rows FROM (SELECT DISTINCT * FROM consumer_delta) GROUP BY 1)
SELECT hash_key, row_count, distinct_rows, distinct_versions FROM n JOIN d USING (hash_key) WHERE row_count > 1
"""

# Reference SQL (DuckDB): rows without a usable hash_key in each table.
BLANK_OR_NULL_KEYS_SQL = """
SELECT 'consumer_base' AS table_name, COUNT(*) FILTER (WHERE hash_key IS NULL) AS null_keys,
       COUNT(*) FILTER (WHERE regexp_full_match(hash_key, '[\\x00-\\x20]*')) AS blank_keys, COUNT(*) AS total_rows
FROM consumer_base
UNION ALL
SELECT 'consumer_delta', COUNT(*) FILTER (WHERE hash_key IS NULL),
       COUNT(*) FILTER (WHERE regexp_full_match(hash_key, '[\\x00-\\x20]*')), COUNT(*)
FROM consumer_delta
UNION ALL
SELECT 'consumer_landing', COUNT(*) FILTER (WHERE hash_key IS NULL),
       COUNT(*) FILTER (WHERE regexp_full_match(hash_key, '[\\x00-\\x20]*')), COUNT(*)
FROM consumer_landing
"""

# Reference SQL (DuckDB): hash_keys standing for several natural keys.
NATURAL_KEY_CONFLICTS_SQL = """
WITH u AS (SELECT hash_key, partn_nbr, cnsm_id, src_cd, lgcy_src_id FROM consumer_base
           UNION ALL SELECT hash_key, partn_nbr, cnsm_id, src_cd, lgcy_src_id FROM consumer_delta)
SELECT hash_key, COUNT(DISTINCT (partn_nbr, cnsm_id, src_cd, lgcy_src_id)) AS natural_key_count,
       COUNT(*) AS row_count
FROM u WHERE hash_key IS NOT NULL GROUP BY hash_key
HAVING COUNT(DISTINCT (partn_nbr, cnsm_id, src_cd, lgcy_src_id)) > 1
"""

# Reference SQL (DuckDB): the JSON natural key of every snapshot row.
NATURAL_KEY_JSON_SQL = """
SELECT hash_key, partn_nbr, cnsm_id, src_cd, lgcy_src_id,
       CAST(to_json([CAST(partn_nbr AS VARCHAR), CAST(cnsm_id AS VARCHAR), src_cd, lgcy_src_id]) AS VARCHAR) AS nk_json
FROM consumer_base
"""

# Reference SQL (DuckDB): the legacy concatenated natural key of every snapshot row.
NATURAL_KEY_CONCAT_SQL = """
SELECT hash_key, partn_nbr, cnsm_id, src_cd, lgcy_src_id,
       CAST(partn_nbr AS VARCHAR) || CAST(cnsm_id AS VARCHAR) || src_cd || lgcy_src_id AS nk_concat
FROM consumer_base
"""

# Reference SQL (DuckDB): distinct whole rows of the increment.
DROP_EXACT_DUPLICATES_SQL = "SELECT DISTINCT * FROM consumer_delta"

# Reference SQL (DuckDB): null and distinct profile of every snapshot column.
SNAPSHOT_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT {i + 1} AS column_position, '{c}' AS column_name, COUNT(*) - COUNT({c}) AS null_count, "
    f"COUNT({c}) AS non_null_count, COUNT(DISTINCT {c}) AS distinct_count FROM consumer_base"
    for i, c in enumerate(_SNAPSHOT_COLUMNS)
)

# Reference SQL (DuckDB): consumers with records from two or more sources.
CROSS_SOURCE_CONSUMERS_SQL = """
SELECT cnsm_id, COUNT(DISTINCT src_cd) AS source_count, COUNT(DISTINCT hash_key) AS record_count,
       list_sort(list(DISTINCT src_cd)) AS sources
FROM consumer_base GROUP BY cnsm_id HAVING COUNT(DISTINCT src_cd) >= 2
"""


def duplicate_key_report(df: DataFrame, with_versions: bool = False) -> DataFrame:
    """hash_keys held by two or more rows, with their row and distinct-row counts."""
    whole_row = F.struct(*[col(c) for c in df.columns])
    aggs = [F.count(F.lit(1)).alias("row_count"), F.count_distinct(whole_row).alias("distinct_rows")]
    if with_versions:
        aggs.append(F.count_distinct(col(T.VERSION)).alias("distinct_versions"))
    keyed = df.filter(col(T.HASH_KEY).isNotNull())
    # Keys alone are counted first; whole rows are compared only for those that repeat.
    repeated = keyed.groupBy(T.HASH_KEY).count().filter("count > 1").select(T.HASH_KEY)
    return keyed.join(broadcast_if_small(repeated), T.HASH_KEY, "left_semi").groupBy(T.HASH_KEY).agg(*aggs)


def duplicate_keys_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot hash_keys that occur more than once, with row and distinct-row counts."""
    return duplicate_key_report(T.snapshot(spark, data_dir))


def duplicate_keys_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Increment hash_keys that occur more than once, with row, distinct-row and version counts."""
    return duplicate_key_report(T.increment(spark, data_dir), with_versions=True)


def key_usability(df: DataFrame, name: str) -> DataFrame:
    """One row: how many rows of ``df`` have a NULL, a blank, or any hash_key."""
    key = col(T.HASH_KEY)
    return df.agg(
        F.lit(name).alias("table_name"),
        F.count_if(key.isNull()).alias("null_keys"),
        F.count_if(F.coalesce(is_blank(key), F.lit(False))).alias("blank_keys"),
        F.count(F.lit(1)).alias("total_rows"),
    )


def blank_or_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows without a usable hash_key in the snapshot, the increment and the raw extract."""
    return (
        key_usability(T.snapshot(spark, data_dir), T.SNAPSHOT)
        .unionAll(key_usability(T.increment(spark, data_dir), T.INCREMENT))
        .unionAll(key_usability(T.landing(spark, data_dir), T.LANDING))
    )


def natural_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """hash_keys that stand for two or more natural keys across snapshot and increment."""
    base, inc = T.snapshot_and_increment(spark, data_dir)
    cols = [T.HASH_KEY, *T.NATURAL_KEY]
    both = base.select(*cols).unionAll(inc.select(*cols)).filter(col(T.HASH_KEY).isNotNull())
    report = both.groupBy(T.HASH_KEY).agg(
        F.count_distinct(F.struct(*[col(c) for c in T.NATURAL_KEY])).alias("natural_key_count"),
        F.count(F.lit(1)).alias("row_count"),
    )
    return report.filter(F.col("natural_key_count") >= 2)


def natural_key_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every snapshot row keyed by the JSON array text of its natural-key parts."""
    base = T.snapshot(spark, data_dir)
    return base.select(T.HASH_KEY, *T.NATURAL_KEY, composite_key(T.NATURAL_KEY, "json").alias("nk_json"))


def natural_key_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every snapshot row keyed the legacy way: natural-key parts glued without a separator."""
    base = T.snapshot(spark, data_dir)
    return base.select(T.HASH_KEY, *T.NATURAL_KEY, composite_key(T.NATURAL_KEY, "concat").alias("nk_concat"))


def dedupe_increment_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The increment reduced to its latest row per hash_key (NULL versions earliest)."""
    return latest_per_key(T.increment(spark, data_dir), [T.HASH_KEY], [col(T.VERSION)])


def drop_exact_duplicates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The increment without verbatim repeated rows."""
    return drop_exact_duplicates(T.increment(spark, data_dir))


def column_profile(df: DataFrame) -> DataFrame:
    """Per top-level column: position, NULL count, non-NULL count and exact distinct count."""
    names = df.columns
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, c in enumerate(names):
        aggs += [F.count(col(c)).alias(f"nn{i}"), F.count_distinct(col(c)).alias(f"d{i}")]
    wide = df.agg(*aggs)
    rows = ", ".join(
        f"{i + 1}, '{c.replace(chr(39), chr(39) * 2)}', n - nn{i}, nn{i}, d{i}" for i, c in enumerate(names)
    )
    return wide.select(
        F.expr(
            f"stack({len(names)}, {rows}) AS (column_position, column_name, null_count, non_null_count, distinct_count)"
        )
    ).select(
        F.col("column_position").cast("int"), "column_name", "null_count", "non_null_count", "distinct_count"
    )


def snapshot_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL and distinct-value profile of every top-level snapshot column."""
    return column_profile(T.snapshot(spark, data_dir))


def schema_drift(spark: SparkSession, left: StructType, right: StructType) -> DataFrame:
    """Column-by-column comparison of two schemas (base versus landing), names compared exactly."""
    lt = {f.name: f.dataType.simpleString() for f in left.fields}
    rt = {f.name: f.dataType.simpleString() for f in right.fields}
    names = list(lt) + [n for n in rt if n not in lt]
    rows = []
    for n in names:
        a, b = lt.get(n), rt.get(n)
        status = "both" if a and b else ("base_only" if a else "landing_only")
        rows.append((n, a, b, status, bool(a is not None and a == b)))
    schema = StructType([
        StructField("column_name", StringType(), False),
        StructField("base_type", StringType(), True),
        StructField("landing_type", StringType(), True),
        StructField("status", StringType(), False),
        StructField("type_matches", BooleanType(), False),
    ])
    return spark.createDataFrame(rows, schema)


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw extract's columns against the snapshot's: presence and type of each."""
    return schema_drift(spark, T.snapshot(spark, data_dir).schema, T.landing(spark, data_dir).schema)


def stratified_snapshot_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 20170601) -> DataFrame:
    """Every snapshot row kept independently with probability ``fraction``; repeatable by seed.

    Independent Bernoulli draws give every source system its proportional
    share, within binomial error, without counting or collecting anything.
    """
    return T.snapshot(spark, data_dir).sample(withReplacement=False, fraction=fraction, seed=seed)


def cross_source_consumers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consumers whose snapshot records come from two or more source systems."""
    base = T.snapshot(spark, data_dir)
    per = base.groupBy("cnsm_id").agg(
        F.count_distinct("src_cd").alias("source_count"),
        F.count_distinct(T.HASH_KEY).alias("record_count"),
        F.array_sort(F.collect_set("src_cd")).alias("sources"),
    )
    return per.filter(F.col("source_count") >= 2)


