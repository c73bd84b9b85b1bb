"""Consumer identity: surviving records, duplicate persons, fuzzy names, clusters, match scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfold.functions.text import col, is_blank, normalize_name
from snapfold.operators.graph import connected_components
from snapfold.operators.joins import broadcast_if_small
from snapfold.operators.latest import latest_per_key
from snapfold.operators.similarity import similar_pairs, trigrams
from snapfold.plans import tables as T
from snapfold.settings import ensure_checkpoint_dir

NAME_SIMILARITY = 0.6

# Reference SQL (DuckDB): the surviving record of every consumer.
GOLDEN_CONSUMER_RECORD_SQL = """
SELECT * EXCLUDE (rn, active_flg) FROM (
  SELECT b.*, s.trust_rank, s.src_nm, s.active_flg,
         row_number() OVER (PARTITION BY b.cnsm_id
                            ORDER BY s.active_flg DESC, s.trust_rank, b.cdc_ts DESC NULLS LAST, b.hash_key) AS rn
  FROM consumer_base b JOIN source_systems s ON b.src_cd = s.src_cd)
WHERE rn = 1
"""

# Reference SQL (DuckDB): consumer pairs sharing normalized names and birth date.
DUPLICATE_PERSON_CANDIDATES_SQL = r"""
WITH r AS (
  SELECT DISTINCT cnsm_id,
         lower(regexp_replace(first_nm, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS f,
         lower(regexp_replace(last_nm, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS l, brth_dt
  FROM consumer_base WHERE first_nm IS NOT NULL AND last_nm IS NOT NULL AND brth_dt IS NOT NULL)
SELECT a.cnsm_id AS cnsm_id_a, b.cnsm_id AS cnsm_id_b, a.f AS first_nm_norm, a.l AS last_nm_norm, a.brth_dt
FROM r a JOIN r b ON a.f = b.f AND a.l = b.l AND a.brth_dt = b.brth_dt AND a.cnsm_id < b.cnsm_id
"""

# Reference SQL (DuckDB): brute-force similar-name pairs per birth date.
FUZZY_NAME_MATCHES_SQL = r"""
WITH r AS (
  SELECT DISTINCT cnsm_id, brth_dt,
         lower(regexp_replace(first_nm, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) || ' ' ||
         lower(regexp_replace(last_nm, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS nm
  FROM consumer_base WHERE first_nm IS NOT NULL AND last_nm IS NOT NULL AND brth_dt IS NOT NULL),
g AS (SELECT cnsm_id, brth_dt, nm,
             list_distinct(list_transform(range(1, length(nm) - 1), lambda i: substring(nm, i, 3))) AS grams
      FROM r WHERE length(nm) >= 3),
p AS (SELECT a.cnsm_id AS cnsm_id_a, b.cnsm_id AS cnsm_id_b,
             len(list_intersect(a.grams, b.grams)) AS i,
             len(list_distinct(list_concat(a.grams, b.grams))) AS u
      FROM g a JOIN g b ON a.brth_dt = b.brth_dt AND a.cnsm_id < b.cnsm_id AND a.nm <> b.nm)
SELECT cnsm_id_a, cnsm_id_b, max(i / u) AS similarity FROM p WHERE i * 5 >= u * 3 GROUP BY 1, 2
"""


def survivors(records: DataFrame, systems: DataFrame) -> DataFrame:
    """One record per consumer from its most trusted source system.

    Candidates are records of active source systems, or of any listed system
    when a consumer has none active. The survivor has the smallest
    trust_rank, then the latest cdc_ts (NULL earliest), then the smallest
    hash_key. Adds trust_rank and src_nm. The source dimension is broadcast
    after its size is checked.
    """
    dims = broadcast_if_small(systems.select("src_cd", "trust_rank", "src_nm", "active_flg"))
    cands = records.join(dims, "src_cd")
    row = F.struct(*[col(c) for c in records.columns], col("trust_rank"), col("src_nm"))
    rank = F.struct(
        (~col("active_flg")).alias("inactive"),
        col("trust_rank"),
        col(T.VERSION).isNull().alias("no_version"),
        (-F.unix_micros(col(T.VERSION))).alias("age"),
        col(T.HASH_KEY),
    )
    best = cands.groupBy("cnsm_id").agg(F.min_by(row, rank).alias("best"))
    return best.select(*[F.col(f"best.`{c}`").alias(c) for c in [*records.columns, "trust_rank", "src_nm"]])


def golden_consumer_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """One surviving snapshot record per consumer, from its most trusted active source system."""
    return survivors(T.snapshot(spark, data_dir), T.read_table(spark, data_dir, T.SOURCE_SYSTEMS))


def duplicate_person_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of different consumer ids sharing normalized first and last name and birth date."""
    base = T.snapshot(spark, data_dir)
    people = base.select(
        "cnsm_id",
        normalize_name("first_nm").alias("first_nm_norm"),
        normalize_name("last_nm").alias("last_nm_norm"),
        "brth_dt",
    ).dropna(subset=["first_nm_norm", "last_nm_norm", "brth_dt"]).distinct()
    a, b = people.alias("a"), people.alias("b")
    on = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("first_nm_norm", "last_nm_norm", "brth_dt")]
    return a.join(b, on).filter(F.col("a.cnsm_id") < F.col("b.cnsm_id")).select(
        F.col("a.cnsm_id").alias("cnsm_id_a"),
        F.col("b.cnsm_id").alias("cnsm_id_b"),
        F.col("a.first_nm_norm"),
        F.col("a.last_nm_norm"),
        F.col("a.brth_dt"),
    )


def full_names(records: DataFrame) -> DataFrame:
    """Distinct (cnsm_id, brth_dt, normalized 'first last') of records with all three present."""
    return records.filter(
        col("first_nm").isNotNull() & col("last_nm").isNotNull() & col("brth_dt").isNotNull()
    ).select(
        "cnsm_id", "brth_dt",
        F.concat(normalize_name("first_nm"), F.lit(" "), normalize_name("last_nm")).alias("full_nm"),
    ).distinct()


def fuzzy_name_matches(spark: SparkSession, data_dir: str, threshold: float = NAME_SIMILARITY) -> DataFrame:
    """Consumer pairs born the same day whose full names differ but have 3-gram Jaccard >= threshold."""
    names = full_names(T.snapshot(spark, data_dir))
    # Names are compared once, however many consumers share them.
    pairs = similar_pairs(names.select("brth_dt", "full_nm").distinct(), "brth_dt", "full_nm", "full_nm", threshold)
    for side in ("a", "b"):
        owners = names.select("brth_dt", F.col("full_nm").alias(f"full_nm_{side}"), F.col("cnsm_id").alias(side))
        pairs = pairs.join(owners, ["brth_dt", f"full_nm_{side}"])
    return pairs.filter("a <> b").groupBy(F.least("a", "b").alias("cnsm_id_a"), F.greatest("a", "b").alias("cnsm_id_b")).agg(
        F.max("similarity").alias("similarity"))


def latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Per unordered record pair (hash_key_a < hash_key_b), its latest review by (reviewed_ts, review_id)."""
    a, b = col("hash_key_a"), col("hash_key_b")
    keyed = reviews.select(
        F.least(a, b).alias("hash_key_a"), F.greatest(a, b).alias("hash_key_b"), "match_flg", "review_id",
        "reviewed_ts",
    )
    last = keyed.groupBy("hash_key_a", "hash_key_b").agg(
        F.max_by(F.struct("match_flg", "review_id"), F.struct("reviewed_ts", "review_id")).alias("last")
    )
    return last.select("hash_key_a", "hash_key_b", F.col("last.match_flg").alias("match_flg"),
                       F.col("last.review_id").alias("review_id"))


def identity_clusters(records: DataFrame, reviews: DataFrame) -> DataFrame:
    """Records linked by shared consumer id and confirmed matches, clustered transitively.

    Nodes: non-blank snapshot hash_keys and every reviewed hash_key. Records of
    one consumer are linked as a star around the consumer's smallest key, so
    a consumer with n records adds n edges, not n^2.
    """
    key = col(T.HASH_KEY)
    reviewed = reviews.select(F.col("hash_key_a").alias("node")).unionAll(reviews.select(F.col("hash_key_b").alias("node")))
    snapshot_nodes = records.filter(key.isNotNull() & ~is_blank(key)).select(key.alias("node"))
    nodes = snapshot_nodes.unionAll(reviewed).distinct()
    members = records.select(key.alias("node"), "cnsm_id").filter(col("cnsm_id").isNotNull()).join(nodes, "node", "left_semi")
    hubs = members.groupBy("cnsm_id").agg(F.min("node").alias("hub"))
    consumer_edges = members.join(hubs, "cnsm_id").select(F.col("node").alias("a"), F.col("hub").alias("b"))
    verdicts = latest_verdicts(reviews).filter(col("match_flg") == 1)
    match_edges = verdicts.select(F.col("hash_key_a").alias("a"), F.col("hash_key_b").alias("b"))
    labels = connected_components(nodes, consumer_edges.unionAll(match_edges))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("hash_key"), F.col("component").alias("cluster_key"), "cluster_size"
    )


def identity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot records clustered into persons via consumer ids and confirmed steward matches."""
    return identity_clusters(T.snapshot(spark, data_dir), T.read_table(spark, data_dir, T.MATCH_REVIEWS))


# ------------------------------------------------------------------ match scoring

FEATURES = (
    "same_birth", "first_sim", "last_sim", "full_sim", "same_first", "same_last", "same_email",
    "same_zip", "same_gender", "same_consumer", "same_source", "shared_phone",
)


def record_attributes(base: DataFrame, inc: DataFrame) -> DataFrame:
    """One attribute row per hash_key: from the snapshot if it holds the key, else the increment."""
    cols = ["hash_key", "cnsm_id", "src_cd", "first_nm", "last_nm", "brth_dt", "gdr_cd", "addr", "phone_nbrs",
            "email_addr", T.VERSION]
    both = base.select(*cols, F.lit(1).alias("prio")).unionAll(inc.select(*cols, F.lit(0).alias("prio")))
    return latest_per_key(both, [T.HASH_KEY], [col("prio"), col(T.VERSION)]).drop("prio")


def pair_features(pairs: DataFrame, attributes: DataFrame) -> DataFrame:
    """Comparison features of two records (NULL-safe; a missing record gives zeros)."""
    a = attributes.select(*[F.col(c).alias(f"a_{c}") for c in attributes.columns])
    b = attributes.select(*[F.col(c).alias(f"b_{c}") for c in attributes.columns])
    joined = pairs.join(a, pairs.hash_key_a == a.a_hash_key, "left").join(b, pairs.hash_key_b == b.b_hash_key, "left")

    def same(x: str) -> F.Column:
        return F.coalesce((F.col(f"a_{x}") == F.col(f"b_{x}")).cast("double"), F.lit(0.0))

    def sim(x: F.Column, y: F.Column) -> F.Column:
        gx, gy = trigrams(x), trigrams(y)
        union = F.size(F.array_union(gx, gy))
        return F.coalesce(
            F.when(union > 0, F.size(F.array_intersect(gx, gy)).cast("double") / union.cast("double")), F.lit(0.0)
        )

    fa, fb = normalize_name("a_first_nm"), normalize_name("b_first_nm")
    la, lb = normalize_name("a_last_nm"), normalize_name("b_last_nm")
    feats = {
        "same_birth": same("brth_dt"),
        "first_sim": sim(fa, fb),
        "last_sim": sim(la, lb),
        "full_sim": sim(F.concat_ws(" ", fa, la), F.concat_ws(" ", fb, lb)),
        "same_first": F.coalesce((fa == fb).cast("double"), F.lit(0.0)),
        "same_last": F.coalesce((la == lb).cast("double"), F.lit(0.0)),
        "same_email": F.coalesce((F.lower("a_email_addr") == F.lower("b_email_addr")).cast("double"), F.lit(0.0)),
        "same_zip": F.coalesce((F.col("a_addr.zip_cd") == F.col("b_addr.zip_cd")).cast("double"), F.lit(0.0)),
        "same_gender": same("gdr_cd"),
        "same_consumer": same("cnsm_id"),
        "same_source": same("src_cd"),
        "shared_phone": F.coalesce(F.arrays_overlap("a_phone_nbrs", "b_phone_nbrs").cast("double"), F.lit(0.0)),
    }
    return joined.select(*pairs.columns, *[v.alias(k) for k, v in feats.items()])


def score_pairs(labelled: DataFrame, held_out: str = "held_out") -> DataFrame:
    """Fit a logistic regression on the pairs not held out and score every pair.

    Training and scoring run on Spark ML, so the data never leaves the
    executors; adds ``match_prob``, the fitted probability of a match.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    model = Pipeline(stages=[
        assembler,
        LogisticRegression(featuresCol="features", labelCol="label_d", regParam=0.01, maxIter=100),
    ]).fit(labelled.filter(~col(held_out)).withColumn("label_d", col("label").cast("double")))
    scored = model.transform(labelled.withColumn("label_d", col("label").cast("double")))
    return scored.withColumn("match_prob", vector_to_array("probability")[1])


def match_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match probability of every reviewed record pair, learnt from steward verdicts.

    Labels are each pair's latest verdict; pairs whose latest review_id is a
    multiple of 5 are held out of training, to measure the model honestly.
    """
    base, inc = T.snapshot_and_increment(spark, data_dir)
    verdicts = latest_verdicts(T.read_table(spark, data_dir, T.MATCH_REVIEWS)).select(
        "hash_key_a", "hash_key_b", col("match_flg").alias("label"),
        (col("review_id") % 5 == 0).alias("held_out"),
    )
    ensure_checkpoint_dir(spark)
    reviewed = verdicts.select(F.explode(F.array("hash_key_a", "hash_key_b")).alias(T.HASH_KEY)).distinct()
    attributes = record_attributes(*(df.join(reviewed, T.HASH_KEY, "left_semi") for df in (base, inc)))
    scored = score_pairs(pair_features(verdicts, attributes).checkpoint())  # read by fitting and by scoring
    return scored.select("hash_key_a", "hash_key_b", "match_prob", col("label").cast("int"), "held_out")
