"""Find consumer ids of one person with match weights learned from the records alone.

The model is that of Fellegi and Sunter (1969): an attribute's agreement speaks
for a match by the ratio of m, how often it agrees within a person, to u, how often it
agrees by chance. u is counted on random pairs. m and the number of matches come from
expectation-maximisation over the counted agreement patterns of candidate pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from snapfold.functions.text import blank_to_null
from snapfold.plans import tables as T
from snapfold.settings import ensure_checkpoint_dir, new_work_dir
from snapfold.sources.runs import sink_parquet_snapshot

ATTRIBUTES = ("first", "last", "birth", "gender", "zip", "email", "phone")
LEVELS = 3  # 0 differs, 1 nearly agrees, 2 agrees; NULL where a side lacks the attribute


def people(records: DataFrame) -> DataFrame:
    """One row for each consumer id and spelling of its name and birth date, with its blocking keys."""
    found = records.groupBy("cnsm_id", F.lower(blank_to_null("first_nm")).alias("first"), F.lower(blank_to_null("last_nm")).alias("last"), F.col("brth_dt").alias("birth")).agg(
        F.max(F.when(F.col("gdr_cd") != "U", F.col("gdr_cd"))).alias("gender"), F.max(blank_to_null(F.col("addr.zip_cd"))).alias("zip"),
        F.max(F.lower(blank_to_null("email_addr"))).alias("email"), F.max(F.when(F.size("phone_nbrs") > 0, F.col("phone_nbrs"))).alias("phone"))
    year, month, day = F.year("birth"), F.month("birth"), F.dayofmonth("birth")
    return found.withColumn("keys", F.array(*[
        _key("first", "birth"), _key("last", "birth"), _key("first", "last", year, month), _key("first", "last", year, day), _key("first", "last", month, day)]))


def _key(*parts: Column | str) -> Column:
    columns = [F.col(p) if isinstance(p, str) else p for p in parts]
    whole = columns[0].isNotNull()
    for c in columns[1:]:
        whole = whole & c.isNotNull()
    return F.when(whole, F.xxhash64(*columns))


def _agreement(pairs: DataFrame) -> DataFrame:
    """cnsm_id_a, cnsm_id_b and each attribute's level of agreement, from pairs of structs a and b."""
    a, b = (lambda name: F.col(f"a.{name}")), (lambda name: F.col(f"b.{name}"))
    both = lambda name: a(name).isNotNull() & b(name).isNotNull()
    near = {
        "first": F.levenshtein(a("first"), b("first"), 1) >= 0,
        "last": F.levenshtein(a("last"), b("last"), 1) >= 0,
        "birth": sum((part(a("birth")) == part(b("birth"))).cast("int") for part in (F.year, F.month, F.dayofmonth)) == 2,
    }
    same = {name: a(name) == b(name) for name in ATTRIBUTES} | {"phone": F.arrays_overlap(a("phone"), b("phone"))}
    levels = [F.when(both(n), F.when(same[n], 2).when(near.get(n, F.lit(False)), 1).otherwise(0)).alias(n) for n in ATTRIBUTES]
    return pairs.select(F.least(a("cnsm_id"), b("cnsm_id")).alias("cnsm_id_a"), F.greatest(a("cnsm_id"), b("cnsm_id")).alias("cnsm_id_b"), *levels)


def _met(rows: DataFrame, key: str) -> DataFrame:
    """Pairs (a, b) of different consumers with an equal key."""
    a, b = (rows.select(key, F.struct("cnsm_id", *ATTRIBUTES, "keys").alias(side), *([F.col("place")] if side == "a" else [])) for side in "ab")
    return a.join(b, key).filter("a.cnsm_id < b.cnsm_id")


def candidates(persons: DataFrame) -> DataFrame:
    """Pairs that agree in a name and the birth date, or in both names and two parts of the date; each once."""
    keyed = persons.select("*", F.posexplode("keys").alias("place", "key")).filter("key IS NOT NULL")
    first = F.expr("array_position(zip_with(a.keys, b.keys, (x, y) -> x = y), true) = place + 1")
    return _agreement(_met(keyed, "key").filter(first))


def random_pairs(persons: DataFrame, count: int) -> DataFrame:
    """About as many pairs as there are persons, met in buckets that only chance fills."""
    bucket = F.pmod(F.xxhash64(F.lit("meet"), "cnsm_id"), F.lit(max(1, count // 2)))
    return _agreement(_met(persons.withColumn("place", F.lit(0)).withColumn("bucket", bucket), "bucket"))


def _patterns(pairs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The distinct agreement patterns (-1: missing) and how many pairs have each; at most 4**7 rows."""
    rows = pairs.groupBy(*ATTRIBUTES).count().collect()
    levels = np.array([[-1 if v is None else v for v in r[:-1]] for r in rows], int).reshape(-1, len(ATTRIBUTES))
    return levels, np.array([r[-1] for r in rows], float)


def _rates(levels: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """How often each attribute reaches each level, among pairs that have it; never quite 0."""
    counts = np.array([[weight[levels[:, k] == v].sum() for v in range(LEVELS)] for k in range(len(ATTRIBUTES))]) + 0.5
    return counts / counts.sum(1, keepdims=True)


def learned_weights(pairs: DataFrame, by_chance: DataFrame, persons: int, rounds: int = 200) -> tuple[list[Row], float]:
    """Each attribute's m, u and weight (log2 of m / u) by level, and the log2 odds that any two persons match."""
    u = _rates(*_patterns(by_chance))
    levels, count = _patterns(pairs)
    of = lambda rates: np.prod([np.where(levels[:, k] < 0, 1.0, rates[k][levels[:, k]]) for k in range(len(ATTRIBUTES))], axis=0)
    total = max(1.0, persons * (persons - 1) / 2)
    chance, matches = total * of(u), max(1.0, count.sum() / 2)
    m = np.tile([0.05, 0.05, 0.9], (len(ATTRIBUTES), 1))
    for _ in range(rounds):
        expected = matches * of(m)
        share = count * expected / (expected + chance)
        matches, m = max(share.sum(), 0.5), _rates(levels, share)
    rows = [Row(attribute=a, level=v, m=float(m[k, v]), u=float(u[k, v]), weight=float(np.log2(m[k, v] / u[k, v]))) for k, a in enumerate(ATTRIBUTES) for v in range(LEVELS)]
    return rows, float(np.log2(matches / total))


def scored(pairs: DataFrame, weights: Sequence[Row], prior: float) -> DataFrame:
    """match_prob of every pair of consumer ids, by its best spelling."""
    score = F.lit(prior)
    for w in weights:
        score = score + F.when(F.col(w.attribute) == w.level, w.weight).otherwise(0.0)
    return pairs.groupBy("cnsm_id_a", "cnsm_id_b").agg(F.max(1 / (1 + F.pow(F.lit(2.0), -score))).alias("match_prob"))


def match_persons(records: DataFrame, root: str) -> DataFrame:
    """Pairs of consumer ids that may be one person, with their probability; the weights go to a run folder in ``root``."""
    spark = records.sparkSession
    ensure_checkpoint_dir(spark)
    persons = people(records).checkpoint()
    count = persons.count()
    pairs = candidates(persons).checkpoint()
    weights, prior = learned_weights(pairs, random_pairs(persons, count), count)
    sink_parquet_snapshot(spark.createDataFrame(weights).coalesce(1), root, None, inputs=[records])
    return scored(pairs, weights, prior)


def unlabelled_person_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consumer ids that belong to the same person, with weights learned without steward verdicts."""
    return match_persons(T.snapshot(spark, data_dir), new_work_dir(spark, "match_weights"))
