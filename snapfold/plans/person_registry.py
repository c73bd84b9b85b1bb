"""A stored registry of persons, brought up to date batch by batch instead of being rebuilt.

A batch can join persons, by new records and confirmed matches, or split one, when a
later verdict withdraws a match. Joining needs no old links: every stored person
takes part as a single node, named by its key. Only persons with a withdrawn match are
opened again and clustered from all their links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfold.functions.text import is_blank
from snapfold.operators.graph import connected_components
from snapfold.operators.joins import shuffled_apart
from snapfold.plans import tables as T
from snapfold.settings import ensure_checkpoint_dir, new_work_dir
from snapfold.sources import storage
from snapfold.sources.runs import is_complete, write_run

PERSONS, MEMBERS, VERDICTS = "persons", "members", "verdicts"
SCHEMAS = {
    PERSONS: "hash_key string, person_key string, person_size long, previous_person_key string",
    MEMBERS: "node string, cnsm_id long",
    VERDICTS: "a string, b string, match_flg int, reviewed_ts timestamp, review_id long",
}
BATCH_START = "2017-06-01T00:00:00Z"


def _latest(verdicts: DataFrame) -> DataFrame:
    """a, b and match_flg of the latest verdict on every pair."""
    return verdicts.groupBy("a", "b").agg(F.max_by("match_flg", F.struct("reviewed_ts", "review_id")).alias("match_flg"))


def _stars(members: DataFrame) -> DataFrame:
    """Links from each record to the smallest of its consumer id: n links for n records."""
    hubs = members.groupBy("cnsm_id").agg(F.min("node").alias("b"))
    return members.join(shuffled_apart(hubs), "cnsm_id").select(F.col("node").alias("a"), "b")


class PersonRegistry:
    """Persons under ``root``, one folder for each batch applied: ``<root>/<number>``.

    A batch's folder holds all persons after it, and the records and verdicts that the
    batch brought. It appears only when complete, so a stopped update can be run again.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def batches(self) -> list[int]:
        numbers = sorted(int(n) for n in storage.list_names(self.spark, self.root) if n.isdigit())
        return [n for n in numbers if is_complete(self.spark, f"{self.root}/{n}", tuple(SCHEMAS))]

    def _read(self, part: str, batches: list[int]) -> DataFrame:
        if not batches:
            return self.spark.createDataFrame([], SCHEMAS[part])
        return self.spark.read.schema(SCHEMAS[part]).parquet(*[f"{self.root}/{n}/{part}" for n in batches])

    def persons(self) -> DataFrame:
        """hash_key, person_key (its person's smallest hash_key), person_size, and previous_person_key from before the last batch."""
        return self._read(PERSONS, self.batches()[-1:])

    def update(self, records: DataFrame, reviews: DataFrame) -> DataFrame:
        """Apply a batch of records (hash_key, cnsm_id) and steward reviews; returns all persons after it.

        Blank and NULL keys are ignored. A NULL cnsm_id links nothing.
        """
        ensure_checkpoint_dir(self.spark)
        done, named = self.batches(), lambda c: F.col(c).isNotNull() & ~is_blank(F.col(c))
        members = records.select(F.col(T.HASH_KEY).alias("node"), "cnsm_id").filter(named("node")).distinct().checkpoint()
        verdicts = reviews.select(F.least("hash_key_a", "hash_key_b").alias("a"), F.greatest("hash_key_a", "hash_key_b").alias("b"), F.col("match_flg").cast("int"), "reviewed_ts", "review_id")
        alone = verdicts.select(F.explode(F.array("a", "b")).alias("node")).filter(named("node"))  # also where the other key is blank
        verdicts = verdicts.filter(named("a") & named("b")).checkpoint()
        old_members, old_verdicts = self._read(MEMBERS, done), self._read(VERDICTS, done)
        stored = self.persons().select(F.col(T.HASH_KEY).alias("node"), "person_key")

        judged = verdicts.select("a", "b").distinct()
        before = old_verdicts.join(judged, ["a", "b"], "left_semi")
        now = _latest(before.unionAll(verdicts)).checkpoint()
        withdrawn = _latest(before).filter("match_flg = 1").join(now.filter("match_flg <> 1"), ["a", "b"], "left_semi")
        opened = stored.join(withdrawn.select(F.col("a").alias("node")), "node", "left_semi").select("person_key").distinct()
        loose = stored.join(opened, "person_key", "left_semi").select("node").checkpoint()

        # Links of opened persons, all of them; of the others, those that the batch brings.
        inside = _stars(old_members.filter("cnsm_id IS NOT NULL").join(loose, "node", "left_semi"))
        settled = _latest(old_verdicts.join(loose.withColumnRenamed("node", "a"), "a", "left_semi")).join(judged, ["a", "b"], "left_anti")
        brought = members.filter("cnsm_id IS NOT NULL")
        met = old_members.join(shuffled_apart(brought.select("cnsm_id").distinct()), "cnsm_id", "left_semi").groupBy("cnsm_id").agg(F.min("node").alias("node"))
        links = inside.unionAll(settled.unionAll(now).filter("match_flg = 1").select("a", "b")).unionAll(_stars(brought.unionByName(met)))

        nodes = stored.select("node").unionAll(members.select("node")).unionAll(alone).distinct()
        names = nodes.join(stored, "node", "left").join(loose.withColumn("loose", F.lit(True)), "node", "left")
        names = names.select("node", F.when(F.col("loose"), F.col("node")).otherwise(F.coalesce("person_key", "node")).alias("name"), F.col("person_key").alias("previous")).checkpoint()
        for side in ("a", "b"):
            links = links.join(names.select(F.col("node").alias(side), F.col("name").alias(f"{side}_name")), side).drop(side)
        links = links.select(F.col("a_name").alias("a"), F.col("b_name").alias("b")).filter("a <> b").distinct().checkpoint()
        joined = connected_components(links.select(F.explode(F.array("a", "b")).alias("node")), links).withColumnRenamed("node", "name")
        found = names.join(joined, "name", "left").select("node", F.coalesce("component", "name").alias("person_key"), "previous").checkpoint()
        sizes = shuffled_apart(found.groupBy("person_key").agg(F.count("*").alias("person_size")))
        persons = found.join(sizes, "person_key").select(F.col("node").alias(T.HASH_KEY), "person_key", "person_size", F.col("previous").alias("previous_person_key"))

        parts = {PERSONS: persons, MEMBERS: members, VERDICTS: verdicts}
        write_run(self.spark, self.root, str(done[-1] + 1 if done else 1), {name: lambda path, df=df: df.write.parquet(path) for name, df in parts.items()}, inputs=[records, reviews])
        return self.persons()


def person_registry_update(spark: SparkSession, data_dir: str, batch_start: str = BATCH_START) -> DataFrame:
    """Persons after the increment and the reviews since ``batch_start``, with the person each record belonged to before."""
    base, inc = T.snapshot_and_increment(spark, data_dir)
    reviews, start = T.read_table(spark, data_dir, T.MATCH_REVIEWS), F.lit(batch_start).cast("timestamp")
    registry = PersonRegistry(spark, new_work_dir(spark, "persons"))
    registry.update(base, reviews.filter(F.col("reviewed_ts") < start))
    return registry.update(inc, reviews.filter(F.col("reviewed_ts") >= start))
