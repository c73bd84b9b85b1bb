"""Find credentials in texts with Spark's own functions alone.

Three patterns find known forms: assignments to names like ``password``, access
keys that begin with ``AKIA``, and long hexadecimal strings. Other strings of 20
characters or more with a letter are tested for randomness, also right after an
equals sign, as in settings and URL queries:

* chi-squared: does every sign of the string's inferred encoding (digits, hex,
  base 32, base 36 or base 64) occur about equally often?
* runs: do signs from the alphabet's two halves alternate as chance has it?
* serial correlation: is a sign's place in the alphabet independent of the last one's?
* digits: if there is none, how often would a random string of this encoding and length lack them?

The least of the four p-values, times four, says how well a string passes for
random. Names, paths and other ordinary text fail. How low a p-value must be
to dismiss a string is set for each encoding and length class by the
Benjamini-Hochberg procedure over the whole corpus, so that at most the share
``fdr`` of the dismissed strings is random: short ones, which prove little,
need stronger evidence. What isn't dismissed is a secret of kind ``random``.

Null and empty texts have no secrets. Places count characters; ends are exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfold.sources.parquet import read_table

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# (kind, pattern, group that must have the least length, that length), in the order of equal starts. Runs of access
# keys and hexadecimal signs can't hide a longer one, so their least length is part of the pattern.
KNOWN = (("assign", ASSIGN, 2, 12), ("access", "AKIA[A-Z0-9]{14,}", 0, 18), ("hex", "[0-9a-f]{16,}", 0, 16))
CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}"
DIGITS, LOWER = "0123456789", "abcdefghijklmnopqrstuvwxyz"
ALPHABETS = (("hex", "^[0-9a-f]+$", DIGITS + "abcdef"), ("HEX", "^[0-9A-F]+$", DIGITS + "ABCDEF"), ("base32", "^[A-Z2-7]+=*$", LOWER.upper() + "234567"),
             ("base36", "^[0-9a-z]+$", DIGITS + LOWER), ("base64", "", LOWER.upper() + LOWER + DIGITS + "+/"))
SPAN = "array<struct<start:int,rank:int,end:int,kind:string>>"


def matches(text: Column, kind: str, rank: int, pattern: str, group: int, least: int) -> Column:
    """Spans of a pattern's leftmost matches, without those whose group is too short: texts between matches tell the places."""
    found = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))
    start = lambda acc, x: acc["at"] + F.length(x["gap"])
    step = lambda acc, x: F.struct(
        (start(acc, x) + F.coalesce(F.length(x["match"]), F.lit(0))).alias("at"),
        F.when(F.length(x["value"]) >= least, F.concat(acc["spans"], F.array(F.struct(
            start(acc, x).alias("start"), F.lit(rank).alias("rank"), (start(acc, x) + F.length(x["match"])).alias("end"), F.lit(kind).alias("kind"))))
        ).otherwise(acc["spans"]).alias("spans"))
    none = F.expr(f"CAST(array() AS {SPAN})")
    every = F.aggregate(found, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda acc: acc["spans"])
    return F.when(text.rlike(pattern), every).otherwise(none)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _tail(z: Column) -> Column:
    """The chance that a standard normal value exceeds z (logistic approximation)."""
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def encoding(value: Column) -> Column:
    name = F.lit("base64")
    for kind, pattern, _ in reversed(ALPHABETS[:-1]):
        name = F.when(value.rlike(pattern), kind).otherwise(name)
    return name


def randomness(value: Column) -> Column:
    """How well a string passes for random: four times the least p-value of the battery, at most 1."""
    alphabet = F.lit(ALPHABETS[-1][2])
    for kind, _, signs in ALPHABETS[:-1]:
        alphabet = F.when(encoding(value) == kind, signs).otherwise(alphabet)
    signs = F.split(F.translate(F.regexp_replace(value, "=+$", ""), "-_", "+/"), "")
    places = lambda of: F.transform(signs, lambda sign: F.position(sign, of))
    letters = lambda of: F.length(F.translate(of, DIGITS, "")) / F.length(of)
    no_digit = lambda of, place: F.when(value.rlike("[0-9]"), 1.0).otherwise(F.pow(letters(of), F.size(place)))
    return _with(alphabet, lambda of: _with(places(of), lambda place: _battery(place, F.length(of).cast("double"), no_digit(of, place))))


def _battery(place: Column, size: Column, no_digit: Column) -> Column:
    n = F.size(place).cast("double")
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, v: a + v)
    squares = total(F.transform(F.array_distinct(place), lambda p: F.pow(F.size(F.filter(place, lambda q: q == p)).cast("double"), F.lit(2.0))))
    uneven = (size * squares / n - n - (size - 1)) / F.sqrt(2 * (size - 1) * (n - 1) / n)
    after = F.slice(place, 2, F.size(place) - 1)
    before = F.slice(place, 1, F.size(place) - 1)
    high = total(F.transform(place, lambda p: (p * 2 > size).cast("double")))
    runs = 1 + total(F.zip_with(before, after, lambda p, q: ((p * 2 > size) != (q * 2 > size)).cast("double")))
    alternating = lambda both: (runs - both / n - 1) / F.sqrt(F.greatest(both * (both - n) / (n * n * (n - 1)), F.lit(0.01)))
    mean = total(F.transform(place, lambda p: p.cast("double"))) / n
    spread = lambda mean: F.greatest(total(F.transform(place, lambda p: (p - mean) * (p - mean))), F.lit(1e-9))
    serial = lambda mean: (total(F.zip_with(before, after, lambda p, q: (p - mean) * (q - mean))) / spread(mean) + 1 / n) * F.sqrt(n)
    return F.least(F.lit(1.0), 4 * F.least(no_digit, _tail(uneven), 2 * _tail(F.abs(_with(_with(high, lambda h: 2 * h * (n - h)), alternating))), 2 * _tail(F.abs(_with(mean, serial)))))


def _length_class(value: Column) -> Column:
    return F.floor(F.log2(F.length(value)) * 2).cast("int")


def dismissal_limits(docs: DataFrame, fdr: float = 0.05) -> dict[str, float]:
    """For each encoding and length class, the largest p-value that dismisses a string as ordinary text.

    Strings are counted by p-value in steps of a tenth of its logarithm, so the
    driver gets a bounded number of rows.
    """
    found = docs.select(F.explode(F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0))).alias("value")).filter(F.col("value").rlike("[A-Za-z]"))
    step = F.least(F.floor(-10 * F.log10(F.greatest(randomness(F.col("value")), F.lit(1e-30)))), F.lit(300)).cast("int")
    rows = found.groupBy(F.concat_ws(":", encoding(F.col("value")), _length_class(F.col("value"))).alias("group"), step.alias("step")).count().collect()
    limits = {}
    for group in {r.group for r in rows}:
        steps = sorted(((r.step, r["count"]) for r in rows if r.group == group), reverse=True)
        tests, smaller, limits[group] = sum(n for _, n in steps), 0, 0.0
        for k, n in steps:
            smaller += n
            if 10 ** (-k / 10) <= fdr * smaller / tests:
                limits[group] = 10 ** (-k / 10)
    return limits


def with_secrets(docs: DataFrame, name: str = "secrets", fdr: float = 0.05) -> DataFrame:
    """``docs`` and, in column ``name``, the spans (start, rank, end, kind) of every text's secrets, ordered by start and kind."""
    text = F.coalesce("text", F.lit(""))
    limits = dismissal_limits(docs, fdr)
    limit = F.create_map(*(F.lit(x) for pair in limits.items() for x in pair)) if limits else F.expr("map('', 0D)")
    tested = matches(text, "random", len(KNOWN), CANDIDATE, 0, 20)

    def random(span: Column) -> Column:
        value = F.substring(text, span["start"] + 1, span["end"] - span["start"])
        return _with(value, lambda v: v.rlike("[A-Za-z]") & (randomness(v) > F.coalesce(F.element_at(limit, F.concat_ws(":", encoding(v), _length_class(v))), F.lit(0.0))))

    spans = [matches(text, kind, rank, *rest) for rank, (kind, *rest) in enumerate(KNOWN)]
    return docs.withColumn(name, F.array_sort(F.concat(*spans, F.filter(tested, random))))


def redact(docs: DataFrame, mark: str = "[SECRET]", fdr: float = 0.05) -> DataFrame:
    """``docs`` with every secret in its text replaced by ``mark``; other texts and columns stay as they are."""
    name = "_secrets"
    while name in docs.columns:
        name += "_"
    text = F.col("text")
    start = F.struct(F.lit(0).alias("at"), F.expr("CAST(array() AS array<string>)").alias("parts"))
    step = lambda acc, s: F.struct(
        F.greatest(acc["at"], s["end"]).alias("at"),
        F.when(s["start"] < acc["at"], acc["parts"]).otherwise(F.concat(acc["parts"], F.array(F.substring(text, acc["at"] + 1, s["start"] - acc["at"]), F.lit(mark)))).alias("parts"))
    cut = F.aggregate(name, start, step, lambda acc: F.concat(F.array_join(acc["parts"], ""), F.substring(text, acc["at"] + 1, F.length(text))))
    return with_secrets(docs, name, fdr).withColumn("text", F.when(F.size(name) > 0, cut).otherwise(text)).drop(name)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's secrets: how many of each known form, a digest of these, and all spans."""
    found = with_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    known = F.filter("secrets", lambda s: s["rank"] < len(KNOWN))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *(count(kind) for kind, *_ in KNOWN), F.sha2(_listed(known), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))
