"""Copies of snapshot and increment for test systems, without personal data."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfold.functions.text import col
from snapfold.operators.masking import masked_id, masked_text
from snapfold.plans import tables as T
from snapfold.settings import new_work_dir
from snapfold.sources.runs import write_run

MASKED_TEXT = ("hash_key", "lgcy_src_id", "first_nm", "last_nm", "email_addr")
KEPT_IN_ADDRESS = ("st_cd",)


def masked(records: DataFrame, secret: str) -> DataFrame:
    """``records`` with stand-ins for names, keys and contact data; equal secrets give equal stand-ins.

    Birth dates keep their year, remarks go, and everything else stays, so a masked
    snapshot and increment compact to the masked result of the originals.
    """
    address = [F.col(f"addr.{f}") if f in KEPT_IN_ADDRESS else masked_text(F.col(f"addr.{f}"), f"addr.{f}", secret) for f in records.schema["addr"].dataType.names]
    address = F.struct(*[c.alias(f) for c, f in zip(address, records.schema["addr"].dataType.names, strict=True)])
    changed = {name: masked_text(col(name), name, secret) for name in MASKED_TEXT} | {
        "cnsm_id": masked_id(col("cnsm_id"), "cnsm_id", secret),
        "brth_dt": F.trunc("brth_dt", "year"),
        "addr": F.when(col("addr").isNotNull(), address),
        "phone_nbrs": F.transform("phone_nbrs", lambda number: masked_text(number, "phone_nbrs", secret)),
        "rmk_txt": F.lit(None).cast("string"),
    }
    return records.select(*[changed.get(c, col(c)).alias(c) for c in records.columns])


def write_masked(base: DataFrame, inc: DataFrame, root: str, secret: str, run_id: str | None = None) -> str:
    """Write both masked extracts, ``full`` and ``inc``, to one new run folder; returns the folder."""
    writers = {name: lambda path, df=df: masked(df, secret).write.parquet(path) for name, df in (("full", base), ("inc", inc))}
    return write_run(base.sparkSession, root, run_id, writers, inputs=[base, inc])


def masked_test_extracts(spark: SparkSession, data_dir: str, secret: str | None = None) -> DataFrame:
    """Snapshot and increment with stand-ins for personal data; without a ``secret`` a new one is drawn and forgotten."""
    base, inc = T.snapshot_and_increment(spark, data_dir)
    run = write_masked(base, inc, new_work_dir(spark, "masked_extracts"), secret or secrets.token_hex(32))
    full, part = (spark.read.parquet(f"{run}/{name}").select(F.lit(name).alias("extract"), "*") for name in ("full", "inc"))
    return full.unionAll(part)
