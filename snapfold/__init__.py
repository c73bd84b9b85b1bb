"""snapfold: change-data-capture snapshot compaction on Spark.

A full snapshot and an increment of changed rows are matched on a key; the
library produces a side-by-side reconciliation, the next snapshot (the later
row of every key), and the reports, feeds and catalog jobs that surround that
task. Every job is a DataFrame plan, so Spark distributes, optimises and
recovers it.
"""

__version__ = "0.1.0"

from snapfold.operators.columns import conform_schema, prefix_columns, slice_columns
from snapfold.operators.latest import latest_per_key
from snapfold.operators.merge import merge_latest, merge_latest_prefer_increment, pair_outcomes
from snapfold.operators.pairing import classify_presence, full_outer_join, pair_rows

__all__ = [
    "classify_presence",
    "conform_schema",
    "full_outer_join",
    "latest_per_key",
    "merge_latest",
    "merge_latest_prefer_increment",
    "pair_outcomes",
    "pair_rows",
    "prefix_columns",
    "slice_columns",
]
