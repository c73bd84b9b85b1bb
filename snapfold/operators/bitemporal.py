"""History in two times: from when to when a change held, as it was known at any time.

A change ends where the next one of its record begins, by version. Which one is
next depends on when one looks: a late change moves the end of the one before
it. So each change has one row for every end that was ever known for it.

Read backwards by version, a record's changes need one stack: of those read so far,
only a change that was known before all nearer ones can be an end that is
seen from further back. Each change takes from the stack the ends that were known later than itself, so
the work is linear, and there are at most two rows per change.

A record that changes very often is cut into chunks of version time. A chunk
starts with the few changes of later chunks that can be seen from it, which are
found from each chunk's own first-known changes. They are more than a handful only
if whole chunks arrived in reverse order.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapfold.functions.text import col
from snapfold.operators.history import CHUNK, HOUR_MICROS, time_chunk

AHEAD, VERSION, KNOWN = "__snapfold_ahead", "__snapfold_version", "__snapfold_known"
_TIMES = ("valid_from", "valid_to", "known_from", "known_to")


def _seen_from_before(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each chunk, the changes of later chunks that an earlier one can end with. Rows come by key, latest version first."""
    stack, key, chunk = [], None, None
    for batch in batches:
        names = batch.schema.names
        columns = [batch.column(name).to_pylist() for name in names]
        of_key, of_chunk, of_known = (columns[names.index(name)] for name in (names[0], CHUNK, KNOWN))
        out = []
        for row in range(batch.num_rows):
            if of_key[row] != key:
                stack, key, chunk = [], of_key[row], None
            if of_chunk[row] != chunk:
                chunk = of_chunk[row]
                out += [(*values[:1], chunk, *values[2:]) for values in stack]
            while stack and stack[-1][-1] >= of_known[row]:
                stack.pop()
            stack.append(tuple(column[row] for column in columns))
        yield pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in zip(zip(*out, strict=True) if out else [[]] * len(names), batch.schema, strict=True)], names)


def _known_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each change and end. Rows come by key and chunk, latest version first."""
    stack, group = [], None
    for batch in batches:
        rows, ends = [], []
        key, chunk, version, known, ahead = (batch.column(i).to_pylist() for i in (0, *map(batch.schema.get_field_index, (CHUNK, VERSION, KNOWN, AHEAD))))
        for row, (k, c, begins, since, passive) in enumerate(zip(key, chunk, version, known, ahead, strict=True)):
            if (k, c) != group:
                stack, group = [], (k, c)
            found, until = [], None
            while stack and stack[-1][0] > since:  # known later than this change: an end from then on
                seen, end = stack.pop()
                if found and found[-1][0] == end:
                    found[-1] = (end, seen, found[-1][2])
                else:
                    found.append((end, seen, until))
                until = seen
            end = stack[-1][1] if stack else None
            if found and found[-1][0] == end:
                found[-1] = (end, since, found[-1][2])
            else:
                found.append((end, since, until))
            if stack and stack[-1][0] == since:
                stack.pop()
            stack.append((since, begins))
            if not passive:
                ends += [(begins, *times) for times in found if times[0] != begins]
                rows += [row] * (len(ends) - len(rows))
        times = zip(*ends, strict=True) if ends else [[]] * 4
        kept = batch.take(pa.array(rows, pa.int64()))
        yield pa.RecordBatch.from_arrays([*kept.columns, *(pa.array(t, pa.int64()) for t in times)], [*batch.schema.names, *_TIMES])


def known_history(changes: DataFrame, key: str, version: str, change_id: str, loaded: str, chunk_micros: int = HOUR_MICROS) -> DataFrame:
    """``changes`` with valid_from, valid_to, known_from and known_to, a row for each change and end that was known for it.

    ``changes`` are ordered by ``version``, then ``change_id``, and known from
    ``loaded`` on; none of these may be NULL. Copies with the same ``change_id`` count once. An open end
    or span is NULL. Changes that a later change of the same version replaced from the start don't appear for that time.
    """
    given = changes.columns
    rows = changes.select(col(key), *[col(c) for c in given if c != key]).withColumn(CHUNK, time_chunk(col(version), chunk_micros))
    rows = rows.dropDuplicates([key, CHUNK, change_id])
    rows = rows.withColumns({VERSION: F.unix_micros(col(version)), KNOWN: F.unix_micros(col(loaded))})
    narrow = rows.select(col(key), CHUNK, VERSION, col(change_id), KNOWN)
    before = Window.partitionBy(col(key), CHUNK).orderBy(VERSION, col(change_id)).rowsBetween(Window.unboundedPreceding, -1)
    first_known = narrow.withColumn("least", F.min(KNOWN).over(before)).filter(F.col("least").isNull() | (F.col("least") > F.col(KNOWN))).drop("least")
    by_key = first_known.repartition(col(key)).sortWithinPartitions(col(key), F.desc(VERSION), col(change_id).desc())
    schema = ", ".join(f"`{name}` {kind}" for name, kind in narrow.dtypes)
    ahead = by_key.mapInArrow(_seen_from_before, schema).withColumn(AHEAD, F.lit(True))
    both = rows.withColumn(AHEAD, F.lit(False)).unionByName(ahead, allowMissingColumns=True)
    in_order = both.repartition(col(key), F.col(CHUNK)).sortWithinPartitions(col(key), CHUNK, F.desc(VERSION), col(change_id).desc())
    schema = ", ".join([*(f"`{name}` {kind}" for name, kind in in_order.dtypes), *(f"{name} long" for name in _TIMES)])
    found = in_order.mapInArrow(_known_ends, schema)
    return found.select(*[col(c) for c in given], *[F.timestamp_micros(F.col(name)).alias(name) for name in _TIMES])
