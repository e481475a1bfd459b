"""Several distinct counts per group in little memory.

Spark answers several `count_distinct` in one aggregation by copying each row once per count, and every copy's entry
carries the keys, all counted columns and all other measures. Here each column is counted by an aggregation of
its own, whose entries hold the keys and one value, and the results, one row per group, are joined.

Of a column whose values hardly ever repeat, such as a sale's id, it is enough to count all values and to take off
the repetitions. `repeated` finds the rows with repeated values once, for any number of groupings.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.sources.storage import stored

TASK_ROWS = 500_000
KNOWN_VALUES = 4_000_000  # so many repeated values can be sent to every task


def repeated(rows: DataFrame, column: str) -> DataFrame:
    """The rows whose value in `column` occurs more than once; null is no value."""
    often = stored(rows.where(F.col(column).isNotNull()).groupBy(column).count().where("count > 1").select(column), "repeated_values")
    return stored(rows.join(F.broadcast(often) if often.count() <= KNOWN_VALUES else often, column, "left_semi"), "repeated_rows")


def group_with_distinct(
    rows: DataFrame,
    keys: Sequence[str],
    measures: Sequence[Column],
    distinct: dict[str, str],
    expected: int | None = None,
    repeats: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """`rows` grouped by `keys`, null among them, with `measures` and, under each name in `distinct`, its column's distinct values.

    With the number of rows `expected`, the values of a large table are dealt out before they are counted, about TASK_ROWS
    to a task, so that a task's memory does not grow with the table even if hardly any value repeats.

    `repeats` has, for some of the counted columns, what `repeated` finds in these rows; only those are then compared.
    """
    repeats = repeats or {}
    found = rows.groupBy(*keys).agg(*measures, *[F.count(column).alias(name) for name, column in distinct.items() if column in repeats])
    tasks = math.ceil((expected or 0) / TASK_ROWS)
    for name, column in distinct.items():
        if column in repeats:
            again = (F.count(column) - F.count_distinct(column)).alias("_again")
            found = _joined(found, repeats[column], keys, again, "left").withColumn(name, F.col(name) - F.coalesce("_again", F.lit(0))).drop("_again")
            continue
        values = rows
        if tasks > rows.sparkSession.sparkContext.defaultParallelism:
            values = rows.select(*keys, column).repartition(tasks, *keys, column)
        found = _joined(found, values, keys, F.count_distinct(column).alias(name), "inner")
    return found


def _joined(found: DataFrame, values: DataFrame, keys: Sequence[str], count: Column, how: str) -> DataFrame:
    """`found` with a count over `values` for each of its groups."""
    counted = values.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(count)
    match = F.lit(True)
    for k in keys:
        match = match & F.col(k).eqNullSafe(F.col(f"_{k}"))
    return found.join(counted, match, how).drop(*[f"_{k}" for k in keys])
