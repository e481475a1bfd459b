"""Ranks and top-k lists that never send a whole table, or one hot group, to a single task.

`Window.orderBy(...)` without `partitionBy` gathers every row into one partition, and a
window partitioned by a hot key (a category holding a third of the catalogue, a month
holding a third of the sales) does the same for that key. The helpers here rank at any
size instead:

* `global_row_number` sorts with Spark's range-partitioned sort, which samples the whole
  key (ties included) so partitions stay balanced even when one value repeats a lot. Each
  row's position inside its partition comes from `monotonically_increasing_id`, and the
  partition offsets from a table with one row per partition. The sorted rows are
  checkpointed to the session's shared checkpoint folder first, so ids and partition
  boundaries are fixed before they are counted and joined.
* `rank_within_groups` gives SQL `rank()` per group from the global row number: a value's
  rank is the row number of its first occurrence minus the start of its group.
* `top_k_with_ties` keeps the rows whose rank within a group is at most k in two
  passes: first within salted sub-groups, then over the few survivors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.sources.storage import shared_root

_LOCAL_BITS = 33
_LOCAL_MASK = (1 << _LOCAL_BITS) - 1


def _sorted_with_ids(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    shared_root(df.sparkSession)  # makes sure a checkpoint folder is configured
    return (
        df.orderBy(*order)
        .withColumn("_rid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )


def global_row_number(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Add `name`: 1..N in the given total order, as bigint.

    The order should be total (end with a unique key) when the caller needs a
    reproducible numbering; ties otherwise take consecutive numbers in any order.
    """
    ordered = _sorted_with_ids(df, order)
    block = F.shiftright(F.col("_rid"), _LOCAL_BITS)
    local = F.col("_rid").bitwiseAND(F.lit(_LOCAL_MASK))
    sizes = ordered.groupBy(block.alias("_blk")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition of the sorted data, so this window is small whatever the data size.
    before = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_blk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (
        ordered.withColumn("_blk", block)
        .join(F.broadcast(offsets), "_blk")
        .withColumn(name, (F.col("_off") + local + 1).cast("bigint"))
        .drop("_blk", "_off", "_rid")
    )


def rank_within_groups(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    descending: bool,
    name: str,
    dense: bool = False,
) -> DataFrame:
    """Add `name`: SQL rank (or dense_rank) of `value` within each group, nulls last.

    Works on the distinct (group, value) pairs with their multiplicities, so a group with
    many equal values costs one row per value, and never windows over a whole group.
    """
    keyed = df.withColumn("_v", F.col(value))
    counts = keyed.groupBy(*groups, "_v").agg(F.count(F.lit(1)).alias("_m"))
    v_order = F.col("_v").desc_nulls_last() if descending else F.col("_v").asc_nulls_last()
    order = [F.col(g).asc_nulls_first() for g in groups] + [v_order]
    numbered = global_row_number(counts, order, "_pos")
    if dense:
        # Distinct values are consecutive rows, so the dense rank is the position within the group.
        ranked_values = numbered.withColumn("_r", F.col("_pos"))
        if groups:
            starts = numbered.groupBy(*groups).agg(F.min("_pos").alias("_start"))
            ranked_values = _join_null_safe(numbered, starts, groups).withColumn("_r", F.col("_pos") - F.col("_start") + 1)
    else:
        # rank = 1 + rows before the value's first row in its group, counting multiplicities.
        weighted = _running_weight(numbered, groups, "_pos", "_m")
        ranked_values = weighted.withColumn("_r", F.col("_before") + 1)
    ranked_values = ranked_values.select(*groups, "_v", F.col("_r").cast("bigint").alias(name))
    return _join_null_safe(keyed, ranked_values, list(groups) + ["_v"]).drop("_v")


def _running_weight(numbered: DataFrame, groups: Sequence[str], pos: str, weight: str) -> DataFrame:
    """Add `_before`: sum of `weight` over earlier rows of the same group, by `pos`.

    Rows are distinct (group, value) pairs. The per-group prefix sums run over a table
    partitioned by blocks of consecutive positions, so no single group lands in one task.
    """
    block_size = 1 << 16
    blocked = numbered.withColumn("_b", F.floor(F.col(pos) / block_size))
    # Prefix within each block.
    in_block = Window.partitionBy(*groups, "_b").orderBy(pos).rowsBetween(Window.unboundedPreceding, -1)
    blocked = blocked.withColumn("_in", F.coalesce(F.sum(weight).over(in_block), F.lit(0)))
    # Totals of earlier blocks of the same group: one row per (group, block).
    totals = blocked.groupBy(*groups, "_b").agg(F.sum(weight).alias("_tot"))
    earlier = Window.partitionBy(*groups).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("_prev", F.coalesce(F.sum("_tot").over(earlier), F.lit(0))).drop("_tot")
    return (
        _join_null_safe(blocked, totals, list(groups) + ["_b"])
        .withColumn("_before", F.col("_in") + F.col("_prev"))
        .drop("_b", "_in", "_prev")
    )


def _join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on keys where null equals null; keeps one copy of each key column."""
    r = right.select(*[F.col(k).alias(f"_rk_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(r[f"_rk_{k}"])
        cond = term if cond is None else cond & term
    return left.join(r, cond, "inner").drop(*[f"_rk_{k}" for k in keys])


def top_k_with_ties(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    k: int,
    name: str,
    salt_key: str,
    salt_buckets: int = 64,
) -> DataFrame:
    """Rows whose rank (1 + rows with strictly larger `value` in the group) is at most k.

    Null values are left out. First each group is split into `salt_buckets` sub-groups by a
    hash of `salt_key` and ranked there; only rows ranked at most k inside their sub-group
    can rank at most k in the group, so the second, exact ranking runs on at most about
    k * salt_buckets rows per group.
    """
    present = df.where(F.col(value).isNotNull()).withColumn(
        "_salt", F.pmod(F.xxhash64(F.col(salt_key)), F.lit(salt_buckets))
    )
    local = Window.partitionBy(*groups, "_salt").orderBy(F.col(value).desc())
    survivors = present.withColumn("_lr", F.rank().over(local)).where(F.col("_lr") <= k).drop("_lr", "_salt")
    final = Window.partitionBy(*groups).orderBy(F.col(value).desc())
    return survivors.withColumn(name, F.rank().over(final).cast("int")).where(F.col(name) <= k)
