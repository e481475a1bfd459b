"""Row numbers for tables whose ids repeat or aren't numbers, and joins that spread frequent keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.plans.ranking import global_row_number
from vitrine.sources.storage import stored

FREQUENT = 10_000
SPREAD = 64


def numbered_texts(docs: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """doc_id and text of each row, with a number of its own in place of an id that repeats, is null or isn't a number.

    Numbers follow the order of doc_id (nulls first), then the table's. The second table names the id (`name`) of
    each number; it is None where the ids can stay as they are.
    """
    rows = docs.select("doc_id", "text")
    numbers = isinstance(docs.schema["doc_id"].dataType, T.IntegralType)
    if numbers and rows.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty():
        return rows.withColumn("doc_id", F.col("doc_id").cast("long")), None
    rows = stored(rows.withColumn("_row", F.monotonically_increasing_id()), "rows")
    names = stored(global_row_number(rows.select("doc_id", "_row"), [F.col("doc_id"), F.col("_row")], "doc").withColumnRenamed("doc_id", "name"), "row_names")
    return rows.drop("doc_id").join(names, "_row").select(F.col("doc").alias("doc_id"), "text"), names.select("doc", "name")


def named(found: DataFrame, names: DataFrame | None, *columns: str) -> DataFrame:
    """`found` with the ids that the numbers in `columns` stand for."""
    for column in columns if names is not None else ():
        by_number = names.select(F.col("doc").alias(column), F.col("name").alias("_name"))
        found = found.join(by_number, column).withColumn(column, F.col("_name")).drop("_name").select(*found.columns)
    return found


def join_spread(rows: DataFrame, keys: DataFrame, key: str, count: str) -> DataFrame:
    """Join `rows` with `keys`, which has each key once and how many rows have it, in `count`.

    A key that more than one in FREQUENT of these rows share is dealt over SPREAD tasks. There are fewer than
    FREQUENT such keys in any table, so every task can know them.
    """
    total = keys.agg(F.sum(count)).first()[0] or 0
    often = F.col(count) * FREQUENT > total
    known = F.broadcast(keys.where(often).select(key, F.lit(SPREAD).alias("_spread")))
    dealt = rows.join(known, key, "left").withColumn("_part", F.when(F.col("_spread").isNotNull(), F.pmod(F.xxhash64(*rows.columns), F.lit(SPREAD))).otherwise(0).cast("int"))
    parts = F.when(often, F.sequence(F.lit(0), F.lit(SPREAD - 1))).otherwise(F.array(F.lit(0)))
    return dealt.join(keys.withColumn("_part", F.explode(parts)), [key, "_part"]).drop("_part", "_spread", count)
