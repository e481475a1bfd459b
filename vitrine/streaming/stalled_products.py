"""Alerts for products that stop selling, kept right by late sales.

What is stored of a product is not its sales but the stretches of time in which it kept selling. Late sales
lengthen, split off or join such stretches, so the alerts follow from all stretches stored so far, in whatever
order, and however often, the sales arrived. The number of stretches is bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitrine.plans.tables import StoredTable
from vitrine.plans.upsert import COMPACT_AFTER
from vitrine.streaming.sales_streams import batch_name, sales_stream

SILENCE_DAYS = 60


def _joined(stretches: DataFrame, days: int) -> DataFrame:
    """Stretches (id_produto, de, ate) of each product, those at most `days` times 24 hours apart made one."""
    in_time = Window.partitionBy("id_produto").orderBy("de", "ate")
    reached = F.max("ate").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    starts = reached.isNull() | (F.col("de") > reached + F.expr(f"interval {days * 24} hours"))
    numbered = stretches.withColumn("_novo", starts.cast("int")).withColumn("_n", F.sum("_novo").over(in_time.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("id_produto", "_n").agg(F.min("de").alias("de"), F.max("ate").alias("ate")).drop("_n")


def selling_stretches(sales: DataFrame, days: int = SILENCE_DAYS) -> DataFrame:
    """Stretches in which each product sold without a silence; first by day, so that a best-seller is few rows."""
    sold = sales.where("data_venda is not null and id_produto is not null and quantidade > 0")
    daily = sold.groupBy("id_produto", F.to_date("data_venda").alias("_dia")).agg(F.min("data_venda").alias("de"), F.max("data_venda").alias("ate"))
    return _joined(daily.drop("_dia"), days)


def watch_products(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    days: int = SILENCE_DAYS,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the selling stretches of all products in folder `target` as sale files land; `days` is at least 1."""

    def store(batch: DataFrame, batch_id: int) -> None:
        table = StoredTable(batch.sparkSession, target)
        table.add(selling_stretches(batch, days), batch_name(batch, batch_id))
        parts = table.parts()
        if len(parts) > COMPACT_AFTER:
            table.merge(_joined(table.read(parts).select("id_produto", "de", "ate"), days), parts)

    return (
        sales_stream(spark, landing, max_files_per_trigger)
        .writeStream.foreachBatch(store)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def stalled_products(spark: SparkSession, target: str, days: int = SILENCE_DAYS) -> DataFrame:
    """Every silence of more than `days` times 24 hours so far: id_produto, parado_desde, retomado_em.

    A silence that still lasts, measured against the latest sale of any product, has a null in retomado_em.
    """
    stretches = _joined(StoredTable(spark, target).read().select("id_produto", "de", "ate"), days)
    latest = F.lit(stretches.agg(F.max("ate").cast("string")).first()[0]).cast("timestamp_ntz")
    following = stretches.withColumn("retomado_em", F.lead("de").over(Window.partitionBy("id_produto").orderBy("de")))
    silent = F.col("retomado_em").isNotNull() | (latest > F.col("ate") + F.expr(f"interval {days * 24} hours"))
    return following.where(silent).select("id_produto", F.col("ate").alias("parado_desde"), "retomado_em")
