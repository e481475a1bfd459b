"""Alerts for competitor prices below the list price, raised as observations land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitrine.plans.upsert import current_rows, upsert_latest
from vitrine.schemas import COMPETITOR_PRICES
from vitrine.streaming.sales_streams import batch_name

OBSERVATION = ("id_produto", "nome_concorrente", "data_coleta", "preco_concorrente")
ALERT_COLUMNS = (*OBSERVATION, "preco_atual", "diferenca_percentual")


def undercuts(observations: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Observations strictly below the product's list price; `catalogue` has one row per product id."""
    prices = catalogue.where("preco_atual is not null").select("id_produto", "preco_atual")
    theirs = F.col("preco_concorrente").cast("double")
    gap = F.when(theirs != 0, (F.col("preco_atual") - F.col("preco_concorrente")).cast("double") / theirs * 100)
    below = observations.join(prices, "id_produto").where("preco_concorrente < preco_atual")
    return below.select(*OBSERVATION, "preco_atual", gap.alias("diferenca_percentual"))


def undercut_alerts(
    spark: SparkSession,
    landing: str,
    catalogue: DataFrame,
    target: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep one alert per distinct undercutting observation in folder `target`.

    Alerts are merged by all four columns of the observation, so a re-sent copy, however late, and a batch
    replayed after a stop raise no second alert.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        alerts = undercuts(batch, catalogue).withColumns({"_chave": F.struct(*OBSERVATION), "_lote": F.lit(batch_id).cast("bigint")})
        upsert_latest(batch.sparkSession, target, alerts, "_chave", [*ALERT_COLUMNS, "_chave"], "_lote", batch_name(batch, batch_id))

    reader = spark.readStream.schema(COMPETITOR_PRICES).option("pathGlobFilter", "*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return (
        reader.parquet(landing)
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def alerts(spark: SparkSession, target: str) -> DataFrame:
    """The alerts stored so far."""
    return current_rows(spark, target, "_chave", ALERT_COLUMNS, "_lote")
