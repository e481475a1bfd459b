"""Erase the personal data of customers who have long been inactive, and keep their sales in the revenue.

The steps are ordered so that a run stopped at any point can be repeated. First the customers' own rows
are blanked, except for the id and the time of their last activity; from then on these rows alone tell who is to go. Then
their ids leave the sales and the change feed, the blanked rows are deleted, silver and gold are rebuilt, and the
replaced copies of all tables, which still hold the data, are deleted.
"""

from __future__ import annotations

import warnings
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.operators.dimensions import ARRIVAL, with_arrival
from vitrine.plans.tables import PART, list_folders
from vitrine.plans.warehouse import LAYERS, Warehouse, refresh_warehouse

FEED = "clientes_alteracoes"

ERASURE_SCHEMA = T.StructType(
    [
        T.StructField("tabela", T.StringType()),
        T.StructField("linhas_antes", T.LongType()),
        T.StructField("linhas_apagadas", T.LongType()),
        T.StructField("linhas_anonimizadas", T.LongType()),
    ]
)


def inactive_customers(customers: DataFrame, sales: DataFrame, days: int = 730) -> DataFrame:
    """Customers whose last activity lies more than `days` before the latest sale: id_cliente, ultima_atividade.

    A sale or a registration is an activity. Customers without any dated one are not among them, nor are ids that only
    sales have; without dated sales nobody is.
    """
    latest = sales.agg(F.max("data_venda")).first()[0]
    limit = F.lit(str(latest - timedelta(days=days)) if latest else None).cast("timestamp_ntz")
    times = customers.select("id_cliente", F.col("data_cadastro").alias("em"), F.lit(True).alias("cadastrado"))
    times = times.unionByName(sales.select("id_cliente", F.col("data_venda").alias("em"), F.lit(False).alias("cadastrado")))
    last = times.groupBy("id_cliente").agg(F.max("em").alias("ultima_atividade"), F.max("cadastrado").alias("cadastrado"))
    return last.where(F.col("cadastrado") & F.col("id_cliente").isNotNull() & (F.col("ultima_atividade") < limit)).drop("cadastrado")


def erase_inactive_customers(warehouse: Warehouse, days: int = 730, vip=10000, top_tier=5000) -> DataFrame:
    """Erase customers inactive for `days` from every table of the warehouse; one report row per raw table.

    Their rows in `clientes` and in the change feed, if the warehouse has one, are deleted; their sales stay
    without a customer id. Rows keep their order, which tells later versions from earlier ones. Run it while no load
    or reader is at work, as replaced copies go at once. Copies that other sessions wrote are not
    deleted: a warning tells how many are left, and `copies_left` names them.
    """
    warehouse.create()

    def rows(name: str) -> DataFrame:
        return with_arrival(warehouse.stored("raw", name).read()).drop(PART)

    def rewrite(name: str, changed: DataFrame) -> None:
        warehouse.write(changed.orderBy(ARRIVAL).drop(ARRIVAL), "raw", name)

    customers, sales = rows("clientes"), rows("vendas")
    feeds = [FEED] if warehouse.stored("raw", FEED).exists() else []
    tables = ["vendas", *feeds, "clientes"]
    before = {name: rows(name).count() for name in tables}
    unnamed = sales.where("id_cliente IS NULL").count()
    gone = inactive_customers(customers, sales, days).persist()
    try:
        gone.count()  # now its size is known, and a short list goes to the sales, not the sales to it
        blank = {c: F.when(F.col("ultima_atividade").isNull(), F.col(c)) for c in customers.columns if c not in ("id_cliente", "data_cadastro", ARRIVAL)}
        blank["data_cadastro"] = F.coalesce("ultima_atividade", "data_cadastro")
        rewrite("clientes", customers.join(gone, "id_cliente", "left").withColumns(blank).select(customers.columns))
        kept_id = F.when(F.col("ultima_atividade").isNull(), F.col("id_cliente"))
        rewrite("vendas", sales.join(gone, "id_cliente", "left").withColumn("id_cliente", kept_id).select(sales.columns))
        for name in feeds:
            feed = rows(name)
            rewrite(name, feed.join(gone, "id_cliente", "left_anti").select(feed.columns))
        rewrite("clientes", customers.join(gone, "id_cliente", "left_anti").select(customers.columns))
    finally:
        gone.unpersist()

    refresh_warehouse(warehouse, vip, top_tier)
    for layer, name in _stored_tables(warehouse):
        warehouse.stored(layer, name).expire(0, now=float("inf"))
    if left := copies_left(warehouse):
        warnings.warn(f"{len(left)} copies written by other sessions may still hold erased customers", stacklevel=2)
    anonymous = warehouse.table("raw", "vendas").where("id_cliente IS NULL").count() - unnamed
    report = [(name, before[name], before[name] - warehouse.table("raw", name).count(), anonymous if name == "vendas" else 0) for name in tables]
    return warehouse.spark.createDataFrame(report, ERASURE_SCHEMA)


def _stored_tables(warehouse: Warehouse) -> list[tuple[str, str]]:
    return [(layer, name) for layer in LAYERS for name in list_folders(warehouse.spark, warehouse.folder(layer))]


def copies_left(warehouse: Warehouse) -> list[str]:
    """Folders of all replaced copies that are still on storage."""
    return [folder for layer, name in _stored_tables(warehouse) for folder in warehouse.stored(layer, name).hidden_parts(now=float("inf"))]
