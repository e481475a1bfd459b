"""Checks on what reached the warehouse: late loads, and revenue that a mart lost or counted twice."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def late_arrival_report(sales: DataFrame, loads: DataFrame, limit_hours: float = 24) -> DataFrame:
    """Arrivals per sale month, and how many came later than `limit_hours` after the sale.

    A sale's time is the earliest known for its id. Arrivals without one form a row of their own, and those
    without a load time are never late.
    """
    times = sales.groupBy("id_venda").agg(F.min("data_venda").alias("_sold"))
    hours = F.expr("CAST(CAST(carregado_em - _sold AS INTERVAL SECOND) AS DECIMAL(18,6))").cast("double") / 3600
    arrivals = loads.join(times, "id_venda", "left").withColumn("_hours", hours)
    late = F.when(F.col("_hours") > limit_hours, F.col("_hours"))
    return arrivals.groupBy(F.year("_sold").alias("ano_venda"), F.month("_sold").alias("mes_venda")).agg(
        F.count("*").alias("chegadas"), F.count(late).alias("atrasadas"), F.avg(late).alias("atraso_medio_horas"), F.max(late).alias("atraso_maximo_horas")
    )


def reconcile_mart_revenue(silver: DataFrame, marts: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Revenue of each mart, given with its revenue column, against silver sales; one row per mart."""

    def total(df: DataFrame, column: str) -> DataFrame:
        return df.agg(F.coalesce(F.sum(column), F.lit(0)).cast("decimal(38,2)").alias("_sum"))

    sums = [total(df, column).select(F.lit(name).alias("tabela"), F.col("_sum").alias("receita_mart")) for name, (df, column) in marts.items()]
    whole = total(silver, "receita_total").select(F.lit(list(marts)).alias("_marts"), F.col("_sum").alias("receita_silver"))
    compared = whole.select(F.explode("_marts").alias("tabela"), "receita_silver").join(reduce(DataFrame.unionByName, sums), "tabela")
    gap = (F.col("receita_mart") - F.col("receita_silver")).cast("decimal(38,2)")
    return compared.select("tabela", "receita_silver", "receita_mart", gap.alias("diferenca"), (gap == 0).alias("confere"))
