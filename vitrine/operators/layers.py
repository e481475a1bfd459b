"""Bronze and silver layers: narrow projections that keep every input row.

Bronze selects each raw table's documented columns in documented order, so a missing
column fails and an extra one is dropped. Silver adds derived columns. Nothing here
filters, joins or shuffles: each function is a single projection that Catalyst folds into
the scan of whatever query consumes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.calendar import weekday_number
from vitrine.functions.money import rounded_price
from vitrine.schemas import (
    BAND_CHEAP,
    BAND_EXPENSIVE,
    BAND_MEDIUM,
    PRODUCT_BASIC,
    PRODUCT_MEDIUM,
    PRODUCT_PREMIUM,
)
from vitrine.sources.lake import documented


SILVER_PARTITIONS = ("ano_venda", "mes_venda")
SALE_COLUMNS = ("id_venda", "data_venda", "id_cliente", "id_produto", "canal_venda", "quantidade", "preco_venda")


def bronze_sales(raw: DataFrame) -> DataFrame:
    return documented(raw, "vendas")


def bronze_customers(raw: DataFrame) -> DataFrame:
    return documented(raw, "clientes")


def bronze_products(raw: DataFrame) -> DataFrame:
    return documented(raw, "produtos")


def bronze_competitor_prices(raw: DataFrame) -> DataFrame:
    return documented(raw, "preco_competidores")


def silver_sales(bronze: DataFrame) -> DataFrame:
    """Every sale with rounded price, silver revenue, calendar parts and a revenue band."""
    return _derived(bronze.withColumn("preco_venda", rounded_price("preco_unitario")))


def by_month(silver: DataFrame) -> DataFrame:
    """Silver sales with each month's rows brought together, in few large tasks for large months.

    Only the columns that the others follow from are moved; the others are worked out anew afterwards.
    """
    return _derived(silver.select(*SALE_COLUMNS, *SILVER_PARTITIONS).hint("rebalance", *SILVER_PARTITIONS))


def _derived(sales: DataFrame) -> DataFrame:
    ts = F.col("data_venda")
    return sales.select(
        *SALE_COLUMNS,
        (F.col("quantidade").cast("decimal(10,0)") * F.col("preco_venda")).cast("decimal(21,2)").alias("receita_total"),
        F.to_date(ts).alias("data_venda_date"),
        F.year(ts).alias("ano_venda"),
        F.month(ts).alias("mes_venda"),
        F.dayofmonth(ts).alias("dia_venda"),
        weekday_number(ts).alias("dia_semana"),
        F.hour(ts).alias("hora_venda"),
    ).withColumn(
        "faixa_preco",
        F.when(F.col("receita_total") < 100, F.lit(BAND_CHEAP))
        .when(F.col("receita_total") <= 500, F.lit(BAND_MEDIUM))
        .otherwise(F.lit(BAND_EXPENSIVE)),
    )


def silver_customers(bronze: DataFrame) -> DataFrame:
    return bronze.select("id_cliente", "nome_cliente", "estado", "pais", "data_cadastro")


def silver_products(bronze: DataFrame) -> DataFrame:
    """Every catalogue row with its list-price band; a null price falls to the basic band."""
    return bronze.select(
        "id_produto",
        "nome_produto",
        "categoria",
        "marca",
        "preco_atual",
        "data_criacao",
        F.when(F.col("preco_atual") > 1000, F.lit(PRODUCT_PREMIUM))
        .when(F.col("preco_atual") > 500, F.lit(PRODUCT_MEDIUM))
        .otherwise(F.lit(PRODUCT_BASIC))
        .alias("faixa_preco"),
    )


def silver_competitor_prices(bronze: DataFrame) -> DataFrame:
    return bronze.select(
        "id_produto",
        "nome_concorrente",
        "preco_concorrente",
        "data_coleta",
        F.to_date("data_coleta").alias("data_coleta_date"),
    )


def silver_sales_from_raw(raw_sales: DataFrame) -> DataFrame:
    return silver_sales(bronze_sales(raw_sales))


# Reference SQL for the silver layer, for DuckDB over the raw tables.
SILVER_SALES_SQL = """
SELECT id_venda, data_venda, id_cliente, id_produto, canal_venda, quantidade,
       CAST(ROUND(preco_unitario, 2) AS DECIMAL(10,2)) AS preco_venda,
       CAST(quantidade * CAST(ROUND(preco_unitario, 2) AS DECIMAL(10,2)) AS DECIMAL(21,2)) AS receita_total,
       CAST(data_venda AS DATE) AS data_venda_date,
       CAST(year(data_venda) AS INTEGER) AS ano_venda,
       CAST(month(data_venda) AS INTEGER) AS mes_venda,
       CAST(day(data_venda) AS INTEGER) AS dia_venda,
       CAST(dayofweek(data_venda) AS INTEGER) AS dia_semana,
       CAST(hour(data_venda) AS INTEGER) AS hora_venda,
       CASE WHEN quantidade * ROUND(preco_unitario, 2) < 100 THEN 'barato'
            WHEN quantidade * ROUND(preco_unitario, 2) <= 500 THEN 'médio'
            ELSE 'caro' END AS faixa_preco
FROM vendas
"""

SILVER_CUSTOMERS_SQL = "SELECT id_cliente, nome_cliente, estado, pais, data_cadastro FROM clientes"

SILVER_PRODUCTS_SQL = """
SELECT id_produto, nome_produto, categoria, marca, preco_atual, data_criacao,
       CASE WHEN preco_atual > 1000 THEN 'PREMIUM' WHEN preco_atual > 500 THEN 'MEDIO' ELSE 'BASICO' END AS faixa_preco
FROM produtos
"""

SILVER_COMPETITOR_PRICES_SQL = """
SELECT id_produto, nome_concorrente, preco_concorrente, data_coleta, CAST(data_coleta AS DATE) AS data_coleta_date
FROM preco_competidores
"""
