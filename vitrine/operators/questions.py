"""The twelve exploratory business questions, answered on the raw tables.

Revenue here is raw revenue: quantity times the unrounded unit price, summed exactly in
decimals and rounded half away from zero to cents only at the end. These answers are not
built on the silver layer, whose revenue rounds each unit price first.

Sales are summed per product before they meet the catalogue, so the join is product to
product: a best-selling product adds one row, not millions, and a product id listed twice
in the catalogue still counts its sales twice, as the row-level join would.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.money import exact_mean_cents, raw_revenue, round_money


def product_catalog(products: DataFrame) -> DataFrame:
    """Id and name of every product row, as stored."""
    return products.select("id_produto", "nome_produto")


def most_expensive_products(products: DataFrame, n: int = 5) -> DataFrame:
    """The n highest-priced rows; a null price counts as the largest. Ties broken by id."""
    return (
        products.select("id_produto", "nome_produto", "preco_atual")
        .orderBy(F.col("preco_atual").desc_nulls_first(), F.col("id_produto").asc())
        .limit(n)
    )


def products_above_price(products: DataFrame, price: float | int | str = 500) -> DataFrame:
    """Rows priced strictly above `price`, most expensive first."""
    threshold = F.lit(Decimal(str(price)))
    return (
        products.where(F.col("preco_atual") > threshold)
        .select("id_produto", "nome_produto", "preco_atual")
        .orderBy(F.col("preco_atual").desc(), F.col("id_produto").asc())
    )


def total_revenue(sales: DataFrame) -> DataFrame:
    return sales.agg(round_money(F.sum(raw_revenue())).alias("receita_total"))


def _revenue_per_product(sales: DataFrame) -> DataFrame:
    return sales.groupBy("id_produto").agg(F.sum(raw_revenue()).alias("_rev"))


def revenue_by_category(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per stored category; sales of products missing from the catalogue drop out."""
    joined = products.select("id_produto", "categoria").join(_revenue_per_product(sales), "id_produto", "inner")
    return joined.groupBy("categoria").agg(round_money(F.sum("_rev")).alias("faturamento"))


def category_revenue_ranking(sales: DataFrame, products: DataFrame) -> DataFrame:
    return revenue_by_category(sales, products).orderBy(
        F.col("faturamento").desc_nulls_first(), F.col("categoria").asc_nulls_first()
    )


def revenue_by_product(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per product name, namesakes merged, highest first."""
    joined = products.select("id_produto", "nome_produto").join(_revenue_per_product(sales), "id_produto", "inner")
    return (
        joined.groupBy("nome_produto")
        .agg(round_money(F.sum("_rev")).alias("faturamento_por_produto"))
        .orderBy(F.col("faturamento_por_produto").desc_nulls_first(), F.col("nome_produto").asc_nulls_first())
    )


def top_products_by_revenue(sales: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    """The first n names of `revenue_by_product`; a sorted limit, so each partition keeps only n rows."""
    return revenue_by_product(sales, products).limit(n)


def sales_count(sales: DataFrame) -> DataFrame:
    """Rows with a sale id; repeats count."""
    return sales.agg(F.count("id_venda").alias("total_vendas"))


def average_ticket(sales: DataFrame) -> DataFrame:
    """Exact mean row revenue, rounded half away from zero to cents."""
    rev = raw_revenue()
    return sales.agg(exact_mean_cents(F.sum(rev), F.count(rev)).alias("ticket_medio"))


def revenue_by_channel(sales: DataFrame) -> DataFrame:
    return (
        sales.groupBy("canal_venda")
        .agg(round_money(F.sum(raw_revenue())).alias("faturamento_por_canal"))
        .orderBy(F.col("faturamento_por_canal").desc_nulls_first(), F.col("canal_venda").asc_nulls_first())
    )


def month_label(ts: str = "data_venda"):
    """'2024-1' style label; a null time gives '-' because null parts are skipped."""
    return F.concat_ws("", F.year(ts).cast("string"), F.lit("-"), F.month(ts).cast("string"))


def revenue_by_month(sales: DataFrame) -> DataFrame:
    """Revenue per unpadded year-month label, ordered as text."""
    return (
        sales.groupBy(month_label().alias("ano_mes"))
        .agg(round_money(F.sum(raw_revenue())).alias("faturamento"))
        .orderBy("ano_mes")
    )


# Reference SQL for the questions, for DuckDB over the raw tables.
PRODUCT_CATALOG_SQL = "SELECT id_produto, nome_produto FROM produtos"

PRODUCTS_ABOVE_PRICE_SQL = """
SELECT id_produto, nome_produto, preco_atual FROM produtos WHERE preco_atual > 500 ORDER BY preco_atual DESC
"""

TOTAL_REVENUE_SQL = """
SELECT CAST(ROUND(SUM(quantidade * preco_unitario), 2) AS DECIMAL(38,2)) AS receita_total FROM vendas
"""

REVENUE_BY_CATEGORY_SQL = """
SELECT p.categoria, CAST(ROUND(SUM(v.quantidade * v.preco_unitario), 2) AS DECIMAL(38,2)) AS faturamento
FROM vendas v JOIN produtos p ON v.id_produto = p.id_produto
GROUP BY p.categoria
"""

CATEGORY_REVENUE_RANKING_SQL = REVENUE_BY_CATEGORY_SQL + " ORDER BY faturamento DESC NULLS FIRST"

REVENUE_BY_PRODUCT_SQL = """
SELECT p.nome_produto, CAST(ROUND(SUM(v.quantidade * v.preco_unitario), 2) AS DECIMAL(38,2)) AS faturamento_por_produto
FROM vendas v JOIN produtos p ON v.id_produto = p.id_produto
GROUP BY p.nome_produto
ORDER BY faturamento_por_produto DESC NULLS FIRST
"""

SALES_COUNT_SQL = "SELECT COUNT(id_venda) AS total_vendas FROM vendas"

AVERAGE_TICKET_SQL = """
WITH t AS (
  SELECT SUM(quantidade * preco_unitario) AS s, COUNT(quantidade * preco_unitario) AS n FROM vendas),
u AS (SELECT CAST(s * 10000 AS HUGEINT) AS s4, n FROM t)
SELECT CASE WHEN n > 0 THEN
  CAST(CAST(sign(s4) * ((abs(s4) * 2 + 100 * n) // (200 * n)) AS DECIMAL(36,0)) * CAST(0.01 AS DECIMAL(2,2))
       AS DECIMAL(38,2)) END AS ticket_medio
FROM u
"""

REVENUE_BY_CHANNEL_SQL = """
SELECT canal_venda, CAST(ROUND(SUM(quantidade * preco_unitario), 2) AS DECIMAL(38,2)) AS faturamento_por_canal
FROM vendas GROUP BY canal_venda ORDER BY faturamento_por_canal DESC NULLS FIRST
"""

REVENUE_BY_MONTH_SQL = """
SELECT COALESCE(CAST(year(data_venda) AS VARCHAR), '') || '-' || COALESCE(CAST(month(data_venda) AS VARCHAR), '')
         AS ano_mes,
       CAST(ROUND(SUM(quantidade * preco_unitario), 2) AS DECIMAL(38,2)) AS faturamento
FROM vendas GROUP BY 1 ORDER BY 1
"""
