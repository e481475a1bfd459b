"""Sales analyses on silver revenue: calendar patterns, growth, channel mix and rankings.

All of them aggregate first. Windows only ever run over aggregated rows: per month, per
day or per (month, product) after salted pre-ranking, never over raw sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.calendar import month_index
from vitrine.functions.money import ratio
from vitrine.plans.ranking import rank_within_groups, top_k_with_ties


def _dated(silver: DataFrame) -> DataFrame:
    return silver.where(F.col("data_venda").isNotNull())


def _revenue_sum():
    return F.sum("receita_total").cast("decimal(31,2)")


def weekday_hour_heatmap(silver: DataFrame) -> DataFrame:
    """Revenue and rows per (weekday 0=Sunday, hour)."""
    return _dated(silver).groupBy("dia_semana", "hora_venda").agg(
        _revenue_sum().alias("receita"), F.count(F.lit(1)).alias("linhas")
    )


def rolling_7day_revenue(silver: DataFrame) -> DataFrame:
    """Each sale date's revenue with the total and mean of the seven calendar days ending on it.

    Each day's revenue is sent to the seven dates whose window contains it and summed
    there, so missing days count 0 and no window has to sort the whole calendar.
    """
    daily = _dated(silver).groupBy(F.col("data_venda_date").alias("data_venda")).agg(
        F.coalesce(F.sum("receita_total"), F.lit(0)).cast("decimal(31,2)").alias("receita_dia")
    )
    spread = daily.select(
        F.explode(F.sequence(F.col("data_venda"), F.date_add(F.col("data_venda"), 6))).alias("_alvo"),
        "receita_dia",
    )
    trailing = spread.groupBy("_alvo").agg(F.sum("receita_dia").cast("decimal(38,2)").alias("receita_7d"))
    return daily.join(trailing, daily["data_venda"] == trailing["_alvo"], "inner").select(
        "data_venda",
        "receita_dia",
        "receita_7d",
        (F.col("receita_7d").cast("double") / 7).alias("media_7d"),
    )


def monthly_revenue_growth(silver: DataFrame) -> DataFrame:
    """Monthly revenue against the previous calendar month (not the previous row)."""
    monthly = _dated(silver).groupBy("ano_venda", "mes_venda").agg(_revenue_sum().alias("receita_mensal"))
    monthly = monthly.withColumn("_idx", month_index("ano_venda", "mes_venda"))
    previous = monthly.select((F.col("_idx") + 1).alias("_idx"), F.col("receita_mensal").alias("receita_mes_anterior"))
    return (
        monthly.join(previous, "_idx", "left")
        .select(
            "ano_venda",
            "mes_venda",
            "receita_mensal",
            "receita_mes_anterior",
            ratio(F.col("receita_mensal") - F.col("receita_mes_anterior"), F.col("receita_mes_anterior")).alias("_r"),
        )
        .withColumn("variacao_percentual", F.col("_r") * 100)
        .drop("_r")
        .orderBy("ano_venda", "mes_venda")
    )


def channel_mix_by_month(silver: DataFrame) -> DataFrame:
    """Each channel's revenue in a month and its share of that month's revenue."""
    per_channel = _dated(silver).groupBy("ano_venda", "mes_venda", "canal_venda").agg(_revenue_sum().alias("receita"))
    month_total = F.sum("receita").over(Window.partitionBy("ano_venda", "mes_venda"))
    return per_channel.select(
        "ano_venda",
        "mes_venda",
        "canal_venda",
        "receita",
        (ratio(F.col("receita"), month_total) * 100).alias("participacao"),
    )


def revenue_rollup(silver: DataFrame) -> DataFrame:
    """Grand total, per year, per year-month and per year-month-channel.

    The grand total is there even without sales, with no revenue and 0 rows.
    """
    rolled = silver.rollup("ano_venda", "mes_venda", "canal_venda").agg(
        _revenue_sum().alias("receita"),
        F.count(F.lit(1)).alias("linhas"),
        F.grouping_id().alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 0, 3).when(F.col("_gid") == 1, 2).when(F.col("_gid") == 3, 1).otherwise(0)
    ).cast("int")
    rolled = rolled.select(level.alias("nivel"), "ano_venda", "mes_venda", "canal_venda", "receita", "linhas").where("nivel > 0")
    years = rolled.where("nivel = 1").agg(F.sum("receita").cast(rolled.schema["receita"].dataType).alias("receita"), F.coalesce(F.sum("linhas"), F.lit(0)).alias("linhas"))
    return rolled.unionByName(years.withColumn("nivel", F.lit(0)), allowMissingColumns=True)


def top_products_per_month(silver: DataFrame, n: int = 10) -> DataFrame:
    """Product ids ranked at most n by revenue within each month; ties at the cut are kept."""
    monthly = _dated(silver).groupBy("ano_venda", "mes_venda", "id_produto").agg(_revenue_sum().alias("receita"))
    top = top_k_with_ties(monthly, ["ano_venda", "mes_venda"], "receita", n, "posicao", salt_key="id_produto")
    return top.select("ano_venda", "mes_venda", "id_produto", "receita", "posicao")


def product_rank_in_category(products: DataFrame, silver: DataFrame) -> DataFrame:
    """Dense rank of catalogue products by revenue within their stored category."""
    pairs = products.select("categoria", "id_produto").distinct()
    revenue = silver.groupBy("id_produto").agg(F.sum("receita_total").alias("_r"))
    joined = pairs.join(revenue, "id_produto", "left").select(
        "categoria", "id_produto", F.coalesce(F.col("_r"), F.lit(0)).cast("decimal(31,2)").alias("receita")
    )
    return rank_within_groups(joined, ["categoria"], "receita", descending=True, name="posicao", dense=True).select(
        "categoria", "id_produto", "receita", F.col("posicao").cast("int")
    )


def revenue_by_state(silver: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue, buyers and sales per customer state; unknown and null buyers fall in a null state.

    Revenue and sales are summed per buyer before they meet the customers, so a buyer with a large share of all
    sales is one row in the join. Only sale ids that several buyers share are joined one by one, to count each
    once per state.
    """
    states = customers.groupBy("id_cliente", "estado").agg(F.count(F.lit(1)).alias("_m"))
    buyers = silver.groupBy("id_cliente").agg(F.sum("receita_total").alias("_r"))
    pairs = silver.where("id_venda is not null").select("id_venda", "id_cliente").distinct()
    by_sale = pairs.groupBy("id_venda").agg(F.count(F.lit(1)).alias("_n"), F.min("id_cliente").alias("id_cliente"))
    own = by_sale.where("_n = 1").groupBy("id_cliente").agg(F.count(F.lit(1)).alias("_own"))
    shared = pairs.join(by_sale.where("_n > 1").select("id_venda"), "id_venda", "left_semi")
    sums = (
        buyers.join(own.withColumnRenamed("id_cliente", "_c"), F.col("id_cliente").eqNullSafe(F.col("_c")), "left")
        .join(states, "id_cliente", "left")
        .groupBy("estado")
        .agg(
            F.sum(F.col("_r") * F.coalesce("_m", F.lit(1))).cast("decimal(31,2)").alias("receita"),
            F.count_distinct("id_cliente").alias("compradores"),
            F.coalesce(F.sum("_own"), F.lit(0)).alias("_own"),
        )
    )
    several = shared.join(states, "id_cliente", "left").groupBy(F.col("estado").alias("_e")).agg(F.count_distinct("id_venda").alias("_shared"))
    return sums.join(several, F.col("estado").eqNullSafe(F.col("_e")), "left").select(
        "estado", "receita", "compradores", (F.col("_own") + F.coalesce("_shared", F.lit(0))).alias("vendas")
    )


# Reference SQL, for DuckDB over the raw tables.
_SILVER = """(SELECT id_venda, id_cliente, id_produto, canal_venda, quantidade, data_venda,
  CAST(quantidade * CAST(ROUND(preco_unitario, 2) AS DECIMAL(10,2)) AS DECIMAL(21,2)) AS receita_total,
  CAST(data_venda AS DATE) AS data_venda_date, CAST(year(data_venda) AS INTEGER) AS ano_venda,
  CAST(month(data_venda) AS INTEGER) AS mes_venda, CAST(dayofweek(data_venda) AS INTEGER) AS dia_semana,
  CAST(hour(data_venda) AS INTEGER) AS hora_venda FROM vendas)"""

WEEKDAY_HOUR_HEATMAP_SQL = f"""
SELECT dia_semana, hora_venda, CAST(SUM(receita_total) AS DECIMAL(31,2)) AS receita, COUNT(*) AS linhas
FROM {_SILVER} s WHERE data_venda IS NOT NULL GROUP BY 1, 2
"""

ROLLING_7DAY_REVENUE_SQL = f"""
WITH d AS (SELECT data_venda_date AS data_venda,
                  CAST(COALESCE(SUM(receita_total), 0) AS DECIMAL(31,2)) AS receita_dia
           FROM {_SILVER} s WHERE data_venda IS NOT NULL GROUP BY 1)
SELECT a.data_venda, a.receita_dia, CAST(SUM(b.receita_dia) AS DECIMAL(38,2)) AS receita_7d,
       CAST(SUM(b.receita_dia) AS DOUBLE) / 7 AS media_7d
FROM d a JOIN d b ON b.data_venda BETWEEN a.data_venda - INTERVAL 6 DAY AND a.data_venda
GROUP BY a.data_venda, a.receita_dia
"""

MONTHLY_REVENUE_GROWTH_SQL = f"""
WITH m AS (SELECT ano_venda, mes_venda, CAST(SUM(receita_total) AS DECIMAL(31,2)) AS receita_mensal
           FROM {_SILVER} s WHERE data_venda IS NOT NULL GROUP BY 1, 2)
SELECT a.ano_venda, a.mes_venda, a.receita_mensal, b.receita_mensal AS receita_mes_anterior,
       CASE WHEN b.receita_mensal <> 0 THEN
         CAST(a.receita_mensal - b.receita_mensal AS DOUBLE) / CAST(b.receita_mensal AS DOUBLE) * 100 END
         AS variacao_percentual
FROM m a LEFT JOIN m b ON b.ano_venda * 12 + b.mes_venda + 1 = a.ano_venda * 12 + a.mes_venda
ORDER BY 1, 2
"""

CHANNEL_MIX_BY_MONTH_SQL = f"""
WITH c AS (SELECT ano_venda, mes_venda, canal_venda, CAST(SUM(receita_total) AS DECIMAL(31,2)) AS receita
           FROM {_SILVER} s WHERE data_venda IS NOT NULL GROUP BY 1, 2, 3)
SELECT *, CASE WHEN SUM(receita) OVER w <> 0 THEN
            CAST(receita AS DOUBLE) / CAST(SUM(receita) OVER w AS DOUBLE) * 100 END AS participacao
FROM c WINDOW w AS (PARTITION BY ano_venda, mes_venda)
"""

REVENUE_ROLLUP_SQL = f"""
SELECT CAST(CASE GROUPING(ano_venda, mes_venda, canal_venda) WHEN 0 THEN 3 WHEN 1 THEN 2 WHEN 3 THEN 1 ELSE 0 END
            AS INTEGER) AS nivel,
       ano_venda, mes_venda, canal_venda, CAST(SUM(receita_total) AS DECIMAL(31,2)) AS receita, COUNT(*) AS linhas
FROM {_SILVER} s GROUP BY ROLLUP (ano_venda, mes_venda, canal_venda)
"""

TOP_PRODUCTS_PER_MONTH_SQL = f"""
WITH m AS (SELECT ano_venda, mes_venda, id_produto, CAST(SUM(receita_total) AS DECIMAL(31,2)) AS receita
           FROM {_SILVER} s WHERE data_venda IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT *, CAST(RANK() OVER (PARTITION BY ano_venda, mes_venda ORDER BY receita DESC) AS INTEGER) AS posicao
      FROM m WHERE receita IS NOT NULL)
SELECT * FROM r WHERE posicao <= 10
"""

PRODUCT_RANK_IN_CATEGORY_SQL = f"""
WITH p AS (SELECT DISTINCT categoria, id_produto FROM produtos),
r AS (SELECT id_produto, SUM(receita_total) AS r FROM {_SILVER} s GROUP BY 1),
j AS (SELECT p.categoria, p.id_produto, CAST(COALESCE(r.r, 0) AS DECIMAL(31,2)) AS receita
      FROM p LEFT JOIN r ON p.id_produto = r.id_produto)
SELECT *, CAST(DENSE_RANK() OVER (PARTITION BY categoria ORDER BY receita DESC) AS INTEGER) AS posicao FROM j
"""

REVENUE_BY_STATE_SQL = f"""
SELECT c.estado, CAST(SUM(s.receita_total) AS DECIMAL(31,2)) AS receita,
       COUNT(DISTINCT s.id_cliente) AS compradores, COUNT(DISTINCT s.id_venda) AS vendas
FROM {_SILVER} s LEFT JOIN clientes c ON s.id_cliente = c.id_cliente
GROUP BY c.estado
"""
