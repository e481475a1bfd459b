"""Competitor price analyses: latest prices, price changes, outliers, coverage and elasticity.

Observations are grouped per (product, competitor) or per product. Those groups are
bounded by how often a price is collected, not by sales volume, so windows over them
stay small at any scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.operators.marts import gap_to_mean, price_class

_OBS = ("id_produto", "nome_concorrente", "preco_concorrente", "data_coleta")


def complete_observations(competitor: DataFrame) -> DataFrame:
    cond = None
    for c in _OBS:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return competitor.select(*_OBS).where(cond)


def latest_competitor_prices(competitor: DataFrame) -> DataFrame:
    """Per product and competitor (names as stored): the latest observation, highest price on a tie."""
    latest = complete_observations(competitor).groupBy("id_produto", "nome_concorrente").agg(
        F.max(F.struct("data_coleta", "preco_concorrente")).alias("_l")
    )
    return latest.select(
        "id_produto",
        "nome_concorrente",
        F.col("_l.preco_concorrente").alias("preco_concorrente"),
        F.col("_l.data_coleta").alias("data_coleta"),
    )


def competitor_price_changes(competitor: DataFrame) -> DataFrame:
    """Every observation whose price differs from the previous one of the same product and competitor."""
    obs = complete_observations(competitor).distinct()
    w = Window.partitionBy("id_produto", "nome_concorrente").orderBy("data_coleta", "preco_concorrente")
    with_prev = obs.withColumn("preco_anterior", F.lag("preco_concorrente").over(w))
    changed = with_prev.where(
        F.col("preco_anterior").isNotNull() & (F.col("preco_concorrente") != F.col("preco_anterior"))
    )
    return changed.select(
        "id_produto",
        "nome_concorrente",
        "data_coleta",
        "preco_concorrente",
        "preco_anterior",
        F.when(
            F.col("preco_anterior") != 0,
            (F.col("preco_concorrente") - F.col("preco_anterior")).cast("double")
            / F.col("preco_anterior").cast("double")
            * 100,
        ).alias("variacao_percentual"),
    )


def competitor_price_outliers(competitor: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Observations more than `threshold` population standard deviations from the product's mean."""
    priced = competitor.where(F.col("preco_concorrente").isNotNull())
    stats = priced.groupBy("id_produto").agg(
        F.avg(F.col("preco_concorrente").cast("double")).alias("media"),
        F.stddev_pop(F.col("preco_concorrente").cast("double")).alias("desvio"),
    )
    price = F.col("preco_concorrente").cast("double")
    return (
        priced.join(stats, "id_produto")
        .where((F.col("desvio") > 0) & (F.abs(price - F.col("media")) > F.lit(threshold) * F.col("desvio")))
        .select(
            "id_produto",
            "nome_concorrente",
            "data_coleta",
            "preco_concorrente",
            "media",
            "desvio",
            ((price - F.col("media")) / F.col("desvio")).alias("z"),
        )
    )


def competitor_coverage(competitor: DataFrame, products: DataFrame) -> DataFrame:
    """Per competitor name: observations, catalogue products observed, coverage and period."""
    catalogue = products.select(F.col("id_produto").alias("_k")).distinct()
    catalogue_size = catalogue.count()
    flagged = competitor.where(F.col("nome_concorrente").isNotNull()).join(
        catalogue.withColumn("_in", F.lit(True)), F.col("id_produto") == F.col("_k"), "left"
    )
    per = flagged.groupBy("nome_concorrente").agg(
        F.count(F.lit(1)).alias("observacoes"),
        F.count_distinct(F.when(F.col("_in"), F.col("id_produto"))).alias("produtos_observados"),
        F.min("data_coleta").alias("primeira_coleta"),
        F.max("data_coleta").alias("ultima_coleta"),
    )
    coverage = (
        F.col("produtos_observados").cast("double") / F.lit(float(catalogue_size)) * 100
        if catalogue_size
        else F.lit(None).cast("double")
    )
    return per.select(
        "nome_concorrente", "observacoes", "produtos_observados", coverage.alias("cobertura"), "primeira_coleta", "ultima_coleta"
    )


def price_competitiveness_latest(current_products: DataFrame, competitor: DataFrame) -> DataFrame:
    """Each current product's price against every competitor's latest price.

    `current_products` has one row per product id (the catalogue after upserts).
    """
    latest = latest_competitor_prices(competitor)
    stats = latest.groupBy("id_produto").agg(
        F.sum("preco_concorrente").alias("_soma"),
        F.count(F.lit(1)).alias("concorrentes"),
        F.min("preco_concorrente").alias("preco_minimo"),
        F.max("preco_concorrente").alias("preco_maximo"),
    )
    joined = current_products.select("id_produto", "preco_atual").join(stats, "id_produto", "inner")
    return joined.select(
        "id_produto",
        "preco_atual",
        (F.col("_soma").cast("double") / F.col("concorrentes")).alias("preco_medio"),
        "preco_minimo",
        "preco_maximo",
        "concorrentes",
        gap_to_mean("preco_atual", "_soma", "concorrentes").alias("diferenca_percentual_vs_media"),
        price_class("preco_atual", "preco_minimo", "preco_maximo", "_soma", "concorrentes").alias("classificacao_preco"),
    )


def price_elasticity_by_product(sales: DataFrame) -> DataFrame:
    """Least-squares slope of ln(units) on ln(unit price) per product with two or more distinct prices.

    The fit uses Spark's streaming regression aggregates, so each product costs one
    aggregation buffer whatever its number of sales.
    """
    rows = sales.where((F.col("quantidade") > 0) & (F.col("preco_unitario") > 0)).select(
        "id_produto",
        "quantidade",
        "preco_unitario",
        F.ln(F.col("quantidade").cast("double")).alias("_y"),
        F.ln(F.col("preco_unitario").cast("double")).alias("_x"),
    )
    fit = rows.groupBy("id_produto").agg(
        F.count(F.lit(1)).alias("pontos"),
        F.count_distinct("preco_unitario").alias("_precos"),
        F.regr_slope("_y", "_x").alias("elasticidade"),
        F.regr_intercept("_y", "_x").alias("intercepto"),
        F.regr_r2("_y", "_x").alias("_r2"),
        (F.min("quantidade") == F.max("quantidade")).alias("_constante"),
    )
    return fit.where(F.col("_precos") >= 2).select(
        "id_produto",
        "pontos",
        "elasticidade",
        "intercepto",
        F.when(~F.col("_constante"), F.col("_r2")).alias("r2"),
    )


# Reference SQL, for DuckDB over the raw tables.
LATEST_COMPETITOR_PRICES_SQL = """
SELECT id_produto, nome_concorrente,
       arg_max(preco_concorrente, (data_coleta, preco_concorrente)) AS preco_concorrente,
       MAX(data_coleta) AS data_coleta
FROM preco_competidores
WHERE id_produto IS NOT NULL AND nome_concorrente IS NOT NULL AND preco_concorrente IS NOT NULL
  AND data_coleta IS NOT NULL
GROUP BY 1, 2
"""

COMPETITOR_PRICE_CHANGES_SQL = """
WITH o AS (SELECT DISTINCT id_produto, nome_concorrente, preco_concorrente, data_coleta FROM preco_competidores
           WHERE id_produto IS NOT NULL AND nome_concorrente IS NOT NULL AND preco_concorrente IS NOT NULL
             AND data_coleta IS NOT NULL),
l AS (SELECT *, LAG(preco_concorrente) OVER (PARTITION BY id_produto, nome_concorrente
                                             ORDER BY data_coleta, preco_concorrente) AS preco_anterior FROM o)
SELECT id_produto, nome_concorrente, data_coleta, preco_concorrente, preco_anterior,
       CASE WHEN preco_anterior <> 0 THEN
         CAST(preco_concorrente - preco_anterior AS DOUBLE) / CAST(preco_anterior AS DOUBLE) * 100 END
         AS variacao_percentual
FROM l WHERE preco_anterior IS NOT NULL AND preco_concorrente <> preco_anterior
"""

COMPETITOR_COVERAGE_SQL = """
WITH k AS (SELECT DISTINCT id_produto FROM produtos),
n AS (SELECT COUNT(*) AS total FROM k)
SELECT c.nome_concorrente, COUNT(*) AS observacoes,
       COUNT(DISTINCT k.id_produto) AS produtos_observados,
       CAST(COUNT(DISTINCT k.id_produto) AS DOUBLE) / CAST(ANY_VALUE(n.total) AS DOUBLE) * 100 AS cobertura,
       MIN(c.data_coleta) AS primeira_coleta, MAX(c.data_coleta) AS ultima_coleta
FROM preco_competidores c LEFT JOIN k ON c.id_produto = k.id_produto, n
WHERE c.nome_concorrente IS NOT NULL
GROUP BY c.nome_concorrente
"""

COMPETITOR_PRICE_OUTLIERS_SQL = """
WITH p AS (SELECT * FROM preco_competidores WHERE preco_concorrente IS NOT NULL),
s AS (SELECT id_produto, AVG(CAST(preco_concorrente AS DOUBLE)) AS media,
             STDDEV_POP(CAST(preco_concorrente AS DOUBLE)) AS desvio FROM p GROUP BY 1)
SELECT p.id_produto, p.nome_concorrente, p.data_coleta, p.preco_concorrente, s.media, s.desvio,
       (CAST(p.preco_concorrente AS DOUBLE) - s.media) / s.desvio AS z
FROM p JOIN s USING (id_produto)
WHERE s.desvio > 0 AND abs(CAST(p.preco_concorrente AS DOUBLE) - s.media) > 3 * s.desvio
"""

PRICE_ELASTICITY_BY_PRODUCT_SQL = """
WITH r AS (SELECT id_produto, quantidade, preco_unitario, ln(CAST(quantidade AS DOUBLE)) AS y,
                  ln(CAST(preco_unitario AS DOUBLE)) AS x
           FROM vendas WHERE quantidade > 0 AND preco_unitario > 0)
SELECT id_produto, COUNT(*) AS pontos, regr_slope(y, x) AS elasticidade, regr_intercept(y, x) AS intercepto,
       CASE WHEN MIN(quantidade) = MAX(quantidade) THEN NULL ELSE regr_r2(y, x) END AS r2
FROM r GROUP BY 1 HAVING COUNT(DISTINCT preco_unitario) >= 2
"""
