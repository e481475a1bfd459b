"""Sales against the competitor prices known at the time, and what competitors' price cuts cost.

Both match sales to periods of a product's prices. Periods are cut at fixed blocks of time first, and sales join
them by product and block, so a best-selling product spreads over as many tasks as it has blocks and
nothing is compared across all of its history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.operators.pricing_analytics import competitor_price_changes, complete_observations

BLOCK_DAYS = 30


def _block(time: Column) -> Column:
    return F.floor(F.datediff(time.cast("date"), F.lit("1970-01-01").cast("date")) / BLOCK_DAYS)


def _latest(sales: DataFrame) -> Column:
    """The time of the latest sale, null without any."""
    return F.lit(sales.agg(F.max("data_venda").cast("string")).first()[0]).cast("timestamp_ntz")


def _in_blocks(periods: DataFrame, last: Column) -> DataFrame:
    """Each period (desde to ate, open if null) once for every block of time it touches, up to `last`."""
    blocks = F.sequence(_block(F.col("desde")), _block(F.least("ate", last)))
    return periods.where(F.col("desde") <= last).withColumn("_bloco", F.explode(blocks))


def _holds(time: str) -> Column:
    return (F.col("desde") <= F.col(time)) & (F.col("ate").isNull() | (F.col(time) < F.col("ate")))


def market_states(competitor: DataFrame, last: Column) -> DataFrame:
    """What was known of each product's competitor prices in each period: number, lowest and sum of the latest prices."""
    seen = complete_observations(competitor).groupBy("id_produto", "nome_concorrente", F.col("data_coleta").alias("desde")).agg(F.max("preco_concorrente").alias("preco"))
    own = Window.partitionBy("id_produto", "nome_concorrente").orderBy("desde")
    prices = _in_blocks(seen.withColumn("ate", F.lead("desde").over(own)), last)
    changes = seen.select("id_produto", F.col("desde").alias("_em"), _block(F.col("desde")).alias("_bloco")).distinct()
    known = prices.join(changes, ["id_produto", "_bloco"]).where(_holds("_em")).groupBy("id_produto", F.col("_em").alias("desde"))
    states = known.agg(F.count("*").alias("_n"), F.min("preco").alias("_menor"), F.sum("preco").alias("_soma"))
    return states.withColumn("ate", F.lead("desde").over(Window.partitionBy("id_produto").orderBy("desde")))


def competitor_price_at_sale(sales: DataFrame, competitor: DataFrame) -> DataFrame:
    """Each sale with the number, minimum and mean of the competitor prices known when it was made.

    A competitor counts with its latest price up to that moment, however old. A sale without a time or product, or
    before the first observation, has none. `sales` has one row per sale, and none is lost or doubled.
    """
    last = _latest(sales)
    states = _in_blocks(market_states(competitor, last), last).withColumnRenamed("id_produto", "_produto").withColumnRenamed("_bloco", "_em_bloco")
    at_sale = (F.col("id_produto") == F.col("_produto")) & (_block(F.col("data_venda")) == F.col("_em_bloco")) & _holds("data_venda")
    lowest = F.col("_menor").cast("double")
    return sales.join(states, at_sale, "left").select(
        "id_venda",
        "data_venda",
        "id_produto",
        "preco_unitario",
        F.coalesce("_n", F.lit(0)).alias("total_concorrentes"),
        F.col("_menor").cast("decimal(18,4)").alias("preco_minimo_concorrentes"),
        (F.col("_soma").cast("double") / F.col("_n")).alias("preco_medio_concorrentes"),
        F.when(lowest != 0, (F.col("preco_unitario") - F.col("_menor")).cast("double") / lowest * 100).alias("diferenca_percentual_vs_minimo"),
    )


def competitor_cut_impact(sales: DataFrame, competitor: DataFrame, days: int = 30) -> DataFrame:
    """Units sold of a product in the `days` times 24 hours before and after each price cut by a competitor.

    The units after a cut are null if that time reaches beyond the latest sale. Returns subtract, and a sale
    counts for every cut whose time holds it. `sales` has one row per sale.
    """
    cut = ["id_produto", "nome_concorrente", "data_coleta", "preco_concorrente", "preco_anterior"]
    cuts = competitor_price_changes(competitor).where("preco_concorrente < preco_anterior").select(*cut)
    span = F.expr(f"interval {days * 24} hours")
    around = cuts.withColumns({"desde": F.col("data_coleta") - span, "ate": F.col("data_coleta") + span})
    units = sales.select("id_produto", "data_venda", "quantidade", _block(F.col("data_venda")).alias("_bloco"))
    last = _latest(sales)
    near = _in_blocks(around, last).join(units, ["id_produto", "_bloco"]).where(_holds("data_venda"))
    before = F.col("data_venda") < F.col("data_coleta")
    sold = near.groupBy(*cut).agg(F.sum(F.when(before, F.col("quantidade"))).alias("_antes"), F.sum(F.when(~before, F.col("quantidade"))).alias("_depois"))
    counted = around.join(sold, cut, "left").select(
        *cut,
        F.coalesce("_antes", F.lit(0)).alias("unidades_antes"),
        F.when(F.col("ate") <= last, F.coalesce("_depois", F.lit(0))).alias("unidades_depois"),
    )
    change = (F.col("unidades_depois") - F.col("unidades_antes")) / F.col("unidades_antes") * 100
    return counted.withColumn("variacao_percentual", F.when(F.col("unidades_antes") > 0, change))


# The last version of each sale, by the table's row order.
_CORRECTED = """
arrived AS (SELECT *, row_number() OVER () AS n FROM vendas),
firsts AS (SELECT id_venda, data_venda, id_cliente, id_produto, canal_venda, quantidade, preco_unitario, min(n) AS n FROM arrived GROUP BY ALL),
corrected AS (SELECT * FROM firsts QUALIFY row_number() OVER (PARTITION BY id_venda ORDER BY n DESC) = 1)
"""

COMPETITOR_PRICE_AT_SALE_SQL = f"""
WITH {_CORRECTED}, latest AS (
    SELECT id_venda, nome_concorrente, max(preco_concorrente) AS preco
    FROM (SELECT s.id_venda, c.*, max(c.data_coleta) OVER (PARTITION BY s.id_venda, c.nome_concorrente) AS ultima
          FROM corrected s JOIN preco_competidores c ON c.id_produto = s.id_produto AND c.data_coleta <= s.data_venda
          WHERE c.nome_concorrente IS NOT NULL AND c.preco_concorrente IS NOT NULL)
    WHERE data_coleta = ultima GROUP BY ALL
), known AS (SELECT id_venda, count(*) AS n, min(preco) AS menor, sum(preco) AS soma FROM latest GROUP BY 1)
SELECT s.id_venda, data_venda, id_produto, preco_unitario, coalesce(k.n, 0), menor, CAST(soma AS DOUBLE) / k.n,
       CASE WHEN menor <> 0 THEN CAST(preco_unitario - menor AS DOUBLE) / CAST(menor AS DOUBLE) * 100 END
FROM corrected s LEFT JOIN known k USING (id_venda)
"""

COMPETITOR_CUT_IMPACT_SQL = f"""
WITH {_CORRECTED}, seen AS (
    SELECT DISTINCT id_produto, nome_concorrente, data_coleta, preco_concorrente FROM preco_competidores
    WHERE id_produto IS NOT NULL AND nome_concorrente IS NOT NULL AND data_coleta IS NOT NULL AND preco_concorrente IS NOT NULL
), cuts AS (
    SELECT *, lag(preco_concorrente) OVER (PARTITION BY id_produto, nome_concorrente ORDER BY data_coleta, preco_concorrente) AS preco_anterior
    FROM seen QUALIFY preco_concorrente < preco_anterior
), sold AS (
    SELECT c.*, (SELECT max(data_venda) FROM vendas) AS fim,
           coalesce((SELECT sum(quantidade) FROM corrected s WHERE s.id_produto = c.id_produto AND data_venda >= data_coleta - INTERVAL 720 HOUR AND data_venda < data_coleta), 0) AS antes,
           coalesce((SELECT sum(quantidade) FROM corrected s WHERE s.id_produto = c.id_produto AND data_venda >= data_coleta AND data_venda < data_coleta + INTERVAL 720 HOUR), 0) AS depois
    FROM cuts c
)
SELECT id_produto, nome_concorrente, data_coleta, preco_concorrente, preco_anterior, CAST(antes AS BIGINT),
       CASE WHEN data_coleta + INTERVAL 720 HOUR <= fim THEN CAST(depois AS BIGINT) END,
       CASE WHEN data_coleta + INTERVAL 720 HOUR <= fim AND antes > 0 THEN (depois - antes) / antes * 100 END
FROM sold
"""
