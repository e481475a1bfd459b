"""Buyer behaviour: acquisition, cohorts, visit gaps and RFM scores.

Work is reduced to one row per buyer (or per buyer and month) before anything else, with
partial aggregation absorbing the walk-in account, and the buyer-level tables are then
joined on the buyer id, which is unique on both sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.plans.ranking import rank_within_groups
from vitrine.sources.storage import stored


def _known_buyer_dated(sales: DataFrame) -> DataFrame:
    return sales.where(F.col("id_cliente").isNotNull() & F.col("data_venda").isNotNull())


def new_buyers_by_month(sales: DataFrame) -> DataFrame:
    """Buyers per month, first-time buyers per month and the running count of buyers acquired.

    The running count is a window over the month table, one row per calendar month with
    sales, so its size is bounded by the time span, not by the data.
    """
    s = _known_buyer_dated(sales).select(
        "id_cliente", F.year("data_venda").alias("ano_venda"), F.month("data_venda").alias("mes_venda")
    )
    active = s.distinct()
    buyers = active.groupBy("ano_venda", "mes_venda").agg(F.count(F.lit(1)).alias("compradores"))
    first = s.groupBy("id_cliente").agg(F.min(F.struct("ano_venda", "mes_venda")).alias("_f"))
    new = first.groupBy(F.col("_f.ano_venda").alias("ano_venda"), F.col("_f.mes_venda").alias("mes_venda")).agg(
        F.count(F.lit(1)).alias("_novos")
    )
    joined = buyers.join(new, ["ano_venda", "mes_venda"], "left").withColumn(
        "novos_compradores", F.coalesce("_novos", F.lit(0)).cast("bigint")
    )
    running = Window.orderBy("ano_venda", "mes_venda").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return joined.select(
        "ano_venda",
        "mes_venda",
        "compradores",
        "novos_compradores",
        F.sum("novos_compradores").over(running).cast("bigint").alias("acumulado"),
    ).orderBy("ano_venda", "mes_venda")


def purchase_cohort_retention(sales: DataFrame) -> DataFrame:
    """Share of each first-purchase-month cohort active k calendar months later."""
    active = _known_buyer_dated(sales).select("id_cliente", F.trunc(F.to_date("data_venda"), "month").alias("_mes")).distinct()
    cohort = active.groupBy("id_cliente").agg(F.min("_mes").alias("coorte"))
    sizes = cohort.groupBy("coorte").agg(F.count(F.lit(1)).alias("clientes_coorte"))
    offsets = active.join(cohort, "id_cliente").select(
        "coorte", F.months_between("_mes", "coorte").cast("int").alias("mes_offset")
    )
    counts = offsets.groupBy("coorte", "mes_offset").agg(F.count(F.lit(1)).alias("ativos"))
    return counts.join(sizes, "coorte").select(
        "coorte",
        "mes_offset",
        "clientes_coorte",
        "ativos",
        (F.col("ativos").cast("double") / F.col("clientes_coorte")).alias("taxa"),
    )


def signup_cohort_activity(customers: DataFrame, silver: DataFrame) -> DataFrame:
    """Per sign-up month: customers registered, how many ever bought, and their silver revenue."""
    registered = customers.groupBy("id_cliente").agg(F.min("data_cadastro").alias("_first"))
    bought = silver.where(F.col("id_cliente").isNotNull()).groupBy("id_cliente").agg(
        F.sum("receita_total").alias("_r"), F.count(F.lit(1)).alias("_n")
    )
    joined = registered.join(bought, "id_cliente", "left")
    return joined.groupBy(F.trunc(F.to_date("_first"), "month").alias("mes_cadastro")).agg(
        F.count(F.lit(1)).alias("cadastrados"),
        F.count_if(F.col("_n").isNotNull()).cast("bigint").alias("compradores"),
        F.sum("_r").cast("decimal(31,2)").alias("receita"),
    )


def customer_purchase_gaps(sales: DataFrame) -> DataFrame:
    """Mean days between distinct purchase dates, for buyers with two or more dates."""
    dates = _known_buyer_dated(sales).select("id_cliente", F.to_date("data_venda").alias("_d")).distinct()
    per = dates.groupBy("id_cliente").agg(
        F.count(F.lit(1)).alias("datas_distintas"),
        F.min("_d").alias("primeira_compra"),
        F.max("_d").alias("ultima_compra"),
    )
    return per.where(F.col("datas_distintas") >= 2).withColumn(
        "dias_medios_entre_compras",
        F.datediff("ultima_compra", "primeira_compra").cast("double") / (F.col("datas_distintas") - 1),
    )


def _score(df: DataFrame, measure: str, name: str, larger_is_better: bool) -> DataFrame:
    """1 + floor(5 * (buyers ranked strictly below) / N), capped at 5; null measure, null score."""
    n = df.where(F.col(measure).isNotNull()).count()
    ranked = rank_within_groups(df, [], measure, descending=not larger_is_better, name="_rk")
    score = F.least(F.lit(5), F.lit(1) + F.floor(F.lit(5) * (F.col("_rk") - 1) / F.lit(max(n, 1))))
    return ranked.withColumn(name, F.when(F.col(measure).isNotNull(), score.cast("int"))).drop("_rk")


def customer_rfm(silver: DataFrame) -> DataFrame:
    """Recency, frequency and monetary value per buyer, with 1-5 quintile-style scores.

    The reference date is the latest sale date. Scores rank buyers with the distributed
    rank, so a value shared by a third of the buyers (one purchase, say) costs one row.
    """
    buyers = silver.where(F.col("id_cliente").isNotNull())
    reference = silver.agg(F.max("data_venda_date")).first()[0]
    per = buyers.groupBy("id_cliente").agg(
        F.max("data_venda_date").alias("ultima_compra"),
        F.count_distinct("id_venda").alias("frequencia"),
        F.sum("receita_total").cast("decimal(31,2)").alias("valor"),
    )
    per = per.withColumn(
        "recencia_dias",
        F.datediff(F.lit(reference), F.col("ultima_compra")).cast("int") if reference is not None else F.lit(None).cast("int"),
    )
    per = stored(per, "buyers")  # scored three times
    # Recency scores count buyers with strictly larger recency: the larger, the lower the score.
    scored = _score(per, "recencia_dias", "score_r", larger_is_better=False)
    scored = _score(scored, "frequencia", "score_f", larger_is_better=True)
    scored = _score(scored, "valor", "score_m", larger_is_better=True)
    return scored.select(
        "id_cliente", "ultima_compra", "recencia_dias", "frequencia", "valor", "score_r", "score_f", "score_m"
    )


def active_buyers(sales: DataFrame, spans: tuple[int, ...] = (7, 30, 90)) -> DataFrame:
    """Different buyers in the calendar days up to each sale date, for several numbers of days.

    A sale keeps its buyer active until the buyer's next sale date or the end of the span, whichever comes
    first; adding up the starts and ends of these times by date counts every buyer once. Windows run per buyer, over
    their distinct sale dates, and over the calendar.
    """
    dated = sales.where("data_venda is not null").select("id_cliente", F.to_date("data_venda").alias("data_venda"))
    days = dated.distinct().withColumn("_next", F.lead("data_venda").over(Window.partitionBy("id_cliente").orderBy("data_venda")))
    known = F.col("id_cliente").isNotNull()
    moves = [F.struct(F.col("data_venda").alias("dia"), F.lit(True).alias("venda"), *[known.cast("int").alias(f"ativos_{d}d") for d in spans])]
    for span in spans:
        end = F.least(F.date_add("data_venda", span), "_next")
        moves.append(F.struct(end.alias("dia"), F.lit(False).alias("venda"), *[(-known.cast("int") if d == span else F.lit(0)).alias(f"ativos_{d}d") for d in spans]))
    by_day = days.select(F.inline(F.array(*moves))).groupBy("dia").agg(F.max("venda").alias("venda"), *[F.sum(f"ativos_{d}d").alias(f"ativos_{d}d") for d in spans])
    so_far = Window.orderBy("dia").rowsBetween(Window.unboundedPreceding, 0)
    return by_day.select(F.col("dia").alias("data_venda"), "venda", *[F.sum(f"ativos_{d}d").over(so_far).alias(f"ativos_{d}d") for d in spans]).where("venda").drop("venda")


# Reference SQL, for DuckDB over the raw tables.
NEW_BUYERS_BY_MONTH_SQL = """
WITH s AS (SELECT id_cliente, CAST(year(data_venda) AS INTEGER) AS ano_venda, CAST(month(data_venda) AS INTEGER) AS mes_venda
           FROM vendas WHERE id_cliente IS NOT NULL AND data_venda IS NOT NULL),
b AS (SELECT ano_venda, mes_venda, COUNT(DISTINCT id_cliente) AS compradores FROM s GROUP BY 1, 2),
f AS (SELECT id_cliente, MIN(ano_venda * 100 + mes_venda) AS ym FROM s GROUP BY 1),
n AS (SELECT ym, COUNT(*) AS novos FROM f GROUP BY 1)
SELECT b.ano_venda, b.mes_venda, b.compradores, CAST(COALESCE(n.novos, 0) AS BIGINT) AS novos_compradores,
       CAST(SUM(COALESCE(n.novos, 0)) OVER (ORDER BY b.ano_venda, b.mes_venda) AS BIGINT) AS acumulado
FROM b LEFT JOIN n ON n.ym = b.ano_venda * 100 + b.mes_venda
ORDER BY 1, 2
"""

PURCHASE_COHORT_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT id_cliente, CAST(date_trunc('month', data_venda) AS DATE) AS mes
           FROM vendas WHERE id_cliente IS NOT NULL AND data_venda IS NOT NULL),
c AS (SELECT id_cliente, MIN(mes) AS coorte FROM a GROUP BY 1),
z AS (SELECT coorte, COUNT(*) AS clientes_coorte FROM c GROUP BY 1),
o AS (SELECT c.coorte, CAST(date_diff('month', c.coorte, a.mes) AS INTEGER) AS mes_offset, COUNT(*) AS ativos
      FROM a JOIN c USING (id_cliente) GROUP BY 1, 2)
SELECT o.coorte, o.mes_offset, z.clientes_coorte, o.ativos, CAST(o.ativos AS DOUBLE) / z.clientes_coorte AS taxa
FROM o JOIN z USING (coorte)
"""

SIGNUP_COHORT_ACTIVITY_SQL = """
WITH r AS (SELECT id_cliente, MIN(data_cadastro) AS f FROM clientes GROUP BY 1),
b AS (SELECT id_cliente, SUM(CAST(quantidade * CAST(ROUND(preco_unitario, 2) AS DECIMAL(10,2)) AS DECIMAL(21,2))) AS rv,
             COUNT(*) AS n FROM vendas WHERE id_cliente IS NOT NULL GROUP BY 1)
SELECT CAST(date_trunc('month', r.f) AS DATE) AS mes_cadastro, COUNT(*) AS cadastrados,
       COUNT(b.n) AS compradores, CAST(SUM(b.rv) AS DECIMAL(31,2)) AS receita
FROM r LEFT JOIN b USING (id_cliente) GROUP BY 1
"""

CUSTOMER_PURCHASE_GAPS_SQL = """
WITH d AS (SELECT DISTINCT id_cliente, CAST(data_venda AS DATE) AS d FROM vendas
           WHERE id_cliente IS NOT NULL AND data_venda IS NOT NULL)
SELECT id_cliente, COUNT(*) AS datas_distintas, MIN(d) AS primeira_compra, MAX(d) AS ultima_compra,
       CAST(date_diff('day', MIN(d), MAX(d)) AS DOUBLE) / (COUNT(*) - 1) AS dias_medios_entre_compras
FROM d GROUP BY 1 HAVING COUNT(*) >= 2
"""

CUSTOMER_RFM_SQL = """
WITH s AS (SELECT id_cliente, id_venda, CAST(data_venda AS DATE) AS d,
                  CAST(quantidade * CAST(ROUND(preco_unitario, 2) AS DECIMAL(10,2)) AS DECIMAL(21,2)) AS r FROM vendas),
ref AS (SELECT MAX(d) AS m FROM s),
b AS (SELECT id_cliente, MAX(d) AS ultima_compra, COUNT(DISTINCT id_venda) AS frequencia,
             CAST(SUM(r) AS DECIMAL(31,2)) AS valor FROM s WHERE id_cliente IS NOT NULL GROUP BY 1),
x AS (SELECT b.*, CAST(date_diff('day', b.ultima_compra, ref.m) AS INTEGER) AS recencia_dias FROM b, ref),
n AS (SELECT COUNT(recencia_dias) AS nr, COUNT(frequencia) AS nf, COUNT(valor) AS nm FROM x)
SELECT id_cliente, ultima_compra, recencia_dias, frequencia, valor,
  CASE WHEN recencia_dias IS NOT NULL THEN CAST(LEAST(5, 1 + FLOOR(5 * (RANK() OVER (ORDER BY recencia_dias DESC NULLS LAST) - 1) / nr)) AS INTEGER) END AS score_r,
  CASE WHEN frequencia IS NOT NULL THEN CAST(LEAST(5, 1 + FLOOR(5 * (RANK() OVER (ORDER BY frequencia ASC NULLS LAST) - 1) / nf)) AS INTEGER) END AS score_f,
  CASE WHEN valor IS NOT NULL THEN CAST(LEAST(5, 1 + FLOOR(5 * (RANK() OVER (ORDER BY valor ASC NULLS LAST) - 1) / nm)) AS INTEGER) END AS score_m
FROM x, n
"""

ACTIVE_BUYERS_SQL = """
WITH days AS (SELECT DISTINCT CAST(data_venda AS DATE) AS d FROM vendas WHERE data_venda IS NOT NULL),
     bought AS (SELECT DISTINCT CAST(data_venda AS DATE) AS b, id_cliente FROM vendas WHERE data_venda IS NOT NULL AND id_cliente IS NOT NULL)
SELECT d, count(DISTINCT CASE WHEN b > d - 7 THEN id_cliente END), count(DISTINCT CASE WHEN b > d - 30 THEN id_cliente END), count(DISTINCT id_cliente)
FROM days LEFT JOIN bought ON b <= d AND b > d - 90 GROUP BY d
"""
