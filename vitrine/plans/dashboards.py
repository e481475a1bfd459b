"""Dashboard pages: each reads its mart once and derives every table the page shows.

A page is a dict of DataFrames keyed by panel name. The selected mart rows are
checkpointed once, so the five or six panels read that copy instead of the mart. Marts are
aggregates (one row per date-hour, buyer or product), not sales.

`as_long_table` stacks a page into one table (panel, key, measure, value, order) for
callers that want a single result.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.calendar import weekday_display_position
from vitrine.operators import reports
from vitrine.sources.storage import shared_root


def _once(df: DataFrame) -> DataFrame:
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def sales_page(hourly: DataFrame, month: int | None = None) -> dict[str, DataFrame]:
    rows = _once(hourly if month is None else hourly.where(F.col("mes_venda") == F.lit(int(month))))
    return {
        "kpis": reports.sales_kpis(rows),
        "diario": reports.daily_revenue(rows),
        "dia_semana": reports.weekday_revenue(rows),
        "hora": reports.hourly_sales_volume(rows),
    }


def customers_page(segments: DataFrame, segment: str | None = None, top_n: int = 10) -> dict[str, DataFrame]:
    rows = _once(segments)
    return {
        "kpis": reports.customer_kpis(rows),
        "segmentos": reports.segment_distribution(rows),
        "receita_segmento": reports.segment_revenue(rows),
        "top_clientes": reports.top_customers(rows, top_n),
        "estados": reports.customers_by_state(rows),
        "detalhe": reports.customer_detail(rows, segment),
    }


def pricing_page(pricing: DataFrame, categories: Iterable[str] | None = ()) -> dict[str, DataFrame]:
    cats = list(categories or ())
    rows = _once(pricing.where(F.col("categoria").isin(cats)) if cats else pricing)
    return {
        "kpis": reports.pricing_kpis(rows),
        "classes": reports.price_position_distribution(rows),
        "categorias": reports.category_competitiveness(rows),
        "preco_volume": reports.price_vs_volume(rows),
        "alertas": reports.price_alerts(rows),
    }


def _stack(panel: str, df: DataFrame, key: str | None, order, measures: list[str]) -> DataFrame:
    key_col = F.col(key).cast("string") if key else F.lit(None).cast("string")
    pairs = F.explode(F.array(*[F.struct(F.lit(m).alias("m"), F.col(m).cast("double").alias("v")) for m in measures]))
    return df.select(
        F.lit(panel).alias("painel"), key_col.alias("chave"), order.cast("bigint").alias("ordem"), pairs.alias("_p")
    ).select("painel", "chave", F.col("_p.m").alias("medida"), F.col("_p.v").alias("valor"), "ordem")


def sales_page_table(page: dict[str, DataFrame]) -> DataFrame:
    kpi = page["kpis"]
    return (
        _stack("kpis", kpi, None, F.lit(0), kpi.columns)
        .unionByName(_stack("diario", page["diario"], "data_venda", F.datediff("data_venda", F.lit("1970-01-01")), ["receita_total"]))
        .unionByName(_stack("dia_semana", page["dia_semana"], "dia_semana_nome", weekday_display_position("dia_semana_nome"), ["receita_total"]))
        .unionByName(_stack("hora", page["hora"], "hora_venda", F.col("hora_venda"), ["total_vendas"]))
    )


def customers_page_table(page: dict[str, DataFrame]) -> DataFrame:
    kpi = page["kpis"]
    return (
        _stack("kpis", kpi, None, F.lit(0), kpi.columns)
        .unionByName(_stack("segmentos", page["segmentos"], "segmento_cliente", F.lit(0), ["total", "percentual"]))
        .unionByName(_stack("receita_segmento", page["receita_segmento"], "segmento_cliente", F.lit(0), ["receita_total"]))
        .unionByName(_stack("top_clientes", page["top_clientes"], "cliente_id", F.col("ranking_receita"), ["receita_total"]))
        .unionByName(_stack("estados", page["estados"], "estado", F.lit(0), ["total"]))
        .unionByName(_stack("detalhe", page["detalhe"], "cliente_id", F.col("ranking_receita"), ["receita_total", "total_compras", "ticket_medio"]))
    )


def pricing_page_table(page: dict[str, DataFrame]) -> DataFrame:
    kpi = page["kpis"]
    return (
        _stack("kpis", kpi, None, F.lit(0), kpi.columns)
        .unionByName(_stack("classes", page["classes"], "classificacao_preco", F.lit(0), ["total", "percentual"]))
        .unionByName(_stack("categorias", page["categorias"], "categoria", F.lit(0), ["diferenca_percentual_vs_media"]))
        .unionByName(
            _stack("preco_volume", page["preco_volume"], "produto_id", F.lit(0), ["diferenca_percentual_vs_media", "quantidade_total", "size_col"])
        )
        .unionByName(_stack("alertas", page["alertas"], "produto_id", F.lit(0), ["nosso_preco", "preco_maximo_concorrentes", "diferenca_percentual_vs_media"]))
    )
