"""Ready-to-run jobs: each takes a SparkSession and the lake folder holding the raw tables.

Every job reads `vendas`, `clientes`, `produtos` and `preco_competidores` from
`<folder>/<table>.parquet` and returns a lazy DataFrame (jobs that publish tables write
them first and return what they wrote, read back). Parameters keep the dashboard's
defaults; call the operators in `vitrine.operators` directly for other values.

Jobs that store tables use a warehouse under the session's `spark.sql.warehouse.dir`,
with databases prefixed by a tag of the lake folder, so rerunning a job on the same
folder replaces its earlier tables.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import (
    approximate,
    basket,
    canonical,
    changes,
    customer_analytics,
    dimensions,
    layers,
    market,
    marts,
    models,
    pricing_analytics,
    quality,
    questions,
    recommendations,
    reconcile,
    reports,
    sales_analytics,
)
from vitrine.plans import dashboards, warehouse
from vitrine.plans.upsert import current_rows, upsert_latest
from vitrine.schemas import RAW_SCHEMAS
from vitrine.sources import lake
from vitrine.sources.storage import durable_root, namespace_for, stored


def _raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    return lake.read_raw_table(spark, root, name)


def _sales(spark, root):
    return _raw(spark, root, "vendas")


def _customers(spark, root):
    return _raw(spark, root, "clientes")


def _products(spark, root):
    return _raw(spark, root, "produtos")


def _competitor(spark, root):
    return _raw(spark, root, "preco_competidores")


def _silver(spark, root):
    return layers.silver_sales_from_raw(_sales(spark, root))


def _hourly(spark, root):
    return marts.hourly_measures(_silver(spark, root))


def _segments(spark, root):
    return marts.customer_segments(_silver(spark, root), _customers(spark, root), ordered=False)


def _buyers(spark, root):
    """The customer mart without its ranking, for reports that don't show one."""
    return marts.customer_segments(_silver(spark, root), _customers(spark, root), ranked=False)


def _pricing(spark, root):
    return marts.price_competitiveness(_products(spark, root), _competitor(spark, root), _silver(spark, root), ordered=False)


def warehouse_for(spark: SparkSession, root: str) -> warehouse.Warehouse:
    """The warehouse of a lake folder, under the session's warehouse folder, which outlasts the session."""
    return warehouse.Warehouse(spark, f"{durable_root(spark)}/vitrine", prefix=namespace_for(root) + "_").create()


# Sources and loading.


def list_lake_files(spark, root):
    return lake.list_lake_files(spark, root)


def describe_columns(spark, root):
    return lake.describe_columns(spark, {n: lake.read_parquet(spark, lake.table_path(root, n)) for n in RAW_SCHEMAS})


def ingest_lake_tables(spark, root):
    return warehouse.ingest_lake_tables(warehouse_for(spark, root), root)


def refresh_warehouse(spark, root):
    w = warehouse_for(spark, root)
    warehouse.ingest_lake_tables(w, root)
    return warehouse.refresh_warehouse(w)


def refresh_layer(spark, root):
    """Rebuild the gold layer alone from the stored silver tables, building the warehouse first if it is new."""
    w = warehouse_for(spark, root)
    if not w.stored("gold_pricing", "precos_competitividade").exists():
        refresh_warehouse(spark, root)
    return warehouse.refresh_layer(w, "gold")


def refresh_customer_mart(spark, root):
    w = warehouse_for(spark, root)
    warehouse.ingest_lake_tables(w, root, ("vendas", "clientes"))
    return warehouse.refresh_customer_mart(w)


# Silver tables and gold marts, stored and read back.


def _store(spark, root, layer, table, df, columns, partition_by=(), arranged=False):
    w = warehouse_for(spark, root)
    w.write(df, layer, table, partition_by, arranged)
    return w.table(layer, table).select(*columns)


def silver_sales(spark, root):
    df = layers.by_month(_silver(spark, root))
    return _store(spark, root, "silver", "silver_vendas", df, df.columns, layers.SILVER_PARTITIONS, arranged=True)


def silver_customers(spark, root):
    df = layers.silver_customers(layers.bronze_customers(_customers(spark, root)))
    return _store(spark, root, "silver", "silver_clientes", df, df.columns)


def silver_products(spark, root):
    df = layers.silver_products(layers.bronze_products(_products(spark, root)))
    return _store(spark, root, "silver", "silver_produtos", df, df.columns)


def silver_competitor_prices(spark, root):
    df = layers.silver_competitor_prices(layers.bronze_competitor_prices(_competitor(spark, root)))
    return _store(spark, root, "silver", "silver_preco_competidores", df, df.columns)


def sales_by_hour(spark, root):
    df = _hourly(spark, root)
    stored = _store(spark, root, "gold_sales", "vendas_temporais", df, df.columns)
    return stored.orderBy(F.col("data_venda").desc_nulls_first(), F.col("hora_venda").asc_nulls_first())


def sales_year_to_date(spark, root):
    df = marts.sales_year_to_date(_silver(spark, root), ordered=False)
    stored = _store(spark, root, "gold_sales", "vendas_acumuladas_ytd", df, df.columns)
    return stored.orderBy(F.col("ano_venda").asc_nulls_last(), F.col("mes_venda").asc_nulls_last())


def customer_segments(spark, root):
    df = _segments(spark, root)
    return _store(spark, root, "gold_cs", "clientes_segmentacao", df, df.columns).orderBy("ranking_receita")


def price_competitiveness(spark, root):
    df = _pricing(spark, root)
    stored = _store(spark, root, "gold_pricing", "precos_competitividade", df, df.columns)
    return stored.orderBy(F.col("diferenca_percentual_vs_media").desc_nulls_first())


# Exploratory questions on the raw tables.


def product_catalog(spark, root):
    return questions.product_catalog(_products(spark, root))


def most_expensive_products(spark, root):
    return questions.most_expensive_products(_products(spark, root))


def products_above_price(spark, root):
    return questions.products_above_price(_products(spark, root))


def total_revenue(spark, root):
    return questions.total_revenue(_sales(spark, root))


def revenue_by_category(spark, root):
    return questions.revenue_by_category(_sales(spark, root), _products(spark, root))


def category_revenue_ranking(spark, root):
    return questions.category_revenue_ranking(_sales(spark, root), _products(spark, root))


def revenue_by_product(spark, root):
    return questions.revenue_by_product(_sales(spark, root), _products(spark, root))


def top_products_by_revenue(spark, root):
    return questions.top_products_by_revenue(_sales(spark, root), _products(spark, root))


def sales_count(spark, root):
    return questions.sales_count(_sales(spark, root))


def average_ticket(spark, root):
    return questions.average_ticket(_sales(spark, root))


def revenue_by_channel(spark, root):
    return questions.revenue_by_channel(_sales(spark, root))


def revenue_by_month(spark, root):
    return questions.revenue_by_month(_sales(spark, root))


# Dashboard reports.


def coerce_measures(spark, root):
    return reports.coerce_measures(_pricing(spark, root))


def pricing_kpis(spark, root):
    return reports.pricing_kpis(_pricing(spark, root))


def price_position_distribution(spark, root):
    return reports.price_position_distribution(_pricing(spark, root))


def category_competitiveness(spark, root):
    return reports.category_competitiveness(_pricing(spark, root))


def price_vs_volume(spark, root):
    return reports.price_vs_volume(_pricing(spark, root))


def price_alerts(spark, root):
    return reports.price_alerts(_pricing(spark, root))


def format_report(spark, root):
    return reports.format_report(_pricing(spark, root))


def filter_options(spark, root):
    return reports.filter_options(_hourly(spark, root), _buyers(spark, root), _pricing(spark, root))


def sales_kpis(spark, root):
    return reports.sales_kpis(_hourly(spark, root))


def daily_revenue(spark, root):
    return reports.daily_revenue(_hourly(spark, root))


def weekday_revenue(spark, root):
    return reports.weekday_revenue(_hourly(spark, root))


def hourly_sales_volume(spark, root):
    return reports.hourly_sales_volume(_hourly(spark, root))


def customer_kpis(spark, root):
    return reports.customer_kpis(_buyers(spark, root))


def segment_distribution(spark, root):
    return reports.segment_distribution(_buyers(spark, root))


def segment_revenue(spark, root):
    return reports.segment_revenue(_buyers(spark, root))


def top_customers(spark, root):
    return reports.top_customers(_segments(spark, root))


def customers_by_state(spark, root):
    return reports.customers_by_state(_buyers(spark, root))


def customer_detail(spark, root):
    return reports.customer_detail(_segments(spark, root))


def sales_dashboard_page(spark, root):
    return dashboards.sales_page_table(dashboards.sales_page(_hourly(spark, root)))


def customers_dashboard_page(spark, root):
    return dashboards.customers_page_table(dashboards.customers_page(_segments(spark, root)))


def pricing_dashboard_page(spark, root):
    return dashboards.pricing_page_table(dashboards.pricing_page(_pricing(spark, root)))


# Data quality.


def dedupe_sales(spark, root):
    return quality.dedupe_sales(_sales(spark, root))


def sales_key_conflicts(spark, root):
    return quality.sales_key_conflicts(_sales(spark, root))


def duplicate_dimension_keys(spark, root):
    return quality.duplicate_dimension_keys(_customers(spark, root), _products(spark, root))


def orphan_sales_report(spark, root):
    return quality.orphan_sales_report(_sales(spark, root), _customers(spark, root), _products(spark, root))


def products_without_sales(spark, root):
    return quality.products_without_sales(_products(spark, root), _sales(spark, root))


def products_without_competitor_prices(spark, root):
    return quality.products_without_competitor_prices(_products(spark, root), _competitor(spark, root))


def customers_without_purchases(spark, root):
    return quality.customers_without_purchases(_customers(spark, root), _sales(spark, root))


def column_profile(spark, root):
    return quality.column_profile({n: _raw(spark, root, n) for n in RAW_SCHEMAS})


def quarantine_invalid_sales(spark, root):
    """Write the clean and quarantined sales tables; return the quarantined rows."""
    w = warehouse_for(spark, root)
    classified = quality.classify_sales(_sales(spark, root), _customers(spark, root), _products(spark, root))
    # Both tables are cut from one classification, so the membership joins run once.
    fixed = stored(classified, "classified_sales")
    clean = fixed.where(F.size("motivos") == 0).drop("motivos")
    quarantined = fixed.where(F.size("motivos") > 0)
    w.write(clean, "silver", "vendas_validas")
    w.write(quarantined, "silver", "vendas_quarentena")
    return w.table("silver", "vendas_quarentena")


def sales_corrected(spark, root):
    return canonical.sales_corrected(dimensions.with_arrival(_sales(spark, root)))


def build_conformed_sales(spark, root):
    """Store the sales table that analysts start from, and return it."""
    products = dimensions.latest_by_key(dimensions.with_arrival(_products(spark, root)), "id_produto", PRODUCT_COLUMNS)
    df = canonical.conformed_sales(sales_corrected(spark, root), products, customer_history_versions(spark, root), _sales(spark, root))
    return _store(spark, root, "silver", "vendas_conformadas", df, df.columns)


def channel_canonical(spark, root):
    return canonical.channel_canonical(_sales(spark, root))


def state_canonical(spark, root):
    """Map the states, and store the customers whose state can't be mapped as a table of their own."""
    w = warehouse_for(spark, root)
    states = stored(canonical.state_canonical(_customers(spark, root)), "customer_states")
    w.write(canonical.unmapped_customers(states), "silver", "clientes_sem_uf")
    return states


def late_arrival_report(spark, root):
    return reconcile.late_arrival_report(_sales(spark, root), lake.read_parquet(spark, lake.table_path(root, "vendas_cargas")))


def reconcile_mart_revenue(spark, root):
    silver = _silver(spark, root)
    found = {
        "vendas_temporais": (_hourly(spark, root), "receita_total"),
        "vendas_acumuladas_ytd": (marts.sales_year_to_date(silver, ordered=False), "receita_mensal"),
        "clientes_segmentacao": (_buyers(spark, root), "receita_total"),
        "precos_competitividade": (_pricing(spark, root), "receita_total"),
    }
    return reconcile.reconcile_mart_revenue(silver, found)


# Sales, customer and pricing analyses.


def weekday_hour_heatmap(spark, root):
    return sales_analytics.weekday_hour_heatmap(_silver(spark, root))


def rolling_7day_revenue(spark, root):
    return sales_analytics.rolling_7day_revenue(_silver(spark, root))


def monthly_revenue_growth(spark, root):
    return sales_analytics.monthly_revenue_growth(_silver(spark, root))


def channel_mix_by_month(spark, root):
    return sales_analytics.channel_mix_by_month(_silver(spark, root))


def revenue_rollup(spark, root):
    return sales_analytics.revenue_rollup(_silver(spark, root))


def top_products_per_month(spark, root):
    return sales_analytics.top_products_per_month(_silver(spark, root))


def product_rank_in_category(spark, root):
    return sales_analytics.product_rank_in_category(_products(spark, root), _silver(spark, root))


def revenue_by_state(spark, root):
    return sales_analytics.revenue_by_state(_silver(spark, root), _customers(spark, root))


def new_buyers_by_month(spark, root):
    return customer_analytics.new_buyers_by_month(_sales(spark, root))


def customer_rfm(spark, root):
    return customer_analytics.customer_rfm(_silver(spark, root))


def purchase_cohort_retention(spark, root):
    return customer_analytics.purchase_cohort_retention(_sales(spark, root))


def signup_cohort_activity(spark, root):
    return customer_analytics.signup_cohort_activity(_customers(spark, root), _silver(spark, root))


def customer_purchase_gaps(spark, root):
    return customer_analytics.customer_purchase_gaps(_sales(spark, root))


def active_buyers(spark, root):
    return customer_analytics.active_buyers(_sales(spark, root))


def competitor_price_at_sale(spark, root):
    return market.competitor_price_at_sale(stored(sales_corrected(spark, root), "corrected_sales"), _competitor(spark, root))


def competitor_cut_impact(spark, root):
    return market.competitor_cut_impact(stored(sales_corrected(spark, root), "corrected_sales"), _competitor(spark, root))


def latest_competitor_prices(spark, root):
    return pricing_analytics.latest_competitor_prices(_competitor(spark, root))


def competitor_price_changes(spark, root):
    return pricing_analytics.competitor_price_changes(_competitor(spark, root))


def competitor_price_outliers(spark, root):
    return pricing_analytics.competitor_price_outliers(_competitor(spark, root))


def competitor_coverage(spark, root):
    return pricing_analytics.competitor_coverage(_competitor(spark, root), _products(spark, root))


def price_elasticity_by_product(spark, root):
    return pricing_analytics.price_elasticity_by_product(_sales(spark, root))


def product_copurchase_pairs(spark, root):
    return basket.product_copurchase_pairs(_sales(spark, root))


# Current rows and history of the dimensions.

CUSTOMER_COLUMNS = RAW_SCHEMAS["clientes"].fieldNames()
PRODUCT_COLUMNS = RAW_SCHEMAS["produtos"].fieldNames()


def _merge_twice(spark, root, name, key, columns):
    """Upsert the table's rows into the stored dimension, then apply them again (a no-op)."""
    w = warehouse_for(spark, root)
    target = w.stored("current", name).path
    rows = dimensions.with_arrival(_raw(spark, root, name))
    upsert_latest(spark, target, rows, key, columns)
    upsert_latest(spark, target, rows, key, columns)
    return current_rows(spark, target, key, columns)


def merge_customer_dimension(spark, root):
    return _merge_twice(spark, root, "clientes", "id_cliente", CUSTOMER_COLUMNS)


def merge_product_catalog(spark, root):
    return _merge_twice(spark, root, "produtos", "id_produto", PRODUCT_COLUMNS)


def customer_history_versions(spark, root):
    changes = lake.read_parquet(spark, lake.table_path(root, "clientes_alteracoes"))
    return dimensions.customer_history(dimensions.with_arrival(changes))


def table_changes(spark, root):
    """What the customers' change feed knows that the customer table does not."""
    old = dimensions.latest_by_key(dimensions.with_arrival(_customers(spark, root)), "id_cliente", CUSTOMER_COLUMNS)
    new = customer_history_versions(spark, root).where("atual").select(*CUSTOMER_COLUMNS)
    return changes.table_changes(stored(old, "old_customers"), stored(new, "new_customers"), "id_cliente")


def price_competitiveness_latest(spark, root):
    current = dimensions.latest_by_key(dimensions.with_arrival(_products(spark, root)), "id_produto", PRODUCT_COLUMNS)
    return pricing_analytics.price_competitiveness_latest(current, _competitor(spark, root))


# Approximate answers and models.


def approx_distinct_customers_by_day(spark, root):
    return approximate.approx_distinct_customers_by_day(_sales(spark, root))


def approx_revenue_percentiles_by_category(spark, root):
    return approximate.approx_revenue_percentiles_by_category(_silver(spark, root), _products(spark, root))


def approx_top_products(spark, root):
    return approximate.approx_top_products(_sales(spark, root))


def similar_products_approx(spark, root):
    return approximate.similar_products_approx(_sales(spark, root))


def customer_churn_model(spark, root):
    return models.customer_churn_model(_silver(spark, root))


def customer_clusters(spark, root):
    return models.customer_clusters(_silver(spark, root))


def daily_revenue_forecast(spark, root):
    return models.daily_revenue_forecast(_silver(spark, root))


def product_demand_forecast(spark, root, days=28):
    """Forecast the last `days` days from the sales before them, to be held against what was sold."""
    sales = stored(sales_corrected(spark, root), "corrected_sales")
    last = sales.where("id_produto is not null and quantidade > 0").agg(F.max(F.to_date("data_venda"))).first()[0]
    return models.product_demand_forecast(sales, last and last - timedelta(days=days), days)


def product_recommendations(spark, root):
    return recommendations.product_recommendations(_sales(spark, root), _products(spark, root))
