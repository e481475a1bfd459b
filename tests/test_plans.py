"""Shape of the physical plans: pruned scans, no Python in the hot path, no single-task windows."""

from __future__ import annotations

import os
import re
from datetime import date

from pyspark.sql import functions as F

from vitrine.operators import layers, quality, questions
from vitrine.plans import distinct
from vitrine.sources.lake import read_raw_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    sales = read_raw_table(spark, root, "vendas")
    plan = _plan(questions.revenue_by_channel(sales))
    assert "ReadSchema: struct<canal_venda:string,quantidade:int,preco_unitario:decimal(18,4)>" in plan


def test_filters_reach_the_scan(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    products = read_raw_table(spark, root, "produtos")
    plan = _plan(questions.products_above_price(products))
    assert "PushedFilters: [IsNotNull(preco_atual), GreaterThan(preco_atual,500" in plan


def test_column_profile_reads_one_column_for_its_distinct_values(spark, data_root):
    sales = read_raw_table(spark, os.path.join(data_root, "sf0.01"), "vendas")
    assert "ReadSchema: struct<id_produto:bigint>" in _plan(quality.column_profile({"vendas": sales}))


def test_storing_silver_sales_moves_only_what_the_rest_follows_from(spark, data_root):
    silver = layers.silver_sales(read_raw_table(spark, os.path.join(data_root, "sf0.001"), "vendas"))
    arranged = layers.by_month(silver)
    after, moved = _plan(arranged).split("Exchange", 1)
    assert "faixa_preco" in after and "faixa_preco" not in moved and "receita_total" not in moved
    assert arranged.schema == silver.schema
    assert sorted(arranged.collect(), key=repr) == sorted(silver.collect(), key=repr)


def test_distinct_counts_spread_over_more_tasks_as_rows_grow(spark, monkeypatch):
    monkeypatch.setattr(distinct, "TASK_ROWS", 10)
    rows = spark.createDataFrame([(k, v) for k in (1, 2, None) for v in [*range(100), 5, None]], "k int, v int")
    found = distinct.group_with_distinct(rows, ["k"], [F.count("*").alias("n")], {"d": "v"}, expected=306)
    assert "31), REPARTITION_BY_NUM" in _plan(found)
    assert sorted(found.collect(), key=repr) == sorted([(1, 102, 100), (2, 102, 100), (None, 102, 100)], key=repr)
