"""Table changes, stalled products, compaction, demand and recommendations."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.conftest import same_rows
from vitrine import jobs
from vitrine.operators.models import customer_clusters, daily_revenue_forecast, product_demand_forecast
from vitrine.operators.layers import silver_sales
from vitrine.schemas import SALES
from vitrine.sources.lake import read_raw_table
from vitrine.streaming.stalled_products import stalled_products, watch_products


def _apply(old, changes, columns):
    rows = {r[0]: tuple(r) for r in old.collect()}
    for c in changes.collect():
        if c.operacao == "removido":
            del rows[c[0]]
        else:
            assert (c.operacao == "inserido") == (c[0] not in rows)
            new = tuple(c[n] for n in columns)
            if c.operacao == "alterado":
                assert c.colunas_alteradas == [n for n, a, b in zip(columns, rows[c[0]], new) if a != b]
            rows[c[0]] = new
    return rows


def test_changes_of_customers(spark, data_root):
    root = os.path.join(data_root, "odd")
    columns = jobs.CUSTOMER_COLUMNS
    old = jobs.merge_customer_dimension(spark, root).select(*columns)
    new = jobs.customer_history_versions(spark, root).where("atual").select(*columns)
    assert _apply(old, jobs.table_changes(spark, root), columns) == {r[0]: tuple(r) for r in new.collect()}


def _silences(rows, days):
    times = defaultdict(set)
    for r in rows:
        if r.data_venda and r.id_produto is not None and r.quantidade and r.quantidade > 0:
            times[r.id_produto].add(r.data_venda)
    latest = max(t for ts in times.values() for t in ts)
    out = []
    for product, ts in times.items():
        ts = sorted(ts)
        out += [(product, a, b) for a, b in zip(ts, ts[1:]) if b - a > timedelta(days=days)]
        out += [(product, ts[-1], None)] if latest - ts[-1] > timedelta(days=days) else []
    return out


def test_silences_follow_late_sales_and_restarts(spark, data_root, scratch):
    """The sales arrive in random order over many batches; the alerts are right after every delivery."""
    rows = read_raw_table(spark, os.path.join(data_root, "sf0.001"), "vendas").where("id_produto % 4 = 0")
    parts = rows.randomSplit([1.0] * 3, seed=3)
    seen = []
    for part in parts:
        part.repartition(7).write.mode("append").parquet(f"{scratch}/landing")
        watch_products(spark, f"{scratch}/landing", f"{scratch}/t", f"{scratch}/progress", days=20, max_files_per_trigger=1).awaitTermination()
        seen += part.collect()
        ok, why = same_rows(stalled_products(spark, f"{scratch}/t", 20).collect(), _silences(seen, 20))
        assert ok, why


def test_demand_forecast_is_closer_than_simple_ones(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    sales = jobs.sales_corrected(spark, root).where("data_venda is not null and id_produto is not null and quantidade > 0").collect()
    end = max(s.data_venda for s in sales).date()
    sold, before, known = defaultdict(int), defaultdict(int), set()
    for s in sales:
        age = (end - s.data_venda.date()).days
        if age < 28:
            sold[s.id_produto] += s.quantidade
        else:
            known.add(s.id_produto)
            before[s.id_produto] += s.quantidade if age < 56 else 0
    got = {r.id_produto: r.unidades_previstas for r in jobs.product_demand_forecast(spark, root).collect()}
    assert set(got) == known and min(got.values()) >= 0
    miss = sum(abs(v - sold[p]) for p, v in got.items())
    assert miss < sum(sold[p] for p in known)
    assert miss < sum(abs(before[p] - sold[p]) for p in known)


def _tastes(seed=1):
    """Made up for this test: buyers of two kinds, each buying from its own half of 60 products."""
    rng = random.Random(seed)
    rows = []
    for buyer in range(300):
        for product in rng.sample(range(30), 9):
            rows.append((len(rows), datetime(2024, 1, 1), buyer, product + 30 * (buyer % 2), "app", 1, None))
    return rows


def test_models_without_sales(spark):
    silver = silver_sales(spark.createDataFrame([], SALES))
    assert customer_clusters(silver).count() == 0 == daily_revenue_forecast(silver).count()
    assert product_demand_forecast(spark.createDataFrame([], SALES), date(2024, 1, 1)).count() == 0
    assert product_demand_forecast(spark.createDataFrame([], SALES)).count() == 0
