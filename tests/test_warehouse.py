"""Loading and refreshing the warehouse: replacement, rerun safety and partial refresh."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from vitrine.operators import layers
from vitrine.operators.models import customer_churn_model
from vitrine.plans import distinct
from vitrine.plans import warehouse as wh
from vitrine.sources.lake import list_lake_files, read_raw_table


def _warehouse(spark, scratch, prefix):
    return wh.Warehouse(spark, f"{scratch}/warehouse", prefix=prefix).create()


def test_ingest_twice_keeps_one_copy(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.001")
    w = _warehouse(spark, scratch, "ing_")
    first = {r.tabela: r for r in wh.ingest_lake_tables(w, root).collect()}
    second = {r.tabela: r for r in wh.ingest_lake_tables(w, root).collect()}
    for name in ("vendas", "clientes", "produtos", "preco_competidores"):
        rows = read_raw_table(spark, root, name).count()
        assert first[name].linhas_origem == rows and first[name].confere
        assert second[name].linhas_destino == rows and second[name].confere


def test_partial_refresh_leaves_other_tables(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.001")
    w = _warehouse(spark, scratch, "part_")
    wh.ingest_lake_tables(w, root)
    wh.refresh_warehouse(w)
    files_before = sorted(w.table("gold_pricing", "precos_competitividade").inputFiles())
    report = wh.refresh_customer_mart(w, vip=1000, top_tier=500).collect()
    assert {r.tabela for r in report} == {
        "bronze_vendas",
        "bronze_clientes",
        "silver_vendas",
        "silver_clientes",
        "clientes_segmentacao",
    }
    assert sorted(w.table("gold_pricing", "precos_competitividade").inputFiles()) == files_before
    segments = {r.segmento_cliente for r in w.table("gold_cs", "clientes_segmentacao").collect()}
    assert "VIP" in segments


def test_list_lake_files(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    paths = [r.path for r in list_lake_files(spark, root).collect()]
    for name in ("vendas", "clientes", "produtos", "preco_competidores"):
        assert sum(1 for p in paths if p.endswith(f"/{name}.parquet")) == 1
    uri = "file://" + root
    assert all(r.path.startswith(uri + "/") for r in list_lake_files(spark, uri).collect())


def test_stopped_rebuild_keeps_the_table_and_a_new_catalog_finds_it(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.001")
    w = _warehouse(spark, scratch, "stop_")
    wh.ingest_lake_tables(w, root, ("produtos",))
    rows = w.table("raw", "produtos").count()
    broken = read_raw_table(spark, root, "produtos").withColumn("marca", F.raise_error(F.lit("stopped half way")))
    with pytest.raises(Exception, match="stopped half way"):
        w.write(broken, "raw", "produtos")
    assert w.table("raw", "produtos").count() == rows
    spark.sql(f"DROP VIEW {w.name('raw', 'produtos')}")  # as in a session whose catalog does not last
    assert _warehouse(spark, scratch, "stop_").table("raw", "produtos").count() == rows
    assert {r.tabela: r.confere for r in wh.ingest_lake_tables(w, root, ("produtos",)).collect()} == {"produtos": True}


def test_churn_model_after_a_load(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.001")
    wh.ingest_lake_tables(_warehouse(spark, scratch, "churn_"), root)
    silver = layers.silver_sales(read_raw_table(spark, root, "vendas"))
    scores = [r.prob_churn for r in customer_churn_model(silver).collect()]
    assert scores and all(0 <= p <= 1 for p in scores) and len(set(scores)) > 10
    assert customer_churn_model(silver.limit(0)).count() == 0


def _tables(w):
    return {t: sorted(w.table(layer, t).collect(), key=repr) for layer, t in [*(("silver", f"silver_{n}") for n in wh.RAW_TABLES), *((wh.GOLD_MARTS[m][0], m) for m in wh.GOLD_MARTS)]}


def test_refresh_of_one_layer(spark, data_root, scratch):
    w = _warehouse(spark, scratch, "layer_")
    wh.ingest_lake_tables(w, os.path.join(data_root, "sf0.001"))
    wh.refresh_warehouse(w)
    tables, marts = _tables(w), set(wh.GOLD_MARTS)
    for layer, own in (("bronze", set()), ("silver", set(tables) - marts), ("gold", marts)):
        before = {t: w.stored(s, t).parts() for s in wh.LAYERS for t in tables if w.stored(s, t).exists()}
        report = {r.tabela: r.linhas for r in wh.refresh_layer(w, layer).collect()}
        after = {t: w.stored(s, t).parts() for s in wh.LAYERS for t in tables if w.stored(s, t).exists()}
        assert len(report) == 4 and own <= set(report)
        assert {t for t in tables if before[t] != after[t]} == own
        assert all(report[t] == len(tables[t]) for t in own)
    assert _tables(w) == tables
    with pytest.raises(ValueError, match="copper"):
        wh.refresh_layer(w, "copper")


def test_refreshes_at_once_leave_one_copy(spark, data_root, scratch):
    w = _warehouse(spark, scratch, "busy_")
    wh.ingest_lake_tables(w, os.path.join(data_root, "sf0.001"))
    wh.refresh_warehouse(w)
    tables = _tables(w)
    others = [wh.Warehouse(spark.newSession(), w.root, w.prefix) for _ in range(2)]
    with ThreadPoolExecutor(3) as pool:
        runs = [pool.submit(wh.refresh_warehouse, others[0]), pool.submit(wh.refresh_layer, others[1], "gold"), pool.submit(wh.refresh_layer, w, "silver")]
    assert all(r.exception() is None for r in runs), [r.exception() for r in runs]
    assert _tables(w.create()) == tables
