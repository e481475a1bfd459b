"""Erasure of inactive customers: who goes, what stays, and runs that stop half way."""

from __future__ import annotations

import glob
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from vitrine.plans import erasure
from vitrine.plans import warehouse as wh
from vitrine.schemas import RAW_SCHEMAS

OLD, MIDDLE, NEW = datetime(2020, 1, 1), datetime(2022, 12, 31), datetime(2024, 12, 31)


def _warehouse(spark, scratch, prefix):
    """Made up for this test: customers 1, 2 and 5 are inactive; 3 bought lately, 4 has no dates, 6 is right at the limit."""
    customer = lambda i, at: (i, f"Cliente {i}", "SP", "Brasil", at)
    customers = [customer(1, OLD), customer(1, OLD), customer(2, None), customer(3, OLD), customer(4, None), customer(5, OLD), customer(6, MIDDLE.replace(day=1))]
    sales = [(n, at, buyer, 1, "loja_fisica", 2, 10) for n, (buyer, at) in enumerate([(1, OLD), (1, OLD), (2, OLD), (3, NEW), (4, None), (6, datetime(2023, 1, 1)), (None, OLD), (7, OLD)])]
    rows = {"clientes": customers, "vendas": sales, "produtos": [], "preco_competidores": []}
    w = wh.Warehouse(spark, f"{scratch}/w", prefix=prefix).create()
    for name, own in rows.items():
        plain = spark.createDataFrame(own, ", ".join(f"{f.name} {'int' if 'decimal' in f.dataType.simpleString() else f.dataType.simpleString()}" for f in RAW_SCHEMAS[name]))
        w.write(plain.selectExpr(*[f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in RAW_SCHEMAS[name]]), "raw", name)
    feed = w.table("raw", "clientes").selectExpr("*", "data_cadastro AS alterado_em")
    w.write(feed, "raw", erasure.FEED)
    wh.refresh_warehouse(w)
    return w


def _ids_on_storage(scratch):
    """Customer ids in any file below the warehouse, replaced copies included."""
    files = [pq.ParquetFile(f) for f in glob.glob(f"{scratch}/w/**/*.parquet", recursive=True)]
    columns = {"id_cliente", "cliente_id"}
    return {i for f in files for c in columns & set(f.schema_arrow.names) for i in f.read([c])[c].to_pylist()} - {None}


def _revenue(w):
    return w.spark.table(w.name("gold_sales", "vendas_temporais")).selectExpr("count(*)", "sum(receita_total)").first()


def test_erasure(spark, scratch):
    w = _warehouse(spark, scratch, "era_")
    revenue = _revenue(w)
    assert _ids_on_storage(scratch) == {1, 2, 3, 4, 5, 6, 7}
    report = {tuple(r) for r in erasure.erase_inactive_customers(w).collect()}
    assert report == {("vendas", 8, 0, 3), ("clientes", 7, 4, 0), ("clientes_alteracoes", 7, 4, 0)}
    assert _ids_on_storage(scratch) == {3, 4, 6, 7} and erasure.copies_left(w) == []
    assert _revenue(w) == revenue
    again = {tuple(r) for r in erasure.erase_inactive_customers(w).collect()}
    assert again == {("vendas", 8, 0, 0), ("clientes", 3, 0, 0), ("clientes_alteracoes", 3, 0, 0)}


@pytest.mark.parametrize("writes", [1, 2, 4])
def test_repeated_run_completes_a_stopped_one(spark, scratch, monkeypatch, writes):
    w = _warehouse(spark, scratch, f"stop{writes}_")
    write, left = wh.Warehouse.write, [writes]

    def stopping(*args, **kwargs):
        if not left[0]:
            raise InterruptedError
        left[0] -= 1
        return write(*args, **kwargs)

    monkeypatch.setattr(wh.Warehouse, "write", stopping)
    with pytest.raises(InterruptedError):
        erasure.erase_inactive_customers(w)
    monkeypatch.setattr(wh.Warehouse, "write", write)
    erasure.erase_inactive_customers(w)
    assert _ids_on_storage(scratch) == {3, 4, 6, 7}
    assert w.table("raw", "vendas").count() == 8 and w.table("raw", "clientes").count() == 3
