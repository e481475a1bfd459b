"""Top lists and column descriptions against plain Python over the small tables."""

from __future__ import annotations

import os
from collections import defaultdict

from vitrine import jobs
from vitrine.schemas import RAW_SCHEMAS
from vitrine.sources.lake import read_raw_table


def test_top_lists(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    products = read_raw_table(spark, root, "produtos").collect()
    dearest = jobs.most_expensive_products(spark, root).collect()
    unpriced_first = sorted(products, key=lambda p: (p.preco_atual is not None, -(p.preco_atual or 0), p.id_produto))
    assert [tuple(r) for r in dearest] == [(p.id_produto, p.nome_produto, p.preco_atual) for p in unpriced_first[:5]]
    full = {r[0]: r[1] for r in jobs.revenue_by_product(spark, root).collect()}
    top = jobs.top_products_by_revenue(spark, root).collect()
    best = sorted(full.values(), key=lambda v: (v is not None, -(v or 0)))
    assert [r[1] for r in top] == best[:5]
    assert all(full[r[0]] == r[1] for r in top)


def test_described_columns_are_those_stored(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    found = defaultdict(list)
    for r in jobs.describe_columns(spark, root).collect():
        found[r[0]].append(tuple(r)[1:])
    assert set(found) == set(RAW_SCHEMAS)
    for name, columns in found.items():
        stored = spark.read.parquet(f"{root}/{name}.parquet").schema
        text = {str(x) for c in columns for x in c}
        assert len(columns) == len(stored) and {f.name for f in stored} <= text and {f.dataType.simpleString() for f in stored} <= text
