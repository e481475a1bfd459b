"""Approximate operators checked against exact answers computed by brute force."""

from __future__ import annotations

import math
import os
import random
from datetime import datetime, timedelta
from decimal import Decimal as D

import duckdb
from pyspark.sql import functions as F

from vitrine.operators import approximate, layers
from vitrine.schemas import PRODUCTS, SALES
from vitrine.sources.lake import read_raw_table


def test_heavy_hitters_bounds(spark):
    # Skewed weights: three heavy items, a band near the threshold and a long tail.
    rnd = random.Random(11)
    rows = []
    for item, weight in [(1, 4000), (2, 1500), (3, 1010), (4, 990), (5, 905), (6, 895)]:
        rows += [(item, 1)] * weight
    rows += [(1000 + rnd.randint(0, 5000), rnd.randint(1, 3)) for _ in range(40000)]
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, "item long, w long").repartition(13)
    total = sum(w for _, w in rows)
    exact = {}
    for i, w in rows:
        exact[i] = exact.get(i, 0) + w
    got = {r.item: r.estimate for r in approximate.heavy_hitters(df, "item", "w", 0.01, 0.001).collect()}
    for item, count in exact.items():
        if count >= 0.01 * total:
            assert item in got
        if count < 0.009 * total:
            assert item not in got
    for item, est in got.items():
        assert exact[item] - 0.001 * total <= est <= exact[item]


def test_distinct_buyers_per_day_within_bounds(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    got = {r.data_venda: r.clientes_aprox for r in approximate.approx_distinct_customers_by_day(read_raw_table(spark, root, "vendas")).collect()}
    con = duckdb.connect()
    exact = dict(
        con.execute(
            f"SELECT CAST(data_venda AS DATE), COUNT(DISTINCT id_cliente) FROM read_parquet('{root}/vendas.parquet') "
            "WHERE data_venda IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    assert set(got) == set(exact)
    within = sum(1 for d, n in exact.items() if abs(got[d] - n) <= 0.05 * n)
    assert within >= 0.99 * len(exact)
    for d, n in exact.items():
        limit = 2 if n < 20 else 0.10 * n
        assert abs(got[d] - n) <= limit


def test_percentiles_are_revenues_near_the_exact_rank(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    silver = layers.silver_sales(read_raw_table(spark, root, "vendas"))
    products = read_raw_table(spark, root, "produtos")
    got = approximate.approx_revenue_percentiles_by_category(silver, products).collect()
    joined = silver.where(F.col("receita_total").isNotNull()).join(products.select("id_produto", "categoria"), "id_produto")
    values = {}
    for r in joined.select("categoria", "receita_total").collect():
        values.setdefault(r.categoria, []).append(r.receita_total)
    assert {r.categoria for r in got} == set(values)
    for r in got:
        vals = sorted(values[r.categoria])
        assert r.linhas == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * len(vals))
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, "estimate is not one of the revenues"
            assert min(abs(k - target) for k in ranks) <= 0.01 * len(vals) + 1


def test_similar_products_finds_planted_pairs(spark):
    # Made-up buyers: products 1 and 2 share 9 of 10 buyers, 3 and 4 share half, 5 is unrelated.
    t = datetime(2024, 1, 1)
    rows = []
    sets = {1: range(0, 10), 2: range(1, 11), 3: range(100, 120), 4: range(110, 130), 5: range(200, 230)}
    for prod, buyers in sets.items():
        for b in buyers:
            rows.append((len(rows), t + timedelta(hours=len(rows)), b, prod, "app", 1, D("10")))
    sales = spark.createDataFrame(rows, SALES)
    got = {(r.id_a, r.id_b): r.jaccard_aprox for r in approximate.similar_products_approx(sales).collect()}
    exact_12 = 9 / 11
    assert (1, 2) in got and abs(got[(1, 2)] - exact_12) <= 0.1
    assert (3, 4) not in got  # Jaccard 10/30
    assert all(a < b for a, b in got)


def test_percentile_join_counts_repeated_products(spark):
    t = datetime(2024, 1, 1)
    sales = spark.createDataFrame([(1, t, 1, 7, "app", 1, D("5"))], SALES)
    products = spark.createDataFrame([(7, "x", "c", "m", D("1"), t), (7, "x", "c", "m", D("1"), t)], PRODUCTS)
    row = approximate.approx_revenue_percentiles_by_category(layers.silver_sales(sales), products).first()
    assert row.linhas == 2 and row.p50 == D("5.00")


def test_similar_products_guarantees_against_exact_jaccard(spark):
    # Made-up buyer sets: families of products drawn from shared pools, sizes 5 to 3000,
    # plus one buyer (id 0) who bought everything, like a walk-in account.
    rnd = random.Random(23)
    sets = {}
    pid = 1
    for size in (5, 8, 20, 60, 300, 1500, 3000):
        for _ in range(6):
            pool = rnd.sample(range(1, 200000), size * 2)
            base = set(pool[:size])
            for overlap in (1.0, 0.9, 0.75, 0.55, 0.3):
                keep = set(rnd.sample(sorted(base), max(1, int(size * overlap))))
                extra = set(pool[size : size + size - len(keep)])
                sets[pid] = keep | extra | {0}
                pid += 1
    t = datetime(2024, 1, 1)
    rows = [(i, t, b, p, "app", 1, D("1")) for i, (p, b) in enumerate((p, b) for p, bs in sets.items() for b in bs)]
    sales = spark.createDataFrame(rows, SALES)
    got = {(r.id_a, r.id_b): r.jaccard_aprox for r in approximate.similar_products_approx(sales).collect()}
    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
            if j >= 0.6:
                assert (a, b) in got, (a, b, j)
            if j < 0.4:
                assert (a, b) not in got, (a, b, j)
            if (a, b) in got:
                assert abs(got[(a, b)] - j) <= 0.1, (a, b, j, got[(a, b)])


def test_products_with_few_common_buyers_are_not_compared_in_full(spark):
    # Made-up first buyers of products with 10 buyers each: 1 and 2 share all five, 3 shares one with both.
    first = {1: range(5), 2: range(5), 3: [4, 5, 6, 7, 8]}
    rows = [(p, 10, b, place) for p, buyers in first.items() for place, b in enumerate(buyers, 1)]
    leading = spark.createDataFrame(rows, "id_produto long, _n long, id_cliente long, _rank long")
    assert [tuple(r) for r in approximate._candidates(leading, 60).collect()] == [(1, 2, 10, 10)]
