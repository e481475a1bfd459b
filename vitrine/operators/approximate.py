"""Approximate answers with stated error bounds, each computed in one distributed pass.

* Distinct buyers per day: HyperLogLog++ (`approx_count_distinct`), about 12 KB of state
  per day at 1% relative standard error, merged across partitions.
* Revenue percentiles per category: Greenwald-Khanna summaries (`percentile_approx`),
  whose answers are actual revenues within a rank error of 1/accuracy.
* Heavy-hitter products: a Misra-Gries summary with k counters per partition, merged by
  adding counters. Estimates never exceed the true count and fall short by at most
  T/(k+1), where T is the total weight, whatever the number of partitions.
* Similar products: only products that share one of their rarest buyers are compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.plans.hot_keys import left_join_spread
from vitrine.plans.ranking import rank_within_groups
from vitrine.sources.storage import shared_root, stored


def approx_distinct_customers_by_day(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null buyers per sale date."""
    return (
        sales.where(F.col("data_venda").isNotNull())
        .groupBy(F.to_date("data_venda").alias("data_venda"))
        .agg(F.approx_count_distinct("id_cliente", rsd).cast("double").alias("clientes_aprox"))
    )


def approx_revenue_percentiles_by_category(
    silver: DataFrame, products: DataFrame, accuracy: int = 10000
) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of sale-row silver revenue per stored category.

    Rank error is at most count/accuracy, so the default keeps it well within 1% of rows.
    """
    rows = silver.where(F.col("receita_total").isNotNull()).select("id_produto", "receita_total")
    catalogue = products.select(F.col("id_produto").alias("_produto"), "categoria")
    joined = left_join_spread(rows, "id_produto", catalogue, "_produto").where("_produto is not null")
    q = F.percentile_approx("receita_total", [0.5, 0.9, 0.99], accuracy)
    per = joined.groupBy("categoria").agg(F.count("receita_total").alias("linhas"), q.alias("_q"))
    return per.select(
        "categoria",
        "linhas",
        *[F.col("_q")[i].cast("decimal(21,2)").alias(n) for i, n in enumerate(("p50", "p90", "p99"))],
    )


_SUMMARY = T.StructType(
    [
        T.StructField("item", T.LongType()),
        T.StructField("peso", T.LongType()),
        T.StructField("total", T.LongType()),
    ]
)


def _misra_gries(counters: int):
    """Per-partition weighted Misra-Gries summary with at most `counters` items.

    Each Arrow batch is first summed per item (vectorised), then folded into the
    summary; when it grows past `counters`, every counter drops by the (counters+1)-th
    largest value and non-positive ones are removed. The last row carries the
    partition's total weight.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = pd.Series(dtype="int64")
        total = 0
        for b in batches:
            if b.empty:
                continue
            total += int(b["peso"].sum())
            acc = acc.add(b.groupby("item")["peso"].sum(), fill_value=0).astype("int64")
            if len(acc) > counters:
                cut = int(acc.nlargest(counters + 1).iloc[-1])
                acc = acc - cut
                acc = acc[acc > 0]
        out = pd.DataFrame({"item": acc.index.astype("int64"), "peso": acc.values.astype("int64"), "total": 0})
        tail = pd.DataFrame({"item": [None], "peso": [0], "total": [total]})
        yield pd.concat([out, tail], ignore_index=True).astype({"item": "Int64", "peso": "int64", "total": "int64"})

    return run


def heavy_hitters(items: DataFrame, item: str, weight: str, share: float, slack: float) -> DataFrame:
    """Items whose weight is at least `share` of the total, with estimates within `slack` of it.

    Every item with at least `share` * T is returned; none below (`share` - `slack`) * T
    is. Estimates lie in [true - slack * T, true].
    """
    counters = math.floor(1 / slack)
    rows = items.select(F.col(item).cast("bigint").alias("item"), F.col(weight).cast("bigint").alias("peso"))
    shared_root(items.sparkSession)
    summary = rows.mapInPandas(_misra_gries(counters), _SUMMARY).checkpoint(eager=True)
    total = summary.agg(F.sum("total")).first()[0] or 0
    estimates = summary.where(F.col("item").isNotNull()).groupBy("item").agg(F.sum("peso").alias("estimate"))
    return estimates.where(F.col("estimate") >= F.lit((share - slack) * total)).select(
        F.col("item").alias(item), F.col("estimate").cast("bigint").alias("estimate")
    )


def approx_top_products(sales: DataFrame, share: float = 0.01, slack: float = 0.001) -> DataFrame:
    """Products holding at least `share` of all units sold (positive quantities)."""
    units = sales.where(F.col("id_produto").isNotNull() & (F.col("quantidade") > 0))
    found = heavy_hitters(units, "id_produto", "quantidade", share, slack)
    return found.select("id_produto", F.col("estimate").alias("unidades_aprox"))


def _may_share(percent: int) -> Column:
    """Whether two sets of _a and _b buyers, of whose first ones they share _met, can still be similar enough.

    Both sets have the same order, so other shared buyers come after the last one that they met at, in places _i and _j,
    and not among the first of both.
    """
    rest = F.greatest(*[F.ceil(F.col(n) * percent / 100 - 1e-9) - 1 for n in ("_a", "_b")])
    most = F.col("_met") + F.least(F.col("_a") - F.col("_i"), F.col("_b") - F.col("_j"), rest)
    return (100 + percent) * most >= percent * (F.col("_a") + F.col("_b"))


def _candidates(leading: DataFrame, percent: int) -> DataFrame:
    """Pairs of products that share some of their first buyers, and enough of them to be similar: id_a, id_b and sizes _a, _b."""
    a, b = leading.alias("a"), leading.alias("b")
    near = (F.col("a.id_produto") < F.col("b.id_produto")) & (100 * F.least("a._n", "b._n") >= percent * F.greatest("a._n", "b._n"))
    met = a.join(b, (F.col("a.id_cliente") == F.col("b.id_cliente")) & near)
    pairs = met.groupBy(F.col("a.id_produto").alias("id_a"), F.col("b.id_produto").alias("id_b"), F.col("a._n").alias("_a"), F.col("b._n").alias("_b"))
    return pairs.agg(F.count("*").alias("_met"), F.max("a._rank").alias("_i"), F.max("b._rank").alias("_j")).where(_may_share(percent)).select("id_a", "id_b", "_a", "_b")


def similar_products_approx(sales: DataFrame, min_buyers: int = 5, percent: int = 60) -> DataFrame:
    """Pairs of products whose buyer sets have a Jaccard similarity of at least `percent`.

    Each product's buyers are ordered from the rarest to the most common over all products. Two sets that
    similar share a buyer among the first few of both, so only products meeting there are compared, and
    a buyer of nearly everything, like the walk-in account, brings no products together. Of these, only pairs
    whose further buyers could still make them similar are compared in full, and their similarity is exact.
    """
    members = sales.where("id_cliente is not null and id_produto is not null").select("id_produto", "id_cliente").distinct()
    sizes = members.groupBy("id_produto").agg(F.count("*").alias("_n")).where(F.col("_n") >= min_buyers)
    members = stored(members.join(sizes, "id_produto"), "product_buyers")
    breadth = members.groupBy("id_cliente").agg(F.count("*").alias("_produtos"))
    ordered = members.join(breadth, "id_cliente").withColumn("_order", F.struct("_produtos", "id_cliente"))
    first = F.col("_n") - F.ceil(F.col("_n") * percent / 100 - 1e-9) + 1
    leading = stored(rank_within_groups(ordered, ["id_produto"], "_order", descending=False, name="_rank").where(F.col("_rank") <= first), "rare_buyers")
    pairs = _candidates(leading, percent)
    left = pairs.join(members.select(F.col("id_produto").alias("id_a"), "id_cliente"), "id_a")
    shared = left.join(members.select(F.col("id_produto").alias("id_b"), "id_cliente"), ["id_b", "id_cliente"])
    counted = shared.groupBy("id_a", "id_b", "_a", "_b").agg(F.count("*").alias("_both"))
    union = F.col("_a") + F.col("_b") - F.col("_both")
    return counted.where(100 * F.col("_both") >= percent * union).select("id_a", "id_b", (F.col("_both") / union).alias("jaccard_aprox"))
