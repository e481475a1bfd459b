"""Products bought together: pairs counted over baskets.

A basket is the set of distinct products one customer bought on one day. Baskets with
more than `max_basket` products (the walk-in account's busy days, for instance) are left
out, so one basket yields at most max_basket * (max_basket - 1) / 2 pairs. Pairs are
generated inside each basket with array functions on the executors, and counted with a
partially aggregated group-by, so a popular pair costs one counter per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def product_copurchase_pairs(sales: DataFrame, max_basket: int = 50, min_baskets: int = 2) -> DataFrame:
    """Product pairs (id_a < id_b) appearing together in at least `min_baskets` kept baskets."""
    lines = (
        sales.where(
            F.col("id_cliente").isNotNull() & F.col("data_venda").isNotNull() & F.col("id_produto").isNotNull()
        )
        .select("id_cliente", F.to_date("data_venda").alias("_dia"), "id_produto")
        .distinct()
    )
    sizes = lines.groupBy("id_cliente", "_dia").agg(F.count(F.lit(1)).alias("_n"))
    kept = lines.join(sizes.where((F.col("_n") >= 2) & (F.col("_n") <= max_basket)), ["id_cliente", "_dia"], "left_semi")
    baskets = kept.groupBy("id_cliente", "_dia").agg(F.array_sort(F.collect_list("id_produto")).alias("_p"))
    n = F.size("_p")
    pairs = baskets.select(
        F.explode(
            F.flatten(
                F.transform(
                    F.sequence(F.lit(0), n - 2),
                    lambda i: F.transform(
                        F.sequence(i + 1, n - 1),
                        lambda j: F.struct(F.get("_p", i).alias("id_a"), F.get("_p", j).alias("id_b")),
                    ),
                )
            )
        ).alias("_pair")
    ).select("_pair.id_a", "_pair.id_b")
    return (
        pairs.groupBy("id_a", "id_b")
        .agg(F.count(F.lit(1)).alias("cestas"))
        .where(F.col("cestas") >= min_baskets)
    )


# Reference SQL, for DuckDB over the raw tables.
PRODUCT_COPURCHASE_PAIRS_SQL = """
WITH l AS (SELECT DISTINCT id_cliente, CAST(data_venda AS DATE) AS d, id_produto FROM vendas
           WHERE id_cliente IS NOT NULL AND data_venda IS NOT NULL AND id_produto IS NOT NULL),
s AS (SELECT id_cliente, d FROM l GROUP BY 1, 2 HAVING COUNT(*) <= 50),
k AS (SELECT l.* FROM l JOIN s USING (id_cliente, d))
SELECT a.id_produto AS id_a, b.id_produto AS id_b, COUNT(*) AS cestas
FROM k a JOIN k b ON a.id_cliente = b.id_cliente AND a.d = b.d AND a.id_produto < b.id_produto
GROUP BY 1, 2 HAVING COUNT(*) >= 2
"""
