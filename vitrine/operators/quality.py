"""Data-quality checks on the raw tables.

The raw tables enforce no key: sales are re-sent and corrected, customers move, products
are re-priced and competitor observations repeat. These operators measure that, and
split usable sales from the rest, without changing any row.

Membership tests (is this customer id known?) join against the distinct ids of the
dimension. Fact-side ids are de-duplicated or pre-aggregated first wherever the answer
allows, so the walk-in account's share of the sales never lands in one join task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.functions.money import raw_revenue, round_money
from vitrine.plans.hot_keys import left_join_spread
from vitrine.schemas import RAW_SCHEMAS, SALES


def dedupe_sales(sales: DataFrame) -> DataFrame:
    """One row per distinct sale row over all seven columns; nulls compare equal."""
    return sales.select(*SALES.fieldNames()).distinct()


def _versions(df: DataFrame, key: str) -> DataFrame:
    """Per key: rows and distinct whole rows (nulls equal). Rows are counted per distinct row first."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_rows"))
    return per_row.groupBy(key).agg(
        F.count(F.lit(1)).alias("versoes"),
        F.sum("_rows").cast("bigint").alias("linhas"),
    )


def sales_key_conflicts(sales: DataFrame) -> DataFrame:
    """Sale ids stored with two or more different contents."""
    return (
        _versions(sales.select(*SALES.fieldNames()), "id_venda")
        .where(F.col("versoes") >= 2)
        .select("id_venda", "versoes", "linhas")
    )


def duplicate_dimension_keys(customers: DataFrame, products: DataFrame) -> DataFrame:
    """Customer and product ids occurring in two or more rows, with row and version counts."""

    def dupes(df: DataFrame, table: str, key: str) -> DataFrame:
        return (
            _versions(df, key)
            .where(F.col("linhas") >= 2)
            .select(F.lit(table).alias("tabela"), F.col(key).alias("id"), "linhas", "versoes")
        )

    return dupes(customers, "clientes", "id_cliente").unionByName(dupes(products, "produtos", "id_produto"))


def _known(ids: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """`ids` (one row per id) with `_known`: whether the id occurs in the dimension."""
    keys = dimension.select(F.col(key).alias("_k")).distinct().withColumn("_hit", F.lit(True))
    return ids.join(keys, ids[key] == keys["_k"], "left").select(
        *ids.columns, F.coalesce(F.col("_hit"), F.lit(False)).alias("_known")
    )


def orphan_sales_report(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Sales with a null or unknown customer or product: rows and exact raw revenue per problem."""
    rev = raw_revenue()

    def per_id(key: str) -> DataFrame:
        return sales.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"), F.sum(rev).alias("_rev"))

    def problem(rows: DataFrame, label: str, cond) -> DataFrame:
        picked = rows.where(cond)
        return picked.agg(
            F.lit(label).alias("problema"),
            F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("linhas"),
            round_money(F.sum("_rev")).alias("receita"),
        )

    by_customer = _known(per_id("id_cliente"), customers, "id_cliente")
    by_product = _known(per_id("id_produto"), products, "id_produto")
    return (
        problem(by_customer, "cliente_nulo", F.col("id_cliente").isNull())
        .unionByName(problem(by_customer, "cliente_desconhecido", F.col("id_cliente").isNotNull() & ~F.col("_known")))
        .unionByName(problem(by_product, "produto_nulo", F.col("id_produto").isNull()))
        .unionByName(problem(by_product, "produto_desconhecido", F.col("id_produto").isNotNull() & ~F.col("_known")))
    )


def products_without_sales(products: DataFrame, sales: DataFrame) -> DataFrame:
    sold = sales.select("id_produto").distinct()
    return products.select("id_produto").distinct().join(sold, "id_produto", "left_anti")


def products_without_competitor_prices(products: DataFrame, competitor: DataFrame) -> DataFrame:
    priced = competitor.where(F.col("preco_concorrente").isNotNull()).select("id_produto").distinct()
    return products.select("id_produto").distinct().join(priced, "id_produto", "left_anti")


def customers_without_purchases(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Registered ids with no sale, with their earliest sign-up time."""
    buyers = sales.where(F.col("id_cliente").isNotNull()).select("id_cliente").distinct()
    registered = customers.groupBy("id_cliente").agg(F.min("data_cadastro").alias("data_cadastro"))
    return registered.join(buyers, "id_cliente", "left_anti")


# Reasons a sale is quarantined, in the order they are reported.
QUARANTINE_REASONS = (
    "data_nula",
    "quantidade_invalida",
    "preco_invalido",
    "cliente_desconhecido",
    "produto_desconhecido",
)


def _unknown(sales: DataFrame, dimension: DataFrame, key: str, name: str) -> DataFrame:
    """Ids that sales have and the dimension lacks, in column `name`."""
    return sales.where(F.col(key).isNotNull()).select(key).distinct().join(dimension.select(key), key, "left_anti").select(F.col(key).alias(name))


def classify_sales(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Every sale row with `motivos`: the list of reasons it is unusable, empty when usable.

    Distinct ids are looked up in the dimensions, and only the few unknown ones are sent back to the sales.
    """
    rows = sales.select(*SALES.fieldNames())
    joined = left_join_spread(rows, "id_cliente", _unknown(sales, customers, "id_cliente", "_c"), "_c", counted=rows)
    joined = left_join_spread(joined, "id_produto", _unknown(sales, products, "id_produto", "_p"), "_p", counted=rows)
    checks = [
        F.col("data_venda").isNull(),
        F.col("quantidade").isNull() | (F.col("quantidade") <= 0),
        F.col("preco_unitario").isNull() | (F.col("preco_unitario") < 0),
        F.col("id_cliente").isNull() | F.col("_c").isNotNull(),
        F.col("id_produto").isNull() | F.col("_p").isNotNull(),
    ]
    reasons = F.array_compact(F.array(*[F.when(c, F.lit(r)) for c, r in zip(checks, QUARANTINE_REASONS)]))
    return joined.select(*SALES.fieldNames(), reasons.alias("motivos"))


def split_sales(sales: DataFrame, customers: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantined): usable rows unchanged, and failing rows with their reasons."""
    classified = classify_sales(sales, customers, products)
    clean = classified.where(F.size("motivos") == 0).drop("motivos")
    quarantined = classified.where(F.size("motivos") > 0)
    return clean, quarantined


# Values that differ just when their texts do.
_EXACT_TYPES = (T.IntegralType, T.DecimalType, T.StringType, T.DateType, T.TimestampNTZType)


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, nulls, distinct values and extremes (as text) of every column of every table.

    Per table, one pass computes row, non-null, min and max for all columns at once. Distinct
    values are counted column by column, each by a pass that reads this column alone: a task then holds
    the values of one column at a time. Types outside `_EXACT_TYPES` count by their text.
    """
    out = None
    for name, df in tables.items():
        cols = df.columns
        extremes = df.agg(
            F.count(F.lit(1)).alias("_linhas"),
            *[F.count(F.col(c)).alias(f"n{i}") for i, c in enumerate(cols)],
            *[F.min(F.col(c)).cast("string").alias(f"lo{i}") for i, c in enumerate(cols)],
            *[F.max(F.col(c)).cast("string").alias(f"hi{i}") for i, c in enumerate(cols)],
        )
        per_column = extremes.select(
            "_linhas",
            F.explode(
                F.array(
                    *[
                        F.struct(
                            F.lit(c).alias("coluna"),
                            F.col(f"n{i}").alias("filled"),
                            F.col(f"lo{i}").alias("minimo"),
                            F.col(f"hi{i}").alias("maximo"),
                        )
                        for i, c in enumerate(cols)
                    ]
                )
            ).alias("p"),
        ).select("_linhas", "p.*")
        values = {f.name: F.col(f.name) if isinstance(f.dataType, _EXACT_TYPES) else F.col(f.name).cast("string") for f in df.schema.fields}
        counts = [df.agg(F.count_distinct(value).alias("distintos")).select(F.lit(c).alias("coluna"), "distintos") for c, value in values.items()]
        distinct = reduce(DataFrame.unionByName, counts)
        rows = per_column.join(distinct, "coluna", "left").select(
            F.lit(name).alias("tabela"),
            "coluna",
            F.col("_linhas").cast("bigint").alias("linhas"),
            (F.col("_linhas") - F.col("filled")).cast("bigint").alias("nulos"),
            F.coalesce(F.col("distintos"), F.lit(0)).cast("bigint").alias("distintos"),
            "minimo",
            "maximo",
        )
        out = rows if out is None else out.unionByName(rows)
    return out


QUARANTINE_SCHEMA = T.StructType(SALES.fields + [T.StructField("motivos", T.ArrayType(T.StringType()))])


# Reference SQL for the quality checks, for DuckDB over the raw tables.
DEDUPE_SALES_SQL = "SELECT DISTINCT * FROM vendas"

SALES_KEY_CONFLICTS_SQL = """
WITH r AS (SELECT id_venda, data_venda, id_cliente, id_produto, canal_venda, quantidade, preco_unitario,
                  COUNT(*) AS n FROM vendas GROUP BY ALL)
SELECT id_venda, COUNT(*) AS versoes, CAST(SUM(n) AS BIGINT) AS linhas FROM r GROUP BY id_venda HAVING COUNT(*) >= 2
"""

DUPLICATE_DIMENSION_KEYS_SQL = """
WITH c AS (SELECT id_cliente, nome_cliente, estado, pais, data_cadastro, COUNT(*) AS n FROM clientes GROUP BY ALL),
p AS (SELECT id_produto, nome_produto, categoria, marca, preco_atual, data_criacao, COUNT(*) AS n
      FROM produtos GROUP BY ALL)
SELECT 'clientes' AS tabela, id_cliente AS id, CAST(SUM(n) AS BIGINT) AS linhas, COUNT(*) AS versoes
FROM c GROUP BY id_cliente HAVING SUM(n) >= 2
UNION ALL
SELECT 'produtos', id_produto, CAST(SUM(n) AS BIGINT), COUNT(*) FROM p GROUP BY id_produto HAVING SUM(n) >= 2
"""

ORPHAN_SALES_REPORT_SQL = """
WITH v AS (
  SELECT quantidade * preco_unitario AS rev,
         id_cliente IS NULL AS cn,
         id_cliente IS NOT NULL AND id_cliente NOT IN (SELECT id_cliente FROM clientes) AS cu,
         id_produto IS NULL AS pn,
         id_produto IS NOT NULL AND id_produto NOT IN (SELECT id_produto FROM produtos) AS pu
  FROM vendas)
SELECT 'cliente_nulo' AS problema, COUNT(*) FILTER (WHERE cn) AS linhas,
       CAST(ROUND(SUM(rev) FILTER (WHERE cn), 2) AS DECIMAL(38,2)) AS receita FROM v
UNION ALL SELECT 'cliente_desconhecido', COUNT(*) FILTER (WHERE cu),
       CAST(ROUND(SUM(rev) FILTER (WHERE cu), 2) AS DECIMAL(38,2)) FROM v
UNION ALL SELECT 'produto_nulo', COUNT(*) FILTER (WHERE pn),
       CAST(ROUND(SUM(rev) FILTER (WHERE pn), 2) AS DECIMAL(38,2)) FROM v
UNION ALL SELECT 'produto_desconhecido', COUNT(*) FILTER (WHERE pu),
       CAST(ROUND(SUM(rev) FILTER (WHERE pu), 2) AS DECIMAL(38,2)) FROM v
"""

PRODUCTS_WITHOUT_SALES_SQL = """
SELECT DISTINCT id_produto FROM produtos
WHERE id_produto NOT IN (SELECT id_produto FROM vendas WHERE id_produto IS NOT NULL)
"""

PRODUCTS_WITHOUT_COMPETITOR_PRICES_SQL = """
SELECT DISTINCT id_produto FROM produtos
WHERE id_produto NOT IN (SELECT id_produto FROM preco_competidores
                         WHERE preco_concorrente IS NOT NULL AND id_produto IS NOT NULL)
"""

CUSTOMERS_WITHOUT_PURCHASES_SQL = """
SELECT id_cliente, MIN(data_cadastro) AS data_cadastro FROM clientes
WHERE id_cliente NOT IN (SELECT id_cliente FROM vendas WHERE id_cliente IS NOT NULL)
GROUP BY id_cliente
"""


def _profile_sql() -> str:
    parts = []
    for table, schema in RAW_SCHEMAS.items():
        for c in schema.fieldNames():
            parts.append(
                f"SELECT '{table}' AS tabela, '{c}' AS coluna, COUNT(*) AS linhas, COUNT(*) - COUNT({c}) AS nulos, "
                f"COUNT(DISTINCT {c}) AS distintos, CAST(MIN({c}) AS VARCHAR) AS minimo, "
                f"CAST(MAX({c}) AS VARCHAR) AS maximo FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


QUARANTINE_INVALID_SALES_SQL = """
WITH r AS (
  SELECT v.*, list_filter([
      CASE WHEN data_venda IS NULL THEN 'data_nula' END,
      CASE WHEN quantidade IS NULL OR quantidade <= 0 THEN 'quantidade_invalida' END,
      CASE WHEN preco_unitario IS NULL OR preco_unitario < 0 THEN 'preco_invalido' END,
      CASE WHEN id_cliente IS NULL OR id_cliente NOT IN (SELECT id_cliente FROM clientes) THEN 'cliente_desconhecido' END,
      CASE WHEN id_produto IS NULL OR id_produto NOT IN (SELECT id_produto FROM produtos) THEN 'produto_desconhecido' END
    ], lambda x: x IS NOT NULL) AS motivos
  FROM vendas v)
SELECT * FROM r WHERE len(motivos) > 0
"""

# One SELECT per declared column of the four raw tables.
COLUMN_PROFILE_SQL = _profile_sql()
