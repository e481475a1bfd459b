"""Declared schemas of the four raw tables and the label values the marts emit.

Column names and label texts are part of the output contract of every layer, so they
live here once and every operator refers to them.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw sales fact: one sale of one product.
SALES = T.StructType(
    [
        T.StructField("id_venda", T.LongType()),
        T.StructField("data_venda", T.TimestampNTZType()),
        T.StructField("id_cliente", T.LongType()),
        T.StructField("id_produto", T.LongType()),
        T.StructField("canal_venda", T.StringType()),
        T.StructField("quantidade", T.IntegerType()),
        T.StructField("preco_unitario", T.DecimalType(18, 4)),
    ]
)

# Customer dimension.
CUSTOMERS = T.StructType(
    [
        T.StructField("id_cliente", T.LongType()),
        T.StructField("nome_cliente", T.StringType()),
        T.StructField("estado", T.StringType()),
        T.StructField("pais", T.StringType()),
        T.StructField("data_cadastro", T.TimestampNTZType()),
    ]
)

# Product catalogue.
PRODUCTS = T.StructType(
    [
        T.StructField("id_produto", T.LongType()),
        T.StructField("nome_produto", T.StringType()),
        T.StructField("categoria", T.StringType()),
        T.StructField("marca", T.StringType()),
        T.StructField("preco_atual", T.DecimalType(18, 4)),
        T.StructField("data_criacao", T.TimestampNTZType()),
    ]
)

# Competitor price observations; no key.
COMPETITOR_PRICES = T.StructType(
    [
        T.StructField("id_produto", T.LongType()),
        T.StructField("nome_concorrente", T.StringType()),
        T.StructField("preco_concorrente", T.DecimalType(18, 4)),
        T.StructField("data_coleta", T.TimestampNTZType()),
    ]
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "vendas": SALES,
    "clientes": CUSTOMERS,
    "produtos": PRODUCTS,
    "preco_competidores": COMPETITOR_PRICES,
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)

# Weekday names for day numbers 0 (Sunday) to 6 (Saturday), unaccented as the hourly mart stores them.
WEEKDAY_NAMES = ("Domingo", "Segunda", "Terca", "Quarta", "Quinta", "Sexta", "Sabado")

# Display order of the weekday chart: Monday first, Sunday last.
WEEKDAY_DISPLAY_ORDER = ("Segunda", "Terca", "Quarta", "Quinta", "Sexta", "Sabado", "Domingo")

# Sale-value bands of silver sales, on row revenue.
BAND_CHEAP, BAND_MEDIUM, BAND_EXPENSIVE = "barato", "médio", "caro"

# List-price bands of silver products.
PRODUCT_PREMIUM, PRODUCT_MEDIUM, PRODUCT_BASIC = "PREMIUM", "MEDIO", "BASICO"

# Customer segments of the segmentation mart.
SEGMENT_VIP, SEGMENT_TOP_TIER, SEGMENT_REGULAR = "VIP", "TOP_TIER", "REGULAR"

# Price-position classes of the competitiveness mart, in the order they are tested.
ABOVE_ALL = "MAIS_CARO_QUE_TODOS"
BELOW_ALL = "MAIS_BARATO_QUE_TODOS"
ABOVE_MEAN = "ACIMA_DA_MEDIA"
BELOW_MEAN = "ABAIXO_DA_MEDIA"
AT_MEAN = "NA_MEDIA"

# Category position labels of the pricing page.
DEARER, CHEAPER = "Mais caro", "Mais barato"
