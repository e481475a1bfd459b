"""The warehouse: raw tables, bronze views, silver tables and gold marts in Spark's catalog.

Layout (database names carry an optional prefix so several warehouses can share a
catalog):

    raw           vendas, clientes, produtos, preco_competidores    loaded unchanged from the lake
    bronze        bronze_<table>                                   views over raw, documented columns
    silver        silver_vendas, silver_clientes, silver_produtos, silver_preco_competidores
    gold_sales    vendas_temporais, vendas_acumuladas_ytd
    gold_cs       clientes_segmentacao
    gold_pricing  precos_competitividade

Every database lives in a folder under the warehouse root, which on a cluster is shared
storage. A rebuilt table is written to a new folder, and only then does its name in the catalog switch
to it: readers and stopped runs never see half a table, and of several refreshes at once one counts. The folders outlast the session, and
`create` gives their tables their names again where the catalog does not last.
`silver_vendas` is partitioned by sale year and month, so month-filtered reads prune files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from vitrine.operators import layers, marts
from vitrine.plans import distinct
from vitrine.plans.tables import StoredTable, list_folders
from vitrine.schemas import RAW_SCHEMAS, RAW_TABLES
from vitrine.sources.lake import read_raw_table

LAYERS = ("raw", "bronze", "silver", "gold_sales", "gold_cs", "gold_pricing")

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("camada", T.StringType()),
        T.StructField("tabela", T.StringType()),
        T.StructField("linhas", T.LongType()),
    ]
)

INGEST_SCHEMA = T.StructType(
    [
        T.StructField("tabela", T.StringType()),
        T.StructField("linhas_origem", T.LongType()),
        T.StructField("linhas_destino", T.LongType()),
        T.StructField("confere", T.BooleanType()),
    ]
)

EXPIRY_SCHEMA = T.StructType(
    [
        T.StructField("tabela", T.StringType()),
        T.StructField("linhas", T.LongType()),
        T.StructField("copias_removidas", T.IntegerType()),
        T.StructField("copias_restantes", T.IntegerType()),
    ]
)

@dataclass(frozen=True)
class Warehouse:
    spark: SparkSession
    root: str
    prefix: str = ""

    def database(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def name(self, layer: str, table: str) -> str:
        return f"{self.database(layer)}.{table}"

    def create(self) -> Warehouse:
        for layer in LAYERS:
            db = self.database(layer)
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{self.folder(layer)}'")
            for table in list_folders(self.spark, self.folder(layer)):
                if self.stored(layer, table).exists():
                    self._publish(layer, table)
        return self

    def folder(self, layer: str) -> str:
        return f"{self.root.rstrip('/')}/{self.database(layer)}.db"

    def stored(self, layer: str, table: str) -> StoredTable:
        return StoredTable(self.spark, f"{self.folder(layer)}/{table}")

    def _publish(self, layer: str, table: str) -> None:
        location = self.stored(layer, table).location()
        self.define(layer, table, f"SELECT * FROM parquet.`{location}`")

    def define(self, layer: str, view: str, query: str) -> None:
        """Point a view at `query`. An existing one is altered: replacing would drop it first, and readers at that moment would fail."""
        self.spark.sql(f"CREATE VIEW IF NOT EXISTS {self.name(layer, view)} AS {query}")
        self.spark.sql(f"ALTER VIEW {self.name(layer, view)} AS {query}")

    def table(self, layer: str, table: str) -> DataFrame:
        return self.spark.table(self.name(layer, table))

    def write(self, df: DataFrame, layer: str, table: str, partition_by: tuple[str, ...] = (), arranged: bool = False) -> None:
        self.stored(layer, table).replace(df, partition_by, arranged)
        self._publish(layer, table)


def load_tables(warehouse: Warehouse, frames: dict[str, DataFrame]) -> dict[str, int]:
    """Write each frame unchanged as a raw table, replacing any earlier copy.

    Returns the rows of each source; Parquet files tell them without being read.
    """
    for name, df in frames.items():
        warehouse.write(df, "raw", name)
    return {name: df.count() for name, df in frames.items()}


def verify_row_counts(warehouse: Warehouse, source_rows: dict[str, int]) -> DataFrame:
    """Source and loaded row counts per table, and whether they agree."""
    rows = []
    for name, src in source_rows.items():
        dst = warehouse.table("raw", name).count()
        rows.append((name, src, dst, src == dst))
    return warehouse.spark.createDataFrame(rows, INGEST_SCHEMA)


def ingest_lake_tables(warehouse: Warehouse, lake_root: str, names: tuple[str, ...] = RAW_TABLES) -> DataFrame:
    """Read the raw Parquet tables, load them into the raw database and verify row counts."""
    warehouse.create()
    frames = {n: read_raw_table(warehouse.spark, lake_root, n) for n in names}
    return verify_row_counts(warehouse, load_tables(warehouse, frames))


def publish_views(warehouse: Warehouse, tables: tuple[str, ...] = RAW_TABLES) -> None:
    """Bronze views over the raw tables, always current; a missing column fails the view."""
    for name in tables:
        cols = ", ".join(f.name for f in RAW_SCHEMAS[name].fields)
        warehouse.define("bronze", f"bronze_{name}", f"SELECT {cols} FROM {warehouse.name('raw', name)}")


def _bronze(warehouse: Warehouse, name: str) -> DataFrame:
    return warehouse.table("bronze", f"bronze_{name}")


def _silver(warehouse: Warehouse, name: str) -> DataFrame:
    return warehouse.table("silver", f"silver_{name}")


SILVER_BUILDERS = {
    "vendas": (lambda w: layers.by_month(layers.silver_sales(_bronze(w, "vendas"))), layers.SILVER_PARTITIONS),
    "clientes": (lambda w: layers.silver_customers(_bronze(w, "clientes")), ()),
    "produtos": (lambda w: layers.silver_products(_bronze(w, "produtos")), ()),
    "preco_competidores": (lambda w: layers.silver_competitor_prices(_bronze(w, "preco_competidores")), ()),
}

# Gold marts: layer, table, builder and the silver tables each one reads. Builders take the warehouse, its silver sales, those
# whose id is repeated (if known) and the thresholds.
GOLD_MARTS = {
    "vendas_temporais": ("gold_sales", lambda w, sales, repeated, p: marts.hourly_measures(sales, repeated), ("vendas",)),
    "vendas_acumuladas_ytd": (
        "gold_sales",
        lambda w, sales, repeated, p: marts.sales_year_to_date(sales, ordered=False, repeated=repeated),
        ("vendas",),
    ),
    "clientes_segmentacao": (
        "gold_cs",
        lambda w, sales, repeated, p: marts.customer_segments(sales, _silver(w, "clientes"), ordered=False, repeated=repeated, **p),
        ("vendas", "clientes"),
    ),
    "precos_competitividade": (
        "gold_pricing",
        lambda w, sales, repeated, p: marts.price_competitiveness(
            _silver(w, "produtos"), _silver(w, "preco_competidores"), sales, ordered=False
        ),
        ("produtos", "preco_competidores", "vendas"),
    ),
}


def publish_silver(warehouse: Warehouse, tables: tuple[str, ...] = RAW_TABLES) -> None:
    for name in tables:
        build, parts = SILVER_BUILDERS[name]
        warehouse.write(build(warehouse), "silver", f"silver_{name}", parts, arranged=True)


def publish_marts(warehouse: Warehouse, names: tuple[str, ...] = tuple(GOLD_MARTS), vip=10000, top_tier=5000) -> None:
    params = {"vip": vip, "top_tier": top_tier}
    sales = _silver(warehouse, "vendas")  # the same copy for all marts, even if another refresh replaces it meanwhile
    repeated = distinct.repeated(sales.select(*marts.COUNTED), "id_venda") if len(names) > 1 else None
    for name in names:
        layer, build, _ = GOLD_MARTS[name]
        warehouse.write(build(warehouse, sales, repeated, params), layer, name)


def _report(warehouse: Warehouse, objects: list[tuple[str, str, str]]) -> DataFrame:
    rows = [(layer, table, warehouse.table(db_layer, table).count()) for layer, db_layer, table in objects]
    return warehouse.spark.createDataFrame(rows, REPORT_SCHEMA)


def refresh_warehouse(warehouse: Warehouse, vip=10000, top_tier=5000) -> DataFrame:
    """Rebuild bronze, silver and gold in that order; one report row per published object."""
    warehouse.create()
    publish_views(warehouse)
    publish_silver(warehouse)
    publish_marts(warehouse, vip=vip, top_tier=top_tier)
    objects = [("bronze", "bronze", f"bronze_{n}") for n in RAW_TABLES]
    objects += [("silver", "silver", f"silver_{n}") for n in RAW_TABLES]
    objects += [("gold", GOLD_MARTS[m][0], m) for m in GOLD_MARTS]
    return _report(warehouse, objects)


def refresh_layer(warehouse: Warehouse, layer: str, vip=10000, top_tier=5000) -> DataFrame:
    """Rebuild one layer (bronze, silver or gold) from what the layer below holds; a report row per object."""
    warehouse.create()
    if layer in ("bronze", "silver"):
        publish_views(warehouse)  # silver reads through them, and they may outlive no session
    if layer == "bronze":
        objects = [("bronze", "bronze", f"bronze_{n}") for n in RAW_TABLES]
    elif layer == "silver":
        publish_silver(warehouse)
        objects = [("silver", "silver", f"silver_{n}") for n in RAW_TABLES]
    elif layer == "gold":
        publish_marts(warehouse, vip=vip, top_tier=top_tier)
        objects = [("gold", GOLD_MARTS[m][0], m) for m in GOLD_MARTS]
    else:
        raise ValueError(f"no layer named {layer}")
    return _report(warehouse, objects)


def refresh_mart(warehouse: Warehouse, mart: str, vip=10000, top_tier=5000) -> DataFrame:
    """Rebuild one mart and only the bronze views and silver tables it reads."""
    warehouse.create()
    layer, _, inputs = GOLD_MARTS[mart]
    publish_views(warehouse, inputs)
    publish_silver(warehouse, inputs)
    publish_marts(warehouse, (mart,), vip=vip, top_tier=top_tier)
    objects = [("bronze", "bronze", f"bronze_{n}") for n in inputs]
    objects += [("silver", "silver", f"silver_{n}") for n in inputs]
    objects += [("gold", layer, mart)]
    return _report(warehouse, objects)


def refresh_customer_mart(warehouse: Warehouse, vip=10000, top_tier=5000) -> DataFrame:
    return refresh_mart(warehouse, "clientes_segmentacao", vip=vip, top_tier=top_tier)


def expire_copies(warehouse: Warehouse, hours: float = 7 * 24) -> DataFrame:
    """Delete copies of silver and gold tables that were replaced more than `hours` ago; one row per table.

    `hours` is the longest time that a reader may still use a replaced copy. Only copies that this session
    wrote are deleted, as by a service that refreshes the warehouse again and again; those of earlier sessions count
    among `copias_restantes`, and `StoredTable.hidden_parts` names their folders. `linhas` is read back afterwards.
    """
    warehouse.create()
    tables = [("silver", f"silver_{n}") for n in RAW_TABLES] + [(GOLD_MARTS[m][0], m) for m in GOLD_MARTS]
    rows = []
    for layer, name in tables:
        table = warehouse.stored(layer, name)
        removed = table.expire(hours)
        rows.append((name, warehouse.table(layer, name).count(), removed, len(table.parts()) + len(table.hidden_parts())))
    return warehouse.spark.createDataFrame(rows, EXPIRY_SCHEMA)
