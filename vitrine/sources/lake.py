"""Reading the raw tables from the lake.

Each raw table is `<root>/<name>.parquet`: a single file or a folder of part files, on any
file system Spark can reach (local, HDFS, `s3a://` with caller-supplied `fs.s3a.*`
settings). Reads are lazy, so the column lists and filters of later operators reach the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.schemas import RAW_SCHEMAS, RAW_TABLES


class SchemaMismatch(ValueError):
    """A raw table lacks a declared column or stores it with another type."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, options: dict[str, str] | None = None) -> DataFrame:
    """Read one Parquet object or folder, with optional reader options."""
    return spark.read.options(**(options or {})).parquet(path)


def check_schema(df: DataFrame, name: str) -> DataFrame:
    """Fail when a declared column is missing or has another type; extra columns pass."""
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in RAW_SCHEMAS[name].fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df


def read_raw_table(spark: SparkSession, root: str, name: str, options: dict[str, str] | None = None) -> DataFrame:
    """One raw table as stored, after checking it against its declared schema."""
    return check_schema(read_parquet(spark, table_path(root, name), options), name)


def read_raw_tables(
    spark: SparkSession, root: str, names: tuple[str, ...] = RAW_TABLES, options: dict[str, str] | None = None
) -> dict[str, DataFrame]:
    """Lazy frames of the named raw tables, keyed by table name."""
    return {n: read_raw_table(spark, root, n, options) for n in names}


def documented(df: DataFrame, name: str) -> DataFrame:
    """The documented columns of a raw table, in documented order; extra columns are dropped."""
    return df.select(*[f.name for f in RAW_SCHEMAS[name].fields])


def list_lake_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file below `root`, at any depth and whatever its name, with its size in bytes.

    Only listings are read, folder by folder. Paths keep the scheme and root the caller gave when the root
    carries a scheme; a bare local root is reported as the file system qualifies it (`file:/...`).
    """
    folder = spark._jvm.org.apache.hadoop.fs.Path(root)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    shown = files.makeQualified(folder).toString().rstrip("/")
    given = root.rstrip("/") if "://" in root else shown
    found, rows = files.listFiles(folder, True), []
    while found.hasNext():
        file = found.next()
        rows.append((given + file.getPath().toString().removeprefix(shown), file.getLen()))
    return spark.createDataFrame(rows, "path string, tamanho_bytes bigint")


def describe_columns(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Column name, short SQL type name and 1-based position of each table's stored schema.

    Only schemas are consulted, so no rows are read.
    """
    rows = [
        (name, field.name, field.dataType.simpleString(), pos)
        for name, df in tables.items()
        for pos, field in enumerate(df.schema.fields, start=1)
    ]
    schema = T.StructType(
        [
            T.StructField("tabela", T.StringType()),
            T.StructField("column_name", T.StringType()),
            T.StructField("data_type", T.StringType()),
            T.StructField("ordinal_position", T.IntegerType()),
        ]
    )
    return spark.createDataFrame(rows, schema)
