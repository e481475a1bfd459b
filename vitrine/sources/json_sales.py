"""Sales delivered as JSON lines, checked value by value against the declared types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.plans.tables import StoredTable
from vitrine.schemas import SALES
from vitrine.sources.storage import stored

_TIME = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?$"
_EXACT = "decimal(38,18)"


def _field(name: str, kind: str) -> tuple[Column, Column]:
    """A field's value in its declared type, and whether the line's value fits that type; null and missing fit."""
    raw = F.try_variant_get("_line", f"$.line.{name}", "variant")
    held = F.schema_of_variant(raw)
    value = F.try_variant_get("_line", f"$.line.{name}", kind)
    if kind == "string":
        fits = held == "STRING"
    elif kind == "timestamp_ntz":
        fits = (held == "STRING") & F.try_variant_get("_line", f"$.line.{name}", "string").rlike(_TIME) & value.isNotNull()
    else:
        number = F.try_variant_get("_line", f"$.line.{name}", _EXACT)
        fits = held.rlike("^(BIGINT|DECIMAL|DOUBLE)") & F.coalesce(number == value.cast(_EXACT), F.lit(False))
    return value, F.coalesce(held == "VOID", F.lit(True)) | fits


def parse_sales_lines(lines: DataFrame) -> DataFrame:
    """The sale in each text line (`value`), with `_good` telling whether the line can be used.

    A line is damaged if it is no complete JSON object, has no id_venda or holds a value that does not fit
    its column's type, such as a price with more than 4 decimal places. The parser stops after the first value
    of a text; inside an array and inside an object, whatever follows the line's object is an error in one of them.
    """
    alone = F.col("value").rlike(r"(?s)^\s*\{.*\}\s*$") & F.try_parse_json(F.concat(F.lit("["), "value", F.lit("]"))).isNotNull()
    parsed = lines.withColumn("_line", F.when(alone, F.try_parse_json(F.concat(F.lit('{"line":'), "value", F.lit("}")))))
    fields = {f.name: _field(f.name, f.dataType.simpleString()) for f in SALES.fields}
    good = F.col("_line").isNotNull() & fields["id_venda"][0].isNotNull()
    for _, fits in fields.values():
        good = good & fits
    return parsed.select("value", *[value.alias(name) for name, (value, _) in fields.items()], F.coalesce(good, F.lit(False)).alias("_good"))


def ingest_json_sales(spark: SparkSession, path: str, table: StoredTable, quarantine: StoredTable) -> None:
    """Replace `table` with the sales in the JSON lines below `path`, and `quarantine` with damaged lines as they came."""
    lines = parse_sales_lines(spark.read.text(path, lineSep="\n"))
    parsed = stored(lines.withColumn("value", F.when(~F.col("_good"), F.col("value"))), "json_sales")  # a good line is kept as its fields
    quarantine.replace(parsed.where("not _good").select("value"))
    table.replace(parsed.where("_good").select(*SALES.fieldNames()))
