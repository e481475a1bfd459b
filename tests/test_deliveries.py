"""Sales from JSON lines, price alerts and the conformed sales table, on small rows made up for the tests."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal
from vitrine.schemas import COMPETITOR_PRICES, PRODUCTS
from vitrine.streaming.price_alerts import alerts, undercut_alerts

GOOD = [
    '{"id_venda":1,"data_venda":"2024-05-01T10:00:00.123456","id_cliente":2,"id_produto":3,"canal_venda":" Açaí\\n","quantidade":4,"preco_unitario":12345678901234.5678}',
    '{"id_venda":1,"canal_venda":"","preco_unitario":5,"quantidade":null}',
]
# Damaged on purpose: cut off, empty, no id, and values that don't fit their columns.
DAMAGED = [
    '{"id_venda":1,"canal_venda":"ap',
    "",
    "[1]",
    '{"id_venda":null}',
    '{"quantidade":1}',
    '{"id_venda":"7"}',
    '{"id_venda":7,"quantidade":3000000000}',
    '{"id_venda":7,"quantidade":1.5}',
    '{"id_venda":7,"preco_unitario":1.00001}',
    '{"id_venda":7,"preco_unitario":"caro"}',
    '{"id_venda":7,"canal_venda":5}',
    '{"id_venda":7,"data_venda":"2024-02-31T00:00:00"}',
    '{"id_venda":7,"data_venda":"2024-02-01T00:00:00Z"}',
    '{"id_venda":7} {"id_venda":8}',
    '{"id_venda":7} x}',
]


def test_alerts_once_across_restarts(spark, scratch):
    day = datetime(2024, 1, 1)
    catalogue = spark.createDataFrame([(1, "a", None, None, Decimal(10), None), (2, "b", None, None, None, None)], PRODUCTS)
    seen = [(1, "x", Decimal(8), day), (1, None, Decimal(0), None), (1, "x", Decimal(10), day), (2, "x", Decimal(1), day), (9, "x", Decimal(1), day), (1, "x", None, day)]
    for _ in range(2):  # the second delivery re-sends everything to a restarted stream
        spark.createDataFrame(seen, COMPETITOR_PRICES).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        undercut_alerts(spark, f"{scratch}/landing", catalogue, f"{scratch}/alerts", f"{scratch}/progress").awaitTermination()
        got = {(r.nome_concorrente, r.data_coleta, r.diferenca_percentual) for r in alerts(spark, f"{scratch}/alerts").collect()}
        assert got == {("x", day, 25.0), (None, None, None)}
        assert alerts(spark, f"{scratch}/alerts").count() == 2
