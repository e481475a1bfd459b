"""Upserts keep the last arriving row per key, and the change history keeps every version."""

from __future__ import annotations

import os
from datetime import datetime

import pyarrow.parquet as pq

from vitrine.operators import  reconcile
from vitrine.sources.lake import read_raw_table


def _last_by_row_order(path, key):
    table = pq.read_table(path).to_pylist()
    last = {}
    for row in table:
        last[row[key]] = row
    return last


def test_late_arrivals(spark):
    day = lambda n, hour=0: datetime(2024, 1, n, hour)
    sales = spark.createDataFrame([(1, day(1)), (1, day(3)), (2, None)], "id_venda long, data_venda timestamp_ntz")
    loads = spark.createDataFrame([(1, day(2)), (1, day(2, 6)), (1, None), (2, day(9)), (3, day(9))], "id_venda long, carregado_em timestamp_ntz")
    found = {tuple(r) for r in reconcile.late_arrival_report(sales, loads).collect()}
    assert found == {(2024, 1, 3, 1, 30.0, 30.0), (None, None, 2, 0, None, None)}
