"""Display formats of money, counts and percentages, with expected texts written out."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from vitrine.functions.formatting import brl, count_br, signed_percent

EXPECTED = [
    (0.0, "R$ 0,00", "0", "+0.0%"),
    (0.05, "R$ 0,05", "0", "+0.1%"),
    (12.0, "R$ 12,00", "12", "+12.0%"),
    (999.994, "R$ 999,99", "999", "+1000.0%"),
    (-1234.56, "R$ -1.234,56", "-1.234", "-1234.6%"),
    (1234567.891, "R$ 1.234.567,89", "1.234.567", "+1234567.9%"),
    (float("nan"), "R$ -", "-", "-"),
    (None, "R$ -", "-", "-"),
]


@pytest.mark.parametrize("value, money, count, percent", EXPECTED)
def test_formats(spark, value, money, count, percent):
    row = spark.createDataFrame([(value,)], "v double").select(brl(F.col("v")), count_br(F.col("v")), signed_percent(F.col("v"))).first()
    assert tuple(row) == (money, count, percent)
