"""A small hand-worked data set covering null inputs, exact band boundaries and ties.

Expected values were worked out by hand from the rules of each operator.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal as D

import pytest

from vitrine.operators import layers
from vitrine.schemas import  SALES

T0 = datetime(2020, 1, 1)


def test_price_overflow_fails(spark):
    bad = spark.createDataFrame([(1, T0, 1, 1, "x", 1, D("99999999.995"))], SALES)
    with pytest.raises(Exception):
        layers.silver_sales(bad).collect()
