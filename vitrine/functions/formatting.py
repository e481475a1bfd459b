"""Brazilian display formats as column expressions, evaluated on the executors.

`format_number` rounds the exact binary value of a double, halves to even, the way
Python's float formatting does, so values round the same as the dashboard shows them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _unusable(d: Column) -> Column:
    return d.isNull() | F.isnan(d)


def brl(c: Column) -> Column:
    """'R$ 1.234,56': dots between thousands, comma before cents; 'R$ -' when unusable."""
    d = c.cast("double")
    text = F.translate(F.format_number(d, 2), ",.", ".,")
    return F.when(_unusable(d), F.lit("R$ -")).otherwise(F.concat(F.lit("R$ "), text))


def count_br(c: Column) -> Column:
    """'1.234': the integer part toward zero with dots between thousands; '-' when unusable."""
    d = c.cast("double")
    text = F.translate(F.format_number(d.cast("bigint"), 0), ",", ".")
    return F.when(_unusable(d), F.lit("-")).otherwise(text)


def signed_percent(c: Column) -> Column:
    """'+1.2%' or '-0.5%': one decimal, '.' as decimal point, '+' for 0 or more; '-' when unusable."""
    d = c.cast("double")
    text = F.regexp_replace(F.format_number(d, 1), ",", "")
    sign = F.when(d >= 0, F.lit("+")).otherwise(F.lit(""))
    return F.when(_unusable(d), F.lit("-")).otherwise(F.concat(sign, text, F.lit("%")))
