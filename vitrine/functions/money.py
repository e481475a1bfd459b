"""Money expressions shared by the layers and the questions.

Two revenues exist side by side. Raw revenue multiplies quantity by the unrounded unit
price and rounds only a final sum. Silver revenue first rounds the unit price to cents,
then multiplies. They differ by fractions of a cent per row, so each query states which
one it uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest absolute price that fits NUMERIC(10,2); anything at or above it must fail the job.
PRICE_LIMIT = 100000000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rounded_price(price: str | Column = "preco_unitario") -> Column:
    """Unit price rounded half away from zero into decimal(10,2).

    Fails the job, whatever the session's ANSI setting, when the rounded value does not
    fit ten digits, as a NUMERIC(10,2) cast does.
    """
    p = F.round(col(price), 2)
    return (
        F.when(F.abs(p) >= F.lit(PRICE_LIMIT), F.raise_error(F.lit("preco_unitario does not fit decimal(10,2)")))
        .otherwise(p)
        .cast("decimal(10,2)")
    )


def silver_revenue(quantity: str | Column = "quantidade", price: str | Column = "preco_unitario") -> Column:
    """Quantity times the rounded unit price: decimal(21,2), null when either is null."""
    return (col(quantity).cast("decimal(10,0)") * rounded_price(price)).cast("decimal(21,2)")


def raw_revenue(quantity: str | Column = "quantidade", price: str | Column = "preco_unitario") -> Column:
    """Quantity times the unrounded unit price, exact in decimal(29,4)."""
    return (col(quantity).cast("decimal(10,0)") * col(price).cast("decimal(18,4)")).cast("decimal(29,4)")


def round_money(total: Column) -> Column:
    """A sum rounded half away from zero to cents, as decimal(38,2)."""
    return F.round(total, 2).cast("decimal(38,2)")


def exact_mean_cents(total: Column, count: Column) -> Column:
    """Exact mean of a decimal(., 4) sum over a count, rounded half away from zero to cents.

    Decimal division in Spark keeps only a few extra digits, so rounding its quotient
    again could round twice. Working on whole units of 1/10000 keeps it exact.
    """
    units = (total * F.lit(10000)).cast("decimal(38,0)")
    denom = (count * F.lit(100)).cast("decimal(38,0)")
    mag = F.abs(units)
    whole = F.floor(mag / denom)
    rest = mag - whole * denom
    cents = whole + F.when(rest * 2 >= denom, F.lit(1)).otherwise(F.lit(0))
    signed = F.when(units < 0, -cents).otherwise(cents)
    return F.when(count > 0, (signed.cast("decimal(38,0)") / F.lit(100)).cast("decimal(38,2)"))


def ratio(num: Column, den: Column) -> Column:
    """num / den as double, null when den is null or 0."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))
