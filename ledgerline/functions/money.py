"""Money, rate and date helpers built only from Spark built-in expressions.

Amounts arrive as integer minor units: cents for USD (100 per dollar) and
sats for BTC (10^8 per bitcoin). Conversions stay in exact decimal
arithmetic; a value only becomes a double where the published figure is
itself a ratio (shares, collateral value, CVL).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

USD = "decimal(18,2)"
BTC = "decimal(18,8)"
RATE = "decimal(12,6)"
LEDGER = "decimal(28,8)"

CENTS_PER_USD = 100
SATS_PER_BTC = 100_000_000


def _sql(c: Column | str) -> str | None:
    """SQL text for a column name or a dotted struct path (each part quoted); None for a Column."""
    if isinstance(c, Column):
        return None
    return ".".join("`" + part.replace("`", "``") + "`" for part in c.split("."))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents_to_usd(c: Column | str) -> Column:
    """Integer cents to ``decimal(18,2)`` dollars, exactly; NULL stays NULL."""
    name = _sql(c)
    if name is not None:
        return F.expr(f"CAST(CAST({name} AS DECIMAL(20,0)) / {CENTS_PER_USD} AS {USD})")
    return (c.cast("decimal(20,0)") / F.lit(CENTS_PER_USD)).cast(USD)


def sats_to_btc(c: Column | str) -> Column:
    """Integer sats to ``decimal(18,8)`` bitcoin, exactly; NULL stays NULL."""
    name = _sql(c)
    if name is not None:
        return F.expr(f"CAST(CAST({name} AS DECIMAL(20,0)) / {SATS_PER_BTC} AS {BTC})")
    return (c.cast("decimal(20,0)") / F.lit(SATS_PER_BTC)).cast(BTC)


def usd_sum(c: Column | str) -> Column:
    """Sum of dollar amounts kept at two decimals."""
    return F.sum(_col(c)).cast(USD)


def btc_value_usd(sats: str, price_cents: str) -> Column:
    """Value in dollars of an amount of sats at a price in cents per BTC, as a double.

    The product is taken in exact decimals and converted once.
    """
    return F.expr(f"CAST(CAST(CAST({_sql(sats)} AS DECIMAL(20,0)) / {SATS_PER_BTC} AS {BTC}) * "
                  f"CAST(CAST({_sql(price_cents)} AS DECIMAL(20,0)) / {CENTS_PER_USD} AS {USD}) AS DOUBLE)")


def try_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double; NULL when the divisor is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), F.nullif(denominator.cast("double"), F.lit(0.0)))


def two_decimal_text(c: Column) -> Column:
    """Plain two-decimal text: rounded half away from zero, minus sign kept, no separators."""
    return F.round(c.cast("decimal(38,10)"), 2).cast("decimal(38,2)").cast("string")


def whole_days(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end`` (timestamps), truncated toward zero."""
    return F.timestamp_diff("DAY", start, end).cast("int")
