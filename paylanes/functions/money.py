"""Column expressions for money: USD conversion and exact half-up rounding of means."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylanes import config

USD_RATE_TYPE = T.DecimalType(6, 4)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def usd_rate(currency: Column | str = "send_currency", rates: dict | None = None,
             default: Decimal | None = None) -> Column:
    """USD per unit of ``currency``: exact, case-sensitive lookup with a default rate."""
    rates = config.USD_RATES if rates is None else rates
    default = config.DEFAULT_USD_RATE if default is None else default
    cur = _col(currency)
    expr = F.lit(default).cast(USD_RATE_TYPE)
    for code, rate in rates.items():
        expr = F.when(cur == F.lit(code), F.lit(rate).cast(USD_RATE_TYPE)).otherwise(expr)
    return expr


def to_usd(amount: Column | str = "send_amount", currency: Column | str = "send_currency",
           rates: dict | None = None, default: Decimal | None = None) -> Column:
    """Amount in USD, rounded half-up to cents (decimal(15,2)); null amount gives null."""
    return F.round(_col(amount) * usd_rate(currency, rates, default), 2).cast("decimal(15,2)")


def cents(amount: Column | str) -> Column:
    """Exact number of cents of a decimal amount with scale 2, as a long."""
    return (_col(amount) * 100).cast("long")


def exact_int_div(a: Column, b: Column) -> Column:
    """Floor division of integers (as decimal(38,0)), exact for every magnitude (b > 0)."""
    a = a.cast("decimal(38,0)")
    b = b.cast("decimal(38,0)")
    return ((a - F.pmod(a, b)) / b).cast("decimal(38,0)")


def half_up_div(numerator: Column, denominator: Column) -> Column:
    """Integer quotient rounded half away from zero; null when the denominator is 0 or null."""
    num = numerator.cast("decimal(38,0)")
    den = F.when(denominator != 0, denominator.cast("decimal(38,0)"))
    q = exact_int_div(F.abs(num) * 2 + den, den * 2)
    return F.when(num < 0, -q).otherwise(q)


def div_half_up(numerator: Column, denominator: Column, places: int, scale: int = 2) -> Column:
    """numerator / denominator rounded half-up to ``places``, both decimals of ``scale``.

    Works on scaled integers, so no intermediate quotient is cut to a fixed number of
    digits before the final rounding. Null when the denominator is 0 or null.
    """
    unit = 10 ** scale
    num = (numerator * unit).cast("decimal(38,0)") * F.lit(10 ** places).cast("decimal(38,0)")
    den = (denominator * unit).cast("decimal(38,0)")
    sign = F.when((num < 0) != (den < 0), -1).otherwise(1)
    q = half_up_div(F.abs(num), F.abs(den))
    return (sign * q).cast("decimal(38,0)") / F.lit(10 ** places).cast("decimal(38,0)")


def mean_cents_half_up(total_cents: Column, count: Column) -> Column:
    """Mean of a cent total over ``count`` rows, rounded half-up to cents, as decimal(25,2)."""
    q = half_up_div(total_cents, count)
    return (q / 100).cast("decimal(25,2)")


def round_half_up(value: Column, places: int, type_: str) -> Column:
    """Decimal rounding half-up to ``places`` and a cast to ``type_``."""
    return F.round(value, places).cast(type_)
