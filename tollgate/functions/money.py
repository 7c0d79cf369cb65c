"""Exact money arithmetic and half-up rounding.

Costs arrive as doubles holding 6-place values; they are cast to ``decimal(18,6)`` and summed
exactly.  Ratios are rounded half up (away from zero) from their exact value with integer
arithmetic, so results do not depend on partitioning or floating-point error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,6)"
WIDE = "decimal(38,0)"
MICROS_PER_USD = 1_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_money(c: Column | str) -> Column:
    """A USD amount as ``decimal(18,6)``; doubles round half up on their shortest decimal form."""
    return _col(c).cast(MONEY)


def to_micros(c: Column | str) -> Column:
    """A ``decimal(…,6)`` amount as whole micro-dollars in ``decimal(38,0)``."""
    return (_col(c) * F.lit(MICROS_PER_USD)).cast(WIDE)


def round_money(c: Column | str, places: int) -> Column:
    """Round an exact decimal amount half up to ``places`` and return it as a double."""
    return F.round(_col(c), places).cast("double")


def ratio_half_up(num: Column | str, den: Column | str, places: int, factor: int = 1) -> Column:
    """``factor * num / den`` rounded half up (away from zero) to ``places``, as a double.

    ``num`` and ``den`` must be integral (longs or ``decimal(…,0)``).  A zero or null
    denominator gives null.  Computed as ``(2*|n|*f*10^p + |d|) div (2*|d|)`` in 38 digits.
    """
    n = _col(num).cast(WIDE)
    d = _col(den).cast(WIDE)
    scale = F.lit(factor * 10 ** places).cast(WIDE)
    two = F.lit(2).cast(WIDE)
    top = (two * F.abs(n) * scale + F.abs(d)).cast(WIDE)
    bottom = (two * F.abs(d)).cast(WIDE)
    # Exact floor of top / bottom for non-negative integers: subtract the remainder first.
    magnitude = ((top - F.pmod(top, bottom)) / bottom).cast(WIDE)
    signed = F.when((n < 0) != (d < 0), -magnitude).otherwise(magnitude)
    value = signed.cast("double") / F.lit(float(10 ** places))
    return F.when(d != 0, value)


def token_cost(input_tokens: Column | str, output_tokens: Column | str,
               price_in: int | float = 3, price_out: int | float = 15) -> Column:
    """Cost in USD as ``decimal(18,6)``: ``(price_in*in + price_out*out) / 1e6``, nulls as 0.

    Prices are USD per million tokens.  With whole-dollar prices the cost is an exact count
    of micro-dollars; other prices round half up to 6 places.
    """
    i = F.coalesce(_col(input_tokens), F.lit(0)).cast(WIDE)
    o = F.coalesce(_col(output_tokens), F.lit(0)).cast(WIDE)
    pi = F.lit(price_in).cast("decimal(20,6)")
    po = F.lit(price_out).cast("decimal(20,6)")
    micros = i * pi + o * po
    return F.round(micros / F.lit(MICROS_PER_USD), 6).cast(MONEY)
