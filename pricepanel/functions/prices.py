"""Column expressions for prices and price ranges."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    exp,
    expr,
    greatest,
    least,
    lit,
    nullif,
    rint,
    translate,
    when,
)

_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def parse_price(text: Column | str) -> Column:
    """Parse a stripped price such as ``1.650,5``; anything but a finite number becomes null.

    Dots are always thousands separators, so ``12.5`` is 125. The regex rejects values that a
    plain cast would accept, such as ``12d`` and ``nan``.
    """
    normalized = translate(text, ",.", ".")
    number = when(normalized.rlike(_DECIMAL_PATTERN), normalized).cast("double")
    return nullif(nullif(number, lit(math.inf)), lit(-math.inf))


def is_valid_range() -> Column:
    """Check that a quotation's sale range is positive and not inverted."""
    return expr("sale_min > 0 AND sale_max >= sale_min")


def midpoint(low: str = "sale_min", high: str = "sale_max") -> Column:
    """Return the midpoint of two named columns."""
    return expr(f"({low} + {high}) / 2")


def price_from_log_change(log_anchor: Column, log_change: Column) -> Column:
    """Convert a predicted log change back to a price, without bias correction."""
    return exp(log_anchor + log_change)


def order_interval(low: Column, high: Column) -> tuple[Column, Column]:
    """Swap the bounds if they cross, which can happen with independently fitted models."""
    return least(low, high), greatest(low, high)


def whole_price(price: Column | str) -> Column:
    """Round to a whole number, half to even.

    Midpoints often end in .5, and the ``log``/``exp`` round trip adds floating-point error.
    Rounding to 8 decimals first stops that error from affecting how ties are rounded.
    """
    return rint(F.round(price, 8))


def property_value(condition: Column) -> dict[str, Column]:
    """Multiply the min, mid and max estimates by floor ``area`` where ``condition`` is true."""
    return {
        f"value_{bound}": when(condition, expr(f"est_{bound} * area"))
        for bound in ("min", "mid", "max")
    }
