"""Numeric and text column expressions used by the forecast report and the models."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def round2_exact(x: Column) -> Column:
    """Round a double to 2 places, half away from zero, on its exact binary value.

    ``round`` works from the shortest decimal text, so 2.675 (stored just below the tie)
    would become 2.68. ``format_number`` works from the exact binary value but breaks
    exact ties to even. Exact ties at 2 places exist only at multiples of 1/8, whose
    shortest text is exact, so those go to ``round`` and everything else to
    ``format_number``. A negative zero result is returned as 0.0.
    """
    exact_tie = (x * 8) % 1 == 0
    rounded = F.when(exact_tie, F.round(x, 2)).otherwise(
        F.call_function("format_number", x, F.lit("0.00")).cast("double")
    )
    return F.when(rounded == 0, F.lit(0.0)).otherwise(rounded)


def shortest_text(x: float | None) -> str | None:
    """Java-style text with the fewest digits that read back as ``x``: '105.0', '1.0E7'."""
    if x is None:
        return None
    x = float(x)
    if not math.isfinite(x):
        return "NaN" if math.isnan(x) else "Infinity" if x > 0 else "-Infinity"
    if x == 0 or 1e-3 <= abs(x) < 1e7:
        return repr(x)
    sign, digits, exponent = Decimal(repr(x)).as_tuple()
    rest = "".join(map(str, digits[1:])).rstrip("0") or "0"
    return f"{'-' * sign}{digits[0]}.{rest}E{exponent + len(digits) - 1}"


def double_text(x: Column) -> Column:
    """``shortest_text`` of a column; a cast to string has needless digits for some large values."""
    return F.udf(shortest_text, "string", useArrow=True)(x)


def array_text(values: Column) -> Column:
    """'[v0,v1,...]' with Java-style doubles and no spaces."""

    def text(row: list[float] | None) -> str | None:
        return None if row is None else "[" + ",".join(shortest_text(x) for x in row if x is not None) + "]"

    return F.udf(text, "string", useArrow=True)(values)


def dot(weights: Column, xs: Column) -> Column:
    """Dot product of two equally long double arrays."""
    return F.aggregate(F.zip_with(weights, xs, lambda w, x: w * x), F.lit(0.0), lambda a, b: a + b)


def is_finite(x: Column) -> Column:
    """True for a number that is neither NaN nor infinite (NULL stays NULL)."""
    return ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
