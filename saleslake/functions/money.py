"""Exact revenue of any set of sales lines.

Amounts are summed as decimals with eight digits, so totals and ties do not
depend on the order of the lines. Whatever such a decimal can't hold, further
digits of a price or a price of 1e12 and more, is summed beside it as a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNIT = 1e8  # one over the smallest price step that decimals hold
WIDEST = 1e12
# From here on, doubles have no digits beyond the eighth decimal that could change a total.
COARSE = float(1 << 26)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _total(exact: Column, rest: Column) -> Column:
    value = F.coalesce(exact.cast("double"), F.lit(0.0)) + rest
    return F.struct(value.alias("value"), exact.alias("exact"), rest.alias("rest"))


def revenue(quantity: str | Column = "Quantity", price: str | Column = "Price", where: Column | None = None) -> Column:
    """Aggregate: the sum of quantity × price over the lines that fulfil ``where``.

    A struct whose ``value`` is the sum as double (NULL without lines). Structs
    compare like the exact sums; ``added`` sums them further.
    """
    q, p = _col(quantity), _col(price)
    held = F.when(p < COARSE, F.rint(p * UNIT) / UNIT).when(p < WIDEST, p).otherwise(0.0)
    exact = q.cast("decimal(10,0)") * held.cast("decimal(27,8)")
    rest = q * (p - held)
    if where is not None:
        exact, rest = F.when(where, exact), F.when(where, rest)
    return _total(F.sum(exact), F.sum(rest))


def added(totals: str | Column) -> Column:
    """Aggregate: the sum of totals made by ``revenue``."""
    c = _col(totals)
    return _total(F.sum(c["exact"]), F.sum(c["rest"]))
