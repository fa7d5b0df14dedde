"""Exact money arithmetic.

All amounts are decimals; a Python float anywhere in an expression would turn
the column into a double. Results are rounded once, at the end, half away
from zero to cents, which is what a decimal cast does.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(14,2)"
AMOUNT = "decimal(19,5)"
READ = "decimal(20,8)"  # amounts as documents have them; rounding waits until the end
QUANTITY = "decimal(17,5)"


def dec(value: str | int | Decimal) -> Column:
    """Decimal literal that keeps its exact value."""
    return F.lit(Decimal(str(value)))


def cents(c: Column) -> Column:
    """Round half away from zero to cents."""
    return c.cast(MONEY)
