"""Money arithmetic.

Sources send money as 4-byte floats. Sums are taken over ``decimal(18,2)``
cents, which is exact, so a result does not depend on how rows fall into
partitions; it is turned into a double only at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CENTS_TYPE = "decimal(18,2)"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def to_cents(col: Column | str) -> Column:
    """Round an amount to cents as ``decimal(18,2)``; NULL stays NULL."""
    return _c(col).cast(CENTS_TYPE)


def zero_cents() -> Column:
    """A ``decimal(18,2)`` zero."""
    return F.lit(0).cast(CENTS_TYPE)


def sum_cents_or_zero(col: Column | str) -> Column:
    """Exact sum of amounts in cents, as double; 0 when every value is NULL."""
    return F.coalesce(F.sum(to_cents(col)), F.lit(0).cast(CENTS_TYPE)).cast("double")


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """True division, NULL instead of an error when the denominator is 0 or NULL."""
    return F.try_divide(_c(numerator).cast("double"), _c(denominator).cast("double"))
