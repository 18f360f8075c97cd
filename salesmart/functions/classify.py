"""Volume classes derived from a bill count."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Lower bounds of classes C, B and A-from-above: [0,100) is D, [100,200) is C,
#: [200,300) is B; everything else, NULL and negatives included, is A.
DEFAULT_THRESHOLDS = (100, 200, 300)


def volume_class(bills: Column | str, thresholds: tuple[int, int, int] = DEFAULT_THRESHOLDS) -> Column:
    """Class 'D', 'C', 'B' or 'A' of a bill count with three rising thresholds."""
    c = F.col(bills) if isinstance(bills, str) else bills
    low, mid, high = thresholds
    return (
        F.when((c >= 0) & (c < low), "D")
        .when((c >= low) & (c < mid), "C")
        .when((c >= mid) & (c < high), "B")
        .otherwise("A")
    )
