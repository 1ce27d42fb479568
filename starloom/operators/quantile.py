"""Exact order statistics of whole numbers, without sorting them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def exact_quantile(rows: DataFrame, column: str, share: float, bins: int = 1000) -> int | None:
    """The smallest value with at least ``share`` of all non-NULL values at or below it; NULL without any.

    The range of values is divided into ``bins``, whose sizes tell where the value lies, and that bin
    is divided again until it is one number.  So any table takes a few counts, each of at most
    ``bins`` rows.
    """
    low, high, count = rows.agg(F.min(column), F.max(column), F.count(column)).first()
    if not count:
        return None
    wanted = max(1, -int(-share * count // 1))
    while low < high:
        width = (high - low) // bins + 1
        inside = rows.where(F.col(column).between(low, high))
        # values are shifted in decimals, as a range can be wider than the type
        place = F.floor((F.col(column).cast("decimal(20,0)") - low) / width)
        for step, size in sorted(tuple(r) for r in inside.groupBy(place).count().collect()):
            if size >= wanted:
                low, high = low + int(step) * width, min(high, low + (int(step) + 1) * width - 1)
                break
            wanted -= size
    return low
