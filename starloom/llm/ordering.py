"""Lays a table out in the order of an integer column, with known bounds between partitions.

``repartitionByRange`` doesn't tell where its partitions meet.  Jobs that need a
row's neighbour or a running total across partitions need to know, so bounds are
taken from quantiles of the column, and rows are sent to partitions by them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.session import shuffle_partitions


def range_bounds(table: DataFrame, column: str, parts: int) -> list[int]:
    """Ascending values, fewer than ``parts``, that divide the rows about evenly."""
    if parts < 2:
        return []
    shares = [i / parts for i in range(1, parts)]
    found = table.select(F.percentile_approx(F.col(f"`{column}`").cast("long"), shares, 20 * parts)).first()[0]
    return sorted(set(found or []))


def range_part(value: Column, bounds: list[int]) -> Column:
    """How many bounds are at or below ``value``, found by halving; 0 for null."""
    if not bounds:
        return F.lit(0)
    steps = [1 << k for k in reversed(range(len(bounds).bit_length()))]
    ordered = F.array(*map(F.lit, bounds)).cast("array<bigint>")
    found = F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), lambda at, step: F.when(
        (at + step <= len(bounds)) & (F.try_element_at(ordered, at + step) <= value), at + step).otherwise(at))
    return F.when(value.isNull(), 0).otherwise(found)


def parts_for(table: DataFrame) -> int:
    return max(1, shuffle_partitions(table.sparkSession))
