"""Values carried forward along an order: what a row's key last had before it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def last_before(rows: DataFrame, keys: list[str], order: Column, value: Column, stretch: Column, name: str) -> DataFrame:
    """Add ``name``: the last non-NULL ``value`` among the rows before each one with the same keys.

    ``stretch`` is a number that never falls along ``order`` and divides it into parts.  Rows look
    back inside their part; what earlier parts leave behind is a row per key and part.  So the rows
    of a very common key are shared by as many tasks as there are parts.  Keys and parts aren't NULL.
    """
    parts = rows.withColumns({"__value": value, "__order": order, "__stretch": stretch})
    own = [*keys, "__stretch"]
    inside = Window.partitionBy(*own).orderBy("__order").rowsBetween(Window.unboundedPreceding, -1)
    left = parts.groupBy(*own).agg(F.max_by("__value", F.when(F.col("__value").isNotNull(), F.col("__order"))).alias("__last"))
    across = Window.partitionBy(*keys).orderBy("__stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = left.select(*own, F.last("__last", ignorenulls=True).over(across).alias("__carried"))
    found = parts.withColumn("__near", F.last("__value", ignorenulls=True).over(inside)).join(carried, own)
    return found.withColumn(name, F.coalesce("__near", "__carried")).drop("__value", "__order", "__stretch", "__near", "__carried")
