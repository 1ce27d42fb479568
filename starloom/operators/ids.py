"""Surrogate keys without a single-partition sort.

A SERIAL column numbers rows one at a time.  Here rows are hashed into a fixed
number of buckets, numbered inside each bucket by a window over their own
columns, and shifted by the sizes of the lower buckets.  The per-bucket sizes
form a table of at most ``buckets + 1`` rows, so broadcasting it is bounded by
configuration, not by data.  Given the same input rows the ids are the same on
every evaluation, which keeps a re-run batch or a recomputed partition
consistent with ids already handed out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import shuffle_partitions

_BUCKET = "__sl_bucket"
_RANK = "__sl_rank"
_SIZE = "__sl_size"
_OFFSET = "__sl_offset"


def with_dense_ids(df: DataFrame, id_col: str, order_cols: list[str],
                   start_after: DataFrame | None = None, buckets: int | None = None,
                   stored: bool = False) -> DataFrame:
    """Add ``id_col`` numbering the rows of ``df`` from 1 (or after an existing maximum).

    ``order_cols`` should identify a row; rows equal on all of them are
    interchangeable and may swap ids.  ``start_after`` is a one-row, one-column
    DataFrame holding the largest id already in use (NULL means none).  With ``stored``
    ``df`` is a plain table: it is read once more to count the buckets, which costs less
    than sorting them a second time.
    """
    n = buckets or max(shuffle_partitions(df.sparkSession), 1)
    cols = [F.col(c) for c in order_cols]
    keyed = df.withColumn(_BUCKET, F.pmod(F.xxhash64(*cols), F.lit(n)).cast("int"))
    window = Window.partitionBy(_BUCKET).orderBy(*[c.asc_nulls_first() for c in cols])
    ranked = keyed.withColumn(_RANK, F.row_number().over(window))
    sizes = keyed.groupBy(_BUCKET).agg(F.count(F.lit(1)).alias(_SIZE)) if stored else \
        ranked.groupBy(_BUCKET).agg(F.max(_RANK).cast("long").alias(_SIZE))
    if start_after is not None:
        base_col = start_after.columns[0]
        base = start_after.select(F.lit(-1).alias(_BUCKET),
                                  F.coalesce(F.col(base_col).cast("long"), F.lit(0)).alias(_SIZE))
        sizes = sizes.unionByName(base)
    lower = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_BUCKET, F.coalesce(F.sum(_SIZE).over(lower), F.lit(0)).alias(_OFFSET))
    # Null-safe equality keeps Catalyst from inferring an is-not-null filter
    # into one side only; both sides then share one shuffle of the ranked rows.
    offsets = offsets.withColumnRenamed(_BUCKET, "__sl_obucket")
    joined = ranked.join(F.broadcast(offsets), F.col(_BUCKET).eqNullSafe(F.col("__sl_obucket")))
    return (joined.withColumn(id_col, (F.col(_OFFSET) + F.col(_RANK)).cast("long"))
            .drop(_BUCKET, _RANK, _OFFSET, "__sl_obucket"))


def max_id(df: DataFrame, id_col: str) -> DataFrame:
    """One-row DataFrame with the largest ``id_col`` of ``df`` (NULL when empty)."""
    return df.agg(F.max(id_col).alias("max_id"))


def unique_row_ids(start_after: Column | int = 0) -> Column:
    """Unique (not dense) ids for rows nothing joins back to, with no shuffle."""
    base = start_after if isinstance(start_after, Column) else F.lit(start_after)
    return (base + F.monotonically_increasing_id() + F.lit(1)).cast("long")
