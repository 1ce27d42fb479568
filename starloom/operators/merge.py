"""Appending to an existing dimension: new keys, insert-if-absent and plain append."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.ids import max_id, with_dense_ids


def _keyed(key: list[str]):
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key])


def assign_new_keys(existing: DataFrame, incoming_keys: DataFrame, id_col: str,
                    key: str) -> DataFrame:
    """Existing (id, key) rows unchanged plus new keys with fresh ids and ``is_new``.

    New keys are the distinct non-NULL incoming values equal to no existing key.
    """
    known = existing.select(id_col, key)
    fresh = (incoming_keys.where(F.col(key).isNotNull()).select(key).distinct()
             .join(known.where(F.col(key).isNotNull()).select(key), key, "left_anti"))
    added = with_dense_ids(fresh, id_col, [key], max_id(existing, id_col))
    return (known.withColumn("is_new", F.lit(False))
            .unionByName(added.select(id_col, key).withColumn("is_new", F.lit(True))))


def insert_if_absent(existing: DataFrame, incoming: DataFrame, id_col: str, key: list[str],
                     seq: str) -> DataFrame:
    """Existing rows plus, per incoming key not yet present, its earliest row.

    Incoming rows with a NULL key part never conflict and are all inserted.
    The per-key pick is a partial ``min_by`` aggregation, so a hot key costs
    one row per task before the shuffle.
    """
    cols = [c for c in existing.columns if c != id_col]
    keyed = incoming.where(_keyed(key))
    others = [c for c in cols if c not in key]
    first = (keyed.groupBy(*key).agg(F.min_by(F.struct(*others), F.col(seq)).alias("__r"))
             .select(*key, *[F.col(f"__r.{c}").alias(c) for c in others]))
    absent = first.join(existing.where(_keyed(key)).select(*key), key, "left_anti")
    loose = incoming.where(~_keyed(key)).select(*cols, seq)
    new_rows = absent.select(*cols).withColumn(seq, F.lit(None).cast("long")).unionByName(loose)
    added = with_dense_ids(new_rows, id_col, [*key, seq, *others], max_id(existing, id_col))
    return existing.select(id_col, *cols).unionByName(added.select(id_col, *cols))


def distinct_append(existing: DataFrame, incoming: DataFrame, id_col: str) -> DataFrame:
    """Existing rows plus every distinct incoming tuple, with no conflict check."""
    cols = [c for c in existing.columns if c != id_col]
    fresh = incoming.select(*cols).distinct()
    added = with_dense_ids(fresh, id_col, cols, max_id(existing, id_col))
    return existing.select(id_col, *cols).unionByName(added.select(id_col, *cols))
