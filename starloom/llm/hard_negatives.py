"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

Vectors are scaled and rounded down to integers, so scores are exact and every run
ranks alike.  All rows are scored against the anchors in blocks: the components of
several vectors are raised to be positive and set side by side as fields of one wide
number (Kronecker packing), each field wide enough for a whole inner product.  One
multiplication by an anchor's component then serves all of them, and the fields of
the sum are the exact scores.

Each task keeps the few best rows of every anchor, so what moves between tasks grows
with tasks times anchors, not with pairs.  A first pass finds the positives, a second
one the negatives next to each of them.

Rows without an id, label or vector, and rows whose vector is empty or has a null or
non-finite component, take no part.  Vectors of another length than the anchor's are
not scored against it.  Rows with the anchor's id are not its candidates; of several
rows that would be one anchor, that with the smallest label and vector is it.
Components are held within bounds that keep every score within 64 bits.  Empty
tables, and anchors without positives, give no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.materialize import materialize

BLOCK = 1 << 20     # components in a block of vectors
WIDE = 53           # bits of a whole number that a double holds exactly
NONE = np.iinfo(np.int64).min
BLOCKS = "size int, ids binary, labels binary, vectors binary, limits binary"
FOUND = "anchor bigint, slot int, score bigint, id bigint"


def inner_products(anchors: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of two integer matrices, several vectors to one multiplication."""
    low_a, low_v = anchors.min(), vectors.min()
    a, v = anchors - low_a, vectors - low_v
    width = max(1, (int(a.max()) * int(v.max()) * a.shape[1]).bit_length())
    fields = WIDE // width
    if not fields:
        return anchors @ vectors.T
    count = -(-len(v) // fields)
    packed = np.zeros((count, a.shape[1]))
    for k in range(fields):
        part = v[k * count:(k + 1) * count]
        packed[:len(part)] += part * float(1 << width * k)
    sums = (a.astype(float) @ packed.T).astype(np.int64)
    scores = np.concatenate([sums >> width * k & (1 << width) - 1 for k in range(fields)], axis=1)[:, :len(v)]
    return scores + low_v * a.sum(axis=1)[:, None] + low_a * v.sum(axis=1) + a.shape[1] * low_a * low_v


def in_blocks(rows: DataFrame, scale: float) -> DataFrame:
    """Put ``id``, ``label``, ``vector`` and ``limits`` of many rows into one, a block for every length of vector."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, labels = (batch.column(c).to_numpy() for c in ("id", "label"))
            sizes = batch.column("vector").value_lengths().to_numpy()
            values = np.floor(batch.column("vector").flatten().to_numpy().astype(float) * scale)
            limits = batch.column("limits").flatten().fill_null(NONE).to_numpy().reshape(len(ids), -1)
            ends = np.cumsum(sizes)
            for size in np.unique(sizes):
                most = 2.0 ** ((62 - int(size).bit_length()) // 2)
                own = np.flatnonzero(sizes == size)
                own = own[np.argsort(ids[own], kind="stable")]
                for at in np.array_split(own, -(-len(own) * int(size) // BLOCK)):
                    vectors = values[(ends[at] - size)[:, None] + np.arange(size)].clip(-most, most).astype(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array([size], pa.int32()), *(pa.array([x.tobytes()], pa.binary()) for x in (ids[at], labels[at], vectors, limits[at]))],
                                                     [c.split()[0] for c in BLOCKS.split(", ")])

    return rows.mapInArrow(pack, BLOCKS)


def first_places(scores: np.ndarray, most: int) -> np.ndarray:
    """Places of the ``most`` highest scores, in order; of equal ones the first."""
    at = np.arange(len(scores))
    if len(scores) > most:
        least = np.partition(scores, -most)[-most]
        above = np.flatnonzero(scores > least)
        at = np.concatenate([above, np.flatnonzero(scores == least)[:most - len(above)]])
    return at[np.lexsort((at, -scores[at]))]


def best_rows(blocks: DataFrame, anchors: DataFrame, most: int, percent: int | None = None) -> DataFrame:
    """The ``most`` best rows of each anchor and slot among a task's rows.

    Without ``percent`` these are rows of the anchor's label, in slot 0.  With it they are rows of other
    labels, a slot for every limit: scores from ``percent`` hundredths of the limit up to the limit.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: dict[bytes, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                ids, labels, own_ids, own_labels = (np.frombuffer(row[c], np.int64) for c in ("ids", "labels", "own_ids", "own_labels"))
                vectors, own = (np.frombuffer(row[c], np.int64).reshape(-1, row["size"]) for c in ("vectors", "own_vectors"))
                limits = np.frombuffer(row["own_limits"], np.int64).reshape(len(own_ids), -1)
                slots = 1 if percent is None else limits.shape[1]
                found = np.full((2, len(own_ids), slots, most), NONE)
                for i, scores in enumerate(inner_products(own, vectors)):
                    if percent is None:
                        open_to = np.flatnonzero((labels == own_labels[i]) & (ids != own_ids[i]))
                        ranges = [open_to]
                    else:
                        set_limits = limits[i][limits[i] != NONE]
                        if not len(set_limits):
                            continue
                        open_to = np.flatnonzero((labels != own_labels[i]) & (ids != own_ids[i]) & (scores <= set_limits.max()))
                        near = scores[open_to]
                        ranges = [open_to[(near <= x) & (near >= -(-percent * int(x) // 100))] for x in set_limits]
                    for slot, places in enumerate(ranges):
                        at = places[first_places(scores[places], most)]
                        found[:, i, slot, :len(at)] = scores[at], ids[at]
                if (before := kept.get(row["own_ids"])) is not None:
                    both = np.concatenate([before, found], axis=3)
                    order = np.lexsort((both[1], -both[0], both[0] == NONE), axis=-1)[..., :most]
                    found = np.take_along_axis(both, order[None], axis=3)
                kept[row["own_ids"]] = found
        for own_ids, found in kept.items():
            i, slot, place = np.nonzero(found[0] != NONE)
            yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(own_ids, np.int64)[i]), pa.array(slot, pa.int32()), *(pa.array(x[i, slot, place]) for x in found)],
                                             [c.split()[0] for c in FOUND.split(", ")])

    own = anchors.select("size", *(F.col(c).alias(f"own_{c}") for c in ("ids", "labels", "vectors", "limits")))
    met = blocks.drop("limits").crossJoin(own.withColumnRenamed("size", "own_size")).where("size = own_size").drop("own_size")
    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id")
    return met.mapInArrow(search, FOUND).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80, scale: float = 256,
                        row_id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """Per anchor and positive, the hardest negatives: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and both scores.

    An anchor's positives are the best-scoring other rows of its label.  A positive's negatives are the
    best-scoring rows of other labels that reach ``percent`` hundredths of its score and don't exceed it.
    ``is_anchor`` says which rows are anchors; ids and labels are integers.
    """
    whole = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    named = rows.select(F.col(f"`{row_id}`").cast("long").alias("id"), F.col(f"`{label}`").cast("long").alias("label"), F.col(f"`{vector}`").alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    sound = named.where(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & whole)
    no_limits = F.array().cast("array<bigint>").alias("limits")
    blocks = in_blocks(sound.select("id", "label", "vector", no_limits), scale)

    anchors = materialize(sound.where("anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("own")).select("id", "own.*"), "anchors")
    best = best_rows(blocks, materialize(in_blocks(anchors.select("*", no_limits), scale), "anchor-blocks"), positives)
    near = materialize(best.select("anchor", (F.col("rank") - 1).alias("slot"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    scores = near.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("slot", "positive_score"))).alias("found"))
    limits = F.transform(F.sequence(F.lit(0), F.lit(positives - 1)), lambda k: F.get("found", k)["positive_score"])
    limited = anchors.join(scores, anchors["id"] == scores["anchor"]).select("id", "label", "vector", limits.alias("limits"))
    hard = best_rows(blocks, materialize(in_blocks(limited, scale), "anchor-blocks"), negatives, percent)
    return hard.join(near, ["anchor", "slot"]).select(F.col("anchor").alias("anchor_id"), "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"),
                                                      "positive_score", F.col("score").alias("negative_score"))
