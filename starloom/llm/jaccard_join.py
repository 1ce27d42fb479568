"""Links all documents whose shingle sets have a Jaccard similarity of at least a threshold.

Jaccard distance is a metric, so pivots can divide the documents into Voronoi
regions that are joined one by one, with the triangle inequality deciding which
documents near a border must be seen in more than one.

*Placement.*  Unrelated documents are all at distance 1 from each other, so pivots
drawn from the documents couldn't divide them.  The first pivots are therefore
single shingles in 64 random orders: under an order, a document's nearest pivot is
the first shingle that it contains.  Two orders make a cell, and a document is
replicated into the cells of 32 pairs of orders.  Two documents of similarity s miss
each other in all of them with probability (1 - s^2)^32: under 10^-14 at 0.8.

*Regions.*  In a cell, documents are compared by 128-bit sketches, whose Hamming
distance, a metric too, estimates Jaccard distance.  A pivot absorbs the documents
right next to it; the others are tied together if they lie within the window that
the triangle inequality gives for the absorbed ones.  This happens first among the
rows of a task and again after they have moved, so a cell that many near copies
share shrinks before it is gathered.  What is tied together is a region.

*Join.*  A region's documents are compared by their whole shingle sets, exactly.
A pivot takes all documents within the threshold; each of them becomes a pivot in turn
for what is left, where distances to the first pivot rule out most.  Regions too
large for a task are divided into blocks, and every pair of blocks is joined.

Documents with equal shingle sets are joined as one.  Only links that hold components
together are kept, never all pairs of a group.

Null texts and texts without words have no shingles and no links; documents with
fewer words than a shingle have their word sequence as only shingle.  Rows that
repeat an id are linked like other copies.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.components import connected_components
from starloom.llm.words import ODD, mix, shingles, text_slices
from starloom.operators.materialize import materialize

ORDERS, CELLS = 64, 32
ABSORB = 4      # Hamming distance up to which a pivot takes a document in
WINDOW = 36     # at similarity 0.8 sketches differ in 13 bits on average, by chance in up to this many
REGION_SHINGLES = 2_000_000
SKETCH = "struct<n:bigint,set1:bigint,set2:bigint,sketch1:bigint,sketch2:bigint,cells:array<bigint>>"


def _sketch(column: pa.Array, size: int) -> pa.Array:
    """Per text: its number of shingles, a 128-bit hash of the set, the sketch and the cells."""
    n, sets, sketches, cells = [], [], [], []
    for _, data, offsets in text_slices(column):
        rows = len(offsets) - 1
        found, owner = shingles(data, offsets, size)
        count = np.bincount(owner, minlength=rows)
        some = np.flatnonzero(count)
        own_sets, own_sketches = np.zeros((rows, 2), np.uint64), np.zeros((rows, 2), np.uint64)
        own_cells = np.zeros((rows, CELLS), np.uint64)
        if len(some):
            firsts = (np.cumsum(count) - count)[some]
            for k in range(2):
                own_sets[some, k] = np.add.reduceat(mix(found + ODD[3000 + k]), firsts)
            cell = None
            for k in range(ORDERS):
                nearest = mix(np.minimum.reduceat((found ^ ODD[3100 + k]) * ODD[3200 + k], firsts))
                for j in range(2):
                    own_sketches[some, j] |= (nearest >> np.uint64(7 + j) & np.uint64(1)) << np.uint64(k)
                if k % 2:
                    own_cells[some, k // 2] = mix(cell * ODD[3300] + nearest + ODD[3301 + k])
                cell = nearest
        n.append(count)
        sets.append(own_sets)
        sketches.append(own_sketches)
        cells.append(own_cells)
    total = sum(map(len, n))
    n = np.concatenate(n) if n else np.zeros(0, np.int64)
    sets, sketches = (np.concatenate(x).view(np.int64) if x else np.zeros((0, 2), np.int64) for x in (sets, sketches))
    cells = np.concatenate(cells).view(np.int64).reshape(-1) if cells else np.zeros(0, np.int64)
    lists = pa.ListArray.from_arrays(pa.array(np.arange(total + 1) * CELLS, pa.int32()), pa.array(cells))
    return pa.StructArray.from_arrays([pa.array(n, pa.int64()), *(pa.array(np.ascontiguousarray(x[:, k])) for x in (sets, sketches) for k in range(2)), lists],
                                      ["n", "set1", "set2", "sketch1", "sketch2", "cells"])


def sketch(text: Column, size: int) -> Column:
    def of(column: pa.Array) -> pa.Array:
        return _sketch(column, size)
    of.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return F.arrow_udf(of, SKETCH)(text)


def hamming(sketches: np.ndarray, one: np.ndarray) -> np.ndarray:
    return np.bitwise_count((sketches ^ one).view(np.uint64)).sum(axis=-1, dtype=np.int64)


def absorb(ids: np.ndarray, sketches: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Let pivots take in what lies right next to them; returns the pivots' places and the ties.

    ``reach`` is how far a row's absorbed documents are from it, and grows with them.
    """
    left, pivots, ties = np.arange(len(ids)), [], []
    while len(left):
        pivot, left = left[0], left[1:]
        apart = hamming(sketches[left], sketches[pivot]) + reach[left]
        near = apart <= ABSORB
        if near.any():
            reach[pivot] = max(reach[pivot], apart[near].max())
            ties += [(int(ids[pivot]), int(x)) for x in ids[left[near]]]
            left = left[~near]
        pivots.append(pivot)
    return np.array(pivots, np.int64), ties


def tie_regions(ids: np.ndarray, sketches: np.ndarray, reach: np.ndarray) -> list[tuple[int, int]]:
    """Tie rows together whose documents may be within the threshold of each other."""
    left, ties = np.arange(len(ids)), []
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = hamming(sketches[left], sketches[at]) <= WINDOW + reach[left] + reach[at]
            if near.any():
                ties += [(int(ids[at]), int(x)) for x in ids[left[near]]]
                queue += left[near].tolist()
                left = left[~near]
    return ties


def _runs(keys: np.ndarray) -> np.ndarray:
    """Where runs of equal keys begin, and the end."""
    return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]]) if len(keys) else np.zeros(1, np.int64)


CELL_ROWS = "cell bigint, id bigint, other bigint, sketch1 bigint, sketch2 bigint, reach int"


def _cell_rows(cell, ids, other, sketches, reach) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(cell, pa.int64()), pa.array(ids, pa.int64()), other, pa.array(np.ascontiguousarray(sketches[:, 0]), pa.int64()),
                                       pa.array(np.ascontiguousarray(sketches[:, 1]), pa.int64()), pa.array(reach, pa.int32())],
                                      [x.split()[0] for x in CELL_ROWS.split(", ")])


def _tie_rows(ties: list[tuple[int, int]]) -> pa.RecordBatch:
    pairs = np.array(ties, np.int64).reshape(-1, 2)
    return _cell_rows(mix(pairs[:, 1].view(np.uint64)).view(np.int64), pairs[:, 0], pa.array(pairs[:, 1]), np.zeros((len(pairs), 2), np.int64), np.zeros(len(pairs), np.int32))


def _shrink(cell: np.ndarray, ids: np.ndarray, sketches: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Absorb inside every cell of rows sorted by cell; returns the rows that remain."""
    keep, ties = np.ones(len(cell), bool), []
    edges = _runs(cell)
    for k in np.flatnonzero(np.diff(edges) > 1):
        a, b = edges[k], edges[k + 1]
        own = reach[a:b]
        pivots, found = absorb(ids[a:b], sketches[a:b], own)
        if found:
            keep[a:b] = False
            keep[a + pivots] = True
            ties += found
    return np.flatnonzero(keep), ties


def place_in_cells(documents: DataFrame) -> DataFrame:
    """A row per document and cell, with near copies inside a task's batch absorbed already."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = batch.column("cells").flatten().to_numpy()
            order = np.argsort(cells, kind="stable")
            owner = order // CELLS
            sketches = np.column_stack([batch.column(c).to_numpy() for c in ("sketch1", "sketch2")])[owner]
            ids, reach = batch.column("id").to_numpy()[owner], np.zeros(len(order), np.int32)
            keep, ties = _shrink(cells[order], ids, sketches, reach)
            yield _cell_rows(cells[order][keep], ids[keep], pa.nulls(len(keep), pa.int64()), sketches[keep], reach[keep])
            if ties:
                yield _tie_rows(ties)

    return documents.select("id", "sketch1", "sketch2", "cells").mapInArrow(place, CELL_ROWS)


def region_ties(placed: DataFrame) -> DataFrame:
    """Ties (``a``, ``b``) between the documents of each region, from rows placed in cells."""
    def tie(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None  # the last cell of a batch may go on in the next one
        for batch in batches:
            ready = batch.filter(batch.column("other").is_valid())
            ties = [np.column_stack([ready.column("id").to_numpy(), ready.column("other").to_numpy()])]
            rows = batch.filter(batch.column("other").is_null())
            columns = [rows.column("cell").to_numpy(), rows.column("id").to_numpy(),
                       np.column_stack([rows.column("sketch1").to_numpy(), rows.column("sketch2").to_numpy()]), rows.column("reach").to_numpy().copy()]
            if waiting is not None:
                columns = [np.concatenate(x) for x in zip(waiting, columns)]
            last = _runs(columns[0])[-2] if len(columns[0]) else 0
            more = _tie_cells(*(x[:last] for x in columns))
            waiting = [x[last:] for x in columns]
            keep, taken = _shrink(*waiting)  # so that a cell with very many rows doesn't pile up
            waiting = [x[keep] for x in waiting]
            ties.append(np.array(more + taken, np.int64).reshape(-1, 2))
            yield _pairs(np.concatenate(ties))
        if waiting is not None:
            yield _pairs(np.array(_tie_cells(*waiting), np.int64).reshape(-1, 2))

    return placed.repartition("cell").sortWithinPartitions("cell").mapInArrow(tie, "a bigint, b bigint")


def _pairs(pairs: np.ndarray) -> pa.RecordBatch:
    pairs = np.unique(pairs, axis=0) if len(pairs) else pairs
    return pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(pairs[:, k]), pa.int64()) for k in range(2)], ["a", "b"])


def _tie_cells(cell: np.ndarray, ids: np.ndarray, sketches: np.ndarray, reach: np.ndarray) -> list[tuple[int, int]]:
    edges = _runs(cell)
    sizes = np.diff(edges)
    pairs = edges[:-1][sizes == 2]  # most cells with company have two documents
    near = hamming(sketches[pairs], sketches[pairs + 1]) <= WINDOW + reach[pairs] + reach[pairs + 1]
    ties = list(zip(ids[pairs[near]].tolist(), ids[pairs[near] + 1].tolist()))
    for k in np.flatnonzero(sizes > 2):
        a, b = edges[k], edges[k + 1]
        ties += tie_regions(ids[a:b], sketches[a:b], reach[a:b])
    return ties


def join_region(ids: np.ndarray, found: np.ndarray, owner: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Exact links that connect what is connected, given the shingles of each place of ``ids``.

    Each pivot is compared with the documents that no pivot has reached yet, as far as
    their distances to the first pivot allow a link.
    """
    names, flat = np.unique(found, return_inverse=True)
    sizes = np.bincount(owner, minlength=len(ids))
    starts = np.cumsum(sizes) - sizes
    marks = np.zeros(len(names), bool)

    def common(pivot: int, others: np.ndarray) -> np.ndarray:
        own = flat[starts[pivot]:starts[pivot] + sizes[pivot]]
        marks[own] = True
        lengths = sizes[others]
        ends = np.cumsum(lengths)
        hit = np.concatenate([[0], np.cumsum(marks[flat[np.repeat(starts[others] - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]])])
        marks[own] = False
        return hit[ends] - hit[ends - lengths]

    left, links = np.flatnonzero(sizes), []
    apart = np.zeros(len(ids))
    if len(left):
        shared = common(left[0], left)
        apart[left] = 1 - shared / (sizes[left] + sizes[left[0]] - shared)
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            pivot = queue.pop()
            possible = np.abs(apart[left] - apart[pivot]) <= 1 - percent / 100 + 1e-9
            possible &= 100 * np.minimum(sizes[left], sizes[pivot]) >= percent * np.maximum(sizes[left], sizes[pivot])
            others = left[possible]
            shared = common(pivot, others)
            near = others[100 * shared >= percent * (sizes[others] + sizes[pivot] - shared)]
            if len(near):
                links += [(int(ids[pivot]), int(x)) for x in ids[near]]
                queue += near.tolist()
                left = np.setdiff1d(left, near, assume_unique=True)
    return links


def join_regions(members: DataFrame, size: int, percent: int) -> DataFrame:
    """Exact links (``a``, ``b``) inside each region.  Expects ``region``, ``id``, ``n`` (shingles) and ``text``."""
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, sets = None, [], []

        def finish() -> pa.RecordBatch:
            found = np.concatenate(sets)
            return _pairs(np.array(join_region(np.array(ids), found, np.repeat(np.arange(len(ids)), [len(s) for s in sets]), percent), np.int64).reshape(-1, 2))

        for batch in batches:
            keys = list(zip(*(batch.column(c).to_pylist() for c in ("region", "first", "second"))))
            names, at = batch.column("id").to_pylist(), 0
            for _, data, offsets in text_slices(batch.column("text")):
                found, owner = shingles(data, offsets, size)
                for own in np.split(found, np.cumsum(np.bincount(owner, minlength=len(offsets) - 1))[:-1]):
                    if keys[at] != key:
                        if len(ids) > 1:
                            yield finish()
                        key, ids, sets = keys[at], [], []
                    ids.append(names[at])
                    sets.append(own)
                    at += 1
        if len(ids) > 1:
            yield finish()

    weights = members.groupBy("region").agg(F.ceil(F.sum("n") / REGION_SHINGLES).cast("int").alias("blocks"))
    blocked = members.join(weights, "region").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    spread = blocked.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .select("region", F.least("block", "with").alias("first"), F.greatest("block", "with").alias("second"), "id", "text")
    return spread.repartition("region", "first", "second").sortWithinPartitions("region", "first", "second", "id").mapInArrow(join, "a bigint, b bigint")


def _classes(documents: DataFrame, percent: int, size: int, doc_id: str, text: str, row: str | None = None) -> DataFrame:
    """Per document: ``id``, a number of its own, ``doc_id``, ``n`` (shingles) and ``class``, equal for linked documents.

    ``row`` names a column with numbers that tell rows apart, if there is one; else rows are numbered.
    """
    own = documents.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text"), *([F.col(f"`{row}`").alias("id")] if row else []))
    sketched = own.select(*(c for c in own.columns if c != "text"), F.xxhash64("text").alias("text_key"), sketch(F.col("text"), size).alias("s")).select("*", "s.*").drop("s")
    rows = materialize(sketched if row else sketched.withColumn("id", F.monotonically_increasing_id()), "sketches")

    # one row stands for all with the same set
    filled = rows.where("n > 0")
    sets = filled.groupBy("set1", "set2").agg(F.min("id").alias("id"))
    standing = filled.join(sets.select("id"), "id")

    placed = place_in_cells(standing)
    regions = connected_components(region_ties(placed))
    members = standing.select("id", "doc_id", "text_key", "n").join(regions.select(F.col("node").alias("id"), F.col("root").alias("region")), "id")
    if row:
        joined = members.join(own.select("id", "text"), "id").select("region", "id", "n", "text")
    else:
        texts = own.withColumn("text_key", F.xxhash64("text"))
        joined = members.withColumnRenamed("doc_id", "of").join(texts, (F.col("of").eqNullSafe(F.col("doc_id"))) & (members["text_key"] == texts["text_key"])) \
            .select("region", "id", "n", "text")
    classes = connected_components(join_regions(joined, size, percent))

    known = sets.join(classes.withColumnRenamed("node", "id"), "id", "left").select("set1", "set2", F.coalesce("root", "id").alias("class"))
    classed = filled.select("id", "doc_id", "n", "set1", "set2").join(known, ["set1", "set2"]).select("id", "doc_id", "n", "class")
    return classed.unionByName(rows.where("n = 0").select("id", "doc_id", "n", F.col("id").alias("class")))


def near_duplicates(documents: DataFrame, percent: int = 80, size: int = 5, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links lead to."""
    classed = _classes(documents, percent, size, doc_id, text)
    names = classed.groupBy("class").agg(F.min("doc_id").alias("component_id"))
    return classed.join(names, "class").select("doc_id", F.col("n").alias("n_shingles"), "component_id")


def keep_one_of_each(documents: DataFrame, percent: int = 80, size: int = 5, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without near duplicates: of linked ones, one with the smallest id.

    Rows are told apart by numbers of their own, so documents without an id, or with the
    id of another, stay unless their texts are near duplicates.
    """
    numbered = materialize(documents.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("row")), "numbered")
    inner = numbered.select("row", F.col(f"document.`{doc_id}`").alias("doc_id"), F.col(f"document.`{text}`").alias("text"))
    classed = _classes(inner, percent, size, "doc_id", "text", row="row")
    kept = classed.groupBy("class").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "id")).alias("first")).select(F.col("first.id").alias("row"))
    return numbered.join(kept, "row", "left_semi").select("document.*")
