"""Near duplicates by b-bit MinHash: one bit of every minimum is kept, and candidates are compared by counting bits.

A document's shingles are hashed in 256 ways, and the smallest value of each is its minimum.
Five minima together are a band; documents that share one of 40 bands are candidates.  At a
similarity of 0.8 a pair shares none with probability (1 - 0.8^5)^40, about 10^-7.

Of the minima only the lowest bit is kept, packed in four numbers.  Two signatures differ in
half of the bits whose minima differ, so the share of equal bits, corrected for chance
agreement, estimates the similarity.  Candidates go on if they differ in at most 54 bits
(26 are expected at 0.8; more than 54 come about once in 10^7 times).

The number of differing bits is a distance.  Copies that differ hardly at all are therefore
represented by one of them, which answers for the others within a window widened by their
distance.  This happens before rows move and again after, so a band that many copies share
shrinks before it is gathered, and pairs within a group are never written out.

Candidates that hang together are then compared by their whole shingle sets, exactly.

Null texts and texts without words have no shingles and no links; documents with fewer words
than a shingle have their word sequence as only shingle.  Rows that repeat an id are linked
like other copies.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.components import connected_components
from starloom.llm.jaccard_join import join_regions
from starloom.llm.words import ODD, mix, shingles, text_slices
from starloom.operators.materialize import materialize

MINIMA, BANDS, ROWS = 256, 40, 5
WORDS = MINIMA // 64
SAME = 5        # differing bits up to which one copy stands for another
LEAST = 0.578   # estimated similarity from which documents may be within the threshold
WINDOW = int((1 - LEAST) * MINIMA / 2)  # in bits: half of the unequal minima agree in theirs by chance
SIGNED = "struct<n:bigint,set1:bigint,set2:bigint,bits:binary,bands:binary>"
BANDED = "band bigint, id bigint, other bigint, bits binary, reach int"


def _sign(column: pa.Array, size: int) -> pa.Array:
    """Per text: its number of shingles, a 128-bit hash of their set, the packed bits and the bands."""
    parts = []
    for _, data, offsets in text_slices(column):
        rows = len(offsets) - 1
        found, owner = shingles(data, offsets, size)
        count = np.bincount(owner, minlength=rows)
        some = np.flatnonzero(count)
        sets, bits, bands = np.zeros((rows, 2), np.uint64), np.zeros((rows, WORDS), np.uint64), np.zeros((rows, BANDS), np.uint64)
        if len(some):
            firsts = (np.cumsum(count) - count)[some]
            for k in range(2):
                sets[some, k] = np.add.reduceat(mix(found + ODD[2000 + k]), firsts)
            for k in range(MINIMA):
                least = mix(np.minimum.reduceat((found ^ ODD[2100 + k]) * ODD[2400 + k], firsts))
                bits[some, k // 64] |= (least & np.uint64(1)) << np.uint64(k % 64)
                if k < BANDS * ROWS:
                    bands[some, k // ROWS] = mix(bands[some, k // ROWS] * ODD[2700] + least + ODD[2701 + k // ROWS])
        parts.append(pa.StructArray.from_arrays([pa.array(count, pa.int64()), *(pa.array(np.ascontiguousarray(sets[:, k]).view(np.int64)) for k in range(2)),
                                                 *(_binary(x) for x in (bits, bands))], ["n", "set1", "set2", "bits", "bands"]))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.struct([("n", pa.int64()), ("set1", pa.int64()), ("set2", pa.int64()), ("bits", pa.binary()), ("bands", pa.binary())]))


def _binary(rows: np.ndarray) -> pa.Array:
    """A binary value for the bytes of each row of a matrix."""
    ends = np.arange(len(rows) + 1, dtype=np.int32) * (rows.shape[1] * rows.itemsize)
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(rows))])


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """The rows of a matrix from binary values of equal length."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, width)


def sign(text: Column, size: int) -> Column:
    def of(column: pa.Array) -> pa.Array:
        return _sign(column, size)
    of.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return F.arrow_udf(of, SIGNED)(text)


def differing(bits: np.ndarray, one: np.ndarray) -> np.ndarray:
    """In how many bits signatures differ from one."""
    return np.bitwise_count(bits ^ one).sum(axis=-1, dtype=np.int64)


class Rows:
    """Rows sorted by band: ids, signatures, and how far the copies that each row stands for are from it."""

    def __init__(self, band: np.ndarray, ids: np.ndarray, bits: np.ndarray, reach: np.ndarray):
        self.band, self.ids, self.bits, self.reach = band, ids, bits, reach

    def __getitem__(self, at) -> Rows:
        return Rows(self.band[at], self.ids[at], self.bits[at], self.reach[at])

    def shared(self) -> Iterator[tuple[int, int]]:
        """Where each band of several rows begins and ends."""
        edges = np.flatnonzero(np.concatenate([[True], self.band[1:] != self.band[:-1], [True]])) if len(self.band) else np.zeros(1, np.int64)
        for k in np.flatnonzero(np.diff(edges) > 1):
            yield int(edges[k]), int(edges[k + 1])

    def thin_out(self) -> tuple[Rows, list[np.ndarray]]:
        """Let rows stand for nearly equal ones of their band; returns the rows that stay, and ties to the others."""
        keep, ties = np.ones(len(self.ids), bool), []
        for start, end in self.shared():
            left = np.arange(start, end)
            while len(left):
                one, left = left[0], left[1:]
                apart = differing(self.bits[left], self.bits[one]) + self.reach[left]
                near = apart <= SAME
                if near.any():
                    self.reach[one] = max(self.reach[one], apart[near].max())
                    ties.append(_ties(self.ids[one], self.ids[left[near]]))
                    keep[left[near]] = False
                    left = left[~near]
        return self[keep], ties

    def candidates(self) -> list[np.ndarray]:
        """Ties that connect all rows of a band whose documents may be within the threshold."""
        ties = []
        for start, end in self.shared():
            left = np.arange(start, end)
            while len(left):
                waiting, left = [left[0]], left[1:]
                while waiting and len(left):
                    one = waiting.pop()
                    near = differing(self.bits[left], self.bits[one]) <= WINDOW + self.reach[left] + self.reach[one]
                    if near.any():
                        ties.append(_ties(self.ids[one], self.ids[left[near]]))
                        waiting += left[near].tolist()
                        left = left[~near]
        return ties


def _ties(one: int, others: np.ndarray) -> np.ndarray:
    return np.column_stack([np.full(len(others), one), others])


def _batch(band: np.ndarray, ids: np.ndarray, other: pa.Array, bits: pa.Array, reach: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(band, pa.int64()), pa.array(ids, pa.int64()), other, bits, pa.array(reach, pa.int32())], [c.split()[0] for c in BANDED.split(", ")])


def in_bands(signed: DataFrame) -> DataFrame:
    """A row per document and band, without a batch's nearly equal copies; ties to these travel along in ``other``."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bands = _matrix(batch.column("bands"), BANDS).view(np.int64).reshape(-1)
            order = np.argsort(bands, kind="stable")
            owner = order // BANDS
            rows, ties = Rows(bands[order], batch.column("id").to_numpy()[owner], _matrix(batch.column("bits"), WORDS)[owner], np.zeros(len(order), np.int64)).thin_out()
            yield _batch(rows.band, rows.ids, pa.nulls(len(rows.ids), pa.int64()), _binary(rows.bits), rows.reach)
            if ties:
                pairs = np.unique(np.concatenate(ties), axis=0)
                spread = mix(pairs[:, 1].astype(np.uint64)).view(np.int64)
                yield _batch(spread, pairs[:, 0].copy(), pa.array(pairs[:, 1].copy()), pa.nulls(len(pairs), pa.binary()), np.zeros(len(pairs)))

    return signed.select("id", "bits", "bands").mapInArrow(place, BANDED)


def candidate_ties(banded: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that hold candidates together, from rows placed in bands."""
    def pairs(ties: list[np.ndarray]) -> pa.RecordBatch:
        found = np.unique(np.concatenate([np.zeros((0, 2), np.int64), *ties]), axis=0)
        return pa.RecordBatch.from_arrays([pa.array(found[:, k].copy()) for k in range(2)], ["a", "b"])

    def tie(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None  # rows of a batch's last band, which may go on in the next batch
        for batch in batches:
            early = batch.filter(batch.column("other").is_valid())
            batch = batch.filter(batch.column("other").is_null())
            rows = Rows(batch.column("band").to_numpy(), batch.column("id").to_numpy(), _matrix(batch.column("bits"), WORDS), batch.column("reach").to_numpy().astype(np.int64))
            if waiting is not None:
                rows = Rows(*(np.concatenate([getattr(waiting, c), getattr(rows, c)]) for c in ("band", "ids", "bits", "reach")))
            last = int(np.searchsorted(rows.band, rows.band[-1])) if len(rows.band) else 0
            waiting, taken = rows[last:].thin_out()  # so that rows of a very common band don't pile up
            yield pairs([np.column_stack([early.column("id").to_numpy(), early.column("other").to_numpy()]), *rows[:last].candidates(), *taken])
        if waiting is not None:
            yield pairs(waiting.candidates())

    return banded.repartition("band").sortWithinPartitions("band").mapInArrow(tie, "a bigint, b bigint")


def near_duplicates(documents: DataFrame, percent: int = 80, size: int = 2, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id that links lead to) and ``kept``.

    ``percent`` must be 80 or more, for which the bands and the window are made.
    """
    if percent < 80:
        raise ValueError("similarities under 80 % need other bands")
    own = documents.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    signed = materialize(own.select("doc_id", F.xxhash64("text").alias("text_key"), F.monotonically_increasing_id().alias("id"), sign(F.col("text"), size).alias("s"))
                         .select("doc_id", "text_key", "id", "s.*"), "signatures")

    # one row stands for all with the same set
    filled = signed.where("n > 0")
    sets = filled.groupBy("set1", "set2").agg(F.min("id").alias("id"))
    standing = filled.join(sets.select("id"), "id")

    groups = connected_components(candidate_ties(in_bands(standing))).select(F.col("node").alias("id"), F.col("root").alias("region"))
    members = standing.select("id", F.col("doc_id").alias("of"), F.col("text_key").alias("key"), "n").join(groups, "id")
    texts = own.withColumn("text_key", F.xxhash64("text"))
    whole = members.join(texts, F.col("of").eqNullSafe(F.col("doc_id")) & (F.col("key") == F.col("text_key"))).select("region", "id", "n", "text")
    linked = connected_components(join_regions(whole, size, percent)).withColumnRenamed("node", "id")

    known = sets.join(linked, "id", "left").select("set1", "set2", F.coalesce("root", "id").alias("class"))
    classed = filled.select("doc_id", "n", "set1", "set2").join(known, ["set1", "set2"]).select("doc_id", "n", "class") \
        .unionByName(signed.where("n = 0").select("doc_id", "n", F.col("id").alias("class")))
    names = classed.groupBy("class").agg(F.min("doc_id").alias("component_id"))
    return classed.join(names, "class").select("doc_id", F.col("n").alias("n_shingles"), "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
