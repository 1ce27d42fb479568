"""Homomorphic multiset fingerprints of documents.

Every paragraph (a line of the text) hashes to a wide vector, and a document's
fingerprint is the sum of its paragraphs' vectors, lane by lane, modulo powers
of two.  So the order of paragraphs doesn't matter, and adding or removing a
paragraph adds or subtracts its vector without reading the rest.

A vector has two parts:

* 8 lanes modulo 2^32 drawn from the paragraph's bytes.  Two documents have equal
  lanes if they have the same paragraphs as often (save for chance, about 2^-128);
* 256 lanes modulo 2^32 to which the paragraph's three-word windows add one or
  minus one at places drawn from the window.  Distances between such sums
  estimate how many windows two documents share.

Null texts are empty; the empty text has one empty paragraph.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.ordering import parts_for, range_bounds, range_part
from starloom.llm.words import BYTE_VALUES, ODD, find_words, hash_pieces, mix, text_slices, windows

EXACT, LIKE, WINDOW = 8, 256, 3


def fingerprints(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Per text, its exact lanes (uint32) and its likeness lanes (int32)."""
    exact, like = [np.zeros((0, EXACT), np.uint32)], [np.zeros((0, LIKE), np.int32)]
    for _, data, offsets in text_slices(texts):
        n = len(offsets) - 1
        breaks = np.flatnonzero(data == 0x0A)
        rows = np.concatenate([np.arange(n), np.searchsorted(offsets, breaks, "right") - 1])
        starts, ends = np.concatenate([offsets[:-1], breaks + 1]), np.concatenate([offsets[1:], breaks])
        starts, ends = starts[np.lexsort((starts, rows))], ends[np.lexsort((ends, rows))]
        rows = np.sort(rows)
        hashes = line_hashes(data, starts, ends > starts)
        lanes = np.empty((len(rows), EXACT), np.uint64)
        for k in range(EXACT):
            lanes[:, k] = mix(hashes[k % 2] + ODD[1000 + k]) >> np.uint64(32)
        firsts = np.searchsorted(rows, np.arange(n))
        exact.append(np.add.reduceat(lanes, firsts, axis=0).astype(np.uint32))

        at, owner, words = find_words(data, offsets)
        line = np.searchsorted(breaks, at) + owner  # windows stay inside a paragraph
        found, first = windows(words, line, WINDOW)
        few = np.flatnonzero(np.bincount(line, minlength=int(line.max(initial=0)) + 1)[line] < WINDOW)
        found, holder = np.concatenate([found, mix(words[few] + ODD[1020])]), owner[np.concatenate([first, few])]
        sign = 1.0 - 2.0 * (found >> np.uint64(63)).astype(np.float64)
        place = holder * LIKE + (found % np.uint64(LIKE)).astype(np.int64)
        sums = np.bincount(place, sign, n * LIKE).astype(np.int64).astype(np.int32)
        like.append(sums.reshape(n, LIKE))
    return np.concatenate(exact), np.concatenate(like)


def line_hashes(data: np.ndarray, starts: np.ndarray, filled: np.ndarray) -> list[np.ndarray]:
    """Two independent hashes of each line; empty lines have a value of their own."""
    found = []
    for k in range(2):
        values = mix(BYTE_VALUES + ODD[1010 + k])
        values[0x0A] = 0  # breaks between one filled line and the next don't count
        hashes = np.full(len(starts), ODD[1012 + k])
        hashes[filled] = hash_pieces(data, starts[filled], values, stream=1 + k)
        found.append(hashes)
    return found


def likeness(a: np.ndarray, b: np.ndarray, equal: np.ndarray) -> np.ndarray:
    """Estimated share of common windows, 0 to 1; exactly 1 for equal fingerprints."""
    a, b = a.astype(np.float64), b.astype(np.float64)
    whole = (a * a).sum(axis=1) + (b * b).sum(axis=1)
    apart = ((a - b) ** 2).sum(axis=1)
    return np.where(equal, 1.0, np.clip(1 - apart / np.maximum(whole, 1), 0, np.nextafter(1, 0)) * (whole > 0))


def as_text(exact: np.ndarray, like: np.ndarray) -> list[str]:
    raw = np.concatenate([exact.astype("<u4").view(np.uint8).reshape(len(exact), -1), like.astype("<i4").view(np.uint8).reshape(len(like), -1)], axis=1)
    return [base64.b64encode(r).decode() for r in raw]


def with_next(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Partitions in ascending document order, each followed by the first document after it.

    Columns ``id``, ``text`` and ``borrowed``.  A partition's last row is a copy of
    the next partition's first document (the last partition gets the very first one),
    so every document's successor is the row after it.  Texts move once.
    """
    rows = documents.select(F.col(f"`{doc_id}`").cast("long").alias("id"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    bounds = range_bounds(rows, "id", parts_for(documents))
    part = range_part(F.col("id"), bounds)
    firsts = sorted((r["part"], r["first"], r["nulls"]) for r in rows.select("id", part.alias("part")).groupBy("part").agg(
        F.min("id").alias("first"), F.max(F.col("id").isNull()).alias("nulls")).collect())  # a row per partition
    begins, before = [None] * (len(bounds) + 1), [None] * (len(bounds) + 1)
    for k, (at, first, nulls) in enumerate(firsts):
        begins[at], before[at] = None if nulls else first, firsts[k - 1][0]
    of_part = lambda values, kind: F.get(F.array(*map(F.lit, values)).cast(f"array<{kind}>"), F.col("part"))
    copies = F.when(F.col("id").eqNullSafe(of_part(begins, "bigint")), of_part(before, "int"))
    targets = F.array_compact(F.array(F.struct("part", F.lit(False).alias("borrowed")), F.when(F.col("copy").isNotNull(), F.struct(F.col("copy").alias("part"), F.lit(True).alias("borrowed")))))
    return rows.withColumn("part", part).withColumn("copy", copies).select("id", "text", F.explode(targets).alias("to")).select("id", "text", "to.*") \
        .repartitionById(len(bounds) + 1, F.col("part")).sortWithinPartitions("borrowed", F.col("id").asc_nulls_first(), "text").drop("part")


def fingerprint_edits(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of every text and of the text with its second half replaced.

    The last half of the code points, rounded down, gives way to as many from the
    start of the next document by id (after the last: the first).  Likeness is
    estimated from fingerprints alone.  Documents with equal ids follow by text.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None  # a document that waits for its successor
        for batch in batches:
            ids, texts, borrowed = (batch.column(c).to_pylist() for c in ("id", "text", "borrowed"))
            if not ids:
                continue
            if kept:
                ids, texts, borrowed = [kept[0], *ids], [kept[1], *texts], [False, *borrowed]
            n = next((i for i, x in enumerate(borrowed) if x), None)
            ended = n is not None
            n = n if ended else len(ids) - 1
            kept = None if ended else (ids[-1], texts[-1])
            for a in range(0, n, 500):
                b = min(a + 500, n)
                own = texts[a:b + 1]
                edited = [x[:len(x) - len(x) // 2] + y[:len(x) // 2] for x, y in zip(own, own[1:])]
                exact, like = fingerprints(pa.array(own, pa.large_string()))
                exact_e, like_e = fingerprints(pa.array(edited, pa.large_string()))
                same = lambda e, l: (exact[:-1] == e).all(axis=1) & (like[:-1] == l).all(axis=1)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(ids[a:b], pa.int64()), "n_chars": pa.array([len(x) for x in own[:-1]], pa.int64()),
                    "edited_sha256": [hashlib.sha256(x.encode()).hexdigest() for x in edited],
                    "fingerprint": as_text(exact[:-1], like[:-1]), "edited_fingerprint": as_text(exact_e, like_e),
                    "near_edited": likeness(like[:-1], like_e, same(exact_e, like_e)), "near_next": likeness(like[:-1], like[1:], same(exact[1:], like[1:]))})
            if ended:
                break
        for _ in batches:  # more copies of the borrowed document, if its id repeats
            pass

    return with_next(documents, doc_id, text).mapInArrow(compare, "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
