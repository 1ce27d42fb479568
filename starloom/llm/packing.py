"""Packs documents into training sequences of fixed length by hierarchical best fit.

A document longer than a sequence is cut into full pieces; its remainder, put
first, and every shorter document stay whole.  Pieces that fill a sequence need
no packing.  The others are packed in rounds:

1. every partition packs its items by best fit, longest first;
2. sequences that are nearly full are final;
3. the rest become items themselves, partitions are merged, and the next round
   packs those items.

Rounds go on while a merge still saves sequences.  A sequence is a row with its
members, of which there can't be more than its tokens, so no row, task or
driver ever holds more than a bounded number of items: a task packs at most
``CHUNK`` items at a time, however many there are.

Null texts are empty and consist of the end id alone; repeated rows are packed
as often as they occur; an empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.tokens import encoder, free_memory
from starloom.operators.materialize import materialize

CHUNK = 200_000
BINS = "fill int, members array<struct<row:bigint,size:int>>, full boolean"


def best_fit(sizes: np.ndarray, room: int) -> list[list[int]]:
    """Item indexes by bin: longest first, each into the fullest bin that it fits."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(room + 1)]
    open_rooms = 0  # bit r: some bin has r places left
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        fitting = open_rooms >> size
        if fitting:
            left = size + (fitting & -fitting).bit_length() - 1
            at = by_room[left].pop()
            if not by_room[left]:
                open_rooms &= ~(1 << left)
            bins[at].append(i)
        else:
            left, at = room, len(bins)
            bins.append([i])
        left -= size
        by_room[left].append(at)
        open_rooms |= 1 << left
    return bins


def _pack_round(items: DataFrame, room: int, nearly: int) -> DataFrame:
    """One round over the partitions of ``items`` (fill, members)."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(waiting: list[pa.RecordBatch]) -> pa.RecordBatch:
            table = pa.Table.from_batches(waiting).combine_chunks()
            fills, members = table["fill"].to_numpy(), table["members"].combine_chunks()
            members = members.chunk(0) if isinstance(members, pa.ChunkedArray) else members
            bins = best_fit(fills, room)
            order = np.fromiter((i for b in bins for i in b), np.int64)
            per_item = members.value_lengths().to_numpy()[order]
            ends = np.concatenate([[0], np.cumsum([len(b) for b in bins])])
            offsets = np.concatenate([[0], np.cumsum(per_item)])[ends].astype(np.int32)
            fill = np.add.reduceat(fills[order], ends[:-1]).astype(np.int32)
            return pa.RecordBatch.from_arrays([pa.array(fill), pa.ListArray.from_arrays(pa.array(offsets), members.take(pa.array(order)).flatten()), pa.array(fill >= nearly)], ["fill", "members", "full"])

        waiting, count = [], 0
        for batch in batches:
            if batch.num_rows:
                waiting, count = [*waiting, batch], count + batch.num_rows
            if count >= CHUNK:
                yield packed(waiting)
                waiting, count = [], 0
        if waiting:
            yield packed(waiting)

    return items.select("fill", "members").mapInArrow(pack, BINS)


def pack_sequences(pieces: DataFrame, room: int, fan_in: int = 8, nearly: float = 0.99) -> DataFrame:
    """Assign pieces (``row``, unique, and ``size``, 1 to ``room``) to sequences.

    Returns ``row``, ``sequence_id`` and ``offset``; sequences have no gaps.
    """
    full = pieces.where(F.col("size") == room).select("row", F.col("row").alias("sequence_id"), F.lit(0).alias("offset"))
    items = pieces.where(F.col("size") < room).select(F.col("size").cast("int").alias("fill"), F.array(F.struct("row", F.col("size").cast("int").alias("size"))).alias("members"))
    done, count, parts = [], None, None
    while True:
        packed = materialize(_pack_round(items, room, int(nearly * room)), "packed")
        left = packed.where(~F.col("full"))
        n = left.count()
        parts = parts or max(1, packed.rdd.getNumPartitions())
        if n == 0 or parts == 1 or (count is not None and n > 0.98 * count):
            done.append(packed)  # merging has nothing left to gain
            break
        done.append(packed.where("full"))
        count, parts = n, max(-(-parts // fan_in), -(-n // CHUNK))
        items = left.repartition(parts)
    sequences = done[0]
    for more in done[1:]:
        sequences = sequences.unionByName(more)
    placed = sequences.select(F.col("members")[0]["row"].alias("sequence_id"), F.posexplode("members").alias("at", "member"), "members") \
        .select(F.col("member.row").alias("row"), "sequence_id",
                F.aggregate(F.slice("members", F.lit(1), F.col("at")), F.lit(0), lambda total, m: total + m["size"]).alias("offset"))
    return full.unionByName(placed)


def token_pieces(documents: DataFrame, tokenizer: str, room: int, end_id: int = 2, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode whole texts and cut them: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32`` of each piece."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for ids, offsets in encoder(tokenizer).encode(batch.column(1)):
                raw = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
                sizes = np.diff(offsets) + 1
                counts = -(-sizes // room)
                owner = np.repeat(np.arange(len(sizes)), counts)
                piece = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
                first = sizes - (counts - 1) * room
                start = np.where(piece == 0, 0, first[owner] + (piece - 1) * room)
                length = np.where(piece == 0, first[owner], room)
                at = (np.cumsum(sizes) - sizes)[owner] + start
                sums = [zlib.crc32(raw[a:a + n]) for a, n in zip(at.tolist(), length.tolist())]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owner + row)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), pa.array(sums, pa.int64())],
                                                 ["doc_id", "piece", "start", "length", "ids_crc32"])
                row += len(sizes)
        free_memory()

    return documents.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text")) \
        .mapInArrow(cut, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint")


def pack_documents(documents: DataFrame, tokenizer: str, room: int = 1024, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every piece of every document with its place: ``sequence_id`` and ``offset`` after the columns of ``token_pieces``."""
    pieces = token_pieces(documents, tokenizer, room, doc_id=doc_id, text=text).withColumn("row", F.monotonically_increasing_id())
    pieces = materialize(pieces, "pieces")  # fixes the row numbers and keeps the texts from being encoded again
    placed = pack_sequences(pieces.select("row", F.col("length").alias("size")), room)
    return pieces.join(placed, "row").select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", F.col("offset").cast("long").alias("offset"))
