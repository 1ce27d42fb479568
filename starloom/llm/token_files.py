"""Token-id files: blocks of ids stored as compressed byte or bit planes.

Layout, all numbers little-endian:

* blocks, each a run of up to 65,536 values of fixed size, transposed so that
  the first bytes (or bits) of all values come first, then the second ones, and
  so on; every plane is compressed with zstandard by itself.  High bytes of ids
  are nearly constant, so their planes almost vanish;
* the index, JSON: for each block its column, number of values and plane sizes;
* eight bytes with the length of the index, then the mark ``PLANES01``.

A file has three columns: token ids (4 bytes), document ids and document
lengths (8 bytes each).  A reader seeks to any block through the index.

Documents are written in ascending id order, null ids first, ties by text.
Null texts are empty and consist of the end id alone.  An empty table gives no
files and an empty result.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.files import create, one_file_a_task, open_input
from starloom.llm.ordering import parts_for, range_bounds, range_part
from starloom.llm.tokens import encoder
from starloom.operators.materialize import materialize
from starloom.session import new_work_dir

BLOCK = 1 << 16
MARK = b"PLANES01"
NO_ID = -(1 << 63)
COLUMNS = {"ids": "<u4", "documents": "<i8", "lengths": "<i8"}


def to_planes(values: np.ndarray, bits: bool = False) -> list[bytes]:
    """The values' bytes (or bits) by significance, each plane compressed."""
    table = values.view(np.uint8).reshape(len(values), -1)
    planes = np.packbits(np.unpackbits(table, axis=1).T, axis=1) if bits else np.ascontiguousarray(table.T)
    return [zstandard.compress(p.tobytes(), 3) for p in planes]


def from_planes(planes: list[bytes], kind: str, count: int, bits: bool = False) -> np.ndarray:
    rows = np.stack([np.frombuffer(zstandard.decompress(p), np.uint8) for p in planes])
    if bits:
        rows = np.packbits(np.unpackbits(rows, axis=1, count=count).T, axis=1).T
    return np.ascontiguousarray(rows.T).reshape(-1).view(kind)


class PlaneWriter:
    """Writes columns of numbers block by block; holds less than a block of each."""

    def __init__(self, stream, bits: bool = False):
        self.stream, self.bits, self.index = stream, bits, []
        self.waiting = {name: [] for name in COLUMNS}

    def add(self, name: str, values: np.ndarray) -> None:
        self.waiting[name].append(values.astype(COLUMNS[name], copy=False))
        if sum(map(len, self.waiting[name])) >= BLOCK:
            self._flush(name, BLOCK)

    def _flush(self, name: str, least: int) -> None:
        values = np.concatenate(self.waiting[name]) if self.waiting[name] else np.zeros(0, COLUMNS[name])
        at = 0
        while len(values) - at >= least:
            block = values[at:at + BLOCK]
            planes = to_planes(block, self.bits)
            self.index.append([name, len(block), [len(p) for p in planes]])
            self.stream.write(b"".join(planes))
            at += len(block)
            if at == len(values):
                break
        self.waiting[name] = [values[at:]] if at < len(values) else []

    def close(self) -> None:
        for name in COLUMNS:
            self._flush(name, 1)
        index = json.dumps({"bits": self.bits, "blocks": self.index}).encode()
        self.stream.write(index + len(index).to_bytes(8, "little") + MARK)
        self.stream.close()


def read_blocks(stream, name: str) -> Iterator[np.ndarray]:
    """The blocks of one column in order, one in memory at a time."""
    size = stream.size()
    tail = stream.read_at(16, size - 16)
    if tail[8:] != MARK:
        raise ValueError("not a complete token file")
    length = int.from_bytes(tail[:8], "little")
    index = json.loads(stream.read_at(length, size - 16 - length))
    at = 0
    for column, count, sizes in index["blocks"]:
        if column == name:
            raw = stream.read_at(sum(sizes), at)
            ends = np.cumsum(sizes)
            yield from_planes([raw[b - n:b] for b, n in zip(ends, sizes)], COLUMNS[name], count, index["bits"])
        at += sum(sizes)


def write_token_files(documents: DataFrame, tokenizer: str, folder: str | None = None, end_id: int = 2, bits: bool = False,
                      doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode whole texts and write them in document order, a file per partition.

    Returns the manifest: ``part`` (order of the files), ``path``, ``documents``,
    ``tokens`` and ``start``, the number of ids in all files before.
    """
    spark = documents.sparkSession
    folder = folder or new_work_dir(spark, "token-files")
    parts = parts_for(documents)
    bounds = range_bounds(documents, doc_id, parts)
    rows = documents.select(F.col(f"`{doc_id}`").cast("long").alias("id"), F.col(f"`{text}`").alias("text"))
    laid_out = rows.withColumn("part", range_part(F.col("id"), bounds)).repartitionById(len(bounds) + 1, F.col("part")) \
        .sortWithinPartitions(F.col("id").asc_nulls_first(), F.col("text").asc_nulls_first())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, documents_in, tokens, part, path = None, 0, 0, None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            if writer is None:
                part = batch.column("part")[0].as_py()
                path, stream = create(folder, ".planes")
                writer = PlaneWriter(stream, bits)
            row, own = 0, batch.column("id").fill_null(NO_ID).to_numpy(zero_copy_only=False)
            for ids, offsets in encoder(tokenizer).encode(batch.column("text")):
                lengths = np.diff(offsets) + 1
                writer.add("ids", np.insert(ids, offsets[1:], end_id))
                writer.add("documents", own[row:row + len(lengths)])
                writer.add("lengths", lengths)
                row, documents_in, tokens = row + len(lengths), documents_in + len(lengths), tokens + int(lengths.sum())
        if writer is not None:
            writer.close()
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "path": [path], "documents": [documents_in], "tokens": [tokens]})

    manifest = materialize(laid_out.mapInArrow(write, "part int, path string, documents bigint, tokens bigint"), "token-manifest")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row per file
    return manifest.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_token_files(spark: SparkSession, manifest: DataFrame) -> DataFrame:
    """Per document, from the files: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``, in bounded memory."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                with open_input(file["path"]) as stream:
                    start, blocks, block = file["start"], read_blocks(stream, "ids"), b""
                    for own, lengths in zip(read_blocks(stream, "documents"), read_blocks(stream, "lengths")):
                        sums = np.zeros(len(own), np.int64)
                        for i, length in enumerate(lengths):
                            crc, left = 0, 4 * int(length)
                            while left:
                                if not len(block):
                                    block = memoryview(next(blocks).tobytes())
                                taken = min(left, len(block))
                                crc = zlib.crc32(block[:taken], crc)
                                block, left = block[taken:], left - taken
                            sums[i] = crc
                        starts = start + np.cumsum(lengths) - lengths
                        start += int(lengths.sum())
                        yield pa.RecordBatch.from_pydict({"doc_id": pa.array(own, pa.int64(), mask=own == NO_ID), "start": starts, "n_tokens": lengths, "ids_crc32": sums})

    return one_file_a_task(manifest).mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
