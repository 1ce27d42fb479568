"""Hashes of words, word windows and text pieces, computed on whole Arrow columns.

A word is a maximal run of bytes other than space, tab, newline, vertical tab,
form feed and carriage return.  All of these are ASCII, so words can be found
in the UTF-8 bytes without decoding them.  Texts are handled in slices of a
few megabytes, which bounds memory whatever the batch holds; one text is never
divided.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

_random = np.random.default_rng(20240229)
ODD = _random.integers(1, 1 << 63, 4096, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BYTE_VALUES = ODD[:256].copy()
WORD_BYTES = np.where(SPACES, np.uint64(0), BYTE_VALUES)
FOLDED_BYTES = WORD_BYTES.copy()
FOLDED_BYTES[ord("A"):ord("Z") + 1] = WORD_BYTES[ord("a"):ord("z") + 1]
_keys: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets) for runs of whole texts; null texts are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "").cast(pa.large_binary())
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last
    pa.default_memory_pool().release_unused()  # workers live on between tasks and share their executor's memory


def place_keys(longest: int, stream: int = 0) -> np.ndarray:
    """Random 64-bit keys, one for each place in a piece; the same in every process."""
    if len(_keys.get(stream, ())) < longest:
        size = -(-longest // 65536) * 65536
        _keys[stream] = np.random.default_rng([20240301, stream]).integers(0, 1 << 64, size, dtype=np.uint64)
    return _keys[stream]


def hash_pieces(data: np.ndarray, starts: np.ndarray, values: np.ndarray, stream: int = 0) -> np.ndarray:
    """A 64-bit hash of the bytes from each start to the next one; bytes of value 0 at the end don't count.

    Every byte's value is multiplied by the key of its place.  Keys are independent of
    each other, unlike the powers of one base, for which colliding texts are known
    whatever the base.  Hashes of different streams are independent too.
    """
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = np.diff(starts, append=len(data))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    return mix(np.add.reduceat(values[data[starts[0]:]] * place_keys(int(lengths.max()), stream)[place], starts - starts[0]))


def find_words(data: np.ndarray, offsets: np.ndarray, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, row and hash of every word of a slice, in order."""
    inside = ~SPACES[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    firsts = offsets[:-1][offsets[:-1] < len(data)]
    opens[firsts] = inside[firsts]
    starts = np.flatnonzero(opens)
    rows = np.searchsorted(offsets, starts, "right") - 1
    return starts, rows, hash_pieces(data, starts, FOLDED_BYTES if fold_case else WORD_BYTES)


def windows(hashes: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first-word index of every window of ``size`` words inside one row."""
    if len(hashes) < size:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    count = len(hashes) - size + 1
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total += hashes[k:k + count] * ODD[800 + k]
    at = np.flatnonzero(rows[:count] == rows[size - 1:])
    return mix(total[at]), at


def shingles(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct case-folded shingles of each row as (hash, row), ordered by row.

    A row with fewer than ``size`` words has its whole word sequence as its only
    shingle; a row without words has none.
    """
    _, rows, hashes = find_words(data, offsets, fold_case=True)
    found, at = windows(hashes, rows, size)
    owner = rows[at]
    counts = np.bincount(rows, minlength=len(offsets) - 1)
    begin = np.cumsum(counts) - counts
    for n in range(1, size):
        short = np.flatnonzero(counts == n)
        if len(short):
            total = np.full(len(short), ODD[900 + n], np.uint64)
            for k in range(n):
                total += hashes[begin[short] + k] * ODD[850 + k]
            found, owner = np.concatenate([found, mix(total)]), np.concatenate([owner, short])
    tagged = found ^ mix(owner.astype(np.uint64) + np.uint64(1))
    order = np.argsort(tagged)
    new = np.ones(len(order), bool)
    new[1:] = tagged[order][1:] != tagged[order][:-1]
    keep = order[new]
    keep = keep[np.argsort(owner[keep], kind="stable")]
    return found[keep], owner[keep]
