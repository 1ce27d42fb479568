"""Token ids of whole texts, each distinct piece of text encoded once per worker.

A byte-level BPE tokenizer splits a text into pieces (a word with its leading
space, a run of punctuation, white space) and encodes every piece by itself.  A
text can therefore be cut where a piece is sure to begin, and a cut-out piece
has the same ids wherever it stands.  Natural text repeats its words, so a
worker keeps the ids of the pieces it has seen and hands only new ones to the
tokenizer.  Tokenizers of other kinds get whole texts.
"""

from __future__ import annotations

import ctypes
import json
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from starloom.llm.words import BYTE_VALUES, hash_pieces, text_slices

# Bytes that surely begin a character other than white space: all printable ASCII
# but the space, and the lead bytes under which Unicode has no white space.
PRINTS = np.zeros(256, bool)
PRINTS[0x21:0x7F] = True
SOLID = PRINTS.copy()
SOLID[0xC3:0xF5] = True
SOLID[[0xE1, 0xE2, 0xE3]] = False
LETTERS = np.zeros(256, bool)
LETTERS[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True


def default_tokenizer() -> str:
    """Path of the byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class TextEncoder:
    """Encodes Arrow string columns; keeps at most ``memory`` distinct pieces."""

    def __init__(self, path: str, memory: int = 1_000_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.memory = memory
        config = json.loads(self.tokenizer.to_str())
        split = config.get("pre_tokenizer") or {}
        self.separable = (config.get("normalizer") is None and config.get("truncation") is None and split.get("type") == "ByteLevel"
                          and split.get("use_regex", True) and not split.get("add_prefix_space", True))
        self.special = [t["content"].encode() for t in config.get("added_tokens", [])]
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)   # piece hashes in order, and the place of each below
        self.place = np.zeros(0, np.int64)
        self.starts, self.sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)
        self.begins, self.lengths = np.zeros(0, np.int64), np.zeros(0, np.int64)  # of each piece's bytes
        self.bytes = np.zeros(0, np.uint8)

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.fromiter((i for x in found for i in x), np.uint32), np.array([len(x) for x in found], np.int64)

    def encode(self, column: pa.Array):
        """Yield (ids, offsets by row) for runs of rows; null texts are empty."""
        for _, data, offsets in text_slices(column):
            raw = data.tobytes()
            if self.separable and not any(x in raw for x in self.special):
                yield self._encode_pieces(data, raw, offsets)
            else:
                yield self._encode_rows(raw, offsets)

    def _encode_rows(self, raw: bytes, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ids, sizes = self._encode([raw[a:b].decode() for a, b in zip(offsets[:-1], offsets[1:])])
        return ids, np.concatenate([[0], np.cumsum(sizes)])

    def _encode_pieces(self, data: np.ndarray, raw: bytes, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        cut = np.zeros(len(data) + 1, bool)
        cut[:-2] = (data[:-1] == 0x20) & SOLID[data[1:]]
        lone = np.flatnonzero((data[1:-1] == 0x0A) & PRINTS[data[:-2]] & SOLID[data[2:]]) + 1
        cut[lone] = cut[lone + 1] = True
        cut[1:-1] |= ((data[1:] == 0x2E) | (data[1:] == 0x2C)) & LETTERS[data[:-1]]
        cut[offsets] = True
        cut[-1] = False
        starts = np.flatnonzero(cut)
        hashes, first, which = np.unique(hash_pieces(data, starts, BYTE_VALUES), return_index=True, return_inverse=True)
        at = np.searchsorted(self.known, hashes)
        new = np.ones(len(hashes), bool)
        inside = at < len(self.known)
        new[inside] = self.known[at[inside]] != hashes[inside]
        if new.any():
            if len(self.known) + new.sum() > self.memory and len(self.known):
                self._forget()
                return self._encode_pieces(data, raw, offsets)
            ends = np.append(starts[1:], len(data))
            begins, ends = starts[first[new]], ends[first[new]]
            ids, sizes = self._encode([raw[a:b].decode() for a, b in zip(begins, ends)])
            lengths = ends - begins
            self.begins = np.append(self.begins, len(self.bytes) + np.cumsum(lengths) - lengths)
            self.lengths = np.append(self.lengths, lengths)
            self.bytes = np.append(self.bytes, data[np.repeat(begins - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())])
            self.known = np.insert(self.known, at[new], hashes[new])
            self.place = np.insert(self.place, at[new], len(self.sizes) + np.arange(len(sizes)))
            self.starts = np.append(self.starts, len(self.ids) + np.cumsum(sizes) - sizes)
            self.sizes = np.append(self.sizes, sizes)
            self.ids = np.append(self.ids, ids)
        piece = self.place[np.searchsorted(self.known, hashes)][which]
        lengths = np.diff(starts, append=len(data))
        if (self.lengths[piece] != lengths).any() or (self.bytes[np.repeat(self.begins[piece] - starts, lengths) + np.arange(len(data))] != data).any():
            return self._encode_rows(raw, offsets)  # two pieces have the same hash
        sizes = self.sizes[piece]
        ends = np.cumsum(sizes)
        ids = self.ids[np.repeat(self.starts[piece] - ends + sizes, sizes) + np.arange(ends[-1])]
        return ids, np.concatenate([[0], ends])[np.searchsorted(starts, offsets)]


_encoders: dict[str, TextEncoder] = {}


def encoder(path: str) -> TextEncoder:
    """This process's encoder for a tokenizer file; workers keep it from task to task."""
    if path not in _encoders:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        _encoders.clear()
        _encoders[path] = TextEncoder(path)
    return _encoders[path]


def free_memory() -> None:
    """Give memory that is no longer used back to the system; workers live on after a task and share their executor's memory."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # only some C libraries have it
        trim(0)
