"""Finds text that repeats itself over and over, and cuts each repetition down to its first period.

A run is a stretch of words in which every word equals the one a period later and which
no neighbouring word continues.  Runs are found with suffix trees: Ukkonen's tree of the
words, and that of the words in reverse, tell how far two places agree to the right and
to the left.  The lowest common ancestor of two leaves gives this length, and a table over
the Euler tour gives the ancestor in constant time.  Every run starts its period somewhere
with a Lyndon word, the longest one at that place in one of two opposite orders of the
words.  So two candidates per word, extended both ways, give all runs.

Only long enough runs of at least four periods are wanted.  Each of their three-word
windows occurs three times in them, so trees are built only for stretches of such windows;
ordinary text has hardly any.  This leaves no run out.

Null and empty texts have no words and no runs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_WORDS, LEAST_PERIODS = 6, 4
RUNS = "struct<runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>"


class SuffixTree:
    """Ukkonen's suffix tree of a list of numbers from 1 up."""

    def __init__(self, word: list[int]):
        word = [*word, 0]  # the end, smaller than all others
        self.size = len(word)
        self.starts, self.ends, self.children = [0], [0], [{}]
        starts, ends, children, links = self.starts, self.ends, self.children, [0]
        node, edge, along, waiting = 0, 0, 0, 0
        for i, symbol in enumerate(word):
            waiting += 1
            last = 0
            while waiting:
                if not along:
                    edge = i
                child = children[node].get(word[edge])
                if child is None:
                    children[node][word[edge]] = len(starts)
                    self._add(i, self.size, None, links)
                    links[last] = node
                    last = node
                else:
                    length = min(ends[child], i + 1) - starts[child]
                    if along >= length:
                        node, edge, along = child, edge + length, along - length
                        continue
                    if word[starts[child] + along] == symbol:
                        along += 1
                        links[last] = node
                        break
                    middle = len(starts)
                    self._add(starts[child], starts[child] + along, {symbol: middle + 1, word[starts[child] + along]: child}, links)
                    self._add(i, self.size, None, links)
                    children[node][word[edge]] = middle
                    starts[child] += along
                    links[last] = middle
                    last = middle
                waiting -= 1
                if not node and along:
                    along -= 1
                    edge = i - waiting + 1
                elif node:
                    node = links[node]

    def _add(self, start: int, end: int, children: dict[int, int] | None, links: list[int]) -> None:
        self.starts.append(start)
        self.ends.append(end)
        self.children.append(children)
        links.append(0)

    def tour(self, backwards: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Suffixes in the order of the leaves, and how deep the tour is where it turns from the leaf before to each.

        ``backwards`` takes the numbers in falling order; the end stays before all.
        """
        leaves, turns, waiting = [], [], [(0, 0, 0)]
        while waiting:
            node, depth, turn = waiting.pop()
            children = self.children[node]
            if children is None:
                leaves.append(self.size - depth)
                turns.append(turn)
                continue
            order = sorted(children, key=lambda x: -x if backwards else x)
            if backwards and 0 in children:
                order = [0, *order[:-1]]
            for k in range(len(order) - 1, -1, -1):
                child = children[order[k]]
                waiting.append((child, depth + self.ends[child] - self.starts[child], depth if k else turn))
        return np.array(leaves), np.array(turns)


class Agreement:
    """How many words agree from two places on, for many pairs of places at once."""

    def __init__(self, leaves: np.ndarray, turns: np.ndarray):
        self.rank = np.empty(len(leaves), np.int64)
        self.rank[leaves] = np.arange(len(leaves))
        self.lowest = [turns.astype(np.int32)]
        while 2 << len(self.lowest) - 1 <= len(turns):
            before, half = self.lowest[-1], 1 << len(self.lowest) - 1
            self.lowest.append(np.minimum(before[:-half], before[half:]))

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        first, last = self.rank[a], self.rank[b]
        first, last = np.minimum(first, last) + 1, np.maximum(first, last) + 1
        level = np.frexp(last - first)[1] - 1
        found = np.zeros(len(a), np.int64)
        for k in np.unique(level):
            at = level == k
            found[at] = np.minimum(self.lowest[k][first[at]], self.lowest[k][last[at] - (1 << int(k))])
        return found


def next_smaller(ranks: list[int]) -> np.ndarray:
    """For each place but the last, the next place of smaller rank."""
    found, waiting = [0] * len(ranks), []
    for i, rank in enumerate(ranks):
        while waiting and ranks[waiting[-1]] > rank:
            found[waiting.pop()] = i
        waiting.append(i)
    return np.array(found[:-1], np.int64)


def runs_of_stretch(words: np.ndarray) -> np.ndarray:
    """All runs of at least two periods as rows of start, length and period."""
    names = (np.unique(words, return_inverse=True)[1] + 1).tolist()
    size = len(names)
    tree = SuffixTree(names)
    leaves, turns = tree.tour()
    right = Agreement(leaves, turns)
    backwards = np.empty(size + 1, np.int64)
    backwards[tree.tour(backwards=True)[0]] = np.arange(size + 1)
    del tree
    left = Agreement(*SuffixTree(names[::-1]).tour())
    starts = np.tile(np.arange(size), 2)
    after = np.concatenate([next_smaller(right.rank.tolist()), next_smaller(backwards.tolist())])
    # place i read to the left is place size - i of the reversed words
    begins, ends = starts - left(size - starts, size - after), after + right(starts, after)
    found = np.unique(np.column_stack([begins, ends - begins, after - starts]), axis=0)
    return found[found[:, 1] >= 2 * found[:, 2]]


def suspect_stretches(words: np.ndarray) -> list[tuple[int, int]]:
    """Stretches, as start and end, that hold all wanted runs: each of their windows of three words occurs three times."""
    found, waiting = [], [(0, len(words))]
    while waiting:
        start, end = waiting.pop()
        if end - start < LEAST_WORDS:
            continue
        own = words[start:end]
        pairs = np.unique(own[:-2] * (words.max() + 1) + own[1:-1], return_inverse=True)[1]
        which, counts = np.unique(pairs * (words.max() + 1) + own[2:], return_inverse=True, return_counts=True)[1:]
        often = np.concatenate([[False], counts[which] >= 3, [False]])
        edges = np.flatnonzero(often[1:] != often[:-1]).reshape(-1, 2)
        if often.sum() >= 0.9 * len(which):  # what else could be left out isn't worth another look
            found.append((start, end))
        else:
            waiting += [(start + a, start + b + 2) for a, b in edges.tolist()]
    return sorted(found)


def find_runs(words: list) -> np.ndarray:
    """Runs of at least six words and four periods as rows of start, length and period, in this order."""
    names: dict = {}
    numbers = np.fromiter((names.setdefault(w, len(names)) for w in words), np.int64, len(words))
    found = [np.zeros((0, 3), np.int64)]
    for start, end in suspect_stretches(numbers):
        runs = runs_of_stretch(numbers[start:end])
        found.append(runs[runs[:, 1] >= np.maximum(LEAST_WORDS, LEAST_PERIODS * runs[:, 2])] + [start, 0, 0])
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapse(texts: pa.Array) -> pa.Array:
    counts, runs, collapsed = [], [], []
    for text in texts:
        words = (text.as_py() or "").encode().split()  # at ASCII white space
        own = find_runs(words)
        if len(own):
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, own[:, 0] + own[:, 2], 1)
            np.add.at(change, own[:, 0] + own[:, 1], -1)
            words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
        counts.append(len(own))
        runs.append(own)
        collapsed.append(b" ".join(words))
    flat = np.concatenate([np.zeros((0, 3), np.int64), *runs])
    spans = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(flat[:, k])) for k in range(3)], ["start", "length", "period"])
    lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), spans)
    return pa.StructArray.from_arrays([lists, pa.array(collapsed, pa.binary()).cast(pa.string())], ["runs", "collapsed"])


def collapse_runs(text: Column) -> Column:
    """The ``runs`` of a text (word number, length and period, by start, then period) and the text without repetitions.

    In ``collapsed``, words are joined by single spaces, and of each run only what no run repeats is left.
    """
    def of(column: pa.Array) -> pa.Array:
        return _collapse(column)
    of.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return F.arrow_udf(of, RUNS)(text)


def without_repetition(documents: DataFrame, text: str = "text") -> DataFrame:
    """The documents with ``text`` collapsed where it holds runs, and untouched elsewhere."""
    found = documents.select(F.struct("*").alias("row"), collapse_runs(F.col(f"`{text}`")).alias("found"))
    shorter = F.when(F.size("found.runs") > 0, F.col("found.collapsed")).otherwise(F.col(f"row.`{text}`"))
    return found.select(F.col("row").withField(f"`{text}`", shorter).alias("row")).select("row.*")
