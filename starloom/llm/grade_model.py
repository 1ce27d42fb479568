"""Grades documents with an ordinal regression on hashed words.

The model is a cumulative link: the chance that a document's grade is above k is
the logistic function of its score minus the k-th threshold.  All grades share the
word weights; only the ordered thresholds differ.  So a few graded examples of each
kind inform all weights, and one score gives the expected grade and the
probability of reaching any grade.

A document's features are its distinct case-folded words, the beginnings of words,
which inflected and compound forms share, and their last two bytes, which show
strange punctuation; all are hashed into a table of fixed size.  The model is fitted on at most ``most_rows`` rated documents, drawn by
hash, and then grades every document.

Null texts are empty and get the score of the intercept; ratings that are null are
left out; repeated ratings count as often as they occur.  Without any rating, or
with one grade alone, that grade (or 0) is expected everywhere.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.words import FOLDED_BYTES, ODD, SPACES, find_words, mix, text_slices

SLOTS = 1 << 18
STEMS = (4, 5, 6)  # bytes


def hashed_words(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per run of rows, (slots, ends by row) of each text's distinct words, word beginnings and endings."""
    for _, data, offsets in text_slices(column):
        starts, rows, hashes = find_words(data, offsets, fold_case=True)
        owners, found = [rows], [hashes]
        begun, at = np.zeros(len(starts), np.uint64), np.arange(len(starts))
        for k in range(max(STEMS)):
            inside = starts[at] + k < len(data)
            at = at[inside]
            letters = FOLDED_BYTES[data[starts[at] + k]]
            at, letters = at[letters != 0], letters[letters != 0]  # words that are long enough
            begun[at] += letters * ODD[2000 + k]
            if k + 1 in STEMS:
                owners.append(rows[at])
                found.append(begun[at] + ODD[2100 + k])
        last = np.searchsorted(np.flatnonzero(SPACES[data]), starts)  # where each word ends
        breaks = np.append(np.flatnonzero(SPACES[data]), len(data))[last]
        breaks = np.minimum(breaks, offsets[rows + 1])
        owners.append(rows)
        found.append(data[breaks - 1].astype(np.uint64) * ODD[2200] + data[np.maximum(breaks - 2, starts)].astype(np.uint64) * ODD[2201])
        keys = np.unique(np.concatenate(owners).astype(np.uint64) << np.uint64(18) | mix(np.concatenate(found)) >> np.uint64(46))
        yield (keys & np.uint64(SLOTS - 1)).astype(np.int32), np.searchsorted(keys, np.arange(1, len(offsets)).astype(np.uint64) << np.uint64(18))


@dataclass(frozen=True)
class GradeModel:
    weights: np.ndarray     # by slot
    thresholds: np.ndarray  # ascending, one less than there are grades
    lowest: int

    def above(self, scores: np.ndarray) -> np.ndarray:
        """Per row, the probability of exceeding the first grade, the second, ..."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -40, 40)))

    def score(self, slots: np.ndarray, ends: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0.0], np.cumsum(self.weights[slots], dtype=np.float64)])
        return np.diff(sums[np.concatenate([[0], ends])])


def fit_grades(slots: list[np.ndarray], grades: np.ndarray, steps: int = 300, pace: float = 0.5, caution: float = 3.0, candidates: int = 4000) -> GradeModel:
    """Maximum likelihood by small steps, each along the word that explains most of what is still unexplained.

    There are far more words than rated documents.  Steps along single words leave
    most weights at zero, where fitting all at once would memorise the documents.
    Only the ``candidates`` that explain most by themselves can get a weight.
    ``caution`` holds back words that occur in few of them.
    """
    lowest, highest = (int(grades.min()), int(grades.max())) if len(grades) else (0, 0)
    weights = np.zeros(SLOTS)
    if lowest == highest:
        return GradeModel(weights.astype(np.float32), np.zeros(0), lowest)
    flat, owner = np.concatenate(slots), np.repeat(np.arange(len(slots)), [len(s) for s in slots])
    y, rows = grades - lowest, np.arange(len(grades))
    held = np.bincount(flat, minlength=SLOTS)
    surprise = np.zeros(SLOTS)
    for k in range(highest - lowest + 1):
        surprise = np.maximum(surprise, (np.bincount(flat[y[owner] == k], minlength=SLOTS) - held * (y == k).mean()) ** 2 / ((held + caution) * (y == k).mean() + 1e-9))
    telling = surprise >= np.partition(surprise, -candidates)[-candidates]
    flat, owner = flat[telling[flat]], owner[telling[flat]]
    by_slot = np.argsort(flat, kind="stable")
    ends = np.searchsorted(flat[by_slot], np.arange(SLOTS + 1))
    share = np.clip([(y > k).mean() for k in range(highest - lowest)], 1e-3, 1 - 1e-3)
    cuts = np.maximum.accumulate(np.log((1 - share) / share))
    scores = np.zeros(len(y))
    for _ in range(steps):
        above = 1 / (1 + np.exp(np.clip(cuts - scores[:, None], -40, 40)))
        edge = np.column_stack([np.ones(len(y)), above, np.zeros(len(y))])
        slope = edge * (1 - edge)
        low, high = slope[rows, y], slope[rows, y + 1]
        chance = np.maximum(edge[rows, y] - edge[rows, y + 1], 1e-9)
        pull, bend = (low - high) / chance, low + high  # first and second derivative by the score
        gain, stiff = np.bincount(flat, pull[owner], SLOTS), np.bincount(flat, bend[owner], SLOTS) + caution
        best = int(np.argmax(gain * gain / stiff))
        move = pace * gain[best] / stiff[best]
        weights[best] += move
        scores[owner[by_slot[ends[best]:ends[best + 1]]]] += move
        for k in range(len(cuts)):
            push = (high / chance)[y == k].sum() - (low / chance)[y == k + 1].sum()
            cuts[k] += pace * push / (slope[:, k + 1].sum() + 1)
        cuts = np.maximum.accumulate(cuts)
    return GradeModel(weights.astype(np.float32), cuts, lowest)


def train(documents: DataFrame, ratings: DataFrame, most_rows: int = 10_000, doc_id: str = "doc_id", text: str = "text") -> GradeModel:
    """Fit on up to ``most_rows`` of the ratings (``doc_id``, ``grade``), whose features alone reach the driver."""
    drawn = ratings.select(F.col("doc_id").cast("long").alias("id"), F.col("grade").cast("int").alias("grade")).dropna() \
        .orderBy(F.xxhash64("id"), "grade").limit(most_rows)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for slots, ends in hashed_words(batch.column("text")):
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(slots))
                yield pa.RecordBatch.from_arrays([batch.column("grade").slice(row, len(ends)), lists], ["grade", "slots"])
                row += len(ends)

    own = documents.select(F.col(f"`{doc_id}`").cast("long").alias("id"), F.col(f"`{text}`").alias("text"))
    rated = own.join(F.broadcast(drawn), "id").select("grade", "text").mapInArrow(features, "grade int, slots array<int>").toArrow()
    slots = rated["slots"].combine_chunks()
    slots = slots.chunk(0) if isinstance(slots, pa.ChunkedArray) and slots.num_chunks else slots
    lists = np.split(slots.flatten().to_numpy(), np.cumsum(slots.value_lengths().to_numpy())[:-1]) if len(rated) else []
    grades = rated["grade"].to_numpy()
    order = sorted(range(len(lists)), key=lambda i: (grades[i], len(lists[i]), lists[i].tobytes()))  # rows arrive in any order
    return fit_grades([lists[i] for i in order], grades[order].astype(np.int64))


def grade(text: Column, model: GradeModel) -> Column:
    """A struct of the expected grade and, in ``above``, the probabilities of exceeding each grade but the last."""
    def rate(column: pa.Array) -> pa.Array:
        above = [model.above(model.score(slots, ends)) for slots, ends in hashed_words(column)]
        above = np.concatenate(above) if above else np.zeros((0, len(model.thresholds)))
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(above) + 1) * above.shape[1], pa.int32()), pa.array(above.reshape(-1)))
        return pa.StructArray.from_arrays([pa.array(model.lowest + above.sum(axis=1)), lists], ["expected", "above"])
    rate.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return F.arrow_udf(rate, "struct<expected:double,above:array<double>>")(text)


def select_by_grade(documents: DataFrame, model: GradeModel, wanted: int, least: float = 0.5, text: str = "text") -> DataFrame:
    """The documents as struct ``row``, with ``expected``, ``reaches`` (probability of ``wanted`` or better) and ``kept``."""
    graded = documents.select(F.struct("*").alias("row"), grade(F.col(f"`{text}`"), model).alias("grade"))
    place = wanted - model.lowest
    reaches = F.lit(1.0) if place <= 0 else F.coalesce(F.try_element_at("grade.above", F.lit(place)), F.lit(0.0))
    return graded.select("row", "grade.expected", reaches.alias("reaches")).withColumn("kept", F.col("reaches") >= least)
