"""Document quality by weak supervision: rules vote, their accuracies are estimated, a posterior decides.

Each rule looks at one measure of a text and votes good, doubtful or bad, or abstains.
No rule has to be passed: a doubt can be outvoted by the other rules, several hardly.  Expectation-maximisation over the votes of the whole
corpus estimates how often good and bad documents get each vote, and a
document's posterior probability of being good follows from its votes.

The corpus enters the estimation only as counts per vote pattern (4 to the
number of rules at most), which Spark aggregates before anything reaches the
driver, so the estimate covers every document at any corpus size.

Null texts count as empty.  Empty texts fail; an empty table gives an empty
result; all columns of the input are kept, whatever their names.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.words import SPACES, find_words, mix, text_slices, windows

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
CAPITALS = np.zeros(256, bool)
CAPITALS[ord("A"):ord("Z") + 1] = True
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_lines", "n_echoes")
GOOD, DOUBT, BAD, ABSTAIN = 1, -1, -2, 0


def _repeated_words(hashes: np.ndarray, rows: np.ndarray, n_rows: int, size: int = 5) -> np.ndarray:
    """Per row, the words covered by windows that occur at least twice in it."""
    found, at = windows(hashes, rows, size)
    tagged = found ^ mix(rows[at].astype(np.uint64) + np.uint64(1))
    order = np.argsort(tagged)
    same = tagged[order][1:] == tagged[order][:-1]
    again = np.zeros(len(order), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    edges = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(edges, at[again], 1)
    np.add.at(edges, at[again] + size, -1)
    return np.bincount(rows[np.cumsum(edges[:-1]) > 0], minlength=n_rows)


def _measure(column: pa.Array) -> pa.Array:
    parts = {name: [] for name in MEASURES}
    for first, data, offsets in text_slices(column):
        n = len(offsets) - 1
        _, rows, hashes = find_words(data, offsets)
        per_row = lambda mask: np.diff(np.concatenate([[0], np.cumsum(mask)])[offsets])
        parts["n_words"].append(np.bincount(rows, minlength=n))
        parts["word_chars"].append(per_row(~SPACES[data] & ((data & 0xC0) != 0x80)))
        parts["n_symbols"].append(per_row(SYMBOLS[data]))
        parts["n_capitals"].append(per_row(CAPITALS[data]))
        parts["n_repeat_words"].append(_repeated_words(hashes, rows, n))
        echoes = np.flatnonzero((hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1]))
        parts["n_echoes"].append(np.bincount(rows[echoes], minlength=n))
        lines, repeats = np.zeros(n, np.int64), np.zeros(n, np.int64)
        raw = data.tobytes()
        for i in range(n):
            own = [x for x in raw[offsets[i]:offsets[i + 1]].split(b"\n") if x.strip(b" \t\n\v\f\r")]
            lines[i], repeats[i] = len(own), len(own) - len(set(own))
        parts["n_lines"].append(lines)
        parts["n_dup_lines"].append(repeats)
    arrays = [pa.array(np.concatenate(parts[k]) if parts[k] else np.zeros(0, np.int64), pa.int64()) for k in MEASURES]
    return pa.StructArray.from_arrays(arrays, list(MEASURES))


def text_measures(text: Column) -> Column:
    """A struct of word, symbol and repetition counts of a whole text."""
    def measure(column: pa.Array) -> pa.Array:
        return _measure(column)
    measure.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return F.arrow_udf(measure, "struct<" + ",".join(f"{k}:bigint" for k in MEASURES) + ">")(text)


@dataclass(frozen=True)
class Rule:
    """Votes good where the share is at or below ``good``, doubtful from ``doubt`` and bad from ``bad`` on."""

    name: str
    share: str
    good: float
    doubt: float
    bad: float

    def vote(self, measures: str) -> Column:
        share = F.expr(self.share.format(m=f"`{measures}`"))
        return F.when(share >= self.bad, BAD).when(share >= self.doubt, DOUBT).when(share <= self.good, GOOD).otherwise(ABSTAIN)


RULES = (
    Rule("length", "10 / greatest({m}.n_words, 1)", 0.25, 1.0001, 1.0001),
    Rule("symbols", "{m}.n_symbols / greatest({m}.word_chars, 1)", 0.01, 0.04, 0.07),
    Rule("capitals", "{m}.n_capitals / greatest({m}.word_chars, 1)", 0.1, 0.3, 0.5),
    Rule("repeated_words", "{m}.n_repeat_words / greatest({m}.n_words, 1)", 0.05, 0.15, 0.25),
    Rule("repeated_lines", "{m}.n_dup_lines / greatest({m}.n_lines, 1)", 0.05, 0.5, 0.7),
    Rule("echoes", "{m}.n_echoes / greatest({m}.n_words, 1)", 0.05, 0.25, 0.4),
    Rule("word_length", "abs(log2(greatest({m}.word_chars, 1) / greatest({m}.n_words, 1) / 5.5))", 0.7, 1.5, 8.0),  # some scripts have no spaces
)


@dataclass(frozen=True)
class VoteModel:
    """Prior log-odds of good, and per rule the log-odds that a good, doubtful or bad vote adds."""

    prior: float
    weights: tuple[tuple[float, float, float], ...]

    def posterior(self, votes: list[Column]) -> Column:
        total = F.lit(self.prior)
        for vote, (good, doubt, bad) in zip(votes, self.weights):
            total = total + F.when(vote == GOOD, good).when(vote == DOUBT, doubt).when(vote == BAD, bad).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def fit_votes(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100, precision: tuple[float, float] = (0.5, 0.95)) -> VoteModel:
    """Expectation-maximisation over vote patterns and how many documents have each.

    It starts from the belief that a document with a bad vote or several doubts is bad.
    How often a rule is right is judged by the votes of the others alone, so that no rule
    confirms itself.  Kinds of junk seldom overlap, so votes alone can't tell a rule that
    finds its own kind from one that is wrong; each rule is therefore held to be right in
    at least the shares ``precision`` of its doubts and of its bad votes.  Pseudo-counts keep
    rules that never vote, and corpora without bad documents, well defined.
    """
    n_rules = patterns.shape[1] if patterns.ndim == 2 else 0
    if not len(counts):
        return VoteModel(0.0, ((0.0, 0.0, 0.0),) * n_rules)
    kinds = np.stack([patterns == vote for vote in (GOOD, DOUBT, BAD)]).astype(float)  # kind, pattern, rule
    good = np.where(kinds[2].any(axis=1) | (kinds[1].sum(axis=1) > 1), 0.02, 0.98)
    others = np.repeat(good[:, None], n_rules, axis=1)  # without a rule's own vote
    least = np.array([0.0, *precision])[:, None]
    for _ in range(rounds):
        share = (counts @ good + 9) / (counts.sum() + 10)
        cast = np.einsum("kpr,p->kr", kinds, counts)
        of_good = np.minimum(np.einsum("kpr,pr->kr", kinds, counts[:, None] * others), (1 - least) * cast)
        of_bad = cast - of_good + np.array([[5.0], [2.5], [2.5]])
        of_good = of_good + np.array([[10.0], [0.5], [0.01]])
        # a document's class changes which way a rule votes, not whether it votes
        weights = np.log(of_good / of_good.sum(axis=0)) - np.log(of_bad / of_bad.sum(axis=0))
        weights[0] = np.maximum(weights[0], 0)  # a vote for good never counts against a document,
        weights[1:] = np.minimum(weights[1:], 0)  # nor a doubt or a bad vote for it
        prior = np.log(share / (1 - share))
        added = np.einsum("kpr,kr->pr", kinds, weights)
        odds = prior + added.sum(axis=1)
        good, others = (1 / (1 + np.exp(-np.clip(x, -50, 50))) for x in (odds, odds[:, None] - added))
    return VoteModel(float(prior), tuple(tuple(map(float, w)) for w in weights.T))


def judge_quality(documents: DataFrame, text: str = "text", least: float = 0.5, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The input as struct ``row``, with ``measures``, ``votes``, ``quality`` (posterior), ``base_failed`` and ``kept``.

    ``base_failed`` holds for texts of under 10 words and for those with over 20 % of
    their words in repeated five-word windows; such texts are never kept.  All
    others are kept if their posterior reaches ``least``.
    """
    measured = documents.select(F.struct("*").alias("row"), text_measures(F.col(f"`{text}`")).alias("measures"))
    votes = [rule.vote("measures").cast("int") for rule in rules]
    counted = measured.groupBy(F.array(*votes).alias("votes")).count().collect()  # at most 4 ** len(rules) rows
    model = fit_votes(np.array([r["votes"] for r in counted]).reshape(-1, len(rules)), np.array([r["count"] for r in counted], float))
    m = F.col("measures")
    failed = (m["n_words"] < 10) | (100 * m["n_repeat_words"] > 20 * m["n_words"])
    return measured.select("row", "measures", F.array(*votes).alias("votes"), model.posterior(votes).alias("quality"), failed.alias("base_failed")) \
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= least))


def keep_good(documents: DataFrame, text: str = "text") -> DataFrame:
    """The documents that the rules keep, with their columns as they are."""
    return judge_quality(documents, text).where("kept").select("row.*")
