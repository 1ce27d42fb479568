"""Periodic runs, b-bit near duplicates and hard negatives against brute force on small tables with odd rows.

All texts, vectors and labels here are made up for the tests.
"""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm import bbit_minhash, hard_negatives, periodic_runs

from tests.llm.test_documents import SCHEMA, WORD, odd_documents, prose


def runs_by_hand(words: list) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words)):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            run = words[start:end + period]
            smaller = any(all(run[k] == run[k + q] for k in range(len(run) - q)) for q in range(1, period))
            if end > start and len(run) >= max(6, 4 * period) and not smaller:
                found.append((start, len(run), period))
            start = max(end, start + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_of_random_words():
    rng = random.Random(7)
    for _ in range(1500):
        words = [rng.randrange(rng.choice([1, 2, 3])) for _ in range(rng.randrange(30))]
        part = [rng.randrange(3) for _ in range(rng.randrange(1, 6))]
        at = rng.randrange(len(words) + 1)
        words[at:at] = (part * 8)[:rng.randrange(8 * len(part))]
        assert list(map(tuple, periodic_runs.find_runs(words).tolist())) == runs_by_hand(words)


def test_text_is_cut_to_one_period(spark):
    texts = ["a b c " * 9 + "end", "no  repetition\nhere", None, "", " \t ", "x " * 50_000, "a b " * 3, "one " + "é 漢 " * 5, "A a " * 2 + "a a a a a"]
    rows = spark.createDataFrame([(i, t, "z", 5) for i, t in enumerate(texts)], "doc_id int, text string, row string, found int")
    kept = {r.doc_id: r for r in periodic_runs.without_repetition(rows.union(rows)).distinct().collect()}
    assert [kept[i].text for i in range(len(texts))] == ["a b c end", texts[1], None, "", " \t ", "x", texts[6], "one é 漢", "A a A a"]
    assert kept[0].row == "z" and kept[0].found == 5
    assert periodic_runs.without_repetition(rows.limit(0)).count() == 0


def groups_by_hand(rows: list[tuple], size: int) -> dict:
    """Shingle count and smallest linked id for each id and text, every pair compared."""
    sets = []
    for row in rows:
        words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in row[1] or ""))
        sets.append({tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    least = lambda g: min((r[0] for r, own in zip(rows, group) if own == g and r[0] is not None), default=None)
    return {(r[0], len(s), least(g)) for r, s, g in zip(rows, sets, group)}


def near_copies() -> list[tuple]:
    """A chain in which neighbours are linked, pairs close to the threshold, and many copies with a word changed."""
    words = prose(50, 120).split()
    chain = [" ".join(words[:i] + [f"new{j}" for j in range(i)] + words[i:]) for i in range(0, 40, 6)]
    edge = [" ".join(words[:k] + ["x"] + words[k + 1:k + 60]) for k in range(0, 14)]
    copies = [" ".join(words[:i] + ["changed"] + words[i + 1:]) for i in range(0, 119, 3)]
    return [(100 + i, t, "s", "r", 1, None, "p") for i, t in enumerate([*chain, *edge, *copies])]


def test_near_copies_by_bits(spark):
    rows = odd_documents() + near_copies()
    found = bbit_minhash.near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(5))
    got = [(r.doc_id, r.n_shingles, r.component_id) for r in found.collect()]
    assert len(got) == len(rows)
    assert set(got) == groups_by_hand(rows, 2)
    assert {r.doc_id for r in found.where("kept").collect()} == {r[0] for r in got if r[0] == r[2]}
    assert bbit_minhash.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_scores_in_wide_numbers_are_exact():
    rng = np.random.default_rng(3)
    for most in (0, 1, 200, 10**5, 2**28):
        a, v = rng.integers(-most, most + 1, (5, 64)), rng.integers(-most, most + 1, (33, 64))
        assert (hard_negatives.inner_products(a, v) == a @ v.T).all()


def negatives_by_hand(rows: list[tuple], anchors: set[int]) -> list[tuple]:
    sound = [(i, np.floor(np.array(v, float) * 256).astype(int), k) for i, v, k in rows if None not in (i, v, k) and len(v) and None not in v and np.isfinite(v).all()]
    found = []
    for i, v, k in sound:
        if i in anchors:
            scored = sorted((-int(v @ w), j, m) for j, w, m in sound if j != i and len(w) == len(v))
            for p, pid, _ in [x for x in scored if x[2] == k][:5]:
                near = [x for x in scored if x[2] != k and 80 * -p <= 100 * -x[0] <= 100 * -p][:5]
                found += [(i, pid, rank, j, -p, -s) for rank, (s, j, _) in enumerate(near, 1)]
    return sorted(found)


@pytest.mark.parametrize("batch", [7, 10_000])
def test_hard_negatives(spark, batch):
    rng = np.random.default_rng(11)
    centre = rng.normal(size=8)
    rows = [(i, [float(x) for x in centre + rng.normal(size=8) * 0.4], int(rng.integers(3))) for i in range(120)]
    rows += [(200 + i, rows[1][1], i % 2) for i in range(12)]  # ties
    nan, inf = float("nan"), float("inf")
    rows += [(300, None, 1), (301, rows[0][1], None), (302, [nan] * 8, 1), (303, [inf] * 8, 2), (304, [None] * 8, 1), (305, [], 1), (None, rows[0][1], 1), (306, [1.0, 2.0], 0),
             (310, [0.0] * 8, 1)]
    table = spark.createDataFrame([(*r, "other", 1) for r in rows], "vec_id bigint, embedding array<double>, label int, id string, anchor int").repartition(4)
    anchors = {i for i, _, _ in rows if i is not None and i % 10 == 0}
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(map(tuple, found)) == negatives_by_hand(rows, anchors)
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0
