"""The corpus operators against brute force on small tables with odd rows.

All texts, names and credentials here are made up for the tests.
"""

from __future__ import annotations

import base64
import collections
import hashlib
import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starloom.llm import fingerprint, grade_model, jaccard_join, line_dedup, packing, quality_rules, secrets, source_mix, token_files, warc
from starloom.llm.tokens import default_tokenizer

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, source string, row string, id int, size string, part string"


def prose(seed: int, n: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdeilmnorstu"), rng.integers(2, 8))) for _ in range(n))


def odd_documents() -> list[tuple]:
    base = prose(1, 120)
    near = base.replace(" ", "\n", 3) + " end"
    texts = [base, base, near, base.upper(), None, "", " \n\t", "one two", "ONE  two", prose(2, 3000), prose(3, 40) + "\n\n" + prose(3, 40),
             "a " * 60, "é漢字 😀 " + prose(4, 30), prose(5, 90), "%%% ### *** " * 30, "x" * 5000]
    rows = [(i, t, ["s1", "s1", None, "s2"][i % 4], "r", 1, None, "p") for i, t in enumerate(texts)]
    return [*rows, rows[13], (None, prose(6, 30), None, None, None, "z", None)]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(odd_documents(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def ids_of(text: str | None) -> list[int]:
    return Tokenizer.from_file(default_tokenizer()).encode(text or "", add_special_tokens=False).ids + [2]


def crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def in_order(rows):
    return sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or ""))


@pytest.mark.parametrize("bits", [False, True])
def test_token_files_round_trip(spark, documents, empty, bits):
    want, start = [], 0
    for r in in_order(odd_documents()):
        ids = ids_of(r[1])
        want.append((r[0], start, len(ids), crc(ids)))
        start += len(ids)
    got = token_files.read_token_files(spark, token_files.write_token_files(documents, default_tokenizer(), bits=bits)).collect()
    assert sorted(map(tuple, got), key=lambda r: r[1]) == want
    assert token_files.read_token_files(spark, token_files.write_token_files(empty, default_tokenizer())).count() == 0


def test_planes_restore_values():
    values = np.arange(0, 70_000, 7, dtype="<u4")
    for bits in (False, True):
        assert (token_files.from_planes(token_files.to_planes(values, bits), "<u4", len(values), bits) == values).all()


def test_packing_places_every_piece_once(documents, empty):
    got = packing.pack_documents(documents, default_tokenizer(), room=64).collect()
    want = collections.Counter()
    for r in odd_documents():
        ids = ids_of(r[1])
        ends = list(range(len(ids), 0, -64))[::-1]
        for piece, (a, b) in enumerate(zip([0, *ends], ends)):
            want[r[0], piece, a, b - a, crc(ids[a:b])] += 1
    assert collections.Counter(tuple(r)[:5] for r in got) == want
    by_sequence = collections.defaultdict(list)
    for r in got:
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    assert packing.pack_documents(empty, default_tokenizer()).count() == 0


def test_best_fit_prefers_the_fullest_bin():
    assert packing.best_fit(np.array([6, 5, 4, 3]), 10) == [[0, 2], [1, 3]]


def test_archives_round_trip(spark):
    pages = [(3, "http://a/é x\r\ny", "same"), (1, None, "same"), (2, "http://b", None), (9, "u", ""), (4, "u", "x" * 700_000), (5, "u", "ünï"), (5, "u", "ünï"), (None, "u", "same")]
    frame = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    got = warc.read_archives(warc.write_archives(frame)).collect()
    first = {}
    for i, _, html in pages:
        if i is not None:
            first[html or ""] = min(i, first.get(html or "", i))
    want = []
    for i, _, html in pages:
        body, revisit = (html or "").encode(), i != first[html or ""]
        want.append((i, len(body), base64.b32encode(hashlib.sha1(body).digest()).decode(), "revisit" if revisit else "response", first[html or ""] if revisit else None, None))
    key = str
    assert sorted([(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, r.problem) for r in got], key=key) == sorted(want, key=key)
    assert warc.read_archives(warc.write_archives(frame.limit(0))).count() == 0


def test_damaged_archive_is_reported(spark, tmp_path):
    record = warc.record(7, "u", b"payload", None, False, "1970-01-01T00:00:00Z")
    pack = lambda data: (d := zlib.compressobj(6, zlib.DEFLATED, 31)).compress(data) + d.flush()
    # deliberately corrupted: a changed payload, then a file that breaks off
    path = tmp_path / "x.warc.gz"
    path.write_bytes(pack(record.replace(b"\r\n\r\npayload", b"\r\n\r\npaYload")) + pack(record) + pack(record)[:-20])
    got = warc.read_archives(spark.createDataFrame([(str(path),)], "path string")).collect()
    assert [r.problem for r in got][:2] == ["block digest", None] and got[-1].problem


def test_fingerprints(documents, empty):
    rows = in_order([(r[0], r[1] or "") for r in odd_documents()])
    want = []
    for i, (name, text) in enumerate(rows):
        other, half = rows[(i + 1) % len(rows)][1], len(text) // 2
        want.append((name, len(text), hashlib.sha256((text[:len(text) - half] + other[:half]).encode()).hexdigest()))
    got = fingerprint.fingerprint_edits(documents).collect()
    assert sorted(map(str, want)) == sorted(str((r.doc_id, r.n_chars, r.edited_sha256)) for r in got)
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in got)
    assert {r.doc_id: r for r in got}[0].near_next == 1.0  # the next text is equal
    assert fingerprint.fingerprint_edits(empty).count() == 0


def test_fingerprints_add_up_in_any_order():
    import pyarrow as pa
    exact, like = fingerprint.fingerprints(pa.array(["a b c d\ne f g", "e f g\na b c d", "a b c d", "e f g", "a b c d\ne f h"]))
    assert (exact[0] == exact[1]).all() and (like[0] == like[1]).all()
    assert (exact[2] + exact[3] == exact[0]).all() and (like[2] + like[3] == like[0]).all()
    assert (exact[4] != exact[0]).any()


def words_that_powers_confuse() -> list[str]:
    """Two words whose sums over the powers of any odd base are equal modulo 2^64."""
    ones = [bin(i).count("1") % 2 for i in range(1024)]
    return ["".join("ab"[x] for x in ones), "".join("ba"[x] for x in ones)]


def test_different_words_never_pass_for_each_other(spark):
    import pyarrow as pa
    words = words_that_powers_confuse()
    exact, like = fingerprint.fingerprints(pa.array(words))
    assert (exact[0] != exact[1]).any() and (like[0] != like[1]).any()
    frame = spark.createDataFrame(list(enumerate(words)), "doc_id bigint, text string").coalesce(1)
    got = token_files.read_token_files(spark, token_files.write_token_files(frame, default_tokenizer())).collect()
    assert {r.doc_id: r.ids_crc32 for r in got} == {i: crc(ids_of(w)) for i, w in enumerate(words)}


def test_equal_hashes_do_not_confuse_the_encoder(monkeypatch):
    import pyarrow as pa
    from starloom.llm import tokens
    monkeypatch.setattr(tokens, "hash_pieces", lambda data, starts, values: np.arange(len(starts), dtype=np.uint64) % 3)
    encoder = tokens.TextEncoder(default_tokenizer())
    for text in ("one two three four five six", "six five four, one.", "one two three"):
        (ids, _), = encoder.encode(pa.array([text]))
        assert ids.tolist() == ids_of(text)[:-1]


def test_likeness_of_a_long_text_of_one_word():
    import pyarrow as pa
    _, like = fingerprint.fingerprints(pa.array(["so " * 60_000, "so " * 30_000 + prose(3, 30_000)]))
    assert 0.3 < fingerprint.likeness(like[:1], like[1:], np.array([False]))[0] < 0.9


def test_near_duplicates_match_brute_force(documents, empty):
    rows = [(r[0], r[1]) for r in odd_documents()]
    sets = []
    for _, text in rows:
        words = WORD.findall((text or "").translate({i: i + 32 for i in range(65, 91)}))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    names = {r: min((rows[i][0] for i in range(len(rows)) if root[i] == r and rows[i][0] is not None), default=None) for r in set(root)}
    want = [(name, len(s), names[r]) for (name, _), s, r in zip(rows, sets, root)]
    assert sorted(map(str, want)) == sorted(str(tuple(r)) for r in jaccard_join.near_duplicates(documents).collect())
    kept = jaccard_join.keep_one_of_each(documents)
    assert kept.columns == documents.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(str(names[r]) for r in set(root))  # one for every group
    assert jaccard_join.near_duplicates(empty).count() == 0


def test_documents_without_an_id_of_their_own_are_kept(spark):
    texts = [prose(i, 40) for i in range(12)]
    rows = [(None if i < 6 else 7, t) for i, t in enumerate(texts)] + [(None, texts[0]), (3, texts[1] + " end"), (7, None), (7, None)]
    kept = jaccard_join.keep_one_of_each(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    want = [(i, t) for i, t in rows[:12] if t != texts[1]] + rows[13:]
    assert sorted(map(str, want)) == sorted(str(tuple(r)) for r in kept)


def test_large_regions_are_joined_in_blocks(spark, monkeypatch):
    words = prose(8, 200).split()
    texts = [(i, " ".join([*words[:i * 2], "new", *words[i * 2 + 1:]])) for i in range(40)]  # copies with one word changed
    frame = spark.createDataFrame(texts, "doc_id bigint, text string")
    monkeypatch.setattr(jaccard_join, "REGION_SHINGLES", 1000)
    assert {r.component_id for r in jaccard_join.near_duplicates(frame).collect()} == {0}


def test_quality_measures_and_verdict(documents, empty):
    got = {r.row.doc_id: r for r in quality_rules.judge_quality(documents).collect()}
    for name, text, *_ in odd_documents():
        words, m = WORD.findall(text or ""), got[name].measures
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)} if len(windows) < 500 else set()
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        assert (m.n_words, m.word_chars, m.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert (m.n_symbols, m.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)))
    assert got[0].kept and not got[4].kept and not got[11].kept and not got[14].kept
    assert quality_rules.keep_good(documents).columns == documents.columns
    assert quality_rules.keep_good(empty).count() == 0


def test_a_doubt_is_outvoted_and_several_are_not(spark):
    texts = [prose(i, 60) for i in range(350)]
    marked = [x.replace(" ", " #", len(x) // 20) for x in texts]  # somewhat many symbols
    shouted = [x[:len(x) * 2 // 5].upper() + x[len(x) * 2 // 5:] for x in marked]
    rows = [*enumerate(texts[:300])] + [(300 + i, texts[300 + i].replace(" ", " #*$")) for i in range(30)]
    rows += [(400 + i, marked[330 + i]) for i in range(10)] + [(500 + i, shouted[340 + i]) for i in range(10)]
    judged = quality_rules.judge_quality(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    doubts = {r.row.doc_id: (sum(v == quality_rules.DOUBT for v in r.votes), sum(v == quality_rules.BAD for v in r.votes)) for r in judged}
    assert {doubts[i] for i in range(400, 410)} == {(1, 0)} and {doubts[i] for i in range(500, 510)} == {(2, 0)}
    assert {r.row.doc_id for r in judged if r.kept} == {*range(300), *range(400, 410)}


def test_boilerplate_lines_go_site_by_site(spark, monkeypatch):
    pages = [(i, "Menu \n" + prose(i, 9) + f"\n\nline {i}", "a", 1) for i in range(20)] + [(50, "Menu\nother", "b", 1), (51, None, "a", 1), (52, "Menu", "a", 1), (53, "Menu\nz", None, 1)]
    frame = spark.createDataFrame(pages, "doc_id int, text string, source string, lines int")
    want = {i: (t.split("\n", 1)[1] if i < 20 else t) for i, t, *_ in pages if t} | {51: None}
    for most in (line_dedup.BROADCAST_LINES, -1):
        monkeypatch.setattr(line_dedup, "BROADCAST_LINES", most)
        got = line_dedup.without_boilerplate(frame)
        assert got.columns == frame.columns and {r.doc_id: r.text for r in got.collect()} == want
    assert line_dedup.without_boilerplate(frame.limit(0)).count() == 0


def test_closing_braces_stay(spark):
    rows = [(i, f"{prose(i, 9)} {{\n{prose(i + 500, 9)}\n}}\n}}", "code") for i in range(40)]
    got = line_dedup.without_boilerplate(spark.createDataFrame(rows, "doc_id int, text string, source string")).collect()
    assert {r.doc_id: r.text for r in got} == {i: t for i, t, _ in rows}


def test_rare_headers_go_and_short_sentences_stay(spark):
    rows, want = [], {}
    for site in "abc":
        for i in range(300):
            body = "\n".join([prose(len(rows), 9), "So." if i % 10 == 0 else prose(len(rows) + 5000, 3), prose(len(rows) + 9000, 9)])
            if i < 12:  # copies of one page with a changed line in the middle
                body = "\n".join(f"change {i}" if k == 6 else prose(k, 9) for k in range(13))
            top = "News of the town and its people\nHome.\n" if i % 30 == 13 else ""
            end = "\n\nAll rights are with the town" if i % 30 == 17 else ""
            want[len(rows)] = body + ("\n" if end else "")
            rows.append((len(rows), top + body + end, site))
    got = line_dedup.without_boilerplate(spark.createDataFrame(rows, "doc_id int, text string, source string")).collect()
    assert {r.doc_id: r.text for r in got} == want


def test_secrets(spark):
    # invented credentials
    copied, own, access = "EXAMPLEexample12", "Zx9kQ2mN7pL4vB8c", "AKIA" + "Q7" * 8
    rows = [(1, f"é😀 password = '{own}' and {'ab12' * 8}", "x"), (2, f"API_KEY: {copied} token=short", "x"), (3, f"secret:{copied} {access}", "y"), (4, None, None), (5, "AKIASHORT", "y")]
    rows += [(i, f"page {i} secret:{copied}", f"owner {i}") for i in range(6, 12)]  # many have the example
    got = {r.repository: r for r in secrets.find_secrets(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()}
    spans = lambda i: [(s.kind, rows[i - 1][1][s.start:s.end], s.live) for s in got[i].spans]
    assert spans(1) == [("assign", f"password = '{own}", True), ("hex", "ab12" * 8, True)]
    assert spans(2) == [("assign", f"API_KEY: {copied}", False)]
    assert ("access", access, True) in spans(3) and got[4].spans == [] and got[5].spans == []


def test_secrets_are_examples_only_if_widely_copied(spark):
    # invented credentials
    leak, pasted, spread, nameless = "Zx9kQ2mN7pL4vB8cTr5w", "Hq3vW8nB5kX2mC7dLs9f", "Jd6tR4gY9pN3zK8bVm2c", "Fw7hS5jU2qM9xL4nBt6r"
    rows = [(i, f"the same page with {leak}", f"s{i}") for i in range(30)] + [(30, f"an edited page with {leak}", "s1")]
    rows += [(100 + i, f"page {i} with {pasted}", "hot") for i in range(30)] + [(200 + i, f"page {i} with {spread}", f"s{i}") for i in range(8)]
    rows += [(None, f"page {i} with {nameless}", "hot") for i in range(30)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    found = [(r.repository, s.kind, s.live, s.owners, s.repositories) for r in secrets.find_secrets(documents).collect() for s in r.spans]
    assert {f[0] for f in found} == set(range(31)) and {f[1:3] for f in found} == {("random", True)}
    assert all(f[3] <= 2 and f[4] == 2 for f in found)


def test_random_words_are_searched_to_their_end(spark):
    # invented credentials, with the last kind of character late
    keys = ["aB" * 30 + "7", "x7" * 30 + "B", "B7" * 30 + "a", "aB" * 30, "aB7" * 6]
    found = secrets.find_secrets(spark.createDataFrame([(i, f"key {k} end", "s") for i, k in enumerate(keys)], "doc_id bigint, text string, source string"))
    assert {r.repository: [(s.kind, s.start, s.end) for s in r.spans] for r in found.collect()} == {0: [("random", 4, 65)], 1: [("random", 4, 65)], 2: [("random", 4, 65)], 3: [], 4: []}


def test_texts_with_very_many_secrets(spark):
    text = " ".join(f"{i:032x}" for i in range(100_000))  # invented
    found = secrets.find_secrets(spark.createDataFrame([(1, text, "s")], "doc_id bigint, text string, source string")).first().spans
    assert [(s.start, s.end) for s in found] == [(33 * i, 33 * i + 32) for i in range(100_000)]


def test_mix_is_the_same_in_any_partitions(spark, monkeypatch):
    rows = [(i, prose(i, 20 + i % 90), f"s{i % 3}") for i in range(300)] + [(None, prose(5, 30), "s1")] * 150 + [(7, "so it is", "s2")] * 20
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    mix = lambda docs: sorted(map(str, source_mix.taken_by_document(docs, source_mix.word_count(F.col("text")), block=64).collect()))
    first = mix(frame.repartition(2))
    assert first == mix(frame.repartition(8, "text"))
    monkeypatch.setattr(source_mix, "GOLDEN", source_mix.GOLDEN // 3)
    assert first != mix(frame.repartition(2))  # the schedule decides the slots


def test_mix_reaches_targets(spark, documents, empty):
    assert source_mix.source_targets({"a": 10, "b": 1000, None: 0}) == {"a": 30.0, "b": 980.0, None: 0.0}
    rows = [(i, prose(i % 50, 20 + i % 90), f"s{i % 4}") for i in range(400)] + [(900, None, "s1"), (901, "a b", None)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    got = source_mix.taken_by_document(frame, source_mix.word_count(F.col("text"))).collect()
    taken, target = collections.Counter(), {}
    for r in got:
        assert r.size == len(WORD.findall(dict((a, b) for a, b, _ in rows)[r.doc_id] or "")) and r.taken <= 3 * r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert all(abs(taken[s] - t) <= 1 for s, t in target.items())
    assert source_mix.repeat_by_mix(documents).columns == documents.columns
    assert source_mix.taken_by_document(empty, source_mix.word_count(F.col("text"))).count() == 0


def test_schedule_keeps_shares_in_every_stretch(spark):
    slots = source_mix.schedule(spark, {"a": 60_000.0, "b": 30_000.0, "c": 10_000.0}, 10).collect()
    assert sorted((s.code, s.turn) for s in slots) == sorted((c, t) for c, n in collections.Counter(s.code for s in slots).items() for t in range(n))
    for a in range(0, 10_000, 500):
        found = collections.Counter(s.code for s in slots if a <= s.slot < a + 500)
        assert abs(found[0] - 300) < 10 and abs(found[1] - 150) < 10 and abs(found[2] - 50) < 10


def test_grades_on_held_out_documents(spark, empty):
    folder = os.environ.get("TEST_DATA_DIR") or pytest.skip("TEST_DATA_DIR is not set")
    documents, labels = (spark.read.parquet(f"{folder}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    ratings = labels.select("doc_id", (F.col("quality") + 1 - F.col("toxic")).alias("grade"))
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    model = grade_model.train(documents, ratings.where(~held_out))
    rated = grade_model.select_by_grade(documents, model, wanted=2).select("row.doc_id", "kept").join(ratings.where(held_out), "doc_id").collect()
    assert np.mean([r.kept for r in rated if r.grade == 2]) > 0.95
    assert np.mean([r.kept for r in rated if r.grade < 2]) < 0.2
    none = grade_model.train(documents.limit(5), ratings.limit(0))
    assert grade_model.select_by_grade(empty, none, wanted=1).count() == 0
