"""Periodic runs against a brute-force search, on made-up words."""

import hashlib

import numpy as np
import pytest

from changerisk.llm.periodic_runs import SquareCatcher, find_runs, run_digests, text_runs


def all_runs(words, repeats, least):
    found, n = set(), len(words)
    for period in range(1, n // repeats + 1):
        i = 0
        while i + period < n:
            j = i
            while j + period < n and words[j] == words[j + period]:
                j += 1
            length = j + period - i
            smaller = any(words[i:j + period - q] == words[i + q:j + period] for q in range(1, period))
            if j > i and length >= max(least, repeats * period) and not smaller:
                found.add((i, length, period))
            i = max(j, i + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def made_up_words(rng):
    n = int(rng.integers(0, 70))
    words = [b"%d" % w for w in rng.integers(0, rng.integers(1, 4), n)]
    if n and rng.random() < 0.6:
        a, period = int(rng.integers(0, n)), int(rng.integers(1, 15))
        words = [words[i] if i < a else words[min(a + (i - a) % period, n - 1)] for i in range(n)]
    return words


@pytest.mark.parametrize("repeats,least", [(2, 2), (3, 2), (4, 6)])
def test_runs_equal_brute_force_in_one_piece_and_word_by_word(repeats, least):
    rng = np.random.default_rng(repeats)
    for _ in range(120):
        texts = [made_up_words(rng) for _ in range(3)]
        want = [all_runs(t, repeats, least) for t in texts]
        assert [[tuple(r) for r in found.tolist()] for found in text_runs(texts, repeats, least)] == want
        catcher, numbers = SquareCatcher(repeats), np.array([int(w) for w in texts[0]], np.int64)
        while len(numbers):
            piece = int(rng.integers(1, 9))
            catcher.append(numbers[:piece])
            numbers = numbers[piece:]
        assert [tuple(r) for r in catcher.runs().tolist() if r[1] >= least] == want[0]


def test_a_long_loop_of_one_word_is_one_run():
    assert text_runs([[b"a"] * 300_000])[0].tolist() == [[0, 300_000, 1]]


def test_rows_of_any_kind_keep_their_columns(spark):
    loop = "x " + "la li lu " * 5 + "end"
    rows = [(1, loop, "kept"), (1, loop, None), (2, None, "a"), (None, "", "b"), (3, " \t\n", "c"), (4, "a a a a a", "d"),
            (5, "A\u00a0b " * 7, "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    other = docs.withColumnRenamed("runs", "start")
    found = {(r["doc_id"], r["start"]): r for r in find_runs(other).collect()}
    assert len(found) == len(rows)
    assert [tuple(r) for r in found[1, None]["runs"]] == [(1, 15, 3)]
    assert bytes(found[1, "kept"]["collapsed"]) == b"x la li lu end"
    assert not found[4, "d"]["runs"]  # five words are too few
    assert [tuple(r) for r in found[5, "e"]["runs"]] == [(0, 7, 1)]  # a no-break space parts no words
    assert [tuple(r) for r in found[2, "a"]["runs"]] == [] and bytes(found[None, "b"]["collapsed"]) == b""
    digest = {r["doc_id"]: r for r in run_digests(docs).collect()}
    assert digest[1][1:6] == (1, 1, 15, 3, 5000)
    assert digest[1]["runs_sha256"] == hashlib.sha256(b"1,15,3\n").hexdigest()
    assert digest[1]["collapsed_sha256"] == hashlib.sha256(b"x la li lu end").hexdigest()
    assert digest[2][1:6] == (0, None, None, None, None)
    assert digest[2]["runs_sha256"] == digest[2]["collapsed_sha256"] == hashlib.sha256(b"").hexdigest()
    assert find_runs(docs.limit(0)).count() == 0
