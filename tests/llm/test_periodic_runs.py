"""Periodic runs against a scan of every lag, word by word."""

from __future__ import annotations

import random

import numpy as np
import pytest

from partsyard.llm import periodic_runs as periodic

from tests.llm.conftest import WORD, odd_rows


def plain_runs(words, min_words=12):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            end = i
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end > i and end + q - i >= max(min_words, 2 * q):
                found.setdefault((i, end + q - i), q)
            i = end + 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def collapsed(words, runs):
    gone = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


@pytest.mark.parametrize("seed", range(60))
def test_segment_runs_find_every_run(seed):
    rng = random.Random(seed)
    words = [rng.randint(0, rng.choice([1, 2, 3])) for _ in range(rng.randint(1, 120))]
    for _ in range(rng.randint(0, 3)):  # plant longer periods
        unit = words[: rng.randint(1, 20)]
        words[rng.randint(0, len(words)) :] = unit * rng.randint(1, 6) + words[:10]
    least = rng.choice([2, 5, 12])
    runs = periodic.segment_runs(np.array(words, dtype=np.uint64) + np.uint64(7), least)
    assert [tuple(r) for r in runs.tolist()] == plain_runs(words, least)


def test_texts_lose_no_run_to_the_splitting(spark):
    rng = random.Random(5)
    texts = {0: "one\n" * 50, 1: " ".join(f"w{i // 3 + i % 3 * 2}" for i in range(400)), 2: "a b " * 5 + "a", 3: "a b " * 6}
    for i in range(4, 120):  # made-up texts of few words, with repeats at their start, middle or end
        words = [f"w{rng.randint(0, rng.choice([3, 12, 300]))}" for _ in range(rng.randint(0, 90))]
        at = rng.randint(0, len(words))
        words[at:at] = [f"w{rng.randint(0, 40)}" for _ in range(rng.randint(1, 15))] * rng.randint(1, 5)
        texts[i] = rng.choice([" ", "\n", " \t"]).join(words)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    for row in periodic.without_periodic_runs(docs).collect():
        words = WORD.findall(texts[row["doc_id"]])
        runs = plain_runs(words)
        assert [tuple(r) for r in row["runs"]] == runs
        assert row["collapsed_text"] == collapsed(words, runs) and row["n_words"] == len(words)


def test_odd_documents_and_report(odd_documents, no_documents):
    texts = {r[0]: r[1] for r in odd_rows()}
    rows = periodic.without_periodic_runs(odd_documents).collect()
    assert len(rows) == len(odd_rows())
    for row in rows:
        words = WORD.findall(texts[row["doc_id"]] or "")
        if len(words) < 1000:
            assert row["collapsed_text"] == collapsed(words, plain_runs(words))
    report = {r["doc_id"]: r for r in periodic.run_report(odd_documents).collect()}
    assert report[7]["n_runs"] == 0 and report[7]["start"] is None and report[7]["exponent_milli"] is None
    assert (report[13]["start"], report[13]["length"], report[13]["period"], report[13]["exponent_milli"]) == (0, 72, 6, 12000)
    assert (report[15]["length"], report[15]["period"]) == (40, 20)
    assert periodic.run_report(no_documents).count() == 0


def test_a_million_equal_words_and_a_text_that_splits_word_by_word(spark):
    chain = " ".join(f"{i} {i - 3}" for i in range(30_000))  # each split leaves one more single word
    docs = spark.createDataFrame([(1, "so " * 1_000_000), (2, chain)], "doc_id long, text string")
    found = {r["doc_id"]: r for r in periodic.without_periodic_runs(docs).collect()}
    assert [tuple(r) for r in found[1]["runs"]] == [(0, 1_000_000, 1)] and found[1]["collapsed_text"] == "so"
    assert found[2]["runs"] == [] and found[2]["collapsed_text"] == chain
