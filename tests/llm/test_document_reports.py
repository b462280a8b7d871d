"""Verdicts, edited copies, shards and draws of a small documents table, each against a plain calculation."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from partsyard.llm import fingerprint, mixing, repetition, sharding
from partsyard.session import materialize

from tests.llm.conftest import SCHEMA, WORD, odd_rows, prose


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A documents table without repeated rows or missing ids, and texts that repeat short phrases."""
    rows = {r[0]: r for r in odd_rows() if r[0] is not None}
    for i, share in enumerate((2, 3, 4, 6, 9), 20):  # phrases of seven words, each in two places between others
        phrases = [" ".join(prose(100 * i + k, 7).replace(".\n", " ").split()) for k in range(share)]
        text = " ".join(f"{p} {' '.join(prose(9000 * i + 10 * k + j, 6).split())}" for j in (1, 2) for k, p in enumerate(phrases))
        rows[i] = (i, f"{text} {prose(i, 70)}", "s1", 0, None, None, None, None)
    path = tmp_path_factory.mktemp("tables")
    spark.createDataFrame(list(rows.values()), SCHEMA).write.parquet(f"{path}/documents.parquet")
    return str(path), {i: r[1] or "" for i, r in rows.items()}


def _windows_twice(words: list[str], size: int) -> set[int]:
    """Places of the words in windows of ``size`` words that the text has more than once."""
    at = defaultdict(list)
    for i in range(len(words) - size + 1):
        at[tuple(words[i : i + size])].append(i)
    return {j for places in at.values() if len(places) > 1 for i in places for j in range(i, i + size)}


def test_repetition_verdicts(spark, folder):
    got = {r["doc_id"]: r for r in repetition.repetition_verdicts(spark, folder[0]).collect()}
    assert set(got) == set(folder[1])
    by_rule = 0
    for doc_id, text in folder[1].items():
        words = WORD.findall(text)
        n, covered = len(words), len(_windows_twice(words, 6))
        longest, size = 0, 1
        while _windows_twice(words, size):
            longest, size = size, size + 1
        failed = n < 20 or 100 * len(_windows_twice(words, 8)) > 30 * n
        repetitive = covered > 0.3 * n or longest > max(60, 0.2 * n)
        r = got[doc_id]
        assert (r["n_covered_words"], r["longest_repeat"]) == (covered, longest)
        assert (r["base_failed"], r["kept"]) == (failed, not failed and not repetitive)
        by_rule += repetitive and not failed
    assert by_rule >= 2 and any(r["kept"] and r["n_covered_words"] for r in got.values())


def test_fingerprints_of_edited_copies(spark, folder):
    order = sorted(folder[1], reverse=True)
    follows = dict(zip(order, [*order[1:], order[0]]))

    def clauses(text: str) -> Counter:
        return Counter(re.findall(r"(?:[^\s.]+ ?){1,6}", text, re.ASCII))

    def alike(a: str, b: str) -> float:
        x, y = clauses(a), clauses(b)
        apart = sum((x[c] - y[c]) ** 2 for c in x | y)
        both = sum(v * v for v in (*x.values(), *y.values()))
        return max(0.0, 1 - apart / both) if both else 1.0

    errors, prints = [], {}
    for r in fingerprint.document_fingerprints(spark, folder[0]).collect():
        text, after = folder[1][r["doc_id"]], folder[1][follows[r["doc_id"]]]
        third = len(text) // 3
        edited = text[: len(text) - third] + after[:third]
        assert r["n_chars"] == len(text) and r["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        errors += [abs(r["near_edited"] - alike(text, edited)), abs(r["near_next"] - alike(text, after))]
        prints[r["doc_id"]] = r["fingerprint"]
    assert len(errors) == 2 * len(order) and max(errors) < 0.4 and sum(errors) / len(errors) < 0.1
    assert prints[1] == prints[3] != prints[2]


def test_only_shards_over_the_limit_are_split(spark):
    rows = spark.range(3000).select("id", (F.pmod(F.xxhash64("id", F.lit(1)), F.lit(90)) + 1).alias("size"))
    # one key holds a third of all bytes and cannot be split
    key = F.when(F.col("id") % 3 == 0, F.xxhash64(F.lit(0))).otherwise(F.xxhash64("id"))
    got = sharding.assign_shards(rows, key, F.col("size"), limit=4000, carry=("id",)).collect()
    assert len({r["id"] for r in got}) == len(got) == 3000
    held = Counter()
    for r in got:
        for depth in range(len(r["shard"]) + 1):
            held[r["shard"][:depth]] += r["row_bytes"]
    shards = {r["shard"] for r in got}
    assert all(held[s[:-1]] > 4000 for s in shards if s) and sum(held[s] > 4000 for s in shards) == 1


def test_the_mix_draws_what_a_sort_and_a_running_sum_draw(odd_documents):
    keyed = materialize(mixing.keyed_documents(odd_documents), "keys")
    got = mixing.with_taken(keyed, mixing.mix_plan(keyed)).collect()
    sources = defaultdict(list)
    for r in got:
        sources[r["source"]].append(r)
    targets = mixing.source_targets({s: sum(r["size"] for r in rows) for s, rows in sources.items()})
    for source, rows in sources.items():
        size = sum(r["size"] for r in rows)
        passes = int(targets[source] // size) if size else 0
        left = round(targets[source] - passes * size)
        by_key = defaultdict(list)
        for r in rows:
            by_key[r["key"]].append(r)
        for _, equal in sorted(by_key.items()):
            whole = sum(r["size"] for r in equal)
            for r in equal:  # rows with one key share what is left of the budget
                assert r["taken"] == passes * r["size"] + (r["size"] if whole <= left else min(r["size"], left // len(equal)))
            left = max(0, left - whole)
