"""Near duplicates, repeated word windows and repeated byte strings against plain searches over all pairs."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from partsyard.llm import byte_strings, near_dedup, shared_windows, word_windows

from tests.llm.conftest import SCHEMA, WORD, odd_rows, prose

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _shingles(text: str | None) -> set:
    words = WORD.findall((text or "").translate(FOLD))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _groups(rows) -> dict:
    sets = {r[0]: _shingles(r[1]) for r in rows}
    label = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 75 * len(sets[a] | sets[b]):
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {i: new if g == old else g for i, g in label.items()}
    return {i: (len(sets[i]), label[i]) for i in sets}


def test_near_duplicate_groups(odd_documents):
    got = near_dedup.near_duplicate_groups(odd_documents).collect()
    want = _groups([r for r in odd_rows() if r[0] is not None])
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got if r["doc_id"] is not None} == want
    assert len(got) == len(odd_rows()) and all(r["kept"] == (r["component_id"] == r["doc_id"]) for r in got if r["doc_id"])


def test_near_duplicates_in_clusters_of_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_DOCS", 4)
    words = prose(20, 120).split()
    rows = []
    for i in range(40):  # each text differs from the one before in a few more words
        edited = [f"new{j}" if j < 2 * i else w for j, w in enumerate(words)]
        rows.append((i, " ".join(edited)))
    got = near_dedup.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == _groups(rows)


def test_a_large_family_of_near_copies_is_compared_once_each(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_DOCS", 5)
    dealt = []
    compare = near_dedup.links_in_blocks

    def counted(docs, places):
        dealt.append(places.selectExpr("coalesce(sum(size(blocks)), 0)").first()[0])
        return compare(docs, places)

    monkeypatch.setattr(near_dedup, "links_in_blocks", counted)
    words = prose(21, 400).split()
    rows = [(i, " ".join(f"own{i}" if j == 7 * i % 400 else w for j, w in enumerate(words))) for i in range(150)]
    got = near_dedup.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["component_id"] for r in got} == {0} and len(got) == 150
    # comparing all pairs of blocks would deal each of the 150 texts 30 times
    assert sum(dealt) < 2 * 150


def test_texts_with_a_common_half_cost_no_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_DOCS", 3)
    monkeypatch.setattr(near_dedup, "CLUSTER_BLOCKS", 4)
    dealt = []
    compare = near_dedup.links_in_blocks

    def counted(docs, places):
        dealt.append(places.selectExpr("coalesce(sum(size(blocks)), 0)").first()[0])
        return compare(docs, places)

    monkeypatch.setattr(near_dedup, "links_in_blocks", counted)
    common, work = prose(30, 160), []
    for n in (60, 120):
        # every fifth text is a near copy of the one before; all others share only the common half
        rows = [(i, common + prose(1000 + i - (i % 5 == 4), 60) + f"end {i} of it") for i in range(n)]
        got = near_dedup.near_duplicate_groups(spark.createDataFrame(rows + rows[:2], "doc_id long, text string")).collect()
        want = _groups(rows)
        assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == want
        assert len({g for _, g in want.values()}) == n * 4 // 5
        work.append(sum(dealt))
        dealt.clear()
    assert work[1] < 2.5 * work[0] and work[1] < 6 * 120


def test_one_document_of_each_group_stays(odd_documents, no_documents):
    kept = near_dedup.without_near_duplicates(odd_documents)
    want = {i for i, (_, g) in _groups([r for r in odd_rows() if r[0] is not None]).items() if i == g} | {None}
    assert Counter(r["doc_id"] for r in kept.collect()) == Counter(want) and kept.columns == odd_documents.columns
    assert near_dedup.without_near_duplicates(no_documents).count() == 0


def _removed(texts: list, size: int) -> list[list[bool]]:
    starts = Counter(tuple(t[i : i + size]) for t in texts for i in range(len(t) - size + 1))
    out = []
    for t in texts:
        gone = [False] * len(t)
        for i in range(len(t) - size + 1):
            if starts[tuple(t[i : i + size])] > 1:
                gone[i : i + size] = [True] * size
        out.append(gone)
    return out


@pytest.mark.parametrize("largest_group", [1000, 1])
def test_repeated_word_windows(odd_documents, monkeypatch, largest_group):
    monkeypatch.setattr(shared_windows, "GROUP_SPANS", largest_group)
    rows = odd_rows()
    texts = [WORD.findall(r[1] or "") for r in rows]
    want = Counter()
    for row, words, gone in zip(rows, texts, _removed(texts, 35)):
        want[row[0], len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g)] += 1
    got = word_windows.without_repeated_windows(odd_documents).collect()
    assert Counter(tuple(r) for r in got) == want


@pytest.mark.parametrize("largest_group", [1000, 1])
def test_repeated_byte_strings(spark, monkeypatch, largest_group):
    monkeypatch.setattr(shared_windows, "GROUP_SPANS", largest_group)
    rows = [r for r in odd_rows() if r[0] != 12]
    texts = [(r[1] or "").encode() for r in rows]
    want = Counter()
    for row, text, gone in zip(rows, texts, _removed(texts, 100)):
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        kept = bytes(b for b, g in zip(text, gone) if not g)
        want[row[0], len(text), sum(gone), runs, hashlib.sha256(kept).hexdigest()] += 1
    found = byte_strings.without_repeated_strings(spark.createDataFrame(rows, SCHEMA), 100)
    assert Counter(tuple(r) for r in found.withColumn("kept", F.sha2("kept", 256)).collect()) == want


def test_empty_tables(no_documents):
    assert word_windows.without_repeated_windows(no_documents).count() == 0
    assert byte_strings.without_repeated_strings(no_documents).count() == 0


@pytest.mark.parametrize("seed", range(1, 30))
def test_two_stage_order_is_the_suffix_array(seed):
    text = np.random.default_rng(seed).integers(97, 100, 2 * seed).astype(np.uint8)
    raw = text.tobytes()
    order = sorted(range(len(raw)), key=lambda i: raw[i:])
    assert byte_strings.suffix_order(text, 1000).tolist() == order
    wanted = np.random.default_rng(seed).random(len(text)) < 0.3
    some = byte_strings.suffix_order(text, 1000, wanted)
    assert some[wanted[some]].tolist() == [i for i in order if wanted[i]]
