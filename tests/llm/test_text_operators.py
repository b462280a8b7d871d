"""Packing, repetition rules, fingerprints, shards and source mixing on small odd documents."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from partsyard.llm import fingerprint as fp
from partsyard.llm import mixing, packing, repetition, sharding
from partsyard.session import materialize

from tests.llm.conftest import WORD, odd_rows


@pytest.mark.parametrize("seed", range(20))
def test_plan_places_every_piece_without_gaps(seed):
    rng = random.Random(seed)
    capacity = rng.choice([8, 16, 64])
    histogram = {rng.randint(1, capacity): rng.randint(1, 60) for _ in range(rng.randint(1, 12))}
    filled, placed = defaultdict(list), Counter()
    for length, low, high, sequence, offset, each in packing.plan_packs(histogram, capacity):
        for rank in range(low, high):
            filled[sequence + (rank - low) // each].append((offset + (rank - low) % each * length, length))
            placed[length] += 1
    assert placed == histogram
    for pieces in filled.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= capacity


def test_packed_ids_are_those_of_the_tokenizer(odd_documents):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(packing.tokenizer_file())
    pieces = packing.pack(materialize(packing.token_pieces(odd_documents, packing.tokenizer_file(), 256), "t"), 256).collect()
    ids = defaultdict(list)
    for p in sorted(pieces, key=lambda p: p["start"]):
        ids[p["doc_id"]] += np.frombuffer(p["ids"], dtype="<u4").tolist()
    for row in odd_rows():
        if row[0] != 5:  # its row is repeated
            assert ids[row[0]] == [*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, 2]
    assert sum(p["length"] for p in pieces) <= 256 * len({p["sequence_id"] for p in pieces})


def test_repetition_counts_match_a_plain_count(odd_documents):
    found = {r["doc_id"]: r for r in repetition.text_measures(odd_documents).collect()}
    for doc_id, text, *_ in odd_rows():
        words = WORD.findall(text or "")
        at = defaultdict(list)
        for i in range(len(words) - 7):
            at[tuple(words[i : i + 8])].append(i)
        repeated = {j for places in at.values() if len(places) > 1 for i in places for j in range(i, i + 8)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        got = found[doc_id]
        assert (got["n_words"], got["word_chars"]) == (len(words), sum(map(len, words)))
        assert (got["n_repeat_words"], got["n_dup_lines"]) == (len(repeated), len(lines) - len(set(lines)))
    assert found[1]["kept"] and not found[13]["kept"] and not found[10]["kept"]


@pytest.mark.parametrize("seed", range(30))
def test_longest_repeats_match_a_plain_search(seed):
    symbols = np.random.default_rng(seed).integers(0, 3, seed).astype(np.uint64)
    for i, length in enumerate(repetition.longest_repeats(symbols)):
        best = 0
        for j in range(len(symbols)):
            k = 0
            while i != j and max(i, j) + k < len(symbols) and symbols[i + k] == symbols[j + k]:
                k += 1
            best = max(best, k)
        assert length == best


def test_fingerprint_ignores_order_and_adds_up(spark):
    a, b = "first part of it", "second part here"
    df = spark.createDataFrame([(f"{a}\n{b}", f"{b}\n{a}", a, b, None, "other words")], "x string, y string, a string, b string, n string, z string")
    print_ = {c: fp.fingerprint(F.col(c)) for c in df.columns}
    row = df.select(
        (print_["x"] == print_["y"]).alias("order"),
        (fp.combine(print_["a"], print_["b"]) == print_["x"]).alias("sum"),
        (fp.combine(print_["x"], print_["b"], remove=True) == print_["a"]).alias("less"),
        (print_["a"] != print_["b"]).alias("differ"),
        fp.likeness(print_["x"], print_["y"]).alias("same"),
        fp.likeness(print_["x"], print_["a"]).alias("half"),
        fp.likeness(print_["n"], print_["z"]).alias("none"),
    ).first()
    assert row["order"] and row["sum"] and row["less"] and row["differ"] and row["same"] == 1
    assert 0.3 < row["half"] < 0.95 and row["none"] < 0.5


def test_next_row_wraps_around_and_crosses_ranges(spark):
    ids = random.Random(3).sample(range(10_000), 300)
    rows = spark.createDataFrame([(i, f"t{i}") for i in ids], "doc_id long, text string")
    ordered = sorted(ids, reverse=True)
    follows = dict(zip(ordered, [*ordered[1:], ordered[0]]))
    got = fp.with_next_row(rows, "doc_id", ["text"]).collect()
    assert {r["doc_id"]: r["next_text"] for r in got} == {i: f"t{j}" for i, j in follows.items()} and len(got) == 300


def test_next_row_of_odd_tables(odd_documents, no_documents):
    assert fp.with_next_row(odd_documents, "doc_id", ["text"]).count() == len(odd_rows())
    assert fp.with_next_row(no_documents, "doc_id", ["text"]).count() == 0


def test_shards_fit_their_limit(odd_documents, no_documents):
    hashed, size = F.xxhash64("doc_id", "text"), F.octet_length("text")
    got = sharding.assign_shards(odd_documents, hashed, size, limit=9000, carry=("doc_id",)).collect()
    assert Counter(r["doc_id"] for r in got) == Counter(r[0] for r in odd_rows())
    total, names = Counter(), defaultdict(set)
    for r in got:
        total[r["shard"]] += r["row_bytes"]
        names[r["shard"]].add(r["doc_id"])
    assert all(size <= 9000 or len(names[s]) == 1 for s, size in total.items())
    assert not any(a != b and b.startswith(a) for a in total for b in total)
    assert sharding.assign_shards(no_documents, hashed, size).count() == 0


def test_source_targets_share_out_the_excess():
    targets = mixing.source_targets({"b": 100, "a": 10, None: 100})
    assert targets["a"] == 20 and sum(targets.values()) == pytest.approx(315)
    assert targets[None] == pytest.approx(2 * targets["b"] if targets[None] < 200 else 200)


def test_mix_meets_targets_and_takes_repeated_rows_alike(odd_documents, no_documents):
    keyed = mixing.keyed_documents(odd_documents)
    got = mixing.with_taken(keyed, mixing.mix_plan(keyed)).collect()
    assert len(got) == len(odd_rows())
    taken, target = Counter(), {}
    for r in got:
        assert 0 <= r["taken"] <= 2 * r["size"]
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
    assert all(abs(taken[s] - t) <= 2 for s, t in target.items())
    mixed = mixing.mixed_documents(odd_documents)
    assert mixed.columns == odd_documents.columns
    assert sum(len(WORD.findall(r["text"])) for r in mixed.collect()) == sum(taken.values())
    assert mixing.mixed_documents(no_documents).count() == 0
