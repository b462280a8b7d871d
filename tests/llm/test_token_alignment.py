"""Token alignment against a plain walk over both token sequences of whole texts."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest

from partsyard.llm import token_alignment as alignment
from partsyard.llm.packing import tokenizer_file

from tests.llm.conftest import odd_rows

FILES = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def plain():
    """Groups and linked id pairs of a text from the tokens' own offsets, one text at a time."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    a, b = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True

    def walk(text):
        if not text or "▁" in text:
            return [], []
        ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        left = [len(a.id_to_token(i)) for i in ids_a]  # one character a byte
        right = [1 if b.is_byte(i) else len(b.id_to_piece(i).replace("▁", " ").encode()) for i in ids_b]
        groups, links, i, j = [], [], 0, 0
        while i < len(left):
            first, x, y = (i, j), left[i], right[j]
            while x != y:
                if x < y:
                    i += 1
                    x += left[i]
                else:
                    j += 1
                    y += right[j]
            i, j = i + 1, j + 1
            groups.append((ids_a[first[0] : i], ids_b[first[1] : j]))
            links.append((ids_a[i - 1], ids_b[j - 1]))
        return groups, links

    return walk


TEXTS = {
    101: "two  spaces,   three\n\n and\tlines \r\n  x", 102: " leading and trailing ", 103: "a ▁ mark that is no space", 104: "<|endoftext|> <s> </s> <0x0A>",
    105: "日本語のテキスト und Größe 🙂 　 wide \xa0 hard", 106: "x" * 3000, 107: "snake_case(a,b)==[1,22,333];" * 30, 108: "\x00 \x1c y",
}


def test_groups_links_and_counts_match_a_plain_walk(spark, odd_documents, plain):
    more = spark.createDataFrame([(i, t) for i, t in TEXTS.items()], "doc_id long, text string")
    docs = odd_documents.select("doc_id", "text").unionByName(more)
    aligned = alignment.aligned_tokens(docs, *FILES).cache()
    texts = [(r[0], r[1]) for r in odd_rows()] + list(TEXTS.items())
    want, corpus = Counter(), Counter()
    for doc_id, text in texts:
        groups, links = plain(text)
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        want[doc_id, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(links), written] += 1
        corpus.update(links)
    assert Counter((r["doc_id"], r["n_a"], r["n_b"], r["n_links"], r["groups"]) for r in aligned.collect()) == want
    highest = Counter()
    for (_, b), n in corpus.items():
        highest[b] = max(highest[b], n)
    found = {(r["a_id"], r["b_id"]): (r["links"], r["best"]) for r in alignment.linked_ids(aligned).collect()}
    assert found == {pair: (n, n == highest[pair[1]]) for pair, n in corpus.items()}


def test_the_job_adds_up_corpus_counts_per_document(spark, odd_documents, plain, tmp_path):
    odd_documents.write.parquet(str(tmp_path / "documents.parquet"))
    links = [(r[0], plain(r[1])[1]) for r in odd_rows()]
    corpus = Counter(pair for _, own in links for pair in own)
    want = Counter((doc_id, len(own), sum(corpus[pair] for pair in own)) for doc_id, own in links)
    rows = alignment.token_alignments(spark, str(tmp_path)).collect()
    assert Counter((r["doc_id"], r["n_groups"], r["count_sum"]) for r in rows) == want
    assert all((r["groups_sha256"] == "") == (r["n_a"] == 0) for r in rows)
    assert all(0 <= r["n_best"] <= r["n_links"] for r in rows)


def test_no_documents(no_documents):
    assert alignment.aligned_tokens(no_documents, *FILES).count() == 0


def test_forgotten_stretches_are_aligned_again(monkeypatch):
    with open(FILES[0], encoding="utf-8") as a, open(FILES[1], "rb") as b:
        aligner = alignment.Aligner(a.read(), b.read())
    texts = ["some words here", "more words there", "some words here"]
    first = list(aligner.align(texts))
    monkeypatch.setattr(alignment, "REMEMBERED_STRETCHES", 0)
    aligner.known.clear()
    assert list(aligner.align(texts)) == first and not aligner.known


def test_groups_and_overlaps_of_spans():
    a, b = np.array([0, 2, 5, 9]), np.array([0, 3, 5, 7, 9])
    start, end = np.r_[a[:-1], b[:-1]], np.r_[a[1:], b[1:]]
    group = alignment.coalesced(start, end, np.repeat([0, 1], [3, 4]))
    assert group.tolist() == [0, 0, 1, 0, 0, 1, 1]
    i, j = alignment.overlapping(a[:-1], a[1:], b[:-1], b[1:])
    assert list(zip(i.tolist(), j.tolist())) == [(0, 0), (1, 0), (1, 1), (2, 2), (2, 3)]
