"""Aligning the tokens that two tokenizers make of the same texts.

Both token sequences cover the same bytes.  All tokens are sorted by where
they start, and a group ends where the next start reaches the furthest end so
far; within a group, tokens that overlap are expanded into pairs.  Pairs that
end on the same byte are links, and links are counted over the whole corpus to
tell which ids usually stand for each other.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partsyard.llm.packing import tokenizer_file
from partsyard.llm.words import text_slices
from partsyard.session import materialize
from partsyard.sources.tables import read_table

# Stretches of text whose alignment a Python worker remembers; later ones are aligned whenever they come up.
REMEMBERED_STRETCHES = 250_000
# Neither tokenizer makes a token that goes past the start of a single space before a character that is no white space.
_CUT = re.compile(r"(?<=[^ ]) (?=\S)")
_FIELDS = "row long, doc_id long, n_a long, n_b long, n_links long, groups string, links array<struct<a_id int, b_id int, n int>>"


def coalesced(start: np.ndarray, end: np.ndarray, side: np.ndarray) -> np.ndarray:
    """Group number of each token; groups end where a start reaches the furthest end before it."""
    order = np.lexsort((side, start))
    furthest = np.maximum.accumulate(end[order])
    group = np.empty(len(start), dtype=np.int64)
    group[order] = np.cumsum(np.r_[0, start[order][1:] >= furthest[:-1]][: len(start)])
    return group


def overlapping(a_start: np.ndarray, a_end: np.ndarray, b_start: np.ndarray, b_end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of A and B tokens that share a byte; both sides are in text order."""
    first = np.searchsorted(b_end, a_start, side="right")
    count = np.searchsorted(b_start, a_end, side="left") - first
    a = np.repeat(np.arange(len(a_start)), count)
    return a, np.arange(len(a)) + np.repeat(first - np.cumsum(count) + count, count)


class Aligner:
    """Aligned tokens of texts; those of known stretches are remembered."""

    def __init__(self, byte_level: str, pieces: bytes) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(byte_level)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=pieces)
        # Byte-level vocabularies write each byte as one printable character:
        # printable bytes as themselves, the others as 256, 257, ... in order.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in plain]
        byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
        names = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size())]
        self.a_bytes = [bytes(byte_of[c] for c in name) if set(name) <= set(byte_of) else name.encode() for name in names]
        self.b_bytes = [
            bytes([int(self.b.id_to_piece(i)[1:-1], 16)]) if self.b.is_byte(i) else self.b.id_to_piece(i).replace("▁", " ").encode()
            for i in range(self.b.get_piece_size())
        ]
        self.a_length = np.array([len(x) for x in self.a_bytes], dtype=np.int64)
        self.b_length = np.array([len(x) for x in self.b_bytes], dtype=np.int64)
        # how an id is written where more of its side follow in the group, and where it is the last
        self.a_text = np.array([f"{i}{mark}" for i in range(len(names)) for mark in ",|"], dtype=object)
        self.b_text = np.array([f"{i}{mark}" for i in range(len(self.b_bytes)) for mark in ",;"], dtype=object)
        self.known: dict[str, tuple[int, int, str, bytes] | None] = {}

    def stretches(self, texts: list[str]) -> Iterator[tuple[str, tuple[int, int, str, bytes] | None]]:
        """Each text with its numbers of tokens, groups and linked id pairs; None if the tokens don't give back its bytes."""
        a_ids = [found.ids for found in self.a.encode_batch_fast([" " + t for t in texts], add_special_tokens=False)]
        b_ids = self.b.encode(texts, num_threads=1)
        whole = []
        for text, a, b in zip(texts, a_ids, b_ids):
            raw = b" " + text.encode()
            same = b"".join(map(self.a_bytes.__getitem__, a)) == raw == b"".join(map(self.b_bytes.__getitem__, b))
            whole.append(same)
            if not same:
                yield text, None
        texts, a_ids, b_ids = ([x for x, same in zip(column, whole) if same] for column in (texts, a_ids, b_ids))
        if not texts:
            return
        n_a, n_b = (np.array([len(ids) for ids in side], dtype=np.int64) for side in (a_ids, b_ids))
        a, b = (np.fromiter(chain.from_iterable(side), np.int64) for side in (a_ids, b_ids))
        a_end, b_end = np.cumsum(self.a_length[a]), np.cumsum(self.b_length[b])
        a_start, b_start = a_end - self.a_length[a], b_end - self.b_length[b]
        side = np.repeat([0, 1], [len(a), len(b)])
        group = coalesced(np.r_[a_start, b_start], np.r_[a_end, b_end], side)
        # tokens as they are written: group by group, first A's, then B's
        order = np.lexsort((side, group))
        block = (2 * group + side)[order]
        last = np.r_[block[1:] != block[:-1], True].astype(np.int64)
        written = np.empty(len(order), dtype=object)
        from_a = order < len(a)
        written[from_a] = self.a_text[2 * a[order[from_a]] + last[from_a]]
        written[~from_a] = self.b_text[2 * b[order[~from_a] - len(a)] + last[~from_a]]
        i, j = overlapping(a_start, a_end, b_start, b_end)
        linked = a_end[i] == b_end[j]
        i, j = i[linked], j[linked]
        pairs = np.stack([a[i], b[j]], axis=1).astype(np.int32)
        token_to, link_to = np.cumsum(n_a + n_b).tolist(), np.searchsorted(i, np.cumsum(n_a)).tolist()
        written = written.tolist()
        token, link = 0, 0
        for text, x, y, token_end, link_end in zip(texts, n_a.tolist(), n_b.tolist(), token_to, link_to):
            yield text, (x, y, "".join(written[token:token_end]), pairs[link:link_end].tobytes())
            token, link = token_end, link_end

    def align(self, texts: list[str | None]) -> Iterator[tuple[int, int, str, bytes]]:
        """Numbers of A and B tokens, groups as text and linked id pairs of each text."""
        known = self.known
        split = [_CUT.split(text) if text else [] for text in texts]
        new = list(set(chain.from_iterable(split)).difference(known))
        keep = len(known) < REMEMBERED_STRETCHES
        known.update(self.stretches(new))
        for parts in split:
            found = list(map(known.__getitem__, parts))
            if not found or None in found:
                yield 0, 0, "", b""
                continue
            n_a, n_b, groups, links = zip(*found)
            yield sum(n_a), sum(n_b), "".join(groups)[:-1], b"".join(links)
        if not keep:
            for text in new:
                del known[text]


@lru_cache(maxsize=1)
def _aligner(byte_level: str, pieces: bytes) -> Aligner:
    return Aligner(byte_level, pieces)


def _counted(links: list[bytes]) -> pa.Array:
    """Each text's different id pairs with how often it links them."""
    pairs = np.frombuffer(b"".join(links), dtype=np.int32).reshape(-1, 2).astype(np.int64)
    text = np.repeat(np.arange(len(links)), [len(x) // 8 for x in links])
    order = np.lexsort((pairs[:, 0] << 32 | pairs[:, 1], text))
    text, pairs = text[order], pairs[order]
    new = np.flatnonzero(np.r_[True, (text[1:] != text[:-1]) | (pairs[1:] != pairs[:-1]).any(axis=1)][: len(text)])
    fields = [pairs[new, 0], pairs[new, 1], np.diff(np.r_[new, len(text)])]
    flat = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in fields], ["a_id", "b_id", "n"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(text[new], np.arange(len(links) + 1)).astype(np.int32)), flat)


def aligned_tokens(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """Aligned tokens of every text: one row per row of ``docs``, which has ``doc_id`` and ``text``.

    Tokenizer A is byte-level and encodes a space and the text; tokenizer B
    works on pieces and adds that space itself.  Strings of special tokens
    are plain text.  Texts that are null or empty, or that one side does not
    give back byte for byte, have no tokens.  Returns

    * ``n_a``, ``n_b``, ``n_links``: numbers of tokens and links; each group ends in one link;
    * ``groups``: the ids of each group as ``a1,a2|b1``, groups parted by ``;``;
    * ``links``: the different linked id pairs, each with its number ``n``;
    * ``row``: a number for each row, fixed once the result is written.
    """
    with open(byte_level_file, encoding="utf-8") as a, open(piece_file, "rb") as b:
        models = a.read(), b.read()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*models)
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for first, last, _, _ in text_slices(batch["text"]):
                n_a, n_b, groups, links = zip(*aligner.align(batch["text"][first:last].to_pylist()))
                counts = [pa.array(x, pa.int64()) for x in (range(row, row + last - first), n_a, n_b, [len(x) // 8 for x in links])]
                columns = [counts[0], batch["doc_id"][first:last], *counts[1:], pa.array(groups, pa.string()), _counted(links)]
                yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "n_a", "n_b", "n_links", "groups", "links"])
                row += last - first

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(align, _FIELDS)


def linked_ids(aligned: DataFrame) -> DataFrame:
    """``a_id, b_id, links, best``: links of each id pair in the corpus, and whether no A id has more with this B id.

    Of two tokens that end together, one ends in the other.  So there are at
    most as many pairs as the entries of both vocabularies have endings: some
    hundred thousand, whatever the size of the corpus.
    """
    counts = aligned.select(F.inline("links")).groupBy("a_id", "b_id").agg(F.sum("n").alias("links"))
    highest = F.max("links").over(Window.partitionBy("b_id"))
    return counts.withColumn("best", F.col("links") == highest)


def token_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """How two tokenizers' tokens align in every document, and how usual its linked id pairs are in the corpus.

    ``n_best`` counts a document's links to the A id that its B id is linked
    with most often; ``count_sum`` adds up the corpus' links of each link's id pair.
    """
    aligned = aligned_tokens(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    rows = materialize(aligned.select("row", "doc_id", "n_a", "n_b", "n_links", digest, "links"), "aligned-tokens")
    # Broadcast: bounded by the vocabularies, see linked_ids.
    pairs = F.broadcast(materialize(linked_ids(rows), "linked-ids"))
    # A document's links are read in one task and summed there, so only one row of each is shuffled.
    keys = ["row", "doc_id", "n_a", "n_b", "n_links", "groups_sha256"]
    joined = rows.select(*keys, F.inline_outer("links")).join(pairs, ["a_id", "b_id"], "left")
    summed = joined.groupBy(*keys).agg(
        F.coalesce(F.sum(F.when(F.col("best"), F.col("n"))), F.lit(0)).alias("n_best"),
        F.coalesce(F.sum(F.col("n") * F.col("links")), F.lit(0)).alias("count_sum"),
    )
    return summed.select("doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", "groups_sha256")
