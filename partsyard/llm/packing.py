"""Packing tokenised documents into fixed-length training sequences.

Shortest-pack-first over the length histogram: lengths are placed longest
first, each into the pack that is shortest so far, and packs with the same
filling are handled as one counted group.  The histogram has at most one row
per length up to the sequence length, whatever the corpus size, so the plan is
made on Spark's driver; documents then find their place by their rank among
the pieces of the same length, in a join.
"""

from __future__ import annotations

import heapq
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partsyard.llm.words import text_slices
from partsyard.session import materialize
from partsyard.sources.tables import read_table

SEQUENCE_TOKENS = 4096
END_TOKEN = 2
# Words whose ids a Python worker remembers; later ones are encoded whenever they come up.
REMEMBERED_WORDS = 350_000

_PIECES = "doc_id long, start long, length int, doc_tokens long, ids binary, task int, nth long"


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """Path of a tokenizer file in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """Token ids of texts, word by word, with the ids of known words remembered."""

    def __init__(self, model: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(model)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[bytes, bytes] = {}

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """Little-endian unsigned 32-bit ids of each text."""
        known = self.known
        split = [(text or "").encode().lower().replace(b"\n", b" ").split(b" ") for text in texts]
        new = list(set().union(*(set(words).difference(known) for words in split)))
        keep = len(known) < REMEMBERED_WORDS
        for word, found in zip(new, self.tokenizer.encode_batch_fast([w.decode() for w in new], add_special_tokens=False)):
            known[word] = array("I", found.ids).tobytes()
        for words in split:
            yield b"".join(map(known.__getitem__, words))
        if not keep:
            for word in new:
                del known[word]


@lru_cache(maxsize=1)
def word_encoder(model: str) -> WordEncoder:
    """The encoder of this Python process, so that later tasks know the words of earlier ones."""
    return WordEncoder(model)


def token_pieces(
    docs: DataFrame, tokenizer: str, max_length: int = SEQUENCE_TOKENS, end_token: int = END_TOKEN
) -> DataFrame:
    """Token ids of every text, cut into pieces of at most ``max_length`` ids.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  A null
    text counts as empty.  Each text is followed by ``end_token``, so no
    document is without a piece; repeated rows give repeated pieces.  ``ids``
    holds little-endian unsigned 32-bit ids.  ``task`` and ``nth`` number the
    pieces of one length within a task, for :func:`pack`: they are only fixed
    once the result is written, so write it before use.

    The tokenizer must ignore case and treat spaces and line breaks as
    boundaries that leave no ids, as lower-case word-end vocabularies do.
    """
    with open(tokenizer, encoding="utf-8") as f:
        model = f.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(model)
        end = np.uint32(end_token).tobytes()
        task = TaskContext.get().partitionId()
        placed = np.zeros(max_length + 1, dtype=np.int64)
        width = 4 * max_length
        for batch in batches:
            for first, last, _, _ in text_slices(batch["text"]):
                rows: list[tuple] = []
                texts = batch["text"][first:last].to_pylist()
                for doc_id, ids in zip(batch["doc_id"][first:last].to_pylist(), encoder.encode(texts)):
                    ids += end
                    for at in range(0, len(ids), width):
                        piece = ids[at : at + width]
                        length = len(piece) // 4
                        rows.append((doc_id, at // 4, length, len(ids) // 4, piece, task, int(placed[length])))
                        placed[length] += 1
                yield _batch(rows)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encode, _PIECES)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.int32(), pa.int64())
    names = ("doc_id", "start", "length", "doc_tokens", "ids", "task", "nth")
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def plan_packs(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go.

    Returns slots (length, first rank, end rank, first sequence, offset,
    each): of the pieces of ``length``, those ranked from the first to before
    the end rank fill consecutive sequences, ``each`` to a sequence, from
    ``offset`` on.
    """
    slots = []
    open_packs: list[tuple[int, int, int]] = []  # (-room, first sequence, number of sequences)
    sequences = 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            if not open_packs or -open_packs[0][0] < length:
                # as many packs as hold the rest when each takes all it can
                opened = -(-left // (capacity // length))
                heapq.heappush(open_packs, (-capacity, sequences, opened))
                sequences += opened
            room, first, packs = heapq.heappop(open_packs)
            room = -room
            next_room = -open_packs[0][0] if open_packs else 0
            # until the pack is no longer the shortest, or can take no more
            each = min(room // length, max(1, -(-(room - next_room) // length)), max(1, left // packs))
            used = min(packs, -(-left // each))
            placed = min(left, used * each)
            full, rest = divmod(placed, each)
            slots.append((length, rank, rank + placed, first, capacity - room, each))
            for start, count, taken in ((first, full, each), (first + full, 1 if rest else 0, rest), (first + used, packs - used, 0)):
                if count and room - taken * length:
                    heapq.heappush(open_packs, (taken * length - room, start, count))
            rank, left = rank + placed, left - placed
    return slots


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to every piece.

    ``pieces`` is a written result of :func:`token_pieces`; it may lack some
    of its columns or have others, but keeps ``length``, ``task`` and
    ``nth``.  Offsets in a sequence have no gaps.
    """
    spark = pieces.sparkSession
    counts = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = spark.createDataFrame(
        plan_packs(histogram, capacity),
        "length int, rank_from long, rank_to long, first_sequence long, first_offset int, each int",
    )
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    ranked = pieces.join(bases, ["length", "task"]).withColumn("rank", F.col("base") + F.col("nth"))
    # The slots are bounded by the number of lengths, not by the corpus.
    placed = ranked.join(F.broadcast(slots), "length").where("rank >= rank_from and rank < rank_to")
    step = F.col("rank") - F.col("rank_from")
    return placed.select(
        *[pieces[c] if c not in ("length", "task") else F.col(c) for c in pieces.columns],
        (F.col("first_sequence") + F.floor(step / F.col("each"))).cast("long").alias("sequence_id"),
        (F.col("first_offset") + step % F.col("each") * F.col("length")).cast("long").alias("offset"),
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document packed into sequences of 4096 tokens: one row per piece, with a checksum of its ids."""
    pieces = token_pieces(read_table(spark, folder, "documents"), tokenizer_file())
    narrow = materialize(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "token-pieces")
    return pack(narrow).select(
        "doc_id", "start", F.col("length").cast("long").alias("length"), "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )
