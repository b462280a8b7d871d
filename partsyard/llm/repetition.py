"""Quality rules on repetition inside a text, from a suffix array over its words.

Neighbours in the suffix array share the longest prefixes, so the
longest-common-prefix intervals give every maximal repeated run of words.
The union of these runs and the longest of them are held against limits.
Texts are independent of each other: no shuffle, and any number of equal or
odd texts costs the same per byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partsyard.llm.words import mix, range_hashes, split_words, text_slices
from partsyard.sources.tables import read_table

MIN_WORDS = 20
WINDOW_WORDS = 8
MAX_WINDOW_PERCENT = 30
# Runs of at least this many words count as repeats of the text.
REPEAT_WORDS = 6
MAX_COVERED = 0.3
# The longest run may hold this share of the words, and LONG_RUN words in any case.
MAX_LONGEST = 0.2
LONG_RUN = 60

_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", dtype=np.uint8))
_FIELDS = {
    "doc_id": pa.int64(), "n_words": pa.int64(), "word_chars": pa.int64(), "n_symbols": pa.int64(),
    "n_dup_lines": pa.int64(), "n_repeat_words": pa.int64(), "n_covered_words": pa.int64(), "longest_repeat": pa.int64(),
}


def longest_repeats(symbols: np.ndarray) -> np.ndarray:
    """For each position, the length of the longest run starting there that also starts elsewhere.

    Sorts the suffixes by doubling prefixes, and only those still tied; the
    ranks of every doubling then give the common prefixes of neighbours.
    """
    n = len(symbols)
    if n == 0:
        return np.zeros(0, dtype=np.int64)
    order = np.argsort(symbols, kind="stable")
    ordered = symbols[order]
    rank = np.empty(n + 1, dtype=np.int64)
    rank[n] = n
    heads = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
    sizes = np.diff(np.r_[heads, n])
    rank[order] = np.repeat(heads, sizes)
    tied = np.flatnonzero(np.repeat(sizes > 1, sizes))  # places in the order, whole groups
    levels, step = [rank.copy()], 1
    while len(tied):
        at = order[tied]
        key = rank[at] * (n + 1) + rank[np.minimum(at + step, n)]
        sort = np.argsort(key, kind="stable")
        at, key = at[sort], key[sort]
        order[tied] = at
        new = np.r_[True, key[1:] != key[:-1]]
        heads = np.flatnonzero(new)
        sizes = np.diff(np.r_[heads, len(tied)])
        rank[at] = np.repeat(tied[heads], sizes)
        tied = tied[np.repeat(sizes > 1, sizes)]
        levels.append(rank.copy())
        step *= 2
    left, right = order[:-1].copy(), order[1:].copy()
    common = np.zeros(n - 1, dtype=np.int64)
    live = np.flatnonzero(levels[0][left] == levels[0][right])
    for ranks in reversed(levels):
        step = 1 << (len(levels) - 1)
        levels.pop()
        a, b = left[live], right[live]
        same = live[(ranks[a] == ranks[b]) & (a < n) & (b < n)]
        common[same] += step
        left[same] = np.minimum(left[same] + step, n)
        right[same] = np.minimum(right[same] + step, n)
    out = np.zeros(n, dtype=np.int64)
    out[order[1:]] = common
    out[order[:-1]] = np.maximum(out[order[:-1]], common)
    return out


def covered(starts: np.ndarray, lengths: np.ndarray, n: int) -> np.ndarray:
    """Which of n places lie in one of the runs."""
    change = np.bincount(starts, minlength=n + 1) - np.bincount(starts + lengths, minlength=n + 1)
    return np.cumsum(change[:n]) > 0


def _measure(doc_ids: pa.Array, data: np.ndarray, offsets: np.ndarray) -> pa.RecordBatch:
    words = split_words(data, offsets)
    docs = len(offsets) - 1
    n_words = np.diff(words.first)
    solid = np.zeros(len(data) + 1, dtype=np.int64)
    in_word = covered(words.start, words.end - words.start, len(data))
    np.cumsum(in_word & ((data & 0xC0) != 0x80), out=solid[1:])
    symbols = np.r_[0, np.cumsum(_SYMBOLS[data])]
    # lines that hold a word, less the different ones among them
    breaks = np.union1d(np.flatnonzero(data == 10) + 1, offsets)
    starts, ends = breaks[:-1], breaks[1:]
    line_doc = np.searchsorted(offsets, starts, side="right") - 1
    holds = solid[ends] > solid[starts]
    starts, ends, line_doc = starts[holds], ends[holds], line_doc[holds]
    ends = ends - (data[ends - 1] == 10)
    own = mix(range_hashes(data, starts, ends) + line_doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, kept = np.unique(own, return_index=True)
    dup_lines = np.bincount(line_doc, minlength=docs) - np.bincount(line_doc[kept], minlength=docs)
    # a word of one text differs from the same word of another, so no run crosses texts
    runs = longest_repeats(mix(words.hash + words.doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))

    def words_in(least: int, length: int | None) -> np.ndarray:
        at = np.flatnonzero(runs >= least)
        hit = covered(at, runs[at] if length is None else np.full(len(at), length), len(runs))
        return np.bincount(words.doc[hit], minlength=docs)

    longest = np.zeros(docs, dtype=np.int64)
    filled = np.flatnonzero(n_words)
    if len(filled):
        longest[filled] = np.maximum.reduceat(runs, words.first[filled])
    columns = [
        doc_ids, n_words, solid[offsets[1:]] - solid[offsets[:-1]], symbols[offsets[1:]] - symbols[offsets[:-1]],
        dup_lines, words_in(WINDOW_WORDS, WINDOW_WORDS), words_in(REPEAT_WORDS, None), longest,
    ]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, _FIELDS.values())], list(_FIELDS))


def text_measures(docs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Counts and repeats of every text: one row per row of ``docs``.

    ``docs`` has ``doc_id`` and ``text``; a null or empty text has zero
    everywhere.  ``carry`` names other columns of ``docs`` to pass through, in
    a struct ``row``; with any, ``text`` passes too.  Adds the verdicts
    ``base_failed`` and ``kept``.
    """
    row = F.struct(*carry) if carry else F.lit(None).cast("int")
    passed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", row.alias("row"))
    kind = passed.schema["row"].dataType.simpleString()
    names = [*_FIELDS, "row", "text"] if carry else list(_FIELDS)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, offsets in text_slices(batch["text"]):
                out = _measure(batch["doc_id"][start:end], data, offsets).columns
                if carry:
                    out = [*out, batch["row"][start:end], batch["text"][start:end]]
                yield pa.RecordBatch.from_arrays(out, names)

    fields = ", ".join(f"{name} long" for name in _FIELDS) + (f", row {kind}, text string" if carry else "")
    measured = passed.mapInArrow(measure, fields)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_WINDOW_PERCENT * F.col("n_words"))
    repetitive = (F.col("n_covered_words") > MAX_COVERED * F.col("n_words")) | (
        F.col("longest_repeat") > F.greatest(F.lit(LONG_RUN), MAX_LONGEST * F.col("n_words"))
    )
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & ~repetitive)


def repetition_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Word, line and repetition counts of every document, and whether the quality rules keep it."""
    return text_measures(read_table(spark, folder, "documents"))
