"""Finding and collapsing periodic runs of words: passages that repeat the same words over and over.

A run with period ``q`` is at least ``2 * q`` words long, so each of its words
occurs at least twice in it.  Words that occur only once in a segment of a
text therefore split the segment, again and again until nothing more splits.
Ordinary text dissolves this way; what is left is scanned at every lag.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partsyard.llm.repetition import covered
from partsyard.llm.words import mix, powers, split_words, text_slices

MIN_WORDS = 12
# Rounds of splitting go on as long as each takes away one in this many of the remaining words.
SPLIT_GAIN = 64

_FIELDS = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed_text string"


def surviving_segments(words: np.ndarray, first: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the segments that can hold runs; ``first`` cuts ``words`` into texts.

    The rounds also end when they take away next to nothing: some texts lose
    one word a round, and the scan finds the same runs in a longer segment.
    """
    start, end = first[:-1], first[1:]
    while True:
        long_enough = end - start >= min_words
        start, end = start[long_enough], end[long_enough]
        size = end - start
        if not len(start):
            return start, end
        segment = np.repeat(np.arange(len(start)), size)
        at = np.arange(len(segment)) + np.repeat(start - np.cumsum(size) + size, size)
        own = mix(words[at] + segment.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        order = np.argsort(own, kind="stable")
        new = own[order][1:] != own[order][:-1]
        single = np.zeros(len(at), dtype=bool)
        single[order] = np.r_[True, new] & np.r_[new, True]
        settled = int(single.sum()) * SPLIT_GAIN < len(at)
        # maximal stretches of words that stay, within their segments
        stays = ~single
        edge = np.r_[True, segment[1:] != segment[:-1], True]
        begins = stays & (edge[:-1] | np.r_[True, single[:-1]])
        ends = stays & (edge[1:] | np.r_[single[1:], True])
        start, end = at[begins], at[ends] + 1
        if settled:
            long_enough = end - start >= min_words
            return start[long_enough], end[long_enough]


class _Hashes:
    """Hashes of any stretch of a segment, and how far two of its stretches agree."""

    BASE = 0x9E3779B97F4A7C15

    def __init__(self, words: np.ndarray) -> None:
        self.n = len(words)
        self.total = np.zeros(self.n + 1, dtype=np.uint64)
        np.cumsum(mix(words) * powers(self.BASE, self.n), out=self.total[1:])
        self.power = powers(self.BASE, self.n + 1)

    def same(self, i: np.ndarray, lag: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the stretches of ``length`` words at ``i`` and at ``i + lag`` are equal."""
        here = self.total[i + length] - self.total[i]
        there = self.total[i + lag + length] - self.total[i + lag]
        return here * self.power[lag] == there

    def reach(self, i: np.ndarray, lag: np.ndarray, step: int) -> np.ndarray:
        """How many words from ``i`` on (``step`` 1) or before ``i`` (-1) equal those ``lag`` later."""
        room = self.n - lag - i if step > 0 else i
        known = np.zeros_like(i)
        bit = 1 << max(int(room.max(initial=0)).bit_length() - 1, 0)
        while bit:
            longer = known + bit
            fits = np.flatnonzero(longer <= room)
            at = i[fits] + known[fits] if step > 0 else i[fits] - longer[fits]
            good = fits[self.same(at, lag[fits], np.full(len(fits), bit))]
            known[good] += bit
            bit >>= 1
        return known


def segment_runs(words: np.ndarray, min_words: int = MIN_WORDS) -> np.ndarray:
    """All runs of one segment: rows of start, length and period, by start and period.

    A run with period ``q`` equals itself ``q`` words later for at least ``q``
    words, and for ``min_words - q``.  At each lag the segment is looked at in
    blocks of half that length, one of which lies inside; blocks that agree
    are extended both ways.  That takes about ``n * log(n)`` comparisons for
    ``n`` words.  A multiple of a period gives the same stretch again, of
    which the smallest period is kept.
    """
    n = len(words)
    hashes = _Hashes(words)
    found = [np.zeros((0, 3), dtype=np.int64)]
    low = 1
    while low <= n // 2:
        lags = np.arange(low, min(2 * low, n // 2 + 1))
        block = (np.maximum(lags, min_words - lags) + 1) // 2
        count = np.maximum((n - lags) // block, 0)
        lag, size = np.repeat(lags, count), np.repeat(block, count)
        nth = np.arange(len(lag)) - np.repeat(np.cumsum(count) - count, count)
        agree = hashes.same(nth * size, lag, size)
        # neighbouring blocks that agree belong to one stretch
        leads = agree & ~(np.r_[False, agree[:-1]] & (nth > 0))
        lag, at = lag[leads], (nth * size)[leads]
        start = at - hashes.reach(at, lag, -1)
        length = at + hashes.reach(at, lag, 1) + lag - start
        whole = length >= np.maximum(min_words, 2 * lag)
        found.append(np.stack([start, length, lag], axis=1)[whole])
        low *= 2
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    smallest = np.r_[True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1)][: len(runs)]
    runs = runs[smallest]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _joined(data: np.ndarray, start: np.ndarray, end: np.ndarray, first: np.ndarray) -> pa.Array:
    """Texts of the given words joined by single spaces; ``first`` cuts the words into texts."""
    size = end - start + 1
    to = np.r_[0, np.cumsum(size)]
    taken = np.arange(to[-1]) + np.repeat(start - to[:-1], size)
    out = np.r_[data, np.uint8(32)][taken]
    out[to[1:] - 1] = 32
    filled = np.diff(first) > 0
    kept = np.ones(len(out), dtype=bool)
    kept[to[first[1:][filled]] - 1] = False
    offsets = to[first] - np.r_[0, np.cumsum(filled)]
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(out[kept])]
    return pa.LargeStringArray.from_buffers(len(first) - 1, buffers[1], buffers[2]).cast(pa.string())


def _collapse(doc_ids: pa.Array, data: np.ndarray, offsets: np.ndarray, min_words: int) -> pa.RecordBatch:
    words = split_words(data, offsets)
    found = [np.zeros((0, 3), dtype=np.int64)]
    for start, end in zip(*surviving_segments(words.hash, words.first, min_words)):
        found.append(segment_runs(words.hash[start:end], min_words) + np.array([start, 0, 0]))
    start, length, period = np.concatenate(found).T
    kept = ~covered(start + period, length - period, len(words.hash))
    first = np.r_[0, np.cumsum(kept)][words.first]
    text = np.searchsorted(words.first, start, side="right") - 1
    runs = pa.StructArray.from_arrays(
        [pa.array(x) for x in (start - words.first[text], length, period)], ["start", "length", "period"]
    )
    cuts = np.searchsorted(text, np.arange(len(offsets)))
    columns = [
        doc_ids, pa.array(np.diff(words.first)), pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), runs),
        _joined(data, words.start[kept], words.end[kept], first),
    ]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "runs", "collapsed_text"])


def without_periodic_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Periodic runs of every text, and the text with each run cut to its first period.

    One row per row of ``docs``, which has ``doc_id`` and ``text``.  ``runs``
    lists, by start and period, every stretch of at least ``min_words`` words
    and two periods that no neighbouring word extends; starts count words from
    0.  The other words are joined by single spaces.  Null texts and texts
    without words have no runs and an empty ``collapsed_text``.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_slices(batch["text"]):
                yield _collapse(batch["doc_id"][row:end], data, offsets, min_words)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(collapse, _FIELDS)


def run_report(docs: DataFrame) -> DataFrame:
    """Per text: its number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs, the first one with the smallest period counts as the longest.
    """
    ranked = F.transform(
        "runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("early"), (-r["period"]).alias("short"))
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = without_periodic_runs(docs).withColumn("longest", F.array_max(ranked))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.early")).alias("start"),
        "longest.length",
        (-F.col("longest.short")).alias("period"),
        F.expr("1000 * longest.length div -longest.short").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed_text", 256).alias("collapsed_sha256"),
    )
