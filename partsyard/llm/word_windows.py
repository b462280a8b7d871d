"""Removing passages that other texts, or the same text, repeat word for word.

Suffixes of the corpus are split by the word sequences they pass through into
groups that fit into memory, longer sequences where a group is too large.  The
suffixes of a group form one subtree of the corpus' suffix tree, and its
internal nodes at a depth of at least the window's length are the repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partsyard.llm.repetition import covered, longest_repeats
from partsyard.llm.shared_windows import Alphabet, repeated_ranges
from partsyard.llm.words import mix, split_words, text_slices
from partsyard.sources.tables import read_table

WINDOW_WORDS = 35


def _word_symbols(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(data, offsets)
    return words.hash, words.first


def deep_nodes(runs: list[np.ndarray], width: int) -> list[np.ndarray]:
    """For each run of words, which of its windows lie below an internal node of depth ``width`` or more.

    A mark that occurs once ends every run, so that no window reaches past it.
    """
    ends = mix(np.arange(1, len(runs) + 1, dtype=np.uint64) << np.uint64(32))
    depth = longest_repeats(np.concatenate([x for run, end in zip(runs, ends) for x in (run, [end])]))
    starts = np.r_[0, np.cumsum([len(r) + 1 for r in runs])]
    return [depth[s : s + len(r) - width + 1] >= width for s, r in zip(starts, runs)]


def keyed(docs: DataFrame) -> DataFrame:
    """``doc_id, id, text_key, text`` with null texts empty: keys that tell rows apart even where ids repeat or are null."""
    text = F.coalesce("text", F.lit("")).alias("text")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text).select(
        "doc_id", F.coalesce("doc_id", F.lit(-1)).alias("id"), F.xxhash64("text").alias("text_key"), "text"
    )


def with_ranges(rows: DataFrame, ranges: DataFrame) -> DataFrame:
    """Each row of ``keyed`` with its different ``ranges`` (null if it has none).

    Repeated rows bring the same ranges, which are listed once.
    """
    listed = ranges.groupBy("id", "text_key").agg(F.collect_set(F.struct("start", "end")).alias("ranges"))
    return rows.join(listed.hint("merge"), ["id", "text_key"], "left").select("doc_id", "text", "ranges")


def marked(ranges: pa.Scalar, n: int) -> np.ndarray:
    """Which of n symbols the listed ranges cover."""
    if not ranges.is_valid:
        return np.zeros(n, dtype=bool)
    start, end = (x.to_numpy().astype(np.int64) for x in ranges.values.flatten())
    return covered(start, end - start, n)


def without_repeated_windows(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id, n_words, n_removed`` and ``kept_text`` for every row of ``docs``.

    A word goes if a window of ``window`` words over it also starts anywhere
    else in the corpus.  The remaining words are joined by single spaces; a
    null text has none.  Repeated rows repeat each other's passages.
    """
    rows = keyed(docs)
    alphabet = Alphabet(_word_symbols, lambda words: words, window, min(8, window), deep_nodes)
    fields = "doc_id long, n_words long, n_removed long, kept_text string"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_slices(batch["text"]):
                words = split_words(data, offsets)
                total, removed, texts = np.diff(words.first), [], []
                for i in range(end - row):
                    split = data[offsets[i] : offsets[i + 1]].tobytes().split()
                    gone = marked(batch["ranges"][row + i], int(total[i]))
                    removed.append(int(gone.sum()))
                    texts.append(b" ".join(split if not removed[-1] else [w for w, g in zip(split, gone) if not g]))
                columns = [batch["doc_id"][row:end], pa.array(total), pa.array(removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "kept_text"])

    return with_ranges(rows, repeated_ranges(rows, alphabet)).mapInArrow(cut, fields)


def repeated_windows_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without its repeated 35-word windows: words before, words removed and a digest of the rest."""
    kept = without_repeated_windows(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
