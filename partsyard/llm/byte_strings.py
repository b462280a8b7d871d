"""Removing byte strings that occur more than once in a corpus, by suffix arrays.

Candidate stretches of text are gathered into groups that fit into memory and
their suffixes sorted in two stages: only suffixes smaller than their
successors are sorted directly, and the others follow by scanning the buckets
of first bytes in order.  Neighbours in the sorted order with a common prefix
of the asked length are the repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partsyard.llm.shared_windows import Alphabet, repeated_ranges
from partsyard.llm.word_windows import keyed, marked, with_ranges
from partsyard.llm.words import byte_values, span_hashes, text_slices
from partsyard.sources.tables import read_table

STRING_BYTES = 400
ANCHOR_BYTES = 32
_SEPARATOR = b"\xff"  # occurs in no UTF-8 text


def suffix_order(text: np.ndarray, depth: int, wanted: np.ndarray | None = None) -> np.ndarray:
    """Suffixes of ``text`` in ascending order; those that share their first ``depth`` bytes stand together.

    With ``wanted``, other suffixes may be missing.
    """
    n = len(text)
    # a suffix is smaller than its successor if the next different byte is larger; the last one is not
    change = np.flatnonzero(text[1:] != text[:-1])
    smaller = np.zeros(n, dtype=bool)
    if len(change):
        following = np.searchsorted(change, np.arange(change[-1] + 1))
        smaller[: change[-1] + 1] = (text[change + 1] > text[change])[following]
    places = np.flatnonzero(smaller)
    if wanted is not None:
        # a suffix follows from the next one that is sorted directly
        needed = np.unique(np.searchsorted(places, np.flatnonzero(wanted)))
        places = places[needed[needed < len(places)]]
    raw = text.tobytes()
    direct = np.array(sorted(places.tolist(), key=lambda i: raw[i : i + depth]), dtype=np.int64)
    direct_end = np.cumsum(np.bincount(text[direct], minlength=256))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    induced[text[-1]].append(np.array([n - 1]))
    order = []
    for byte in range(256):
        # suffixes within a run of this byte follow from the same bucket, one byte further left each turn
        wave = np.concatenate(induced[byte]) if induced[byte] else np.zeros(0, dtype=np.int64)
        bucket = []
        while len(wave):
            bucket.append(wave)
            left = wave[wave > 0] - 1
            wave = left[(text[left] == byte) & ~smaller[left]]
        bucket.append(direct[direct_end[byte - 1] if byte else 0 : direct_end[byte]])
        here = np.concatenate(bucket)
        order.append(here)
        left = here[here > 0] - 1
        left = left[~smaller[left] & (text[left] > byte)]
        if len(left):
            first = text[left]
            sort = np.argsort(first, kind="stable")
            left, first = left[sort], first[sort]
            cuts = np.flatnonzero(np.diff(first)) + 1
            for part in np.split(left, cuts):
                induced[text[part[0]]].append(part)
    return np.concatenate(order)


def repeated_starts(runs: list[np.ndarray], width: int) -> list[np.ndarray]:
    """For each run of bytes, which of its strings of ``width`` bytes start anywhere else in the runs."""
    text = np.frombuffer(_SEPARATOR.join(r.tobytes() for r in runs), dtype=np.uint8)
    lengths = np.array([len(r) for r in runs])
    starts = np.r_[0, np.cumsum(lengths + 1)[:-1]]
    whole = np.zeros(len(text) + 1, dtype=np.int64)
    np.add.at(whole, starts, 1)
    np.add.at(whole, starts + lengths - width + 1, -1)
    whole = np.cumsum(whole)[:-1] > 0
    order = suffix_order(text, width, whole)
    order = order[whole[order]]
    prefix = span_hashes(byte_values(text), order, order + width)
    common = prefix[1:] == prefix[:-1]
    hit = np.zeros(len(text), dtype=bool)
    hit[order[1:][common]] = True
    hit[order[:-1][common]] = True
    return [hit[s : s + n - width + 1] for s, n in zip(starts, lengths)]


def without_repeated_strings(docs: DataFrame, length: int = STRING_BYTES) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans`` and the ``kept`` bytes for every row of ``docs``.

    A byte of the UTF-8 text goes if a string of ``length`` bytes over it also
    starts anywhere else in the corpus; ``n_spans`` counts the removed runs.
    A null text is empty.  Repeated rows repeat each other's strings.  A cut
    may fall inside a character, so ``kept`` is binary.
    """
    rows = keyed(docs)
    alphabet = Alphabet(lambda data, offsets: (data, offsets), byte_values, length, min(ANCHOR_BYTES, length), repeated_starts)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_slices(batch["text"]):
                removed, spans, kept = [], [], []
                for i in range(end - row):
                    text = data[offsets[i] : offsets[i + 1]]
                    gone = marked(batch["ranges"][row + i], len(text))
                    removed.append(int(gone.sum()))
                    spans.append(int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum()))
                    kept.append(text[~gone].tobytes())
                counts = [np.diff(offsets), removed, spans]
                columns = [batch["doc_id"][row:end], *(pa.array(c, pa.int64()) for c in counts), pa.array(kept, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    fields = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    return with_ranges(rows, repeated_ranges(rows, alphabet)).mapInArrow(cut, fields)


def repeated_strings_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without its repeated 400-byte strings: sizes, removed runs and a digest of the rest."""
    kept = without_repeated_strings(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
