"""Which fixed-length windows of a corpus occur more than once: the part that is
common to removing repeated word windows and repeated byte strings.

A text is a row of symbols (words or bytes).  Every window of ``width``
symbols has an anchor, the least of its short runs by hash.  Equal windows have
the same anchor at the same place, so windows are compared only within the
groups of equal anchors, and an anchor that occurs once settles its windows at
once.  Consecutive windows with one anchor form a span; spans with equal
content repeat entirely and are counted, not compared.  Texts are only read
again for spans that are unique as a whole but share their anchor.

A group with very many different spans is split: the windows' range of places
is halved, which makes the part common to all windows of a half longer, and
that longer part is the new key.  So groups end up fitting into memory with no
window left out; inside them the caller's ``find`` decides.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partsyard.llm.words import mix, span_hashes, text_slices
from partsyard.session import materialize

# About the bytes of symbols compared in one call, and the most spans one group may bring to it.
BATCH_BYTES = 512 << 10
GROUP_SPANS = 1_000
HOT_SHARE = 5_000
_PLACE_BITS = np.uint64(28)
_ROW = "id long, text_key long"


@dataclass(frozen=True)
class Alphabet:
    """What a text's symbols are: ``symbols(data, offsets)`` gives them and each text's first; ``values`` what to hash."""

    symbols: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
    values: Callable[[np.ndarray], np.ndarray]
    width: int
    anchor: int  # symbols in an anchor
    find: Callable[[list[np.ndarray], int], list[np.ndarray]]  # which windows of the given runs occur twice


def spans_of(values: np.ndarray, first: np.ndarray, width: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Anchor place, first and last window start of every span, and the anchors' hashes."""
    n = len(values)
    if n < width:
        return (np.zeros(0, dtype=np.int64),) * 3 + (np.zeros(0, dtype=np.uint64),)
    places = np.arange(n - anchor + 1)
    grams = span_hashes(values, places, places + anchor)
    least = (grams >> _PLACE_BITS << _PLACE_BITS) | places.astype(np.uint64)
    reach, full = 1, width - anchor + 1
    while reach < full:
        step = min(reach, full - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    at = (least & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
    inside = np.zeros(len(at) + 1, dtype=np.int64)
    long_ = np.diff(first) >= width
    np.add.at(inside, first[:-1][long_], 1)
    np.add.at(inside, first[1:][long_] - width + 1, -1)
    valid = np.cumsum(inside)[:-1] > 0
    new = valid.copy()
    new[1:] &= ~valid[:-1] | (at[1:] != at[:-1])
    new[first[:-1][long_]] = True
    starts = np.flatnonzero(new)
    last = valid.copy()
    last[:-1] &= ~valid[1:] | new[1:]
    return at[starts], starts, np.flatnonzero(last), grams[at[starts]]


def _columns(names: str) -> list[str]:
    return [x.split()[0] for x in names.split(", ")]


def join_counted(rows: DataFrame, counts: DataFrame, keys: list[str]) -> DataFrame:
    """The rows whose keys are in ``counts``, which has each key once with its number of rows ``n``, and is written.

    Keys that hold more than one in HOT_SHARE of the counted rows are
    broadcast, so that no task gets all rows of one; there are fewer than
    HOT_SHARE of them at any size.
    """
    limit = (counts.agg(F.sum("n")).first()[0] or 0) / HOT_SHARE
    hot = F.broadcast(counts.where(F.col("n") > limit).select(*keys))
    others = rows.join(hot, keys, "left_anti").join(counts.where(F.col("n") <= limit).select(*keys), keys)
    return rows.join(hot, keys).unionByName(others)


def repeated_ranges(docs: DataFrame, alphabet: Alphabet) -> DataFrame:
    """``id, text_key, start, end``: symbol ranges covered by windows that also start elsewhere.

    ``docs`` has ``id, text_key, text``; rows equal in both keys are taken to
    have one text.  Ranges may overlap.
    """
    width = alphabet.width
    found_row = f"{_ROW}, place int, first int, last int, anchor long, span long"

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, _, data, offsets in text_slices(batch["text"]):
                symbols, begin = alphabet.symbols(data, offsets)
                values = alphabet.values(symbols)
                at, first, last, anchors = spans_of(values, begin, width, alphabet.anchor)
                doc = np.searchsorted(begin, first, side="right") - 1
                base = begin[doc]
                shape = ((at - first) << 20 ^ (last - first)).astype(np.uint64)
                spans = mix(span_hashes(values, first, last + width) ^ mix(shape))
                keys = [batch[c].take(pa.array(doc + row)) for c in ("id", "text_key")]
                places = [pa.array((x - base).astype(np.int32)) for x in (at, first, last)]
                yield pa.RecordBatch.from_arrays(
                    [*keys, *places, pa.array(anchors.view(np.int64)), pa.array(spans.view(np.int64))], _columns(found_row)
                )

    spans = materialize(docs.select("id", "text_key", "text").mapInArrow(locate, found_row), "window-spans")
    often = materialize(spans.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1"), "shared-anchors")
    shared = materialize(join_counted(spans, often, ["anchor"]), "shared-spans")
    kinds = shared.groupBy("anchor", "span").agg(
        F.count("*").alias("n"), F.min(F.struct("id", "text_key", "place", "first", "last")).alias("one")
    )
    kinds = materialize(kinds, "span-kinds")
    whole = join_counted(shared, kinds.where("n > 1"), ["anchor", "span"]).select(
        "id", "text_key", F.col("first").alias("start"), (F.col("last") + width).alias("end")
    )
    open_ = kinds.groupBy("anchor").agg(F.count("*").alias("n"), F.min("n").alias("least")).where("n > 1 and least = 1")
    ask = join_counted(kinds, materialize(open_, "open-anchors"), ["anchor"]).select("one.*", "anchor", (F.col("n") > 1).alias("known"))
    runs = materialize(_read_runs(docs, ask, alphabet), "window-runs")
    parts = []
    while True:
        sizes = runs.groupBy("group").agg(F.count("*").alias("n"))
        large = sizes.where(F.col("n") > GROUP_SPANS).select("group")
        fits = runs.join(large, "group", "left_anti")
        parts.append(_compare(fits, alphabet))
        if large.isEmpty():
            break
        halves = materialize(_halve(runs.join(large, "group", "left_semi"), alphabet), "window-halves")
        same = halves.groupBy("group", "span").agg(F.count("*").alias("n"), F.min(F.struct("id", "text_key", "place")).alias("one"))
        met = materialize(halves.join(same, ["group", "span"]), "window-runs")
        parts.append(
            met.where("n > 1 and not known").select(
                "id", "text_key", (F.col("place") - F.col("high")).alias("start"), (F.col("place") - F.col("low") + width).alias("end")
            )
        )
        runs = met.where(F.struct("id", "text_key", "place") == F.col("one")).withColumn("known", F.expr("known or n > 1"))
        runs = runs.drop("span", "n", "one")
    for part in parts:
        whole = whole.unionByName(part)
    return whole


# A run holds the symbols of windows that start ``low`` to ``high`` symbols
# before the anchor; its group stands for the places from_ to to_.
_RUN = f"{_ROW}, place int, group long, known boolean, low int, high int, from_ int, to_ int, content binary"


def _read_runs(docs: DataFrame, ask: DataFrame, alphabet: Alphabet) -> DataFrame:
    """The content of the asked spans, read from their texts."""
    width = alphabet.width
    per_text = ask.groupBy("id", "text_key").agg(F.collect_list(F.struct("place", "first", "last", "anchor", "known")).alias("ask"))
    rows = docs.select("id", "text_key", "text").join(per_text.hint("merge"), ["id", "text_key"]).dropDuplicates(["id", "text_key"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_slices(batch["text"]):
                symbols, begin = alphabet.symbols(data, offsets)
                asked = batch["ask"][row:end]
                text = np.repeat(np.arange(end - row), np.diff(asked.offsets.to_numpy()))
                place, first, last, anchor, known = asked.flatten().flatten()
                at, a, z = (x.to_numpy().astype(np.int64) for x in (place, first, last))
                base = begin[text]
                content = [symbols[s:e].tobytes() for s, e in zip(base + a, base + z + width)]
                keys = [batch[c].take(pa.array(text + row)) for c in ("id", "text_key")]
                bounds = [pa.array(x.astype(np.int32)) for x in (at - z, at - a, at * 0, at * 0 + width - alphabet.anchor)]
                yield pa.RecordBatch.from_arrays([*keys, place, anchor, known, *bounds, pa.array(content, pa.binary())], _columns(_RUN))

    return rows.select("id", "text_key", "text", "ask").mapInArrow(read, _RUN)


def _halve(runs: DataFrame, alphabet: Alphabet) -> DataFrame:
    """Each run as its windows in the nearer and the farther half of the group's places, with the longer common part as key."""
    width = alphabet.width

    def halve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                symbols = np.frombuffer(r["content"], dtype=_kind(alphabet))
                values = alphabet.values(symbols)
                middle = (r["from_"] + r["to_"]) // 2
                for near, far in ((r["from_"], middle), (middle + 1, r["to_"])):
                    low, high = max(near, r["low"]), min(far, r["high"])
                    if low > high:
                        continue
                    part = symbols[r["high"] - high : r["high"] - low + width]
                    both = np.array([[r["high"] - near, r["high"] - far + width], [r["high"] - high, r["high"] - low + width]])
                    common, span = span_hashes(values, both[:, 0], both[:, 1])
                    key = mix(np.array([common, span], dtype=np.uint64) ^ mix(np.array([near * 4096 + far + 1, low * 4096 + high + 1], dtype=np.uint64)))
                    group, span = (key ^ np.array([r["group"], 0]).view(np.uint64)).view(np.int64)
                    new = {"group": int(group), "low": low, "high": high, "from_": near, "to_": far, "content": part.tobytes()}
                    rows.append(r | new | {"span": int(span)})
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([*batch.schema, ("span", pa.int64())]))

    return runs.select(*_columns(_RUN)).mapInArrow(halve, f"{_RUN}, span long")


def _kind(alphabet: Alphabet) -> np.dtype:
    return alphabet.symbols(np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64))[0].dtype


def _compare(runs: DataFrame, alphabet: Alphabet) -> DataFrame:
    """Ranges of the runs' windows that occur in another run too; whole groups come together."""
    width, kind = alphabet.width, _kind(alphabet)
    size = runs.agg(F.sum(F.octet_length("content"))).first()[0] or 0
    batches = 1 + size // BATCH_BYTES

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        contents = [np.frombuffer(c.as_buffer(), dtype=kind) for c in table["content"]]
        known = table["known"].to_numpy()
        place, high = table["place"].to_numpy(), table["high"].to_numpy()
        row, start, end = [], [], []
        for i, hit in enumerate(alphabet.find(contents, width)):
            if known[i] or not hit.any():
                continue
            edges = np.flatnonzero(np.diff(np.r_[False, hit, False].astype(np.int8)))
            row += [i] * (len(edges) // 2)
            start += (place[i] - high[i] + edges[::2]).tolist()
            end += (place[i] - high[i] + edges[1::2] - 1 + width).tolist()
        picked = table.select(["id", "text_key"]).take(pa.array(row, pa.int64()))
        return picked.append_column("start", pa.array(start, pa.int32())).append_column("end", pa.array(end, pa.int32()))

    dealt = runs.withColumn("batch", F.pmod(F.xxhash64("group"), F.lit(batches)))
    return dealt.groupBy("batch").applyInArrow(compare, f"{_ROW}, start int, end int")
