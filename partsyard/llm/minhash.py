"""SuperMinHash signatures of shingle sets.

Every shingle visits all slots of the signature in an order of its own, one
slot a round, and offers its round number plus a random fraction; a slot keeps
its smallest offer.  An offer of a later round never beats one of an earlier
round, so a text stops once all its slots are filled, for most texts after a
round or two.  Two sets agree in a slot with the probability of their Jaccard
similarity, and since a round spreads a set's shingles over different slots,
the share of equal slots varies less than with independent hashes.
"""

from __future__ import annotations

import numpy as np

from partsyard.llm.words import gram_hashes, mix, split_words

SHINGLE_WORDS = 5
SLOTS = 128  # a power of two, so that odd strides visit every slot once
_SALT = np.uint64(0x632BE59BD9B4E019)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of texts, ascending within each text, and where each text's begin.

    Words are lower-cased in A-Z.  A text with fewer words than a shingle has
    its whole word sequence as its one shingle; a text without words has none.
    """
    words = split_words(data, offsets, lower=True)
    docs = len(offsets) - 1
    counts = np.diff(words.first)
    grams = gram_hashes(words.hash, size)
    within = words.doc[: len(grams)] == words.doc[size - 1 :] if len(grams) else np.zeros(0, dtype=bool)
    doc, hashes = words.doc[: len(grams)][within], grams[within]
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        whole = np.full(len(short), 17, dtype=np.uint64)
        for k in range(size - 1):
            has = counts[short] > k
            whole[has] = mix(whole[has] + words.hash[words.first[short[has]] + k]) * _SALT
        doc, hashes = np.r_[doc, short], np.r_[hashes, mix(whole)]
    order = np.lexsort((hashes, doc))
    doc, hashes = doc[order], hashes[order]
    keep = np.ones(len(doc), dtype=bool)
    keep[1:] = (doc[1:] != doc[:-1]) | (hashes[1:] != hashes[:-1])
    doc, hashes = doc[keep], hashes[keep]
    return hashes, np.searchsorted(doc, np.arange(docs + 1))


def signatures(hashes: np.ndarray, first: np.ndarray, slots: int = SLOTS) -> np.ndarray:
    """One row of ``slots`` numbers per set ``hashes[first[i]:first[i + 1]]``; all equal and largest for empty sets."""
    docs = len(first) - 1
    empty = np.uint64(0xFFFFFFFFFFFFFFFF)
    out = np.full(docs * slots, empty, dtype=np.uint64)
    doc = np.repeat(np.arange(docs), np.diff(first))
    own = mix(hashes ^ _SALT)
    start, stride = own & np.uint64(slots - 1), (own >> np.uint64(20)) | np.uint64(1)
    for turn in range(slots):
        salt = np.full(1, turn + 1, dtype=np.uint64) * _SALT
        slot = (start + np.uint64(turn) * stride) & np.uint64(slots - 1)
        offer = (np.uint64(turn) << np.uint64(56)) | (mix(hashes + salt) >> np.uint64(8))
        np.minimum.at(out, doc * slots + slot.astype(np.int64), offer)
        open_ = (out.reshape(docs, slots) == empty).any(axis=1)[doc]
        if not open_.any():
            break
        if not open_.all():
            doc, hashes, start, stride = doc[open_], hashes[open_], start[open_], stride[open_]
    return out.reshape(docs, slots)


def band_keys(signature: np.ndarray, rows: int) -> np.ndarray:
    """A hash of each run of ``rows`` slots, salted with the band's number."""
    docs, slots = signature.shape
    bands = slots // rows
    parts = signature[:, : bands * rows].reshape(docs, bands, rows)
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64) * _SALT, (docs, bands)).copy()
    for k in range(rows):
        keys = mix(keys + parts[:, :, k]) * np.uint64(0x9E3779B97F4A7C15)
    return mix(keys)
