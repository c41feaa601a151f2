"""Document fingerprints: one-permutation MinHash in packed low-order bits.

Each shingle of a text is hashed once.  The top bits of the hash choose a bin
and a bin keeps the low bits of its smallest hash.  An empty bin copies from the
first filled bin in an order of its own, the same for every text, so bins of
similar texts still agree as often as the texts are similar.  Two unrelated bins
agree by chance once in ``2 ** BITS``; ``likeness`` takes that out.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from stationflow.llm.words import SLICE_BYTES, mixed, shingle_sets, slices

BIN_BITS = 10
BINS = 1 << BIN_BITS
#: Bits kept of each bin: one hexadecimal digit.
BITS = 4
#: Texts whose bins are filled together.
TEXTS_AT_ONCE = 1024
_DIGITS = np.frombuffer(b"0123456789abcdef", np.uint8)


@lru_cache(maxsize=1)
def _donors() -> tuple[np.ndarray, np.ndarray]:
    """For each bin, all bins in the order in which it asks them, and the place of each bin in that order."""
    drawn = mixed(np.arange(BINS * BINS, dtype=np.uint64) + np.uint64(1 << 40)).reshape(BINS, BINS)
    order = np.argsort(drawn, axis=1)
    return order.astype(np.int16), np.argsort(order, axis=1).astype(np.int16)


def _filled(sets: list[np.ndarray]) -> np.ndarray:
    """The bins of each set of sorted hashes; every set has a hash at least."""
    hashes = np.concatenate(sets)
    cell = np.repeat(np.arange(len(sets)) * BINS, [len(s) for s in sets]) + (hashes >> np.uint64(64 - BIN_BITS)).astype(np.int64)
    smallest = np.concatenate([[True], cell[1:] != cell[:-1]])
    full = np.zeros((len(sets), BINS), bool)
    bins = np.zeros((len(sets), BINS), np.uint8)
    full.ravel()[cell[smallest]] = True
    bins.ravel()[cell[smallest]] = (hashes[smallest] & np.uint64((1 << BITS) - 1)).astype(np.uint8)
    order, place = _donors()
    texts, empty = np.nonzero(~full)
    for turn in range(16):
        donor = order[empty, turn]
        found = full[texts, donor]
        bins[texts[found], empty[found]] = bins[texts[found], donor[found]]
        texts, empty = texts[~found], empty[~found]
        if not len(texts):
            return bins
    cuts = np.flatnonzero(np.diff(texts, prepend=-1))  # few bins are full in these texts: look at those alone
    for a, b in zip(cuts, [*cuts[1:], len(texts)]):
        able = np.flatnonzero(full[texts[a]])
        bins[texts[a], empty[a:b]] = bins[texts[a], able[place[empty[a:b]][:, able].argmin(axis=1)]]
    return bins


def fingerprints_of(texts: pa.Array) -> pa.Array:
    """Fingerprints as hexadecimal text, one digit for each bin; empty for texts without words."""
    out: list[str] = []
    for piece in slices(pa.RecordBatch.from_arrays([texts], names=["text"]), size=SLICE_BYTES // 2):
        sets = shingle_sets(piece.column("text"))
        made = [""] * len(sets)
        able = [i for i, s in enumerate(sets) if len(s)]
        for k in range(0, len(able), TEXTS_AT_ONCE):
            some = able[k : k + TEXTS_AT_ONCE]
            for i, bins in zip(some, _DIGITS[_filled([sets[i] for i in some])]):
                made[i] = bins.tobytes().decode()
        out += made
    return pa.array(out, pa.string())


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text column.  Equal texts have equal fingerprints; NULL counts as empty."""

    @F.arrow_udf("string")
    def made(texts: pa.Array) -> pa.Array:
        return fingerprints_of(texts)

    return made(text)


def likeness(left: Column, right: Column) -> Column:
    """Estimated Jaccard similarity of two texts' shingles, from their fingerprints (0 to 1).

    The standard error is at most 0.02.  Two texts without words are alike (1);
    one without words is like no other (0).
    """

    @F.arrow_udf("double")
    def compared(a: pa.Array, b: pa.Array) -> pa.Array:
        a, b = a.to_pylist(), b.to_pylist()
        out = np.array([float(x == y) for x, y in zip(a, b)])
        both = [i for i in range(len(a)) if a[i] and b[i]]
        if both:
            digits = [np.frombuffer("".join(x[i] for i in both).encode(), np.uint8).reshape(len(both), -1) for x in (a, b)]
            chance = 1 / (1 << BITS)
            out[both] = np.clip(((digits[0] == digits[1]).mean(axis=1) - chance) / (1 - chance), 0, 1)
        return pa.array(out)

    return compared(left, right)
