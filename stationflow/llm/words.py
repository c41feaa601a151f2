"""Splitting Arrow text columns into words and word shingles.

Texts are processed a slice at a time.  A slice's words are dictionary
encoded, so whatever is computed per word (a hash, token ids, a kernel value)
is computed once per distinct word and gathered for all its occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
SLICE_BYTES = 6 << 20

_UPPER, _LOWER = bytes(range(65, 91)), bytes(range(97, 123))
#: Lower-cases A-Z and leaves every other byte alone.
LOWER_ASCII = bytes.maketrans(_UPPER, _LOWER)
#: Also turns every ASCII character but digits and letters into a blank.
ALPHANUMERIC = bytes.maketrans(
    _UPPER + bytes(b for b in range(128) if not chr(b).isalnum()),
    _LOWER + b" " * sum(not chr(b).isalnum() for b in range(128)),
)


@dataclass
class Words:
    """Words of a slice: ``codes`` index ``vocabulary``; text i holds codes[ends[i]:ends[i + 1]]."""

    codes: np.ndarray
    ends: np.ndarray
    vocabulary: pa.StringArray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash for each vocabulary entry."""
        return string_hashes(self.vocabulary)

    def owners(self) -> np.ndarray:
        """For each word, the index of its text."""
        return np.repeat(np.arange(len(self.ends) - 1), np.diff(self.ends))


def translated(texts: pa.Array, table: bytes | None) -> pa.StringArray:
    """Texts with each ASCII byte mapped by ``table`` (None: unchanged); NULL becomes the empty text."""
    texts = pa.concat_arrays([pc.fill_null(texts.cast(pa.string()), "")])
    _, offsets, data = texts.buffers()
    first, last = (np.frombuffer(offsets, np.int32)[[texts.offset, texts.offset + len(texts)]]) if len(texts) else (0, 0)
    if first == last:
        return pa.array([""] * len(texts), pa.string())
    return pa.StringArray.from_buffers(
        len(texts), offsets, pa.py_buffer(data.to_pybytes().translate(table)), offset=texts.offset
    )


def split_words(texts: pa.Array, table: bytes | None = LOWER_ASCII) -> Words:
    """Words between ASCII white space, after mapping bytes by ``table``."""
    lists = pc.ascii_split_whitespace(translated(texts, table))
    encoded = lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy(zero_copy_only=False)
    ends = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))]).astype(np.int64)
    blank = pc.index(encoded.dictionary, "").as_py() if len(encoded.dictionary) else -1
    if blank >= 0:  # white space at either end of a text leaves an empty word
        keep = codes != blank
        ends = np.concatenate([[0], np.cumsum(keep)])[ends]
        codes = codes[keep]
    return Words(codes, ends, encoded.dictionary)


def slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each piece holds about ``size`` bytes of text (one row at least).

    Memory that Arrow holds without using it goes back to the system after the
    last piece, since Spark keeps Python workers for later tasks.
    """
    if not batch.num_rows:
        return
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    piece = np.cumsum(lengths, dtype=np.int64) // size
    starts = np.flatnonzero(np.diff(piece, prepend=piece[0] - 1))
    for a, b in zip(starts, [*starts[1:], batch.num_rows]):
        yield batch.slice(a, b - a)
    pa.default_memory_pool().release_unused()


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finaliser of a splittable generator)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_STEP = np.uint64(0x9E3779B97F4A7C15)
#: A random number for each byte value.
_BYTES = mixed((np.arange(256, dtype=np.uint64) + np.uint64(1)) * _STEP)


def string_hashes(strings: pa.StringArray) -> np.ndarray:
    """64-bit hashes of all strings at once: polynomials over their bytes, mixed."""
    if not len(strings):
        return np.zeros(0, np.uint64)
    _, offsets, data = strings.buffers()
    ends = np.frombuffer(offsets, np.int32)[strings.offset : strings.offset + len(strings) + 1].astype(np.int64)
    lengths = np.diff(ends)
    if not lengths.any():
        return mixed(lengths.astype(np.uint64))
    powers = np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(int(lengths.max()), _STEP))])
    place = np.arange(ends[-1] - ends[0]) - np.repeat(ends[:-1] - ends[0], lengths)
    terms = _BYTES[np.frombuffer(data, np.uint8)[ends[0] : ends[-1]]] * powers[place]
    sums = np.add.reduceat(np.append(terms, np.uint64(0)), ends[:-1] - ends[0])
    return mixed(np.where(lengths > 0, sums, np.uint64(0)) + lengths.astype(np.uint64) * powers[1])


def distinct(x: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    x = np.sort(x)
    return x[np.concatenate([[True], x[1:] != x[:-1]])] if len(x) else x


def shingle_sets(texts: pa.Array, width: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """For each text, the sorted distinct hashes of its ``width``-word shingles.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    words = split_words(texts)
    h = mixed(words.hashes())[words.codes] if len(words.codes) else np.zeros(0, np.uint64)
    rolled = np.zeros(max(0, len(h) - width + 1), np.uint64)
    for j in range(width if len(rolled) else 0):
        rolled = rolled * _STEP + h[j : len(h) - width + 1 + j]
    rolled = mixed(rolled)
    out = []
    for a, b in zip(words.ends[:-1].tolist(), words.ends[1:].tolist()):
        if b - a >= width:
            out.append(distinct(rolled[a : b - width + 1]))
        elif b > a:
            short = np.uint64(b - a)
            for x in h[a:b]:
                short = np.uint64((int(short) * int(_STEP) + int(x)) & 0xFFFFFFFFFFFFFFFF)
            out.append(mixed(np.array([short])))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
