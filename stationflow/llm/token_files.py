"""Token ids of a corpus as raw binary shards with constant-time access by key.

Documents are dealt out by key range, so shard after shard they lie in key
order.  A shard is two files: ``<name>.bin`` holds nothing but the ids, ready to
be memory mapped by a training loader, and ``<name>.npz`` holds where each
document starts and a minimal perfect hash from keys to documents.  The hash
stores no keys, only a fingerprint of each, to tell a missing key.

Every task attempt writes files of its own and reports them in its result row.
The manifest made of those rows says which files count, so files of an attempt
that was lost or ran twice are never read.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationflow.llm.storage import new_folder, written
from stationflow.llm.words import mixed, slices, split_words

MANIFEST = "file string, shard bigint, first_key bigint, last_key bigint, n_docs bigint, n_tokens bigint"
ROWS = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
#: Distinct words whose ids a worker remembers, and their bytes; beyond either, it forgets the half it met first.
REMEMBERED_WORDS, REMEMBERED_BYTES = 800_000, 32 << 20
#: New words handed to the tokenizer at a time; its results take far more memory than the ids.
NEW_WORDS_AT_ONCE = 10_000
#: Words encoded as one text, and how the vocabulary marks tokens that end a word.
WORDS_AT_ONCE = 500
WORD_END = "</w>"


class PerfectHash:
    """Minimal perfect hash of distinct 64-bit keys: each maps to its own number below their count.

    A key takes the first level at which no other remaining key wants its bit;
    its number is the rank of that bit.  About 3 bits a key, and on average
    fewer than two levels are probed.
    """

    def __init__(self, levels: list[np.ndarray], fingerprints: np.ndarray):
        self.levels, self.fingerprints = levels, fingerprints
        self.ranks, total = [], 0
        for bits in levels:
            counts = np.bitwise_count(bits).astype(np.int64)
            self.ranks.append(total + np.cumsum(counts) - counts)
            total += int(counts.sum())

    @staticmethod
    def _slots(keys: np.ndarray, level: int, words: int) -> np.ndarray:
        return (mixed(keys + np.uint64((level * 0x9E3779B97F4A7C15) & 0xFFFFFFFFFFFFFFFF)) % np.uint64(64 * words)).astype(np.int64)

    @staticmethod
    def _fingerprint(keys: np.ndarray) -> np.ndarray:
        return (mixed(keys ^ np.uint64(0xA5A5A5A5A5A5A5A5)) >> np.uint64(32)).astype(np.uint32)

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        keys = rest = keys.astype(np.uint64)
        levels: list[np.ndarray] = []
        while len(rest):
            words = max(1, -(-2 * len(rest) // 64))
            slots = cls._slots(rest, len(levels), words)
            alone = np.bincount(slots, minlength=64 * words) == 1
            levels.append(np.packbits(alone, bitorder="little").view(np.uint64))
            rest = rest[~alone[slots]]
        made = cls(levels, np.zeros(len(keys), np.uint32))
        made.fingerprints[made.number(keys)] = cls._fingerprint(keys)
        return made

    def number(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; -1 where no level has its bit."""
        keys = keys.astype(np.uint64)
        out, rest = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, (bits, ranks) in enumerate(zip(self.levels, self.ranks)):
            slots = self._slots(keys[rest], level, len(bits))
            word, bit = bits[slots >> 6], (slots & 63).astype(np.uint64)
            here = (word >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            out[rest[here]] = (ranks[slots >> 6] + below)[here]
            rest = rest[~here]
        return out

    def find(self, keys: np.ndarray) -> np.ndarray:
        """As ``number``, with -1 for keys that were not in the set (but for one in 2**32)."""
        found = self.number(keys)
        known = found >= 0
        known[known] = self.fingerprints[found[known]] == self._fingerprint(keys.astype(np.uint64)[known])
        return np.where(known, found, -1)


class KnownWords:
    """Words met before and their ids, in flat arrays.

    Spark keeps Python workers, and with them these words, while it runs other
    work; in a dictionary they would take several times the memory.
    """

    def __init__(self):
        self.words = pa.array([], pa.string())
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def places(self, vocabulary: pa.StringArray, encoded: Callable[[list[str]], list[list[int]]]) -> np.ndarray:
        """Where each word is among the known ones; those not met before are ``encoded`` and added."""
        if len(self.words) + len(vocabulary) > REMEMBERED_WORDS or self.words.nbytes > REMEMBERED_BYTES:
            half = len(self.words) // 2
            self.words = self.words[half:]
            self.ids, self.ends = self.ids[self.ends[half] :], self.ends[half:] - self.ends[half]
        found = pc.index_in(vocabulary, value_set=self.words)
        new = vocabulary.filter(found.is_null())
        places = found.fill_null(-1).to_numpy().astype(np.int64)
        places[places < 0] = len(self.words) + np.arange(len(new))
        ids, sizes = [self.ids], []
        for start in range(0, len(new), NEW_WORDS_AT_ONCE):
            some = encoded(new[start : start + NEW_WORDS_AT_ONCE].to_pylist())
            sizes += map(len, some)
            ids.append(np.fromiter(chain.from_iterable(some), np.uint32))
        self.words, self.ids = pa.concat_arrays([self.words, new]), np.concatenate(ids)
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes, dtype=np.int64)])
        return places


@lru_cache(maxsize=2)
def _tokenizer(path: str):
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on each core already
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    ends = np.zeros(tokenizer.get_vocab_size(), bool)
    ends[[i for token, i in tokenizer.get_vocab().items() if token.endswith(WORD_END)]] = True
    return tokenizer, KnownWords(), ends


def _word_ids(tokenizer, ends: np.ndarray, words: list[str]) -> list[list[int]]:
    """The ids of each word.

    Words of letters alone are encoded many at a time, which takes half as long,
    and told apart by the tokens that end a word.  Where these are not as many as
    the words, and for all other words, each is encoded by itself.
    """
    out: list[list[int]] = [[]] * len(words)
    plain = [i for i, w in enumerate(words) if w.isalpha()]
    single = [i for i, w in enumerate(words) if not w.isalpha()]
    groups = [plain[k : k + WORDS_AT_ONCE] for k in range(0, len(plain), WORDS_AT_ONCE)]
    joined = tokenizer.encode_batch_fast([" ".join(words[i] for i in group) for group in groups], add_special_tokens=False)
    for group, encoded in zip(groups, joined):
        ids = encoded.ids
        cuts = (np.flatnonzero(ends[ids]) + 1).tolist() if ids else []
        if len(cuts) == len(group) and cuts[-1] == len(ids):
            for i, a, b in zip(group, [0, *cuts], cuts):
                out[i] = ids[a:b]
        else:
            single += group
    for i, encoded in zip(single, tokenizer.encode_batch_fast([words[i] for i in single], add_special_tokens=False)):
        out[i] = encoded.ids
    return out


def encode(texts: pa.Array, tokenizer_file: str, end_id: int, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts, each followed by ``end_id``, and the length of each.

    For tokenizers that drop white space, so that a text's ids are those of its
    words in order.  Only words not met before are encoded.
    """
    tokenizer, known, word_ends = _tokenizer(tokenizer_file)
    words = split_words(texts, None)
    places = known.places(words.vocabulary, lambda new: _word_ids(tokenizer, word_ends, new))
    flat = np.append(known.ids, np.uint32(end_id)).astype(dtype)
    starts = np.append(known.ends[places], len(known.ids))
    sizes = np.append(known.ends[places + 1] - known.ends[places], 1)
    codes = np.insert(words.codes, words.ends[1:], len(places))
    ends = words.ends + np.arange(len(words.ends))
    n = sizes[codes]
    placed = np.concatenate([[0], np.cumsum(n)])
    ids = flat[np.repeat(starts[codes] - placed[:-1], n) + np.arange(placed[-1])]
    return ids, np.diff(placed[ends])


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder)


def write_shards(documents: DataFrame, tokenizer_file: str, end_id: int, folder: str | None = None) -> DataFrame:
    """Encode every text, write the shards and return their manifest, one row per shard with documents.

    Needs ``doc_id`` and ``text``; other columns are ignored.  NULL and empty
    texts are documents with just ``end_id``.  Documents with a NULL key come
    first and can be read in order but not looked up; of repeated keys, the
    lookup finds the first.  ``folder`` must be one that all executors reach.
    """
    folder = folder or new_folder(documents.sparkSession, "token-shards")
    size = _tokenizer(tokenizer_file)[0].get_vocab_size()
    dtype = np.dtype(np.uint16 if max(size, end_id + 1) <= 1 << 16 else np.uint32)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _open(folder)
        store.create_dir(path, recursive=True)
        name = f"{path}/{uuid.uuid4().hex}"
        keys, lengths, out = [], [], None
        for batch in batches:
            for piece in slices(batch):
                ids, n = encode(piece.column("text"), tokenizer_file, end_id, dtype)
                out = out or store.open_output_stream(f"{name}.bin")
                out.write(ids.tobytes())
                keys += piece.column("doc_id").to_pylist()
                lengths.append(n)
        if out is None:
            return
        out.close()
        n = np.concatenate(lengths)
        given = np.array([k is not None for k in keys])
        numbers = np.array([k or 0 for k in keys], np.int64)
        distinct, first = np.unique(numbers[given], return_index=True)
        index = PerfectHash.of(distinct)
        record = np.zeros(len(distinct), np.int64)
        record[index.number(distinct)] = np.flatnonzero(given)[first]
        with store.open_output_stream(f"{name}.npz") as side:
            np.savez(
                pa.PythonFile(side, mode="w") if not hasattr(side, "write") else side,
                ends=np.concatenate([[0], np.cumsum(n)]), keys=numbers, given=given, record=record,
                fingerprints=index.fingerprints, width=np.int64(dtype.itemsize),
                **{f"level{i}": bits for i, bits in enumerate(index.levels)},
            )
        yield pa.RecordBatch.from_pydict(
            {
                "file": [name], "shard": [TaskContext.get().partitionId()],
                "first_key": [int(distinct[0]) if len(distinct) else None], "last_key": [int(distinct[-1]) if len(distinct) else None],
                "n_docs": [len(keys)], "n_tokens": [int(n.sum())],
            }
        )

    by = [F.col("doc_id"), F.xxhash64("text")]
    dealt = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").repartitionByRange(*by).sortWithinPartitions(*by)
    return written(dealt.mapInArrow(write, MANIFEST), "token-manifest")


class Shard:
    """One shard: its ids, and its documents by position or key."""

    def __init__(self, folder: str, name: str):
        store, _ = _open(folder)
        with store.open_input_file(f"{name}.npz") as side:
            parts = dict(np.load(pa.BufferReader(side.read())))
        dtype = np.dtype(f"<u{int(parts['width'])}")
        if isinstance(store, fs.LocalFileSystem):
            self.ids = np.memmap(f"{name}.bin", dtype, mode="r")
        else:
            with store.open_input_file(f"{name}.bin") as payload:
                self.ids = np.frombuffer(payload.read(), dtype)
        self.ends, self.keys, self.given, self.record = (parts[k] for k in ("ends", "keys", "given", "record"))
        self.index = PerfectHash([parts[f"level{i}"] for i in range(sum(k.startswith("level") for k in parts))], parts["fingerprints"])

    def document(self, i: int) -> np.ndarray:
        return self.ids[self.ends[i] : self.ends[i + 1]]

    def places(self, keys: np.ndarray) -> np.ndarray:
        """The position of the document with each key; -1 for missing keys."""
        found = self.index.find(keys)
        return np.where(found < 0, -1, np.append(self.record, -1)[found])

    def lookup(self, key: int) -> np.ndarray | None:
        """Ids of the document with this key, or None."""
        place = int(self.places(np.array([key], np.int64))[0])
        return None if place < 0 else self.document(place)


def read_shards(manifest: DataFrame, folder: str) -> DataFrame:
    """One row per document, read from the files: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    Documents are fetched by key through the index.  Only those that it can't
    tell apart, with a NULL or a repeated key, are read by position.
    ``start`` counts the ids of all documents before it, over all shards; the
    checksum is over the ids as little-endian unsigned 32-bit integers.
    """
    in_order = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per shard
    based = manifest.withColumn("base", F.coalesce(F.sum("n_tokens").over(in_order), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard = Shard(folder, row["file"])
                keys, times = np.unique(shard.keys[shard.given], return_counts=True)
                alone = keys[times == 1]
                places = shard.places(alone)
                if (places < 0).any():
                    raise ValueError(f"the index of {row['file']} lacks keys of its documents")
                others = np.flatnonzero(~shard.given | np.isin(shard.keys, keys[times > 1]))
                places = np.concatenate([places, others])
                sums = [zlib.crc32(shard.document(i).astype("<u4").tobytes()) for i in places.tolist()]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate([alone, shard.keys[others]]), mask=np.concatenate([np.zeros(len(alone), bool), ~shard.given[others]])),
                        pa.array(row["base"] + shard.ends[places]), pa.array(np.diff(shard.ends)[places]), pa.array(sums, pa.int64()),
                    ],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    spread = based.repartition(max(1, manifest.count()), "shard")
    return spread.mapInArrow(read, ROWS)


def token_files(documents: DataFrame, tokenizer_file: str, end_id: int, folder: str | None = None) -> DataFrame:
    """Write the shards of ``documents`` and read every document back from them."""
    folder = folder or new_folder(documents.sparkSession, "token-shards")
    return read_shards(write_shards(documents, tokenizer_file, end_id, folder), folder)
