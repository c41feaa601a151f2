"""A word n-gram language model in compact memory-mapped tries.

The trie has three levels: words, the successors of each word, and the successors
of each pair of words.  It is cut into parts by the hash of the first word; a
part has one file a level that Spark tasks write and every scoring task maps into
memory, so tasks on one machine share its pages.

All levels are Elias-Fano sequences.  A successor is stored relative to its
context: the place of the context on the level above is the high half of its
number, the successor's own hash the low half.  The bits that code the high
halves are at the same time the pointers from a context to its successors.
Probabilities are smoothed while counting and kept in one byte each.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.llm.storage import new_folder, written
from stationflow.llm.words import slices, split_words, string_hashes

#: Stands for the end of a text, which is also what precedes the first word.  No word holds a blank.
END = string_hashes(pa.array([" "]))[0]
#: Words are counted together if all but the last, and all but the first, occur so often together.
#: It is the same for every amount of text, so each level grows with it.
LEAST = 2
#: Taken off each successor's count and given to words not seen after the context.
DISCOUNT = 0.75
#: Steps of a stored logarithm: 0 to -12.75.
STEPS = 20.0
LOW = np.uint64(0xFFFFFFFF)
COUNTS = "part int, first binary, second binary, counts binary"
WRITTEN = "part int, words bigint, tokens bigint, once bigint"
SCORES = "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"


def _summed(keys: list[np.ndarray], counts: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Distinct keys in ascending order and the sum of the counts of each."""
    order = np.lexsort(keys[::-1])
    keys = [k[order] for k in keys]
    first = np.ones(len(order), bool)
    if len(order):
        first[1:] = np.any([k[1:] != k[:-1] for k in keys], axis=0)
    cuts = np.flatnonzero(first)
    return [k[cuts] for k in keys], np.add.reduceat(counts[order], cuts) if len(cuts) else counts


class Monotone:
    """An ascending sequence of numbers, each of a high half and 32 low bits.

    The high halves are in unary: a 1 for each number, and a 0 whenever the high
    half goes up by one.
    """

    def __init__(self, bits: np.ndarray, low: np.ndarray):
        self.bits, self.low = bits, low
        self.zeros = np.concatenate([[0], np.cumsum(np.bitwise_count(~np.asarray(bits)))]).astype(np.int64)

    @staticmethod
    def arrays(high: np.ndarray, low: np.ndarray, highs: int) -> tuple[np.ndarray, np.ndarray]:
        unary = np.zeros(-(-(len(high) + highs + 1) // 64) * 64, bool)
        unary[high.astype(np.int64) + np.arange(len(high))] = True
        return np.packbits(unary, bitorder="little").view(np.uint64), low.astype(np.uint32)

    def _zero(self, k: np.ndarray) -> np.ndarray:
        """Position of the k-th zero, from 0."""
        at = np.searchsorted(self.zeros, k, side="right") - 1
        word, left, place = ~self.bits[at], k - self.zeros[at], at * 64
        for half in (32, 16, 8, 4, 2, 1):
            below = np.bitwise_count(word & np.uint64((1 << half) - 1)).astype(np.int64)
            up = left >= below
            left = left - below * up
            word = np.where(up, word >> np.uint64(half), word)
            place = place + half * up
        return place

    def find(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Place of each number in the sequence, -1 where it is missing: a search among those with its high half."""
        if not len(self.low) or not len(high):
            return np.full(len(high), -1, np.int64)
        high = high.astype(np.int64)
        begin = np.where(high > 0, self._zero(np.maximum(high - 1, 0)) + 1 - high, 0)
        end = self._zero(high) - high
        last, low = end, low.astype(np.uint32)
        for _ in range(int(np.max(end - begin, initial=0)).bit_length()):
            middle = (begin + end) >> 1
            less = (begin < end) & (self.low[np.minimum(middle, len(self.low) - 1)] < low)
            begin, end = np.where(less, middle + 1, begin), np.where(less, end, np.maximum(middle, begin))
        return np.where((begin < last) & (self.low[np.minimum(begin, len(self.low) - 1)] == low), begin, -1)


def _save(folder: str, name: str, arrays: dict[str, np.ndarray]) -> None:
    """Arrays one after another in a file, each from a multiple of 8 bytes on, after a line that says where."""
    places, at = {}, 4096
    for key, x in arrays.items():
        places[key] = [at, str(x.dtype), len(x)]
        at += -(-x.nbytes // 8) * 8
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    with store.open_output_stream(f"{path}/{name}") as out:
        out.write(json.dumps(places).encode().ljust(4096))
        for x in arrays.values():
            out.write(x.tobytes() + b"\0" * (-x.nbytes % 8))


def _load(folder: str, name: str) -> dict[str, np.ndarray]:
    store, path = fs.FileSystem.from_uri(folder)
    if store.get_file_info(f"{path}/{name}").type == fs.FileType.NotFound:
        return {}
    if isinstance(store, fs.LocalFileSystem):
        data = np.memmap(f"{path}/{name}", np.uint8, mode="r")
    else:
        with store.open_input_file(f"{path}/{name}") as file:
            data = np.frombuffer(file.read(), np.uint8)
    places = json.loads(data[:4096].tobytes())
    return {k: data[at : at + n * np.dtype(kind).itemsize].view(kind) for k, (at, kind, n) in places.items()}


class Part:
    """Words whose hash begins with the part's number, their successors, and the successors of those pairs."""

    def __init__(self, folder: str, part: int, bits: int):
        words, pairs, triples = (_load(folder, f"{level}-{part}") for level in ("words", "pairs", "triples"))
        self.bits = bits
        self.counts = words.get("counts", np.zeros(0, np.uint32))
        self.span = int(words["span"][0]) if words else 0
        self.words = Monotone(words["bits"], words["low"]) if words else None
        self.next = Monotone(pairs["bits"], pairs["low"]) if pairs else None
        self.chance, self.backoff, self.pair_counts = pairs.get("chance"), pairs.get("backoff"), pairs.get("counts")
        self.third = Monotone(triples["bits"], triples["low"]) if triples else None
        self.third_chance, self.third_backoff = triples.get("chance"), triples.get("backoff")

    @staticmethod
    def halves(hashes: np.ndarray, bits: int, span: int) -> tuple[np.ndarray, np.ndarray]:
        inside = (hashes << np.uint64(bits)) >> np.uint64(32 - span)
        return inside >> np.uint64(32), inside & LOW

    def place(self, hashes: np.ndarray) -> np.ndarray:
        return self.words.find(*self.halves(hashes, self.bits, self.span)) if self.words else np.full(len(hashes), -1, np.int64)


class Trie:
    """All parts of a stored model, mapped when first asked."""

    def __init__(self, folder: str, bits: int):
        self.folder, self.bits, self.parts = folder, bits, {}

    def _each(self, hashes: np.ndarray) -> Iterator[tuple[Part, np.ndarray]]:
        """The parts that some hashes belong to, with the places of those hashes."""
        number = (hashes >> np.uint64(64 - self.bits)).astype(np.int64)
        order = np.argsort(number, kind="stable")
        cuts = np.flatnonzero(np.diff(number[order], prepend=-1))
        for a, b in zip(cuts, [*cuts[1:], len(order)]):
            part = int(number[order[a]])
            if part not in self.parts:
                self.parts[part] = Part(self.folder, part, self.bits)
            yield self.parts[part], order[a:b]

    def counts(self, hashes: np.ndarray) -> np.ndarray:
        """How often each word occurs in the training texts."""
        out = np.zeros(len(hashes), np.int64)
        for part, some in self._each(hashes):
            place = part.place(hashes[some])
            out[some[place >= 0]] = part.counts[place[place >= 0]]
        return out

    def follows(self, context: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Logarithms of P(word | context) where the pair is stored (else NaN), and of the context's share for other words.

        Also the place of each pair in its part (-1 where it is not stored) and how often it occurs.
        """
        pair, rest = np.full(len(word), np.nan), np.zeros(len(word))
        places, counts = np.full(len(word), -1, np.int64), np.zeros(len(word), np.int64)
        for part, some in self._each(context):
            if part.next is None:
                continue
            place = part.place(context[some])
            known = some[place >= 0]
            place = place[place >= 0]
            rest[known] = part.backoff[place] / (-4 * STEPS)
            found = part.next.find(place, word[known] >> np.uint64(32))
            known, found = known[found >= 0], found[found >= 0]
            pair[known], places[known], counts[known] = part.chance[found] / -STEPS, found, part.pair_counts[found]
        return pair, rest, places, counts

    def follows_pair(self, first: np.ndarray, place: np.ndarray, word: np.ndarray, often: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same two logarithms after a pair, given by its first word and its place.

        ``often`` says how often the word follows the pair's second word: below ``LEAST`` there is nothing to look up.
        """
        triple, rest = np.full(len(word), np.nan), np.zeros(len(word))
        stored = np.flatnonzero(place >= 0)
        for part, some in self._each(first[stored]):
            if part.third is None:
                continue
            some = stored[some]
            rest[some] = part.third_backoff[place[some]] / (-4 * STEPS)
            some = some[often[some] >= LEAST]
            found = part.third.find(place[some], word[some] >> np.uint64(32))
            triple[some[found >= 0]] = part.third_chance[found[found >= 0]] / -STEPS
        return triple, rest


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of all words with an end after each text, where each text ends, and the hash of each code."""
    words = split_words(texts)
    hashes = np.append(string_hashes(words.vocabulary), END)
    return np.insert(words.codes, words.ends[1:], len(hashes) - 1), words.ends + np.arange(len(words.ends)), hashes


def _pairs(codes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and second code of each distinct pair of neighbours, and which of them ends at each token."""
    before = np.concatenate([[n - 1], codes[:-1]]).astype(np.int64)
    pairs, which = np.unique(before * n + codes, return_inverse=True)
    return *np.divmod(pairs, n), which


def _thirds(codes: np.ndarray, n: int) -> np.ndarray:
    """Places of the tokens that two others of their text precede; its start is one."""
    return np.flatnonzero(codes[:-1] != n - 1) + 1


def _in_parts(number: np.ndarray, first: np.ndarray, second: np.ndarray | None, counts: np.ndarray) -> pa.RecordBatch:
    """Keys and counts packed by the number of their part, which ascends."""
    cuts = np.flatnonzero(np.diff(number, prepend=-1))
    pieces = list(zip(cuts.tolist(), [*cuts[1:].tolist(), len(first)]))
    packed = lambda x: pa.nulls(len(pieces), pa.binary()) if x is None else pa.array([x[a:b].tobytes() for a, b in pieces], pa.binary())
    return pa.RecordBatch.from_arrays(
        [pa.array(number[cuts], pa.int32()), packed(first), packed(second), packed(counts.astype(np.uint32))], names=["part", "first", "second", "counts"]
    )


def _smoothed(place: np.ndarray, counts: np.ndarray, totals: np.ndarray, shorter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of each successor of the contexts at ``place``, and of each context the share that is left for other words.

    ``totals`` says how often each context occurs, ``shorter`` how likely each successor is after a context one word shorter.
    """
    own = (counts - DISCOUNT) / totals[place].astype(float)
    rest = np.clip(1 - np.bincount(place, own, minlength=len(totals)), 1e-9, 1)
    return own + rest[place] * shorter, rest


def _successors(place: np.ndarray, low: np.ndarray, chance: np.ndarray, rest: np.ndarray) -> dict[str, np.ndarray]:
    """Arrays of a level, from successors ordered by the place of their context and their own hash."""
    unary, low = Monotone.arrays(place, low, len(rest) + 1)
    in_a_byte = lambda log, steps: np.clip(np.rint(-log * steps), 0, 255).astype(np.uint8)
    return {"bits": unary, "low": low, "chance": in_a_byte(np.log10(chance), STEPS), "backoff": in_a_byte(np.log10(rest), 4 * STEPS)}


def _column(table: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(table[name].to_pylist()), kind)


class LanguageModel:
    """A stored model: its folder, the number of parts and the totals of its training texts."""

    def __init__(self, folder: str, bits: int, tokens: int, types: int, once: int):
        self.folder, self.bits, self.tokens, self.types = folder, bits, tokens, types
        #: Chance of a word that training has not seen, judged by the words it has seen once.
        self.unseen = (once + 1) / (tokens + 2)

    def word_chance(self, counts: np.ndarray) -> np.ndarray:
        return np.where(counts > 0, np.log10(np.maximum(counts, 1) / max(1, self.tokens) * (1 - self.unseen)), np.log10(self.unseen))


def train(texts: DataFrame) -> LanguageModel:
    """Count all of ``texts`` (column ``text``) and store the model in the shared folder.

    Words are what stands between ASCII white space, A-Z lower-cased; each text
    ends with an end token.  NULL and empty texts have only that.
    """
    spark = texts.sparkSession
    folder, bits = new_folder(spark, "language-model"), max(4, int(spark.conf.get("spark.sql.shuffle.partitions")).bit_length() + 1)

    def part_of(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - bits)).astype(np.int64)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch):
                codes, _, hashes = _tokens(piece.column("text"))
                (first,), counts = _summed([hashes], np.bincount(codes, minlength=len(hashes)))
                first, counts = first[counts > 0], counts[counts > 0]
                yield _in_parts(part_of(first), first, None, counts)

    def store_words(table: pa.Table) -> pa.Table:
        part = table["part"][0].as_py()
        (hashes,), counts = _summed([_column(table, "first", np.uint64)], _column(table, "counts", np.uint32).astype(np.int64))
        span = max(1, len(hashes).bit_length())
        high, low = Part.halves(hashes, bits, span)
        unary, low = Monotone.arrays(high, low, 1 << span)
        _save(folder, f"words-{part}", {"bits": unary, "low": low, "counts": counts.astype(np.uint32), "span": np.array([span])})
        return pa.table({"part": pa.array([part], pa.int32()), "words": [len(hashes)], "tokens": [int(counts.sum())], "once": [int((counts == 1).sum())]})

    texts = texts.select("text")
    totals = written(texts.mapInArrow(count_words, COUNTS).groupBy("part").applyInArrow(store_words, WRITTEN), "word-counts")
    words, tokens, once = (int(x or 0) for x in totals.agg(F.sum("words"), F.sum("tokens"), F.sum("once")).first())
    model = LanguageModel(folder, bits, tokens, words, once)

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = Trie(folder, bits)
        for batch in batches:
            for piece in slices(batch):
                codes, _, hashes = _tokens(piece.column("text"))
                first, second, which = _pairs(codes, len(hashes))
                able = trie.counts(hashes) >= LEAST
                able = able[first] & able[second]
                keys, counts = _summed([hashes[first[able]], hashes[second[able]]], np.bincount(which, minlength=len(first))[able])
                if len(counts):
                    yield _in_parts(part_of(keys[0]), *keys, counts)

    def store_pairs(table: pa.Table) -> pa.Table:
        part = table["part"][0].as_py()
        (first, second), counts = _summed([_column(table, k, np.uint64) for k in ("first", "second")], _column(table, "counts", np.uint32).astype(np.int64))
        own = Part(folder, part, bits)
        place = own.place(first)
        chance, rest = _smoothed(place, counts, own.counts, 10 ** model.word_chance(Trie(folder, bits).counts(second)))
        order = np.lexsort((second >> np.uint64(32), place))
        _save(folder, f"pairs-{part}", _successors(place[order], (second >> np.uint64(32))[order], chance[order], rest) | {"counts": counts[order].astype(np.uint32)})
        return pa.table({"part": pa.array([part], pa.int32()), "words": [len(counts)], "tokens": [int(counts.sum())], "once": [0]})

    written(texts.mapInArrow(count_pairs, COUNTS).groupBy("part").applyInArrow(store_pairs, WRITTEN), "pair-counts")

    def count_triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Counts by the place of the first two words and the hash of the third, with the third's stored chance after the second alone."""
        trie = Trie(folder, bits)
        for batch in batches:
            for piece in slices(batch):
                codes, _, hashes = _tokens(piece.column("text"))
                first, second, which = _pairs(codes, len(hashes))
                chance, _, place, often = trie.follows(hashes[first], hashes[second])
                at = _thirds(codes, len(hashes))
                at = at[(often[which[at - 1]] >= LEAST) & (often[which[at]] >= LEAST)]
                _, some, counts = np.unique(which[at - 1].astype(np.int64) * len(hashes) + codes[at], return_index=True, return_counts=True)
                if not len(some):
                    continue
                at = at[some]
                context, last = which[at - 1], which[at]
                number = part_of(hashes[first[context]])
                key = place[context].astype(np.uint64) << np.uint64(32) | hashes[second[last]] >> np.uint64(32)
                order = np.lexsort((key, number))
                yield _in_parts(number[order], key[order], np.rint(chance[last] * -STEPS).astype(np.uint8)[order], counts[order])

    def store_triples(table: pa.Table) -> pa.Table:
        part = table["part"][0].as_py()
        (key, shorter), counts = _summed([_column(table, "first", np.uint64), _column(table, "second", np.uint8)], _column(table, "counts", np.uint32).astype(np.int64))
        place = (key >> np.uint64(32)).astype(np.int64)
        chance, rest = _smoothed(place, counts, Part(folder, part, bits).pair_counts, 10 ** (shorter / -STEPS))
        _save(folder, f"triples-{part}", _successors(place, key & LOW, chance, rest))
        return pa.table({"part": pa.array([part], pa.int32()), "words": [len(counts)], "tokens": [int(counts.sum())], "once": [0]})

    written(texts.mapInArrow(count_triples, COUNTS).groupBy("part").applyInArrow(store_triples, WRITTEN), "triple-counts")
    return model


def score(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per document: ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    ``score`` is the model's log10 probability of the whole text with its end;
    ``base_score`` that of single words with one added to each count.  Both
    treat all words that training has not seen as one.  Needs ``doc_id`` and
    ``text``; other columns are ignored; repeated rows are all returned.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = Trie(model.folder, model.bits)
        for batch in batches:
            for piece in slices(batch):
                codes, ends, hashes = _tokens(piece.column("text"))
                counts = trie.counts(hashes)
                base = np.log10((counts + 1) / (model.tokens + 1.0 * (model.types + 1)))[codes]
                first, second, which = _pairs(codes, len(hashes))
                pair, rest, place, often = trie.follows(hashes[first], hashes[second])
                value = np.where(np.isnan(pair), rest + model.word_chance(counts)[second], pair)[which]
                at = _thirds(codes, len(hashes))
                context = which[at - 1]
                triple, rest = trie.follows_pair(hashes[first[context]], place[context], hashes[codes[at]], often[which[at]])
                value[at] = np.where(np.isnan(triple), rest + value[at], triple)
                per_text = lambda x: np.add.reduceat(x, ends[:-1])
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), *(pa.array(x) for x in (np.diff(ends), per_text((counts > 0)[codes].astype(np.int64)), per_text(base), per_text(value)))],
                    names=["doc_id", "n_tokens", "n_known", "base_score", "score"],
                )

    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(scored, SCORES)
