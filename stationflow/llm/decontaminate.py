"""Finding benchmark passages in a corpus with a positional inverted index.

The index is a table of postings: for each block of documents and each term,
the sorted positions at which the term stands in the block.  Documents of a
block are laid end to end with a gap between them, so one number names both
document and place and no phrase can run across two documents.

Benchmark windows are filed under the term that is rarest in the corpus, and
joined with the postings by it, so a block only meets windows whose rarest term
it holds.  There the lists of a window's terms are taken from the shortest on;
each, moved back by the term's offset in the window, is intersected with the
starts that are left.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.llm.storage import written
from stationflow.llm.words import ALPHANUMERIC, slices, split_words

BIGINTS = pa.list_(pa.int64())
WINDOW_WORDS = 10
#: Positions left free between documents; windows and proximity matches must be shorter.
GAP = 1024
#: A posting row holds a term's positions; the row with an empty term lists the block's documents.
POSTINGS = "block string, term string, n bigint, positions binary, doc_ids array<bigint>, lengths array<bigint>"
FOUND = "doc_id bigint, n_words bigint, n_hit bigint, items array<string>, near_items array<string>"


def benchmark_words(items: DataFrame) -> DataFrame:
    """``item_id`` and the lower-cased words of each benchmark text that has any."""
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.regexp_extract_all(lower, F.lit(r"([^\x00-\x2F\x3A-\x60\x7B-\x7F]+)"), 1)
    return items.select(F.col("item_id").cast("string").alias("item_id"), words.alias("words")).where(F.size("words") > 0)


def passages(items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The distinct windows of ``benchmark_words``: ``words``, and the ``items`` that hold them.

    A window is ``window`` consecutive words, or all words of a shorter item.
    """
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - window + 1))
    windows = F.transform(starts, lambda i: F.slice(F.col("words"), i, F.lit(window)))
    return items.select("item_id", F.explode(windows).alias("words")).groupBy("words").agg(F.collect_set("item_id").alias("items"))


def build_index(documents: DataFrame) -> DataFrame:
    """The postings of all words of all texts, as a stored table.  Needs ``doc_id`` and ``text``."""

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch):
                words = split_words(piece.column("text"), ALPHANUMERIC)
                n = np.diff(words.ends)
                places = np.arange(len(words.codes)) + GAP * words.owners()
                order = np.argsort(words.codes, kind="stable")
                codes, places = words.codes[order], places[order].astype("<u4")
                cuts = np.append(np.flatnonzero(np.diff(codes, prepend=-1)), len(codes))
                block = uuid.uuid4().hex
                yield pa.RecordBatch.from_pydict(
                    {
                        "block": [block], "term": [""], "n": [len(n)], "positions": pa.array([None], pa.binary()),
                        "doc_ids": pa.array([piece.column("doc_id").to_pylist()], BIGINTS), "lengths": pa.array([n], BIGINTS),
                    }
                )
                for first in range(0, len(cuts) - 1, 5000):
                    ends = cuts[first : first + 5001]
                    offsets = (4 * (ends - ends[0])).astype(np.int32)
                    lists = [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(places[ends[0] : ends[-1]].tobytes())]
                    size = len(ends) - 1
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([block] * size), words.vocabulary.take(pa.array(codes[ends[:-1]])), pa.array(np.diff(ends)),
                            pa.Array.from_buffers(pa.binary(), size, lists), pa.nulls(size, BIGINTS), pa.nulls(size, BIGINTS),
                        ],
                        names=["block", "term", "n", "positions", "doc_ids", "lengths"],
                    )

    return written(documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(post, POSTINGS), "postings")


def _near(lists: list[np.ndarray], slop: int) -> np.ndarray:
    """Starts at which term i stands within ``slop`` words of place i, for all i; the shortest list leads."""
    order = sorted(range(len(lists)), key=lambda i: len(lists[i]))
    starts = lists[order[0]] - order[0]
    for i in order[1:]:
        if not len(starts):
            break
        aim, there = starts + i, lists[i]
        at = np.searchsorted(there, aim - slop)
        starts = starts[(at < len(there)) & (there[np.minimum(at, len(there) - 1)] <= aim + slop)]
    return starts


class _Block:
    """The postings of one block, and what has been found in its documents."""

    def __init__(self) -> None:
        self.lists: dict[str, np.ndarray] = {}
        self.marks: np.ndarray | None = None

    def add(self, rows: pa.RecordBatch) -> None:
        """Take in postings."""
        for term, positions, ids, lengths in zip(*(rows.column(c).to_pylist() for c in ("term", "positions", "doc_ids", "lengths"))):
            if term == "":
                self.doc_ids, self.n = ids, np.array(lengths, np.int64)
            else:
                self.lists[term] = np.frombuffer(positions, "<u4").astype(np.int64)

    def complete(self) -> None:
        """Get ready for passages, once all postings are there."""
        if self.marks is None:
            self.starts = np.cumsum(self.n) - self.n + GAP * np.arange(len(self.n))
            self.marks = np.zeros(int(self.starts[-1] + self.n[-1]) + 2, np.int32)
            self.exact, self.near = [set() for _ in self.doc_ids], [set() for _ in self.doc_ids]

    def look_up(self, phrase: list[str], items: list[str], slop: int) -> None:
        if not all(term in self.lists for term in phrase):
            return
        held = [self.lists[term] for term in phrase]
        found = _near(held, slop)
        hits = _near(held, 0) if slop and len(found) else found
        np.add.at(self.marks, hits, 1)
        np.add.at(self.marks, hits + len(phrase), -1)
        for places, into in ((hits, self.exact), (found, self.near)):
            for doc in set((np.searchsorted(self.starts, places + slop, side="right") - 1).tolist()):
                into[doc].update(items)

    def report(self) -> pa.RecordBatch:
        self.complete()
        inside = np.concatenate([[0], np.cumsum(np.cumsum(self.marks) > 0)])
        strings = pa.list_(pa.string())
        return pa.RecordBatch.from_arrays(
            [
                pa.array(self.doc_ids, pa.int64()), pa.array(self.n), pa.array(inside[self.starts + self.n] - inside[self.starts]),
                pa.array([sorted(x) for x in self.exact], strings), pa.array([sorted(x) for x in self.near], strings),
            ],
            names=["doc_id", "n_words", "n_hit", "items", "near_items"],
        )


def search(index: DataFrame, passages: DataFrame, slop: int = 0) -> DataFrame:
    """For every indexed document, which of the stored ``passages`` it holds.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside an exact
    occurrence), ``items`` with an exact occurrence, and ``near_items`` whose
    windows occur with every word at most ``slop`` places off.

    Only postings of terms that occur in a passage are read in full.  A task
    holds one block's postings at a time; the passages to look up there follow
    in batches.
    """
    terms = passages.select(F.explode("words").alias("term")).distinct()
    often = index.where("term <> ''").join(terms, "term", "left_semi").groupBy("term").agg(F.sum("n").alias("often"))
    rarest = (
        passages.select("words", "items", F.explode("words").alias("term")).join(often, "term")
        .groupBy("words").agg(F.min_by("term", F.struct("often", "term")).alias("term"), F.any_value("items").alias("items"))
    )
    asked = index.where("term <> ''").select("block", "term").join(written(rarest, "filed-passages"), "term").select("block", "words", "items")
    listed = terms.union(index.sparkSession.range(1).select(F.lit("")))
    rows = index.join(listed, "term", "left_semi").unionByName(asked, allowMissingColumns=True)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, block = None, None
        for batch in batches:
            names = batch.column("block").to_pylist()
            cuts = [i for i in range(len(names)) if i == 0 or names[i] != names[i - 1]]
            for a, b in zip(cuts, [*cuts[1:], len(names)]):
                if names[a] != name:
                    if block:
                        yield block.report()
                    name, block = names[a], _Block()
                part = batch.slice(a, b - a)
                postings = part.column("words").null_count  # they come first
                block.add(part.slice(0, postings))
                if postings < part.num_rows:
                    block.complete()
                    for phrase, items in zip(*(part.slice(postings).column(c).to_pylist() for c in ("words", "items"))):
                        block.look_up(phrase, items, slop)
        if block:
            yield block.report()

    return rows.repartition("block").sortWithinPartitions("block", F.col("words").isNotNull()).mapInArrow(look_up, FOUND)


def decontaminate(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0) -> DataFrame:
    """Index ``documents`` and report the ``benchmark`` passages in each (see ``search``).

    Needs ``doc_id`` and ``text``, and ``item_id`` and ``text``; other columns
    are ignored.  One row comes back per input row, repeated ones too; NULL and
    empty texts have no words and no hits.
    """
    return search(build_index(documents), written(passages(benchmark_words(benchmark), window), "passages"), slop)
