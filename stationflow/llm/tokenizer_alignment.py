"""How two tokenizers cut the same texts, and which of their tokens go together.

Each distinct text is tokenised and aligned once: documents are shuffled by
their full text, counts of token pairs are weighted by the number of copies, and
the measures are joined back to the documents by the text's digest.

Both tokenizers start a new token at a single space, so a text falls into chunks
(a space and what follows it) that are cut alike wherever they occur.  Texts are
processed a slice at a time, and each distinct chunk of a slice is aligned once.
A text in which white space stands before a space, where a token may span both,
is one chunk.

How often a pair of tokens is linked is known only after all texts were seen.
Every slice therefore asks for the counts of its own distinct pairs, and gets
them back in one group, whose size follows the slice and not the corpus.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.llm.storage import written
from stationflow.llm.words import distinct, slices

#: Bytes of text aligned together; larger slices share more pairs.
ALIGNED_BYTES = 12 << 20
#: Chunks handed to a tokenizer at a time; its results take far more memory than the ids.
CHUNKS_AT_ONCE = 10_000
#: Texts in which a chunk could not be cut by itself (RE2 syntax).
NOT_DIVISIBLE = r"^ |[\s\x0B\x1C-\x1F\x{85}\pZ] | $"

COUNTS = ("n_a", "n_b", "n_groups", "n_links")
ALIGNED = (
    "slice bigint, digest string, chunks array<int>, groups_sha256 string, "
    + ", ".join(f"{c} bigint" for c in COUNTS)
    + ", pairs array<bigint>, docs array<bigint>, links array<int>, link_ends array<int>"
)
MEASURES = "digest string, groups_sha256 string, " + ", ".join(f"{c} bigint" for c in (*COUNTS, "n_best", "count_sum"))


def byte_characters() -> dict[str, int]:
    """The character by which byte-level vocabularies write each byte.

    Printable bytes stand for themselves, the others follow from U+0100 on.
    """
    plain = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = (b for b in range(256) if b not in plain)
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteLevelTokenizer:
    """A byte-level BPE tokenizer from its JSON file; strings of special tokens are ordinary text."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on each core already
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_file(path)
        self.model.encode_special_tokens = True
        byte = byte_characters()
        self.tokens = [b""] * self.model.get_vocab_size()
        for token, i in self.model.get_vocab().items():
            self.tokens[i] = bytes(byte[c] for c in token) if all(c in byte for c in token) else token.encode()

    def encode(self, chunks: list[str]) -> list[list[int]]:
        """Ids of each chunk with a space before it."""
        return [e.ids for e in self.model.encode_batch_fast([" " + c for c in chunks], add_special_tokens=False)]


class PieceTokenizer:
    """A sentence-piece tokenizer from its model file; it adds the space before a chunk itself."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        pieces = [(i, self.model.id_to_piece(i)) for i in range(self.model.get_piece_size())]
        self.tokens = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces]

    def encode(self, chunks: list[str]) -> list[list[int]]:
        return self.model.encode(chunks, num_threads=1)


@lru_cache(maxsize=2)
def _tokenizers(a_file: str, b_file: str) -> tuple[ByteLevelTokenizer, PieceTokenizer]:
    return ByteLevelTokenizer(a_file), PieceTokenizer(b_file)


def align(a: list[int], b: list[int], a_tokens: list[bytes], b_tokens: list[bytes]) -> tuple[list[tuple[int, int]], str, int]:
    """Links, groups as text and number of groups of one chunk, whose tokens cover the same bytes.

    Walks along both at once; each step is one overlapping pair of tokens.
    """
    links, groups, i, j, first_a, first_b = [], [], 0, 0, 0, 0
    left_a = left_b = 0
    while i < len(a) or j < len(b):
        left_a = left_a or len(a_tokens[a[i]])
        left_b = left_b or len(b_tokens[b[j]])
        links.append((a[i], b[j]))
        step = min(left_a, left_b)
        left_a -= step
        left_b -= step
        i += not left_a
        j += not left_b
        if not left_a and not left_b:
            groups.append(f"{','.join(map(str, a[first_a:i]))}|{','.join(map(str, b[first_b:j]))}")
            first_a, first_b = i, j
    return links, ";".join(groups), len(groups)


class Chunks:
    """The distinct chunks of a slice with their alignments."""

    def __init__(self, chunks: list[str], a: ByteLevelTokenizer, b: PieceTokenizer):
        n = len(chunks)
        self.groups, self.same = [""] * n, np.ones(n, bool)
        self.counts = np.zeros((len(COUNTS), n), np.int64)
        pairs, ends, at = [], [0], 0
        for some in batched(chunks, CHUNKS_AT_ONCE):
            for chunk, x, y in zip(some, a.encode(list(some)), b.encode(list(some))):
                whole = b" " + chunk.encode()
                links, n_groups = [], 0
                self.same[at] = b"".join([a.tokens[t] for t in x]) == whole == b"".join([b.tokens[t] for t in y])
                if self.same[at]:
                    links, self.groups[at], n_groups = align(x, y, a.tokens, b.tokens)
                    pairs += [s * len(b.tokens) + t for s, t in links]
                self.counts[:, at] = len(x), len(y), n_groups, len(links)
                ends.append(len(pairs))
                at += 1
        self.pairs, self.ends = np.array(pairs, np.int64), np.array(ends, np.int64)


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size, one range after another."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))


def align_texts(texts: pa.Array, copies: np.ndarray, a: ByteLevelTokenizer, b: PieceTokenizer) -> dict[str, pa.Array]:
    """The columns of ``ALIGNED`` for a slice of distinct texts: a row for each, and one for the slice."""
    divisible = pc.invert(pc.match_substring_regex(texts, NOT_DIVISIBLE))
    lists = pc.if_else(divisible, pc.split_pattern(texts, " "), pa.ListArray.from_arrays(np.arange(len(texts) + 1, dtype=np.int32), texts))
    encoded = lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    n = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    chunks = Chunks(encoded.dictionary.to_pylist(), a, b)
    text = np.repeat(np.arange(len(n)), n)
    fits = np.bincount(text, ~chunks.same[codes], len(n)) == 0
    codes, text = codes[fits[text]], text[fits[text]]
    n = np.where(fits, n, 0)
    ends = np.concatenate([[0], np.cumsum(n)])
    digests = [
        hashlib.sha256(";".join([chunks.groups[c] for c in codes[s:e].tolist()]).encode()).hexdigest() if e > s else ""
        for s, e in zip(ends[:-1].tolist(), ends[1:].tolist())
    ]
    # Each text counts once for a pair, however often it holds it, and as often as it has copies.
    sizes = np.diff(chunks.ends)[codes]
    pairs, links = np.unique(chunks.pairs, return_inverse=True)
    held = distinct(np.repeat(text, sizes) * max(1, len(pairs)) + links[ranges(chunks.ends[codes], sizes)])
    docs = np.bincount(held % max(1, len(pairs)), copies[held // max(1, len(pairs))], len(pairs)).astype(np.int64)
    one = lambda values, kind: pa.array([None] * len(texts) + [values], pa.list_(kind))
    per_text = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(codes, pa.int32()))
    return {
        "chunks": pa.concat_arrays([per_text, pa.array([None], per_text.type)]),
        "groups_sha256": pa.array([*digests, None], pa.string()),
        **{c: pa.array([*np.bincount(text, k[codes], len(n)).astype(np.int64).tolist(), None], pa.int64()) for c, k in zip(COUNTS, chunks.counts)},
        "pairs": one(pairs, pa.int64()), "docs": one(docs, pa.int64()),
        "links": one(links.astype(np.int32), pa.int32()), "link_ends": one(chunks.ends.astype(np.int32), pa.int32()),
    }


def pair_counts(aligned: DataFrame, b_size: int) -> DataFrame:
    """For each pair of linked tokens, the number of documents that hold it and whether its A token has no commoner one."""
    counted = (
        aligned.where("pairs IS NOT NULL")
        .select(F.inline(F.arrays_zip("pairs", "docs")))
        .groupBy(F.col("pairs").alias("pair"))
        .agg(F.sum("docs").alias("docs"))
        .where("docs > 0")
    )
    counted = written(counted.withColumn("a", F.floor(F.col("pair") / b_size).cast("int")), "pair-counts")
    most = counted.groupBy("a").agg(F.max("docs").alias("most"))
    return counted.join(most, "a").select("pair", "docs", (F.col("docs") == F.col("most")).alias("best"))


def _measured(rows: pa.Table, counts: pa.Table) -> pa.Table:
    """Measures of the texts of one slice, given the counts of its pairs."""
    whole = pc.is_valid(rows["pairs"])
    texts, of_slice = rows.filter(pc.invert(whole)).combine_chunks(), rows.filter(whole).to_pylist()[0]
    pairs = np.array(of_slice["pairs"], np.int64)
    docs, best = np.zeros(len(pairs), np.int64), np.zeros(len(pairs), np.int64)
    at = np.searchsorted(pairs, counts["pair"].to_numpy())
    docs[at], best[at] = counts["docs"].to_numpy(), counts["best"].to_numpy()
    links, ends = np.array(of_slice["links"], np.int64), np.array(of_slice["link_ends"], np.int64)
    up_to = lambda values: np.concatenate([[0], np.cumsum(values)])
    lists = pa.concat_arrays(texts["chunks"].chunks)
    codes = lists.flatten().to_numpy(zero_copy_only=False)
    text_ends = up_to(pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    for name, values in (("n_best", best), ("count_sum", docs)):
        per_chunk = np.diff(up_to(values[links])[ends])
        texts = texts.append_column(name, pa.array(np.diff(up_to(per_chunk[codes])[text_ends])))
    return texts.select([field.split()[0] for field in MEASURES.split(", ")])


def align_tokenizers(documents: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """For each document, how the tokens of a byte-level (A) and a piece tokenizer (B) line up.

    Needs ``doc_id`` and ``text``; other columns are ignored, repeated rows give
    a row each.  Returns ``doc_id`` and:

    * ``n_a``, ``n_b``: tokens of the text with a space before it;
    * ``n_groups``: pieces between byte positions where tokens of both end, and
      ``groups_sha256``, the digest of their ids (``a1,a2|b1;a3|b2,b3``);
    * ``n_links``: pairs of tokens that share a byte;
    * ``count_sum``: over the links, how many documents link the same ids, and
      ``n_best``, links whose ids are linked in more documents than, or as many
      as, those of any other link of the same A id.

    A text that is NULL or empty, or that a tokenizer doesn't give back byte for
    byte, has no tokens: its numbers are 0 and its digest is the empty text.
    """

    def aligned_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = _tokenizers(a_file, b_file)
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for piece in slices(batch, size=ALIGNED_BYTES):
                columns = align_texts(pa.concat_arrays([piece.column("text")]), piece.column("copies").to_numpy(), a, b)
                key = {"slice": pa.array([number] * (piece.num_rows + 1)), "digest": pa.array([*piece.column("digest").to_pylist(), None], pa.string())}
                columns = key | columns
                yield pa.RecordBatch.from_arrays([columns[f.split()[0]] for f in ALIGNED.split(", ")], names=[f.split()[0] for f in ALIGNED.split(", ")])
                number += 1

    digest = F.sha2("text", 256)
    texts = documents.where("text <> ''").groupBy("text").agg(F.count(F.lit(1)).alias("copies")).withColumn("digest", digest)
    aligned = written(texts.mapInArrow(aligned_slices, ALIGNED), "aligned-texts", compression="zstd")
    wanted = aligned.where("pairs IS NOT NULL").select(F.col("slice").alias("asked_by"), F.explode("pairs").alias("pair"))
    counts = pair_counts(aligned, _tokenizers(a_file, b_file)[1].model.get_piece_size())
    found = wanted.join(counts, "pair")
    measures = aligned.groupBy("slice").cogroup(found.groupBy("asked_by")).applyInArrow(_measured, MEASURES)
    numbers = [c.split()[0] for c in MEASURES.split(", ")[2:]]
    return (
        documents.select("doc_id", digest.alias("digest"))
        .join(measures, "digest", "left")
        .select("doc_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in numbers], F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))
    )
