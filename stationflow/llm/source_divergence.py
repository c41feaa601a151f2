"""How far the sources of each language differ in their words.

Words are counted per language and source, combined in every task first.  A
language keeps the terms that enough of its documents hold.  A term's rate in a
group is a whole number of billionths, so all results are exact.

Two reports come from the same counts.  ``pair`` measures each source against
every other one of its language.  ``term`` names the words by which a source
stands out from its language.  A term that others beat in all three of group
count (higher), language count (lower) and byte order (earlier) ranks below them
whatever the totals are.  So each partition keeps only its skyband, the terms that
fewer than ``TOP_TERMS`` others beat, skybands are merged, and what is left is
ranked by its exact value.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow.llm.storage import written
from stationflow.llm.words import slices, split_words

LEAST_DOCUMENTS = 30
TOP_TERMS = 50
SMOOTHING = 5
#: Lower-cases A-Z and turns every other ASCII character but a-z into a blank.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
#: Rates in the matrix of sources and terms that one task compares at a time.
CELLS = 2_000_000
#: Terms compared at once when a skyband is made.
BLOCK = 512

GROUP = ["lang", "source"]
COUNTED = "lang string, source string, term string, count bigint, docs bigint"
BAND = "lang string, source string, term string, count bigint, in_lang bigint"
DISTANCES = "lang string, source string, other string, value bigint"


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term, per language and source of a slice of texts."""
    for batch in batches:
        for piece in slices(batch):
            words = split_words(piece.column("text"), LETTERS)
            names = [piece.column(c).dictionary_encode() for c in GROUP]
            lang, source = (n.indices.to_numpy().astype(np.int64) for n in names)
            owner, n_terms, n_sources = words.owners(), max(1, len(words.vocabulary)), max(1, len(names[1].dictionary))
            group = lang * n_sources + source
            held, times = np.unique(owner * n_terms + words.codes, return_counts=True)
            keys, at = np.unique(group[held // n_terms] * n_terms + held % n_terms, return_inverse=True)
            group, term = np.divmod(keys, n_terms)
            yield pa.RecordBatch.from_arrays(
                [
                    names[0].dictionary.take(pa.array(group // n_sources)), names[1].dictionary.take(pa.array(group % n_sources)),
                    words.vocabulary.take(pa.array(term)),
                    pa.array(np.bincount(at, times, len(keys)).astype(np.int64)), pa.array(np.bincount(at, minlength=len(keys)).astype(np.int64)),
                ],
                names=[c.split()[0] for c in COUNTED.split(", ")],
            )


def rate(count: Column, size: Column) -> Column:
    """``1 + floor(10**9 * (count + 5) / size)`` for counts below ``size``, by long division.

    Three digits at a time, so that 64 bits suffice for any corpus.
    """
    rest, digits = count + SMOOTHING, F.lit(0).cast("bigint")
    for _ in range(3):
        digits = digits * 1000 + F.call_function("div", rest * 1000, size)
        rest = (rest * 1000) % size
    return digits + 1


def kept_terms(documents: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """Counts per language, source and term, for terms that enough documents of the language hold.

    ``in_lang`` is the term's count in the whole language; ``leads`` marks one
    row for each term of a language.
    """
    counted = (
        documents.mapInArrow(count_terms, COUNTED).groupBy(*GROUP, "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
    )
    term = Window.partitionBy("lang", "term")  # one row per source
    return (
        counted.withColumn("in_lang", F.sum("count").over(term))
        .withColumn("in_docs", F.sum("docs").over(term))
        .withColumn("leads", F.col("source") == F.min("source").over(term))
        .where(F.col("in_docs") >= least_documents)
        .select(*GROUP, "term", "count", "in_lang", "leads")
    )


def group_sizes(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """One row per language and source that occurs: smoothed sizes of both, and into how many blocks the terms are cut."""
    totals = terms.groupBy(*GROUP).agg(F.sum("count").alias("own"), F.count_if("leads").alias("leading"))
    lang = Window.partitionBy("lang")  # one row per source
    found = documents.select(*GROUP).distinct().join(totals, GROUP, "left").fillna(0, ["own", "leading"])
    vocabulary = F.sum("leading").over(lang)
    return found.select(
        *GROUP,
        (F.col("own") + SMOOTHING * vocabulary).alias("size"),
        (F.sum("own").over(lang) + SMOOTHING * vocabulary).alias("lang_size"),
        (F.ceil(vocabulary * F.count(F.lit(1)).over(lang) / CELLS)).cast("int").alias("blocks"),
    )


def skyband(terms: pa.Table, k: int = TOP_TERMS) -> pa.Table:
    """The rows that fewer than ``k`` others beat in higher ``count``, lower ``in_lang`` and earlier ``term``.

    In this order a row comes after all that beat it.  A row left out is beaten
    by ``k`` others, which also beat whatever it beats, so only kept rows and
    those of the same block need counting.
    """
    terms = terms.sort_by([("count", "descending"), ("in_lang", "ascending"), ("term", "ascending")]).combine_chunks()
    in_lang = terms["in_lang"].to_numpy()
    place = np.empty(len(terms), np.int64)
    place[pc.sort_indices(terms["term"]).to_numpy()] = np.arange(len(terms))
    kept = np.zeros(0, np.int64)
    for start in range(0, len(terms), BLOCK):
        block = np.arange(start, min(start + BLOCK, len(terms)))
        beats = lambda rows: (in_lang[rows] <= in_lang[block, None]) & (place[rows] < place[block, None])
        beaten = beats(kept).sum(axis=1) + np.tril(beats(block), -1).sum(axis=1)
        kept = np.concatenate([kept, block[beaten < k]])
    return terms.take(pa.array(kept))


def skybands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The skyband of each group of a partition that is sorted by group.  Holds one group's skyband and one batch."""
    held, key = None, None
    for batch in batches:
        codes = [batch.column(c).dictionary_encode().indices.to_numpy() for c in GROUP]
        starts = np.flatnonzero(np.concatenate([[True], (np.diff(codes[0]) != 0) | (np.diff(codes[1]) != 0)])[: batch.num_rows])
        for a, b in zip(starts.tolist(), [*starts[1:].tolist(), batch.num_rows]):
            rows = pa.Table.from_batches([batch.slice(a, b - a)])
            if (rows["lang"][0].as_py(), rows["source"][0].as_py()) == key:
                rows = pa.concat_tables([held, rows])
            elif held is not None:
                yield from held.to_batches()
            held = skyband(rows)
            key = held["lang"][0].as_py(), held["source"][0].as_py()
    if held is not None:
        yield from held.to_batches()


def distinctive_terms(terms: DataFrame, sizes: DataFrame, top: int = TOP_TERMS) -> DataFrame:
    """For each language and source, the terms whose rate exceeds the language's most."""
    rows = terms.select(*[c.split()[0] for c in BAND.split(", ")])
    parts = rows.sortWithinPartitions(*GROUP).mapInArrow(skybands, BAND)
    merged = parts.repartition(*GROUP).sortWithinPartitions(*GROUP).mapInArrow(skybands, BAND)
    value = rate(F.col("count"), F.col("size")) - rate(F.col("in_lang"), F.col("lang_size"))
    in_order = Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item")
    return (
        merged.join(sizes, GROUP)
        .select(*GROUP, F.col("term").alias("item"), value.alias("value")).where("value > 0")
        .withColumn("rank", F.row_number().over(in_order)).where(F.col("rank") <= top)
    )


def _distances(terms: pa.Table, sources: pa.Table) -> pa.Table:
    """Sums over a block of terms of the differences between the rates of any two sources of a language."""
    sources = sources.sort_by("name")
    names, codes = sources["name"].combine_chunks(), terms["term"].combine_chunks().dictionary_encode()
    rates = np.repeat(sources["unseen"].to_numpy()[:, None], len(codes.dictionary), axis=1)
    rates[pc.index_in(terms["source"].combine_chunks(), names).to_numpy(), codes.indices.to_numpy()] = terms["rate"].to_numpy()
    first, second = np.triu_indices(len(names), 1)
    sums = [np.abs(rates[i + 1 :] - rates[i]).sum(axis=1) for i in range(len(names))]
    lang = sources["of_lang"].combine_chunks().take(pa.array(first))
    return pa.table([lang, names.take(pa.array(first)), names.take(pa.array(second)), np.concatenate(sums)], names=["lang", "source", "other", "value"])


def source_distances(terms: DataFrame, sizes: DataFrame) -> DataFrame:
    """For each source, all others of its language by how much their rates differ over all terms.

    Terms are dealt out in blocks; a task compares all sources over one block.
    """
    block = F.when(F.col("blocks") > 1, F.pmod(F.xxhash64("term"), "blocks")).otherwise(0).cast("int")
    rates = terms.join(sizes, GROUP).select(*GROUP, "term", block.alias("block"), rate(F.col("count"), F.col("size")).alias("rate"))
    unseen = F.when(F.col("size") > 0, rate(F.lit(0).cast("bigint"), F.col("size"))).otherwise(0)
    sources = sizes.select(
        F.col("lang").alias("of_lang"), F.col("source").alias("name"), unseen.alias("unseen"),
        F.explode(F.sequence(F.lit(0), F.greatest(F.col("blocks"), F.lit(1)) - 1)).alias("of_block"),
    )
    parts = rates.groupBy("lang", "block").cogroup(sources.groupBy("of_lang", "of_block")).applyInArrow(_distances, DISTANCES)
    both = F.inline(F.array(F.struct(F.col("source"), F.col("other").alias("item")), F.struct(F.col("other").alias("source"), F.col("source").alias("item"))))
    in_order = Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item")
    return (
        parts.groupBy("lang", "source", "other").agg(F.sum("value").alias("value"))
        .select("lang", "value", both).select(*GROUP, "item", "value")
        .withColumn("rank", F.row_number().over(in_order))
    )


def source_divergence(documents: DataFrame) -> DataFrame:
    """Both reports: ``lang``, ``source``, ``part`` (``pair`` or ``term``), ``item``, ``value`` and ``rank``.

    Needs ``text``, ``lang`` and ``source``; a NULL in them is an empty string.
    Terms are runs of letters and non-ASCII characters, A-Z lower-cased.  A
    source without terms is compared like the others; a language without terms
    has distances of 0, and a lone source has none.
    """
    documents = documents.select("text", *[F.coalesce(c, F.lit("")).alias(c) for c in GROUP])
    terms = written(kept_terms(documents), "kept-terms")
    sizes = written(group_sizes(documents, terms), "source-sizes")
    parts = {"pair": source_distances(terms, sizes), "term": distinctive_terms(terms, sizes)}
    pair, term = (df.select(*GROUP, F.lit(part).alias("part"), "item", "value", "rank") for part, df in parts.items())
    return pair.unionByName(term)
