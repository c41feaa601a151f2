"""Mixing sources to target weights by repeating documents.

Sizes are summed per source, each source gets a share of the total by weight,
and a document is emitted ``floor(rate)`` times plus once more with the
fraction as probability, where ``rate`` is its source's target over its size.
The extra copy depends on a hash of the document, so reruns agree.

Were documents drawn one by one, a long one could decide for a small source.  So
each source's draws are spread over the sizes of its documents: of a size class,
as many documents get the extra copy as the fraction of all documents up to there
leaves, those with the least hashes.  Every document still has the fraction as its
probability, and a source misses its target by about one document at most.  All
that needs is counts per source, size class and range of hashes, from which
follows the hash up to which a class is taken.

A source may be repeated at most ``max_repeats`` times; what it cannot take is
shared out among the others by weight.  That is a water level: in order of
``cap / weight``, sources below the level are filled to their cap and the rest
hold ``level * weight``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow.llm.storage import written

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
#: Size classes for each doubling of the size, and ranges into which hashes are counted.
CLASSES_PER_DOUBLING = 32
HASH_RANGES = 256
RESULT_COLUMNS = ("size", "source_size", "target", "copies")


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """One row per source: ``source``, ``source_size`` and ``target``.

    ``sizes`` has the columns ``source`` and ``size``.  Weights go to the
    sources in code point order, NULL last, and repeat.  The windows below see
    one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    caps = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn.cast("int")))
        .withColumn("cap", F.col("source_size").cast("double") * max_repeats)
    )
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = filling.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = caps.withColumn("place", F.row_number().over(filling)).withColumn("level", left / weight_left)
    fits = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.struct("place", "level"))
    return levels.withColumn("level", F.min(fits).over(everything)["level"]).select(
        "source", "source_size", F.least("cap", F.col("level") * F.col("weight")).alias("target")
    )


def _size_class(size: Column) -> Column:
    return F.floor(F.log2(size + 1) * CLASSES_PER_DOUBLING).cast("int")


def _fraction(*of: Column | str) -> Column:
    """A number from 0 to 1 that follows from a hash."""
    return F.shiftrightunsigned(F.xxhash64(*of), 11) / F.lit(float(1 << 53))


def extra_copies(counts: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """For each source, ``limits`` by size class: documents with a draw below it get an extra copy.

    A source has at most some hundred classes, so the result stays small enough
    to be sent to every task.

    ``counts`` has the number of documents (``n``) per ``source``, ``class`` and
    ``range`` of draws.  The windows see one row for each of these.
    """
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0))
    known = targets.select(F.col("source").alias("__source"), rate.alias("rate"))
    up_to_class = Window.partitionBy("source").orderBy("class")
    taken = lambda documents: F.floor(documents * (F.col("rate") - F.floor("rate")) + _fraction(F.lit(seed), F.coalesce("source", F.lit(""))))
    classes = (
        counts.groupBy("source", "class").agg(F.sum("n").alias("own"))
        .withColumn("so_far", F.sum("own").over(up_to_class))
        .join(known, F.col("source").eqNullSafe(F.col("__source")))
        .select(F.col("source").alias("__source"), F.col("class").alias("__class"), (taken(F.col("so_far")) - taken(F.col("so_far") - F.col("own"))).alias("wanted"))
    )
    up_to_range = Window.partitionBy("source", "class").orderBy("range")
    ranges = counts.withColumn("below", F.sum("n").over(up_to_range) - F.col("n")).join(
        classes, F.col("source").eqNullSafe(F.col("__source")) & (F.col("class") == F.col("__class"))
    )
    # Whole ranges while they fit, then the part of the next one that is still wanted.
    share = F.greatest(F.lit(0.0), F.least(F.lit(1.0), (F.col("wanted") - F.col("below")) / F.col("n")))
    limit = F.coalesce(F.max(F.when(share > 0, (F.col("range") + share) / HASH_RANGES)), F.lit(0.0))
    per_class = ranges.groupBy("source", "class").agg(limit.alias("limit"))
    return per_class.groupBy("source").agg(F.map_from_entries(F.collect_list(F.struct("class", "limit"))).alias("limits"))


def mix(
    documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = 17
) -> DataFrame:
    """Documents with ``size``, ``source_size``, ``target`` and ``copies``, the times the mix takes each.

    Needs ``doc_id``, ``text`` and ``source``.  Documents without a source form
    one source of their own.  NULL and empty texts have size 0 and add nothing
    to the mix, whatever their copies.  Input columns with a result's name are
    replaced.  Repeated rows are decided alike.
    """
    documents = documents.drop(*RESULT_COLUMNS).withColumn("size", word_count(F.col("text")))
    draw, size_class = _fraction(F.lit(seed), "doc_id", "text"), _size_class(F.col("size"))
    counts = written(
        documents.groupBy("source", size_class.alias("class"), F.floor(draw * HASH_RANGES).cast("int").alias("range"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("size")),
        "source-counts",
    )
    targets = written(source_targets(counts.select("source", "size"), weights, max_repeats), "source-targets")
    limits = extra_copies(counts, targets, seed)
    known = targets.join(limits.withColumnRenamed("source", "__own"), F.col("source").eqNullSafe(F.col("__own"))).select(
        F.col("source").alias("__source"), "source_size", "target", F.col("limits").alias("__limits")
    )
    known = written(known, "source-limits")  # so that Spark knows how small it is
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0))
    return (
        documents.join(known, F.col("source").eqNullSafe(F.col("__source")))
        .withColumn("copies", F.floor(rate) + (draw < F.try_element_at("__limits", size_class)).cast("bigint"))
        .drop("__source", "__limits")
    )


def repeated(mixed: DataFrame) -> DataFrame:
    """The mix itself: every document as many times as ``copies`` says."""
    turns = F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("copies")))
    return mixed.where("copies > 0").withColumn("__turn", turns).drop("__turn", *RESULT_COLUMNS)
