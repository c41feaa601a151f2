"""From raw documents to token shards, one stage after another.

Each stage takes (spark, docs, folder), works on all that its predecessor kept
and returns a DataFrame, which is written as Parquet and read again as the next
stage's ``docs``.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.llm import decontaminate, mixing, near_duplicates, token_files, toxicity
from stationflow.llm.queries import END_OF_DOCUMENT, default_tokenizer, table
from stationflow.llm.storage import written


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a model of the labelled ones takes for toxic."""
    model = toxicity.fit(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return toxicity.score(docs, model).where("predicted = 0").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the first as they are stored."""
    rows = _numbered(docs)
    groups = near_duplicates.near_duplicates(_by_number(rows))
    return _without(rows, groups.where("doc_id <> component_id")).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    rows = _numbered(docs)
    found = decontaminate.decontaminate(_by_number(rows), table(spark, folder, "benchmark"))
    return _without(rows, found.where("n_hit > 0")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin out documents so that the sources come near their target weights."""
    return mixing.repeated(mixing.mix(docs)).select(*docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode what is left into binary shards; one row per document says where it starts."""
    return token_files.token_files(docs, default_tokenizer(), END_OF_DOCUMENT)


ROW = "__row"


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` stored with a number for each row, which tells apart rows whose ``doc_id`` is NULL or repeated."""
    return written(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered", compression="zstd")


def _by_number(rows: DataFrame) -> DataFrame:
    return rows.select(F.col(ROW).alias("doc_id"), "text")


def _without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """``rows`` without those whose number is in ``dropped``, which is stored first so that Spark knows its size."""
    numbers = written(dropped.select(F.col("doc_id").alias(ROW)), "dropped")
    return rows.join(numbers, ROW, "left_anti")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_contaminated),
    ("source mix", mix_sources),
    ("token shards", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of a data folder."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
