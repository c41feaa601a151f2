"""The operators applied to the tables of a data folder: each takes (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.llm import (
    decontaminate,
    language_id,
    language_model,
    mixing,
    near_duplicates,
    pii,
    source_divergence,
    token_files,
    tokenizer_alignment,
    toxicity,
)

END_OF_DOCUMENT = 2


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and how many of their words lie inside one."""
    found = decontaminate.decontaminate(table(spark, folder, "documents"), table(spark, folder, "benchmark"), slop=2)
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(F.sort_array("items"), ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("bigint").alias("n_near_items"),
    )


def token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Encode the corpus into binary shards and read every document back."""
    return token_files.token_files(table(spark, folder, "documents"), default_tokenizer(), END_OF_DOCUMENT)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix with target weights takes from each document."""
    return mixing.mix(table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document; every third labelled document is held out from the fit."""
    documents, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = toxicity.fit(documents, labels.where(~held_out))
    return toxicity.score(documents.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of personal data in every document, as counts and as text."""
    found = pii.find_personal_data(table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("base_spans", lambda s: s["kind"] == pii.KINDS.index(kind))).cast("bigint").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, pii.PATTERN_KINDS), F.sha2(pii.spans_text(F.col("base_spans")), 256).alias("base_sha256"), pii.spans_text(F.col("spans")).alias("spans")
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log probability of every document; every seventh is held out from training."""
    documents = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    model = language_model.train(documents.where(~F.coalesce(held_out, F.lit(False))))
    scores = language_model.score(documents, model)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("bigint").alias("train_tokens"), "base_score", "score"
    )


def aligned_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how usual its token pairs are."""
    files = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return tokenizer_alignment.align_tokenizers(table(spark, folder, "documents"), *files)


def diverging_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language lie apart, and the words by which each stands out."""
    return source_divergence.source_divergence(table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, told from its text; every fourth is held out from training."""
    documents = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language_id.fit(documents.where(~F.coalesce(held_out, F.lit(False))).select("text", "lang"))
    told = language_id.identify(documents.select("doc_id", "text"), model)
    return told.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")
