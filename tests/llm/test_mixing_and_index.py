"""Source mixing against its targets, and token shards read through their index."""

from __future__ import annotations

import os

import numpy as np
import pytest
from helpers import data_root
from pyspark.sql import functions as F

from stationflow.llm import mixing, token_files
from stationflow.llm.storage import new_folder


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_each_source_misses_its_target_by_no_more_than_its_largest_document(spark, scale):
    mixed = mixing.mix(spark.read.parquet(os.path.join(data_root(), scale, "documents.parquet")))
    sources = mixed.groupBy("source").agg(
        F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"), F.max("size").alias("largest")
    )
    missed = [r for r in sources.collect() if abs(r["taken"] - r["target"]) > r["largest"]]
    assert not missed


def test_extra_copies_are_as_likely_for_every_document(spark):
    """Made-up documents of two sources; over many seeds, long and short ones are taken alike."""
    rows = [(i, "w " * (1 + i % 10 * 9), "a") for i in range(60)] + [(100 + i, "w " * 40, "b") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    taken = [{r["doc_id"]: r["copies"] for r in mixing.mix(docs, seed=s).where("source = 'a'").collect()} for s in range(12)]
    rate = mixing.mix(docs).where("source = 'a'").select(F.col("target") / F.col("source_size")).first()[0]
    long = [np.mean([c for i, c in t.items() if i % 10 > 4]) for t in taken]
    short = [np.mean([c for i, c in t.items() if i % 10 <= 4]) for t in taken]
    assert abs(np.mean(long) - rate) < 0.1 and abs(np.mean(short) - rate) < 0.1
    assert len({tuple(sorted(t.items())) for t in taken}) > 6


def test_documents_without_source_text_or_id_are_mixed_too(spark):
    docs = spark.createDataFrame(
        [(None, "a b", None, 1), (None, None, None, 2), (1, "a b", "s", 3), (1, "a b", "s", 4), (2, "", "t", 5)],
        "doc_id bigint, text string, source string, class int",
    )
    rows = mixing.mix(docs).collect()
    assert sorted(r["class"] for r in rows) == [1, 2, 3, 4, 5]
    assert len({r["copies"] for r in rows if r["doc_id"] == 1}) == 1
    assert mixing.mix(docs.limit(0)).count() == 0


@pytest.fixture
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_shards_are_read_by_key(spark, tokenizer):
    rows = [(i * 3, f"text number {i}") for i in range(50)] + [(None, "no key"), (None, "no key either"), (6, "again six")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(1)
    folder = new_folder(spark, "indexed")
    manifest = token_files.write_shards(docs, tokenizer, 2, folder)
    sound = {tuple(r) for r in token_files.read_shards(manifest, folder).collect()}
    assert sorted((r[0] for r in sound), key=lambda k: (k is not None, k)) == [None, None, *sorted([*range(0, 150, 3), 6])]
    names = [r["file"] for r in manifest.collect()]
    shards = [token_files.Shard(folder, name) for name in names]
    found = lambda key: [ids for s in shards if (ids := s.lookup(key)) is not None]
    assert len(found(9)) == 1 and found(9)[0][-1] == 2 and not found(10) and not found(-4)


def test_a_wrong_index_gives_other_documents():
    shard = object.__new__(token_files.Shard)
    keys = np.arange(20, dtype=np.int64) * 5
    shard.index = token_files.PerfectHash.of(keys)
    shard.record = np.zeros(20, np.int64)
    shard.record[shard.index.number(keys)] = np.arange(20)
    shard.ids, shard.ends = np.arange(20), np.arange(21)
    assert [shard.lookup(int(k))[0] for k in keys] == list(range(20)) and shard.lookup(7) is None
    shard.record = np.roll(shard.record, 1)
    assert [shard.lookup(int(k))[0] for k in keys] != list(range(20))
