"""The filtering stages of the corpus pipeline on rows whose ids are NULL or repeated."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline

PASSAGE = "the quick brown fox jumps over the lazy dog and runs home again"
COPY = " ".join(f"copied{i}" for i in range(30))


def documents(spark):
    """Made-up documents; the third column shows that further columns stay."""
    rows = [
        (None, COPY, "a"), (None, COPY, "b"), (1, COPY + " end", "c"), (1, "a clean text of its own", "d"),
        (2, f"some words before {PASSAGE} and after", "e"), (2, "clean text beside a leak", "f"), (None, PASSAGE, "g"), (None, None, "h"), (3, "", "i"),
    ]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string")


def test_one_row_of_each_group_of_near_copies_stays(spark):
    docs = documents(spark)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    names = Counter(r["source"] for r in kept.collect())
    assert set(names.values()) == {1} and len(set("abc") & set(names)) == 1
    assert set("defghi") <= set(names)


def test_only_rows_with_a_benchmark_passage_go(spark, tmp_path):
    spark.createDataFrame([("q1", PASSAGE)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = corpus_pipeline.drop_contaminated(spark, documents(spark), str(tmp_path))
    assert sorted(r["source"] for r in kept.collect()) == list("abcdfhi")
