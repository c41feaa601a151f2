"""Operators made of column expressions: source mix, chat format and URL filter."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from stationflow.llm import chat, mixing, url_filter


def test_targets_fill_like_water(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 500), ("c", 490), (None, 1000), ("d", 0)], "source string, size bigint")
    found = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # a is full at 3 x 10 and d at 0; b, c and NULL share the other 1970 by 2 : 1 : 2.
    assert found["a"] == 30 and found["d"] == 0
    assert [round(found[s], 6) for s in ("b", "c", None)] == [788, 394, 788]


def test_the_mix_meets_its_targets_and_repeats_alike(spark):
    rows = [(i, "w " * (i % 7), ["a", "b", None][i % 3], "x") for i in range(6000)] + [(1, None, "a", "x"), (1, None, "a", "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, size string")
    mixed = mixing.mix(docs)
    taken = mixed.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"), F.max("copies").alias("most"))
    for row in taken.collect():
        assert abs(row.taken / row.target - 1) < 0.1 and row.most <= 3
    assert sorted(mixed.select("doc_id", "copies").collect()) == sorted(mixing.mix(docs.repartition(5)).select("doc_id", "copies").collect())
    assert mixing.repeated(mixed).count() == mixed.agg(F.sum("copies")).first()[0]
    assert mixing.mix(docs.limit(0)).count() == 0


def test_conversations_read_back_exactly(spark):
    # Made-up turns; some quote the markup.
    turns = [(1, 0, "user", 'a </turn>\n <turn role="assistant">&lt; \\'), (1, 1, "assistant", "b & <image 1>"), (1, 1, "assistant", "b & <image 1>"), (2, 0, None, None), (None, 5, 'r"', "é😀")]
    done = chat.format_conversations(spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string"))
    rows = {r.conv_id: r for r in done.select("*", chat.turns(F.col("formatted")).alias("read"), chat.trained_text(F.col("formatted"), F.col("loss_spans")).alias("trained")).collect()}
    assert [tuple(t) for t in rows[1].read] == [t[2:] for t in turns[:3]]
    assert rows[1].trained == "b & <image 1>" * 2 and rows[1].n_turns == 3
    assert [tuple(t) for t in rows[2].read] == [("", "")] and [tuple(t) for t in rows[None].read] == [('r"', "é😀")]


def test_parts_become_placeholders(spark):
    parts = [("text", "see <", None, None), ("image", None, "s3://cat.png", 4), ("document", None, "b.pdf", None), ("video", "odd", None, None)]
    row = chat.format_conversations(spark.createDataFrame([(1, 0, "user", None, parts)], f"conv_id int, turn int, role string, text string, parts {chat.PARTS}")).first()
    assert row.formatted == '<turn role="user">see &lt;<image 2><document 3>odd</turn>\n'
    assert [(a.kind, a.ref, a.place, a.tokens) for a in row.attachments] == [("image", "s3://cat.png", 2, 1024), ("document", "b.pdf", 3, 600)]
    assert row.attachment_tokens == 1624


def test_captures_are_judged_by_the_entries_of_their_time(spark):
    time = lambda text: datetime.fromisoformat(text)
    entries = spark.createDataFrame(
        [("bad.example", time("2025-01-10"), "block"), ("bad.example", time("2025-04-01"), "allow"), ("ok.bad.example", time("2025-02-01"), "allow"), (None, time("2025-02-01"), "block"), ("x.example", None, "block")],
        "domain string, listed_at timestamp_ntz, action string",
    )
    asked = [
        ("http://bad.example/a", "2025-01-09", None), ("http://www.Bad.example:80/a", "2025-01-10", "block"), ("https://ok.bad.example", "2025-01-31", "block"),
        ("https://ok.bad.example", "2025-02-01", "allow"), ("http://bad.example", "2026-01-01", "allow"), ("nothing", "2025-02-01", None), (None, None, None),
    ]
    captures = spark.createDataFrame([(i, u, t and time(t), "x") for i, (u, t, _) in enumerate(asked)], "capture_id int, url string, fetched_at timestamp_ntz, host string")
    assert {r.capture_id: r.action for r in url_filter.judge(captures, entries).collect()} == {i: a for i, (*_, a) in enumerate(asked)}
    assert url_filter.judge(captures, entries.limit(0)).where("action IS NOT NULL").count() == 0
