"""Passage search and URL filter against plain versions of themselves, on random made-up rows."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np

from stationflow.llm import decontaminate, url_filter


def test_passages_equal_a_search_of_every_window(spark):
    draw = np.random.default_rng(11)
    words = lambda n, most: [f"w{i}" for i in draw.zipf(1.6, n) % most]
    texts = [words(draw.integers(0, 400), 9) for _ in range(60)]
    items = {f"i{k}": words(draw.integers(1, 14), 9) for k in range(150)} | {"absent": ["w1", "nowhere"]}
    for k in range(12):  # some items are copied from the texts
        text = texts[draw.integers(60)]
        items[f"copy{k}"] = text[5:22] or ["w0"]
    found = decontaminate.decontaminate(
        spark.createDataFrame([(i, ", ".join(t).upper()) for i, t in enumerate(texts)], "doc_id bigint, text string").repartition(4),
        spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id string, text string"), window=6,
    ).collect()
    assert len(found) == len(texts)
    for row in found:
        text, hit, held = texts[row.doc_id], set(), set()
        for name, item in items.items():
            for at in range(max(1, len(item) - 5)):
                part = item[at : at + 6]
                for start in range(len(text) - len(part) + 1):
                    if text[start : start + len(part)] == part:
                        hit |= set(range(start, start + len(part)))
                        held.add(name)
        assert (row.n_words, row.n_hit, row["items"]) == (len(text), len(hit), sorted(held))


def test_the_index_holds_words_that_no_benchmark_has(spark):
    index = decontaminate.build_index(spark.createDataFrame([(1, "one two two"), (2, None)], "doc_id bigint, text string"))
    assert {r.term: r.n for r in index.where("term <> ''").collect()} == {"one": 1, "two": 2}


def test_captures_are_judged_as_by_reading_the_whole_list(spark):
    draw = np.random.default_rng(4)
    day = lambda: datetime(2025, 1, 1) + timedelta(days=int(draw.integers(0, 400)))
    names = ["a.example", "x.a.example", "y.x.a.example", "b.example", "example", "c.test"]
    log = [(names[draw.integers(5)], day(), ["block", "allow"][draw.integers(2)]) for _ in range(80)]
    # No ids, repeated rows, and times long after the last entry.
    times = [day() for _ in range(300)] + [datetime(2101, 5, 1), datetime(9999, 1, 1)] * 3
    rows = [(f"http://{names[draw.integers(6)]}/p", t, i) for i, t in enumerate(times)]
    rows += rows[:5]
    captures = spark.createDataFrame([(None, *r) for r in rows], "capture_id int, url string, fetched_at timestamp_ntz, action int")
    judged = url_filter.judge(captures, spark.createDataFrame(log, "domain string, listed_at timestamp_ntz, action string"))

    def expected(url, at):
        labels = url.split("/")[2].split(".")
        for i in range(len(labels)):
            domain = ".".join(labels[i:])
            held = max(((t, a) for d, t, a in log if d == domain and t <= at), default=None)
            if held:
                return (domain, held[1], held[0])
        return (None, None, None)

    got = sorted((r.url, r.fetched_at, str((r.decided_by, r.action, r.listed_at))) for r in judged.collect())
    assert got == sorted((u, t, str(expected(u, t))) for u, t, _ in rows)
