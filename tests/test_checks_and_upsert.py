"""Quality checks, request URLs, text renderings and the archive upsert."""

from __future__ import annotations

import random

import numpy as np
import pytest
from helpers import raw_frame, ts
from pyspark.sql import functions as F

from stationflow import schemas
from stationflow.functions.text import plain_decimal
from stationflow.operators import quality, upsert


def test_duplicate_keys_count_keys_not_rows(spark):
    raw = raw_frame(
        spark,
        [
            ("alpha", "2026-04-01 05:00:00", 1.0, 1.0, "{}"),
            ("alpha", "2026-04-01 05:00:00", 1.0, 1.0, "{}"),
            ("alpha", "2026-04-01 05:00:00", 1.5, 1.0, '{"a": 1}'),
            ("beta", "2026-04-01 05:00:00", 1.0, 1.0, "{}"),
            ("beta", "2026-04-01 05:00:00", 1.0, 1.0, "{}"),
            (None, None, 1.0, 1.0, "{}"),
            (None, None, 1.0, 1.0, None),
            ("gamma", "2026-04-01 05:00:00", 1.0, 1.0, "{}"),
        ],
    )
    report = {(r["location_name"]): r for r in quality.duplicate_raw_keys(raw).collect()}
    assert (report["alpha"]["rows"], report["alpha"]["distinct_documents"], report["alpha"]["distinct_coordinates"]) == (
        3, 2, 2)
    assert (report[None]["rows"], report[None]["distinct_documents"]) == (2, 1)
    assert quality.duplicate_key_count(raw).collect()[0]["value"] == 3


def test_load_checks_and_first_empty_table(spark):
    raw = raw_frame(spark, [("alpha", "2026-04-01 05:00:00", 1.0, 1.0, "{}")] * 3)
    empty_hourly = spark.createDataFrame([], schemas.HOURLY)
    final = spark.createDataFrame([], schemas.FINAL)
    daily = spark.createDataFrame([], schemas.DAILY)
    rows = quality.validate_loaded(raw, empty_hourly, daily, final).collect()
    assert len(rows) == 5
    dupes = [r for r in rows if r["check_name"] == "duplicate_keys"][0]
    assert (dupes["value"], dupes["passed"]) == (1, True)
    with pytest.raises(ValueError, match="table hourly is empty"):
        quality.raise_on_empty(rows)


def test_null_tests_count_failing_rows(spark):
    df = spark.createDataFrame([(None, 1.0), (2.0, None), (None, None)], "lat double, lon double")
    rows = {(r["model"], r["column_name"]): r for r in quality.null_tests({"m": (df, ["lat", "lon"])}).collect()}
    assert (rows[("m", "lat")]["null_rows"], rows[("m", "lat")]["passed"]) == (2, False)
    assert rows[("m", "lon")]["null_rows"] == 2


def test_request_urls_fill_the_template(spark):
    sites = spark.createDataFrame(
        [
            (1, "A", 45.0, -121.75, "Europe/Paris", None, True, ts("2026-01-01 00:00:00")),
            (2, "B", 0.0001, 1.5, "auto", None, False, ts("2026-01-01 00:00:00")),
            (3, "C", 1.0, 2.0, None, None, None, ts("2026-01-01 00:00:00")),
        ],
        schemas.SITES,
    )
    urls = {r["site_id"]: r for r in quality.request_urls(sites, "x?lat={lat}&lon={lon}&tz={tz}").collect()}
    assert urls[1]["api_url"] == "x?lat=45.0&lon=-121.75&tz=Europe/Paris"
    assert urls[2]["api_url"] == "x?lat=0.0001&lon=1.5&tz=auto" and urls[2]["active"] is False
    assert urls[3]["api_url"] is None


def test_plain_decimal_is_the_shortest_round_trip_text(spark):
    rng = random.Random(7)
    values = [rng.uniform(-180, 180) for _ in range(2000)] + [round(rng.uniform(-90, 90), 4) for _ in range(2000)]
    values += [10 ** rng.uniform(-12, 15) * rng.choice([-1, 1]) for _ in range(2000)]
    values += [0.0, 45.0, 1e7, 1e-4, 123456789.125, -121.75]
    got = spark.createDataFrame([(v,) for v in values], "x double").select(
        "x", plain_decimal(F.col("x")).alias("text")
    )
    for row in got.collect():
        want = np.format_float_positional(row["x"], unique=True, trim="-")
        want = want if "." in want else want + ".0"
        assert row["text"] == want
        assert float(row["text"]) == row["x"]


def _batch(spark, rows):
    return raw_frame(spark, rows)


def test_upsert_updates_matches_and_adds_the_rest(spark):
    archive = raw_frame(
        spark,
        [
            ("alpha", "2026-04-01 01:00:00", 1.0, 1.0, '{"v": "A"}', "x"),
            ("beta", "2026-04-01 02:00:00", 2.0, 2.0, '{"v": "B"}'),
        ],
    )
    batch = _batch(
        spark,
        [
            ("alpha", "2026-04-01 01:00:00", 1.5, 1.0, '{"v": "C"}'),
            ("alpha", "2026-04-01 03:00:00", 1.0, 1.0, '{"v": "D"}'),
            ("alpha", "2026-04-01 03:00:00", 1.0, 1.0, '{"v": "D"}'),
            ("delta", "2026-04-01 04:00:00", 1.0, 1.0, "not json, made up"),
            ("eps", "2026-04-01 05:00:00", 1.0, 1.0, '{"v": 1}'),
            ("eps", "2026-04-01 05:00:00", 1.0, 2.0, '{"v": 1}'),
            (None, "2026-04-01 06:00:00", 1.0, 1.0, '{"v": "N"}'),
        ],
    )
    once = upsert.upsert(archive, batch)
    rows = {(r["location_name"], r["ingest_ts_utc"].hour): r for r in once.collect()}
    assert len(rows) == 4
    assert (rows[("alpha", 1)]["response_json"], rows[("alpha", 1)]["ingest_id"], rows[("alpha", 1)]["lat"]) == (
        '{"v": "C"}', "x", 1.5)
    assert rows[("alpha", 3)]["ingest_id"] is None and rows[("beta", 2)]["response_json"] == '{"v": "B"}'
    twice = upsert.upsert(once, batch)
    keyed = F.col("location_name").isNotNull()
    assert upsert.same_bag(once.where(keyed), twice.where(keyed)).collect()[0]["same"]
    assert twice.count() == once.count() + 1
    _, quarantined = upsert.split_batch(batch)
    assert sorted(r["reason"] for r in quarantined.collect()) == ["conflicting_key", "conflicting_key", "not_json"]


def test_upsert_in_order_equals_applying_batches_one_by_one(spark):
    rng = random.Random(3)
    names = ["a", "b", "c"]
    archive_rows = [(n, f"2026-04-01 0{h}:00:00", 1.0, 1.0, f'{{"v": "{n}{h}"}}', f"id{n}{h}") for n in names
                    for h in range(3)]
    archive = raw_frame(spark, archive_rows + archive_rows[:2])
    batch_rows = []
    for day in range(1, 5):
        for _ in range(6):
            n, h = rng.choice(names + [None]), rng.randrange(5)
            doc = rng.choice(['{"v": 1}', '{"v": 2}', "broken, made up"])
            batch_rows.append((day, n, f"2026-04-01 0{h}:00:00", 1.0, float(rng.randrange(2)), doc))
    batches = spark.createDataFrame(
        [(d, None, ts(t), n, lat, lon, None, doc) for d, n, t, lat, lon, doc in batch_rows],
        "batch int, " + schemas.RAW,
    )
    one_pass = upsert.upsert_in_order(archive, batches, "batch")
    sequential = archive
    for day in range(1, 5):
        sequential = upsert.upsert(sequential, batches.where(F.col("batch") == day).drop("batch"))
    assert upsert.same_bag(one_pass, sequential).collect()[0]["same"]
    assert one_pass.count() == sequential.count()
