"""Document files and the fetcher."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from helpers import raw_frame, ts
from stationflow.plans import jobs
from stationflow.sources import fetch, tables
from stationflow.sources.tables import new_database


def test_fetch_uses_the_injected_service_and_fails_on_errors(spark):
    sites = spark.createDataFrame(
        [("a", 1.0, 2.0, "svc?latitude=1.0"), ("b", 3.0, 4.0, "svc?latitude=3.0"), ("c", 5.0, 6.0, None)],
        "location_name string, lat double, lon double, api_url string",
    )

    def echo(url: str, timeout: float) -> str:
        # A made-up service answer for the test.
        return json.dumps({"url": url, "timeout": timeout})

    rows = fetch.fetch_payloads(sites, "2026-04-01 06:00:00", fetch=echo, concurrency=2).collect()
    assert sorted(r["location_name"] for r in rows) == ["a", "b"]
    assert all(json.loads(r["response_json"])["timeout"] == 60 for r in rows)
    assert {r["ingest_ts_utc"] for r in rows} == {ts("2026-04-01 06:00:00")}

    def refuse(url: str, timeout: float) -> str:
        raise fetch.FetchError(f"{url}: HTTP 503")

    with pytest.raises(Exception, match="HTTP 503"):
        fetch.fetch_payloads(sites, "2026-04-01 06:00:00", fetch=refuse).collect()


def test_a_new_table_is_written_once(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(tables, "refresh", lambda df, table, **_: stored.append(table))
    wh = jobs.Warehouse(new_database(spark, "written_once"))
    archive = raw_frame(spark, [("a", "2026-03-01 06:00:00", 1.0, 2.0, "{}"), ("a", None, 1.0, 2.0, "{}")])
    assert jobs.load_archive(spark, wh, archive) == 2
    assert stored == [] and jobs.read_archive(spark, wh).count() == 2
