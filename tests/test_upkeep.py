"""Jobs that keep archive and history in order, and what they must leave as it was."""

from __future__ import annotations

from collections import Counter

import pytest
from helpers import ALPHA, G1_DOCUMENT, forecast_frame, raw_frame, ts
from pyspark.sql import functions as F

from stationflow import schemas
from stationflow.operators import forecasts, history, payloads, restatements, stations, upsert
from stationflow.plans import jobs, runs
from stationflow.sources import compaction, tables
from stationflow.sources.tables import create_table, new_database, read, read_input

DATE = schemas.ARCHIVE_PARTITION


def bag(df):
    return Counter(tuple(r) for r in df.collect())


# -- history ----------------------------------------------------------------------


def versions(spark, rows):
    """Versions of key ``k`` from (value, load day, from day, to day or None)."""
    day = lambda d: None if d is None else ts(f"2026-04-{d:02d} 06:00:00")
    data = [(ts("2026-03-30 10:00:00"), 37.25, -121.75, v, None, "OBS", day(load), "k", day(a), day(b)) for v, load, a, b in rows]
    return spark.createDataFrame(data, schemas.HISTORY)


@pytest.mark.parametrize(
    "rows,kept",
    [
        ([(1.0, 1, 1, 2), (1.0, 2, 2, 3), (1.0, 3, 3, None)], [(1.0, 1, 1, None)]),
        ([(1.0, 1, 1, 2), (2.0, 2, 2, 3), (1.0, 3, 3, None)], [(1.0, 1, 1, 2), (2.0, 2, 2, 3), (1.0, 3, 3, None)]),
        ([(1.0, 1, 1, 2), (1.0, 3, 3, 4)], [(1.0, 1, 1, 2), (1.0, 3, 3, 4)]),  # a gap
        ([(1.0, 1, 1, 3), (1.0, 2, 2, 4)], [(1.0, 1, 1, 3), (1.0, 2, 2, 4)]),  # an overlap
        ([(None, 1, 1, 2), (None, 2, 2, 3), (None, 2, 2, 3)], [(None, 1, 1, 3)]),  # a repeated row
    ],
)
def test_versions_that_continue_are_joined(spark, rows, kept):
    assert bag(history.compact_history(versions(spark, rows))) == bag(versions(spark, kept))


def test_compacted_history_reads_the_same_at_every_time(spark, odd_dir):
    wh = jobs.Warehouse(new_database(spark))
    before = read_input(spark, odd_dir, "final_history")
    jobs.load_history(spark, wh, before)
    assert jobs.compact_history(spark, wh) > 0
    after = read(spark, wh.final_history)
    assert after.count() < before.distinct().count()
    for moment in ["2026-03-30 05:59:59", "2026-03-30 06:00:00", "2026-03-31 00:00:00", "2026-03-31 06:00:00", "2026-04-02 00:00:00"]:
        old, new = (bag(history.history_as_of(h, moment).drop("load_ts_utc")) for h in (before, after))
        assert old == new, moment
    assert jobs.compact_history(spark, wh) == 0


# -- archive files -------------------------------------------------------------------


@pytest.fixture
def fragmented(spark, sf_medium):
    """An archive written in six batches, so that its dates hold several files."""
    wh = jobs.Warehouse(new_database(spark))
    rows = read_input(spark, sf_medium, "weather_payloads").withColumn(DATE, F.to_date("ingest_ts_utc"))
    rows = rows.where((F.col(DATE) > "2026-03-20") | F.col(DATE).isNull())
    create_table(spark, wh.raw, schemas.RAW_STORED, partition_by=DATE)
    for i in range(6):
        rows.where(F.pmod(F.xxhash64("response_json"), F.lit(6)) == i).repartition(DATE).write.insertInto(wh.raw)
    return wh


def sizes(spark, wh):
    found = {}
    for r in compaction.data_files(spark, wh.raw, DATE).collect():
        found.setdefault(r[DATE], []).append(r["bytes"])
    return found


@pytest.mark.parametrize("target", [12_000, 10**9])
def test_small_files_of_a_date_are_merged(spark, fragmented, target):
    rows, files = bag(read(spark, fragmented.raw)), sizes(spark, fragmented)
    report = jobs.compact_archive(spark, fragmented, target).collect()
    assert bag(read(spark, fragmented.raw)) == rows
    merged = sizes(spark, fragmented)
    for date, now in merged.items():
        assert sum(b < target / 2 for b in now) <= 1 and len(now) <= len(files[date])
        assert max(now) <= 2 * target
    assert {r[DATE]: (r["files_before"], r["files_after"]) for r in report} == {d: (len(files[d]), len(merged[d])) for d in files}
    assert sum(r["rows"] for r in report) == sum(rows.values())
    paths = set(read(spark, fragmented.raw).inputFiles())
    assert compaction.compact(spark, fragmented.raw, DATE, schemas.RAW_STORED, target) == 0
    assert set(read(spark, fragmented.raw).inputFiles()) == paths


def test_an_interrupted_merge_is_finished_by_the_next_read(spark, fragmented, monkeypatch):
    rows = bag(read(spark, fragmented.raw))
    finish = tables._finish_pending

    def stopped(session, table):
        if tables.table_exists(session, table + "__pending"):
            raise KeyboardInterrupt
        finish(session, table)

    monkeypatch.setattr(tables, "_finish_pending", stopped)
    with pytest.raises(KeyboardInterrupt):
        compaction.compact(spark, fragmented.raw, DATE, schemas.RAW_STORED)
    monkeypatch.undo()
    assert bag(read(spark, fragmented.raw)) == rows
    assert all(len(files) == 1 for files in sizes(spark, fragmented).values())


# -- stations ---------------------------------------------------------------------


def test_names_come_before_places_and_the_least_id_decides(spark):
    sites = spark.createDataFrame(
        [(3, "Alpha", 1.0, 2.0), (2, "ALPHA ", 5.0, 5.0), (7, "beta", 1.0, 2.0), (9, "gamma", 9.0, 9.0)],
        "site_id bigint, location_name string, lat double, lon double",
    )
    raw = raw_frame(spark, [
        (" alpha\t", "2026-04-01 06:00:00", 9.0, 9.0, "{}"), ("delta", "2026-04-01 06:00:00", 1.00004, 2.0, "{}"),
        (None, None, 9.0, 9.0, "{}"), ("delta", None, 4.0, 4.0, "{}"), ("delta", None, 4.0, 4.0, "{}"),
    ])
    fc = forecast_frame(spark, [("2026-04-01 07:00:00", None, 9.0, 9.0, 1.0), ("2026-04-01 07:00:00", None, None, 9.0, 1.0)])
    assigned = stations.assign_stations(raw, fc, sites)
    found = {(r["source"], r["location_name"], r["lat"]): (r["site_id"], r["matched_by"], r["rows"]) for r in assigned.collect()}
    assert found == {
        ("document", " alpha\t", 9.0): (2, "name", 1), ("document", "delta", 1.00004): (3, "place", 1),
        ("document", None, 9.0): (9, "place", 1), ("document", "delta", 4.0): (None, None, 2),
        ("forecast", None, 9.0): (9, "place", 1), ("forecast", None, None): (None, None, 1),
    }
    marked = stations.with_site_id(raw, assigned, "document")
    assert bag(marked.drop("site_id")) == bag(raw)
    assert sorted((r["site_id"] for r in marked.collect()), key=lambda i: i or 0) == [None, None, 2, 3, 9]


# -- restated days ------------------------------------------------------------------


def test_documents_that_hide_their_times_behind_escapes_still_count(spark):
    name, lat, lon = ALPHA
    hidden = str(G1_DOCUMENT).replace("'", '"').replace("None", "null").replace("2026-04-01T", "2026\\u002d04-01T")
    archive = raw_frame(spark, [(name, "2026-04-02 05:00:00", lat, lon, hidden)])
    batch = raw_frame(spark, [(name, "2026-04-02 06:00:00", lat, lon, G1_DOCUMENT)])
    applied, _ = upsert.split_batch(batch)
    documents = restatements.documents_by_side(archive, applied)
    assert payloads.readings(documents).count() == 8
    assert restatements.restated_days(documents, restatements.touched_days(documents)).count() == 0


# -- blended forecasts ----------------------------------------------------------------


def test_blending_beats_the_plain_mean_on_later_hours(spark, sf_medium):
    blended = runs.blend_forecasts(spark, sf_medium)
    observed = forecasts.observed_by_place_hour(payloads.hourly_history(read_input(spark, sf_medium, "weather_payloads")))
    error = lambda c: F.sqrt(F.avg(F.pow(F.col(c) - F.col("obs_temp_c"), 2)))
    both = blended.join(observed, ["lat", "lon", "forecast_ts_utc"]).agg(
        F.count(F.lit(1)).alias("n"), error("blended_temp_c").alias("blended"), error("mean_temp_c").alias("mean")
    ).first()
    assert both["n"] >= 1000 and both["blended"] < both["mean"]
    assert blended.where("blended_temp_c IS NULL").isEmpty()
    assert blended.count() == blended.select("lat", "lon", "forecast_ts_utc").distinct().count()


def test_without_earlier_errors_the_blend_is_the_mean(spark):
    fc = forecast_frame(spark, [
        ("2026-03-16 00:00:00", "2026-03-15 20:00:00", 1.0, 2.0, 4.0), ("2026-03-16 00:00:00", "2026-03-15 02:00:00", 1.0, 2.0, 8.0),
        ("2026-03-16 00:00:00", "2026-03-15 02:00:00", 1.0, 2.0, 8.0), ("2026-03-16 00:00:00", "2026-03-16 01:00:00", 1.0, 2.0, 99.0),
        ("2026-03-16 00:00:00", "2026-03-15 02:00:00", 1.0, 2.0, float("nan")),
    ])
    pairs = forecasts.paired_forecast_errors(fc, payloads.hourly_history(spark.createDataFrame([], schemas.RAW)))
    cutoff = "2026-03-15 00:00:00"
    row = forecasts.blend_forecasts(fc, forecasts.fit_blend(pairs, cutoff), cutoff).collect()
    assert [(r["forecasts"], r["mean_temp_c"], r["blended_temp_c"]) for r in row] == [(2, 6.0, 6.0)]


# -- accounting and set-up --------------------------------------------------------------


def test_ledger_counts_every_input_row_once(spark, odd_dir):
    counted = {}
    for r in runs.quarantine_ledger(spark, odd_dir).collect():
        counted.setdefault(r["step"], {})[r["outcome"]] = r["rows"]
    batch = read_input(spark, odd_dir, "payload_batch").distinct().count()
    assert sum(counted["ingest"].values()) == batch
    names = runs.ingest_payload_batch(spark, odd_dir).where("location_name IS NOT NULL AND ingest_ts_utc IS NOT NULL")
    assert sum(counted["transform"].values()) == names.select("location_name").distinct().count()
    assert counted["snapshot"]["null_key"] > 0 and counted["snapshot"]["repeated_key"] > 0


def test_set_up_replaces_all_tables_but_the_stage(spark, sf_small):
    wh = jobs.Warehouse(new_database(spark))
    archive, fc = (read_input(spark, sf_small, n) for n in ("weather_payloads", "weather_forecasts"))
    first = bag(jobs.setup_tables(spark, wh, archive, fc))
    tables.refresh(archive.limit(3), wh.raw_stage, ddl=schemas.RAW)
    second = {(r["table_name"], r["rows"]) for r in jobs.setup_tables(spark, wh, archive, fc).collect()}
    assert second == {("raw", archive.count()), ("raw_stage", 3), ("hourly", 0), ("daily", 0), ("forecast", fc.count()), ("final", 0)}
    assert len(first) == 7 + 7 + 9 + 8 + 8 + 7
