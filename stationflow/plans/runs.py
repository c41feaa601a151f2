"""Writing jobs run against a folder of input tables.

Each function creates a fresh catalog database under the shared root (the
cluster's ``spark.checkpoint.dir``, else the warehouse), loads the inputs it
needs into tables there, runs the job and returns the written table read back.
Nothing is shared between calls.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow import schemas
from stationflow.functions.text import ntz
from stationflow.operators import events, forecasts, payloads, restatements, series, upsert
from stationflow.plans import jobs
from stationflow.plans.queries import DEFAULT_RUN_TS, final_union, hourly_flatten
from stationflow.sources.tables import new_database, read, read_input, refresh


def _warehouse(spark: SparkSession) -> jobs.Warehouse:
    return jobs.Warehouse(new_database(spark))


def _seed(spark: SparkSession, wh: jobs.Warehouse, data_dir: str, tables: dict[str, str]) -> None:
    """Copy input tables into the run's database (``{table: input name}``)."""
    for table, name in tables.items():
        refresh(read_input(spark, data_dir, name), getattr(wh, table), allow_empty=True,
                ddl=schemas.INPUT_TABLES[name])


def _seed_archive(spark: SparkSession, wh: jobs.Warehouse, data_dir: str) -> None:
    jobs.load_archive(spark, wh, read_input(spark, data_dir, "weather_payloads"))


def ingest_payload_batch(spark: SparkSession, data_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Stage, check and upsert the fetched batch; returns the new archive."""
    wh = _warehouse(spark)
    _seed_archive(spark, wh, data_dir)
    jobs.ingest_batch(spark, wh, read_input(spark, data_dir, "payload_batch"), run_ts)
    return jobs.read_archive(spark, wh)


def raw_upsert_replay_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the batch twice and compare: replaying changes nothing but NULL-key rows."""
    wh = _warehouse(spark)
    batch = read_input(spark, data_dir, "payload_batch")
    refresh(batch, wh.raw_stage, ddl=schemas.RAW)
    applied, _ = upsert.split_batch(read(spark, wh.raw_stage))
    refresh(applied, wh.raw_applied, allow_empty=True)
    applied = read(spark, wh.raw_applied)
    before = read_input(spark, data_dir, "weather_payloads")
    refresh(upsert.apply_batch(before, applied), wh.after_first, allow_empty=True, ddl=schemas.RAW)
    first = read(spark, wh.after_first)
    refresh(upsert.apply_batch(first, applied), wh.after_second, allow_empty=True, ddl=schemas.RAW)
    second = read(spark, wh.after_second)
    keyed = F.col("location_name").isNotNull() & F.col("ingest_ts_utc").isNotNull()
    same = upsert.same_bag(first.where(keyed), second.where(keyed))
    counts = {
        "rows_before": before.agg(F.count(F.lit(1))),
        "rows_after_first": first.agg(F.count(F.lit(1))),
        "rows_after_second": second.agg(F.count(F.lit(1))),
    }
    one = spark.range(1)
    return one.select(
        *[df.scalar().alias(name) for name, df in counts.items()],
        (counts["rows_after_second"].scalar() - counts["rows_after_first"].scalar()).alias("readded_null_key_rows"),
        same.scalar().alias("same_non_null_keys"),
    )


UPSERT_BACKFILL_START = "2026-03-01"
UPSERT_BACKFILL_END = "2026-03-31"


def upsert_batches_in_order(
    spark: SparkSession, data_dir: str, start=UPSERT_BACKFILL_START, end=UPSERT_BACKFILL_END
) -> DataFrame:
    """Backfill the archive with each ingest day from ``start`` to ``end`` as its own batch.

    The archive starts as the rows ingested before ``start``.  Batches are
    applied in day order under the upsert rules, each with its own quarantine
    (see ``upsert.upsert_in_order``); the archive is written once, and the
    quarantined rows of all batches with their day and reason.  Rows
    without an ingest time take no part.
    """
    wh = _warehouse(spark)
    raw = read_input(spark, data_dir, "weather_payloads").where(F.col("ingest_ts_utc").isNotNull())
    day = F.to_date("ingest_ts_utc")
    first, last = F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date")
    archive = raw.where(day < first)
    batches = raw.where(day.between(first, last)).withColumn("_batch_day", day)
    jobs.load_archive(spark, wh, upsert.upsert_in_order(archive, batches, "_batch_day"))
    _, quarantined = upsert.split_batch(batches, "_batch_day")
    refresh(quarantined, wh.raw_quarantine, allow_empty=True)
    return jobs.read_archive(spark, wh)


def transform_hourly_daily(spark: SparkSession, data_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Flatten each location's newest document into the hourly table and roll up daily."""
    wh = _warehouse(spark)
    _seed_archive(spark, wh, data_dir)
    jobs.transform(spark, wh, run_ts)
    return read(spark, wh.hourly)


def build_final_events(spark: SparkSession, data_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Replace the final event table with hourly observations plus all forecasts."""
    wh = _warehouse(spark)
    _seed_archive(spark, wh, data_dir)
    jobs.transform(spark, wh, run_ts)
    jobs.build_final(spark, wh, read_input(spark, data_dir, "weather_forecasts"), run_ts)
    return read(spark, wh.final)


def build_weather_marts(spark: SparkSession, data_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Publish the staging view and write the three marts; returns the daily summary."""
    wh = _warehouse(spark)
    final = events.final_union(
        _hourly(spark, data_dir, run_ts), read_input(spark, data_dir, "weather_forecasts"), run_ts
    )
    refresh(final, wh.final, allow_empty=True, ddl=schemas.FINAL)
    jobs.build_marts(spark, wh)
    return read(spark, wh.daily_summary)


def _hourly(spark: SparkSession, data_dir: str, run_ts) -> DataFrame:
    return hourly_flatten(spark, data_dir, run_ts)


def _final(spark: SparkSession, data_dir: str, run_ts) -> DataFrame:
    return final_union(spark, data_dir, run_ts)


def _seed_history(spark: SparkSession, wh: jobs.Warehouse, data_dir: str) -> None:
    jobs.load_history(spark, wh, read_input(spark, data_dir, "final_history"))


def snapshot_weather_final(spark: SparkSession, data_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Merge this run's final events into the stored type-2 history."""
    wh = _warehouse(spark)
    _seed_history(spark, wh, data_dir)
    refresh(_final(spark, data_dir, run_ts), wh.final, allow_empty=True, ddl=schemas.FINAL)
    jobs.snapshot_final(spark, wh, run_ts)
    return read(spark, wh.final_history)


def snapshot_values_only(spark: SparkSession, data_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """A snapshot that tracks measured values only; a new load time alone opens nothing."""
    wh = _warehouse(spark)
    _seed_history(spark, wh, data_dir)
    refresh(_final(spark, data_dir, run_ts), wh.final, allow_empty=True, ddl=schemas.FINAL)
    jobs.snapshot_final(spark, wh, run_ts, check_cols=schemas.VALUE_COLUMNS)
    return read(spark, wh.final_history)


def compact_snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join versions of the stored history that differ only in load time; returns the history."""
    wh = _warehouse(spark)
    _seed_history(spark, wh, data_dir)
    jobs.compact_history(spark, wh)
    return read(spark, wh.final_history)


def _events_known_at(raw: DataFrame, supplied: DataFrame, run_ts) -> DataFrame:
    """The final events of a run that sees only documents ingested and forecasts loaded by its time."""
    ts = ntz(run_ts)
    latest = payloads.latest_payload_per_location(raw.where(F.col("ingest_ts_utc") <= ts))
    return events.final_union(payloads.flatten_hourly(latest, run_ts), supplied.where(F.col("load_ts_utc") <= ts), run_ts)


BAD_RUN = "2026-03-31 06:00:00"


def redo_snapshot_run(spark: SparkSession, data_dir: str, bad_run=BAD_RUN) -> DataFrame:
    """Undo the snapshot run at ``bad_run`` and repeat it on the tables as they are now; returns the history."""
    wh = _warehouse(spark)
    _seed_history(spark, wh, data_dir)
    raw, supplied = (read_input(spark, data_dir, name) for name in ("weather_payloads", "weather_forecasts"))
    jobs.redo_snapshot(spark, wh, bad_run, _events_known_at(raw, supplied, bad_run))
    return read(spark, wh.final_history)


BACKFILL_FIRST_DAY = "2026-03-25"
BACKFILL_LAST_DAY = "2026-03-31"
BACKFILL_RUN_TIME = "23:00:00"


def snapshot_backfill_runs(
    spark: SparkSession, data_dir: str, first_day=BACKFILL_FIRST_DAY, last_day=BACKFILL_LAST_DAY
) -> DataFrame:
    """Rebuild the history by replaying daily runs in order from an empty history.

    Each run sees only documents ingested and forecasts loaded by its run
    time, builds that run's final events and merges them; the history is
    written after every run.
    """
    wh = _warehouse(spark)
    raw = read_input(spark, data_dir, "weather_payloads")
    fc = read_input(spark, data_dir, "weather_forecasts")
    jobs.load_history(spark, wh, spark.createDataFrame([], schemas.HISTORY))
    day = date.fromisoformat(str(first_day))
    while day <= date.fromisoformat(str(last_day)):
        run_ts = f"{day.isoformat()} {BACKFILL_RUN_TIME}"
        jobs.snapshot_final(spark, wh, run_ts, final=_events_known_at(raw, fc, run_ts))
        day += timedelta(days=1)
    return read(spark, wh.final_history)


def daily_weather_run(spark: SparkSession, data_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """The whole daily run on fresh tables; returns one status row per step."""
    wh = _warehouse(spark)
    _seed_archive(spark, wh, data_dir)
    _seed_history(spark, wh, data_dir)
    return jobs.daily_run(
        spark,
        wh,
        read_input(spark, data_dir, "payload_batch"),
        read_input(spark, data_dir, "weather_forecasts"),
        run_ts,
    )


def assign_station_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give every archived document and forecast its station id; returns the ids by name and place."""
    wh = _warehouse(spark)
    inputs = [read_input(spark, data_dir, name) for name in ("weather_payloads", "weather_forecasts", "weather_sites")]
    jobs.assign_stations(spark, wh, *inputs)
    return read(spark, wh.station_ids)


def restated_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily figures that the fetched batch adds to the history, removes from it or changes."""
    wh = _warehouse(spark)
    applied, _ = upsert.split_batch(read_input(spark, data_dir, "payload_batch"))
    refresh(applied, wh.raw_applied, allow_empty=True)
    documents = restatements.documents_by_side(read_input(spark, data_dir, "weather_payloads"), read(spark, wh.raw_applied))
    refresh(restatements.touched_days(documents), wh.touched_days, allow_empty=True)
    return restatements.restated_days(documents, read(spark, wh.touched_days))


def utc_hourly_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly history in real UTC and metres per second; documents that can't be converted are kept with the reason."""
    wh = _warehouse(spark)
    documents = series.with_units(payloads.checked_documents(read_input(spark, data_dir, "weather_payloads")))
    refresh(payloads.problem_rows(documents, payloads.RAW_KEY), wh.unit_quarantine, allow_empty=True)
    return series.utc_hourly_history(documents)


def retire_superseded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move documents that newer ones have fully replaced to the cold archive; returns the archive that stays."""
    wh = _warehouse(spark)
    _seed_archive(spark, wh, data_dir)
    jobs.retire_documents(spark, wh)
    return jobs.read_archive(spark, wh)


def refresh_history_trends(spark: SparkSession, data_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Build the trends of the whole history, ingest the fetched batch and refresh them; returns the mart."""
    wh = _warehouse(spark)
    _seed_archive(spark, wh, data_dir)
    _seed(spark, wh, data_dir, {"forecast": "weather_forecasts"})
    jobs.build_history_trends(spark, wh)
    jobs.refresh_history_trends(spark, wh, read_input(spark, data_dir, "payload_batch"), run_ts)
    return read(spark, wh.history_trends)


BLEND_CUTOFF = "2026-03-15 00:00:00"


def blend_forecasts(spark: SparkSession, data_dir: str, cutoff=BLEND_CUTOFF) -> DataFrame:
    """One combined forecast per place and hour from ``cutoff`` on, learned from earlier errors."""
    wh = _warehouse(spark)
    supplied = read_input(spark, data_dir, "weather_forecasts")
    history = payloads.hourly_history(read_input(spark, data_dir, "weather_payloads"), payloads.TEMPERATURE).where(F.col("obs_ts_utc") < ntz(cutoff))
    refresh(forecasts.fit_blend(forecasts.paired_forecast_errors(supplied, history), cutoff), wh.blend_weights, allow_empty=True)
    return forecasts.blend_forecasts(supplied, read(spark, wh.blend_weights), cutoff)


def quarantine_ledger(spark: SparkSession, data_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Ingest, transform and snapshot, and how many input rows of each were applied or left out for which reason."""
    wh = _warehouse(spark)
    _seed_archive(spark, wh, data_dir)
    _seed_history(spark, wh, data_dir)
    jobs.ingest_batch(spark, wh, read_input(spark, data_dir, "payload_batch"), run_ts)
    jobs.transform(spark, wh, run_ts)
    jobs.build_final(spark, wh, read_input(spark, data_dir, "weather_forecasts"), run_ts)
    jobs.snapshot_final(spark, wh, run_ts)
    return jobs.account_for_rows(spark, wh)


def setup_weather_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the pipeline's tables, load archive and forecasts, and list every column with its table's rows."""
    wh = _warehouse(spark)
    return jobs.setup_tables(
        spark, wh, read_input(spark, data_dir, "weather_payloads"), read_input(spark, data_dir, "weather_forecasts")
    )


FORECAST_CUTOFF = "2026-03-29 00:00:00"
FORECAST_LAST_HOUR = "2026-03-30 23:00:00"


def train_temperature_forecaster(
    spark: SparkSession, data_dir: str, cutoff=FORECAST_CUTOFF, last_hour=FORECAST_LAST_HOUR
) -> DataFrame:
    """Fit the level-and-shape forecaster on history before ``cutoff`` and publish forecasts.

    The forecasts (issued at ``cutoff``, hourly up to ``last_hour``) are
    written into the forecast table next to the supplied forecasts, replacing
    earlier rows of the same model and issue time; the published rows are
    returned.
    """
    wh = _warehouse(spark)
    _seed(spark, wh, data_dir, {"forecast": "weather_forecasts"})
    known = payloads.hourly_history(read_input(spark, data_dir, "weather_payloads"), payloads.TEMPERATURE).where(F.col("obs_ts_utc") < ntz(cutoff))
    # The parts of the model are fitted one by one; stored hours spare parsing every document for each of them.
    refresh(known.select("lat", "lon", "obs_ts_utc", "temp_c"), wh.training_hours, allow_empty=True)
    levels, shapes = forecasts.fit_level_shape(read(spark, wh.training_hours), cutoff)
    new = forecasts.forecast_level_shape(levels, shapes, cutoff, cutoff, last_hour)
    jobs.publish_forecasts(spark, wh, new)
    return (
        read(spark, wh.forecast)
        .where((F.col("model_name") == forecasts.FORECASTER_NAME) & (F.col("issued_ts_utc") == ntz(cutoff)))
        .select("forecast_ts_utc", "issued_ts_utc", "lat", "lon", "pred_temp_c", "model_name", "model_version")
    )
