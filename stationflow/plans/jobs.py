"""Writing jobs of the daily weather run, and the run itself.

Tables live in one catalog database.  Each job replaces its tables through
``sources.tables.refresh`` (all or nothing per table, not across tables) and
returns what it wrote.  The daily run records every finished step in a run
log; rerunning with the same run time skips finished steps and recomputes the
others from the stored tables, so a restart after a stop at any point ends
with the same tables as an uninterrupted run.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow import schemas
from stationflow.functions.keys import matching
from stationflow.functions.text import ntz
from stationflow.operators import (
    events,
    history,
    history_trends,
    ledger,
    marts,
    payloads,
    quality,
    restatements,
    stations,
    upsert,
)
from stationflow.operators.sizing import broadcast_if_small
from stationflow.sources import compaction
from stationflow.sources.tables import (
    APPLIED,
    HISTORY_PARTITION,
    EmptyRefreshError,
    applied_mark,
    create_table,
    create_tables,
    read,
    refresh,
    replace_partitions,
    table_exists,
)

RUN_LOG = "run_log (run_ts timestamp_ntz, step string, status string, rows_out bigint, error string)"


@dataclass(frozen=True)
class Warehouse:
    """Names of the run's tables inside one catalog database."""

    database: str

    def __getattr__(self, name: str) -> str:
        if name.startswith("__"):
            raise AttributeError(name)
        return f"{self.database}.{name}"


# -- ingest -------------------------------------------------------------------

RAW_COLUMNS = schemas.column_names(schemas.RAW)


def _with_ingest_date(rows: DataFrame) -> DataFrame:
    return rows.select(*RAW_COLUMNS, F.to_date("ingest_ts_utc").alias(schemas.ARCHIVE_PARTITION))


def load_archive(spark: SparkSession, wh: Warehouse, rows: DataFrame) -> int:
    """Replace ``raw`` with ``rows``, stored by ingest date."""
    return replace_partitions(
        _with_ingest_date(rows), wh.raw, schemas.ARCHIVE_PARTITION, schemas.RAW_STORED, whole=True
    )


def read_archive(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The archive rows with their seven raw columns."""
    return read(spark, wh.raw).select(*RAW_COLUMNS)


def ingest_batch(spark: SparkSession, wh: Warehouse, batch: DataFrame, run_ts) -> int:
    """Stage a fetched batch, check it and upsert it into ``raw``; returns the archive's rows.

    The batch is written to the stage table first, so a source read twice by
    Spark (a retried task, a recomputed plan) cannot change between uses.  An
    empty batch fails and changes nothing.  Quarantined rows go to
    ``raw_quarantine``.

    The archive is stored by ingest date, and a batch row can only match rows
    of its own ingest second, so only the dates the batch touches are read and
    rewritten.  The archive is marked with the run and a digest of the batch in
    the same write: a restarted run does not apply the same batch twice, and
    another batch fetched for the same run is applied on top of the first.
    """
    refresh(batch, wh.raw_stage, allow_empty=False, ddl=schemas.RAW)
    applied, quarantined = upsert.split_batch(read(spark, wh.raw_stage))
    refresh(quarantined, wh.raw_quarantine, allow_empty=True)
    staged = read(spark, wh.raw_stage)
    digest = staged.agg(F.sum(F.xxhash64(*staged.columns).cast("decimal(38,0)")), F.count(F.lit(1))).first()
    run = f"{run_ts}|"
    # Batches of this run that the archive has already; earlier runs are not repeated.
    done = applied_mark(spark, wh.raw) or ""
    batches = done.removeprefix(run).split(",") if done.startswith(run) else []
    this = f"{digest[0]}/{digest[1]}"
    if this not in batches:
        touched = applied.select(F.to_date("ingest_ts_utc").alias(schemas.ARCHIVE_PARTITION)).distinct()
        before = matching(read(spark, wh.raw), touched, [schemas.ARCHIVE_PARTITION])
        changed = _with_ingest_date(upsert.apply_batch(before.select(*RAW_COLUMNS), applied))
        mark = run + ",".join([*batches, this])
        replace_partitions(changed, wh.raw, schemas.ARCHIVE_PARTITION, schemas.RAW_STORED, mark=mark)
    return read(spark, wh.raw).count()


# -- transform ----------------------------------------------------------------


def transform(spark: SparkSession, wh: Warehouse, run_ts) -> int:
    """Flatten each location's newest document into ``hourly`` and roll up ``daily``.

    Locations whose newest document fails validation are written to
    ``transform_quarantine`` with the reason and give no rows.  Fails when the
    archive has no usable row, or when a table's new content would be empty;
    the table then keeps its old rows.
    """
    latest = payloads.with_problem_reason(payloads.latest_payload_per_location(read_archive(spark, wh)))
    refresh(
        payloads.problem_rows(latest, ["location_name", "ingest_ts_utc"]), wh.transform_quarantine, allow_empty=True
    )
    if read_archive(spark, wh).where(F.col("location_name").isNotNull() & F.col("ingest_ts_utc").isNotNull()).isEmpty():
        raise EmptyRefreshError("the archive has no usable row")
    hourly = payloads.flatten_hourly(payloads.latest_payload_per_location(read_archive(spark, wh)), run_ts)
    rows = refresh(hourly, wh.hourly, allow_empty=False, ddl=schemas.HOURLY)
    daily = events.daily_table_rows(events.daily_rollup(read(spark, wh.hourly), run_ts))
    refresh(daily, wh.daily, allow_empty=False, ddl=schemas.DAILY)
    return rows


# -- union --------------------------------------------------------------------


def build_final(spark: SparkSession, wh: Warehouse, forecasts: DataFrame, run_ts) -> int:
    """Replace ``final`` with hourly observations plus all supplied forecasts."""
    final = events.final_union(read(spark, wh.hourly), forecasts, run_ts)
    return refresh(final, wh.final, allow_empty=True, ddl=schemas.FINAL)


# -- validate -----------------------------------------------------------------


def validate(spark: SparkSession, wh: Warehouse) -> int:
    """Check row counts of raw, hourly, daily and final; warn on duplicate raw keys.

    The report is written to ``load_checks``.  Raises naming the first empty
    table; otherwise returns the number of failed checks.
    """
    report = quality.validate_loaded(
        read_archive(spark, wh), read(spark, wh.hourly), read(spark, wh.daily), read(spark, wh.final)
    )
    refresh(report, wh.load_checks, allow_empty=True)
    rows = read(spark, wh.load_checks).collect()
    quality.raise_on_empty(rows)
    return sum(1 for r in rows if not r["passed"])


# -- marts and tests --------------------------------------------------------------


def staging_view_name(wh: Warehouse) -> str:
    return wh.staging_events


def publish_staging(spark: SparkSession, wh: Warehouse) -> None:
    """Publish the event table with its date as a catalog view, which every session reads as ``final`` stands."""
    columns = ", ".join(
        "to_date(event_ts_utc) AS event_date" if c == "event_date" else c
        for c in events.staging_events(read(spark, wh.final)).columns
    )
    spark.sql(f"CREATE OR REPLACE VIEW {staging_view_name(wh)} AS SELECT {columns} FROM {wh.final}")


def build_marts(spark: SparkSession, wh: Warehouse) -> int:
    """Publish the staging view and replace the three marts; returns daily summary rows.

    Trends reuse the stored daily summary's means instead of aggregating the
    events again.
    """
    publish_staging(spark, wh)
    rows = refresh(marts.daily_summary(spark.table(staging_view_name(wh))), wh.daily_summary, allow_empty=True)
    means = read(spark, wh.daily_summary).select(*marts.DAY_PLACE, "avg_actual_temp", "avg_forecast_temp")
    refresh(marts.temp_trends(means), wh.temp_trends, allow_empty=True)
    refresh(marts.location_summary(spark.table(staging_view_name(wh))), wh.location_summary, allow_empty=True)
    return rows


def test_models(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Run the thirteen not-null tests on the published view and marts; keep the report."""
    report = quality.weather_model_tests(
        spark.table(staging_view_name(wh)),
        read(spark, wh.daily_summary),
        read(spark, wh.temp_trends),
        read(spark, wh.location_summary),
    )
    refresh(report, wh.model_tests, allow_empty=True)
    return read(spark, wh.model_tests)


class ModelTestsFailed(quality.ChecksFailed):
    """Raised when a not-null test fails; the marts stay published."""


# -- snapshot -------------------------------------------------------------------


def load_history(spark: SparkSession, wh: Warehouse, versions: DataFrame) -> int:
    """Replace ``final_history`` with ``versions``, stored by ``valid_to``."""
    return replace_partitions(versions, wh.final_history, HISTORY_PARTITION, schemas.HISTORY, whole=True)


def snapshot_final(
    spark: SparkSession, wh: Warehouse, run_ts, check_cols=None, final: DataFrame | None = None
) -> int:
    """Merge this run's events (``final`` table by default) into ``final_history``.

    The history is stored by ``valid_to``; a run rewrites only the open
    versions and the versions it closes, so its cost follows the size of the
    event table, not of the whole history.  Event keys that are left out, with
    a NULL part or several rows, are added to ``snapshot_quarantine`` with the
    run's time.  Returns the history's row count.
    """
    create_table(spark, wh.final_history, schemas.HISTORY, partition_by=HISTORY_PARTITION)
    stored_by = [c.name for c in spark.catalog.listColumns(wh.final_history) if c.isPartition]
    if stored_by != [HISTORY_PARTITION]:
        raise ValueError(f"{wh.final_history} must be stored by {HISTORY_PARTITION}; create it with load_history")
    events_now = read(spark, wh.final) if final is None else final
    ready = _ready_events(spark, wh, events_now, run_ts)
    changes = history.changes_from(read(spark, wh.final_history), ready, run_ts, check_cols)
    replace_partitions(changes, wh.final_history, HISTORY_PARTITION, schemas.HISTORY)
    return read(spark, wh.final_history).count()


def _ready_events(spark: SparkSession, wh: Warehouse, events_now: DataFrame, run_ts) -> DataFrame:
    """This run's snapshot-ready events; keys that are left out go to ``snapshot_quarantine``.

    The events are worked out once and stored by key, since both need them.
    """
    refresh(history.rows_per_key(events_now), wh.snapshot_source, allow_empty=True)
    ready, left_out = history.split_source(read(spark, wh.snapshot_source))
    left_out = left_out.withColumn("run_ts", ntz(run_ts))
    if table_exists(spark, wh.snapshot_quarantine):
        left_out = read(spark, wh.snapshot_quarantine).where(F.col("run_ts") != ntz(run_ts)).unionByName(left_out)
    refresh(left_out, wh.snapshot_quarantine, allow_empty=True)
    return ready


def redo_snapshot(spark: SparkSession, wh: Warehouse, run_ts, final: DataFrame, check_cols=None) -> int:
    """Undo the snapshot run at ``run_ts`` and all later ones, then repeat that one with the events ``final``.

    Versions closed before the run are neither read nor rewritten.  The
    repaired versions are stored whole before they replace the others, so a
    failure keeps the old history.  Repairing again gives the same history.
    Returns the history's row count.
    """
    stored = read(spark, wh.final_history)
    ready = _ready_events(spark, wh, final, run_ts)
    changes = history.changes_from(history.undo_runs(stored, run_ts), ready, run_ts, check_cols)
    since = stored.where(F.col("valid_to") >= ntz(run_ts))
    replace_partitions(changes, wh.final_history, HISTORY_PARTITION, schemas.HISTORY, emptied=since)
    return read(spark, wh.final_history).count()


def compact_history(spark: SparkSession, wh: Warehouse) -> int:
    """Join versions of ``final_history`` that differ only in load time; returns how many versions that saves.

    The new history is stored whole before it replaces the old one.  A history
    without such versions is left alone.
    """
    stored = read(spark, wh.final_history)
    surplus = history.mark_continuing(stored).where("continues").count()
    if surplus:
        load_history(spark, wh, history.compact_history(stored))
    return surplus


# -- accounting -------------------------------------------------------------------


def account_for_rows(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Rows per step and outcome of the last ingest, transform and snapshot.

    Every row that was left out is written to ``quarantine`` with its step and
    reason.
    """
    outcomes = {
        "ingest": ledger.batch_outcomes(read(spark, wh.raw_stage)),
        "transform": ledger.document_outcomes(read_archive(spark, wh)),
        "snapshot": ledger.event_outcomes(read(spark, wh.final), read(spark, wh.snapshot_quarantine)),
    }
    union = lambda report: reduce(DataFrame.unionByName, [report(df, step) for step, df in outcomes.items()])
    refresh(union(ledger.left_out_rows), wh.quarantine, allow_empty=True)
    refresh(union(ledger.totals), wh.ledger, allow_empty=True)
    return read(spark, wh.ledger)


# -- table setup ------------------------------------------------------------------

PIPELINE_TABLES = ["raw", "raw_stage", "hourly", "daily", "forecast", "final"]


def setup_tables(spark: SparkSession, wh: Warehouse, archive: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Create the pipeline's tables, replacing all but ``raw_stage``, and load archive and forecasts.

    Returns one row per table and column.  The archive is stored by ingest
    date, which is derived from its rows and not listed.
    """
    create_tables(spark, wh.database, replace=True, keep=("raw_stage", "final_history"))
    load_archive(spark, wh, archive)
    refresh(forecasts, wh.forecast, allow_empty=True, ddl=schemas.FORECASTS)
    listed, counts = [], []
    for name in PIPELINE_TABLES:
        columns = [c for c in spark.catalog.listColumns(getattr(wh, name)) if not c.isPartition]
        listed += [(name, i + 1, c.name, c.dataType) for i, c in enumerate(columns)]
        counts.append(read(spark, getattr(wh, name)).agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows")))
    columns = spark.createDataFrame(listed, "table_name string, position bigint, column_name string, data_type string")
    return columns.join(reduce(DataFrame.unionByName, counts), "table_name").select(*columns.columns, "rows")


# -- archive files ----------------------------------------------------------------


def compact_archive(spark: SparkSession, wh: Warehouse, target_bytes: int = compaction.TARGET_BYTES) -> DataFrame:
    """Merge the small files of each ingest date of ``raw``.

    Returns one row per date: ``rows`` and ``text_length`` (characters of
    documents) as read back, ``files_before`` and ``files_after``.
    """
    date = schemas.ARCHIVE_PARTITION
    files = lambda: compaction.data_files(spark, wh.raw, date).groupBy(date).agg(F.count(F.lit(1)).alias("files"))
    refresh(files(), wh.raw_files_before, allow_empty=True)
    compaction.compact(spark, wh.raw, date, schemas.RAW_STORED, target_bytes)
    held = read(spark, wh.raw).groupBy(date).agg(
        F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(F.length("response_json")), F.lit(0)).alias("text_length")
    )
    before, after = read(spark, wh.raw_files_before).alias("b"), files().alias("a")
    h = held.alias("h")
    same = lambda other: F.col(f"h.{date}").eqNullSafe(F.col(f"{other}.{date}"))
    return h.join(before, same("b")).join(after, same("a")).select(
        f"h.{date}", "rows", "text_length", F.col("b.files").alias("files_before"), F.col("a.files").alias("files_after")
    )


def retire_documents(spark: SparkSession, wh: Warehouse) -> int:
    """Move documents that newer ones have fully replaced from ``raw`` to ``raw_cold``; returns the rows moved.

    The rows are first written to ``raw_retiring``, which stays filled until
    both archives are changed.  A run that finds rows there finishes that move
    first: the cold archive is marked with the move, so it takes the rows once,
    and taking them out of ``raw`` twice does no harm.
    """
    date = schemas.ARCHIVE_PARTITION
    if not table_exists(spark, wh.raw_retiring) or read(spark, wh.raw_retiring).isEmpty():
        refresh(payloads.superseded_documents(read_archive(spark, wh)), wh.superseded, allow_empty=True)
        rows = payloads.rows_of_documents(read(spark, wh.raw), broadcast_if_small(read(spark, wh.superseded)))
        move = {APPLIED: uuid.uuid4().hex}
        if not refresh(rows, wh.raw_retiring, allow_empty=True, ddl=schemas.RAW_STORED, properties=move):
            return 0
    rows, move = read(spark, wh.raw_retiring), applied_mark(spark, wh.raw_retiring)
    dates = rows.select(date).distinct()
    create_table(spark, wh.raw_cold, schemas.RAW_STORED, partition_by=date)
    if applied_mark(spark, wh.raw_cold) != move:
        cold = matching(read(spark, wh.raw_cold), dates, [date]).unionByName(rows)
        replace_partitions(cold, wh.raw_cold, date, schemas.RAW_STORED, mark=move)
    moved = broadcast_if_small(payloads.with_digest(rows).select(*payloads.DOCUMENT).distinct())
    staying = payloads.rows_of_documents(matching(read(spark, wh.raw), dates, [date]), moved, "left_anti")
    replace_partitions(staying, wh.raw, date, schemas.RAW_STORED, emptied=dates)
    count = rows.count()
    refresh(rows.limit(0), wh.raw_retiring, allow_empty=True)
    return count


# -- stations ---------------------------------------------------------------------


def assign_stations(spark: SparkSession, wh: Warehouse, documents: DataFrame, forecasts: DataFrame, sites: DataFrame) -> int:
    """Write ``station_ids``, and archive and forecasts with their station as ``raw_by_station`` and ``forecast_by_station``."""
    found = refresh(stations.assign_stations(documents, forecasts, sites), wh.station_ids, allow_empty=True)
    assigned = read(spark, wh.station_ids)
    refresh(stations.with_site_id(documents, assigned, "document"), wh.raw_by_station, allow_empty=True)
    refresh(stations.with_site_id(forecasts, assigned, "forecast"), wh.forecast_by_station, allow_empty=True)
    return found


# -- trends over the whole history --------------------------------------------------


def build_history_trends(spark: SparkSession, wh: Warehouse) -> int:
    """Build ``history_trends`` from the whole archive and ``forecast``; returns its rows."""
    days = history_trends.location_days(payloads.hourly_history(read_archive(spark, wh), payloads.TEMPERATURE))
    refresh(days, wh.history_days, allow_empty=True)
    trends = history_trends.history_trends(read(spark, wh.history_days), read(spark, wh.forecast))
    return refresh(trends, wh.history_trends, allow_empty=True)


def refresh_history_trends(spark: SparkSession, wh: Warehouse, batch: DataFrame, run_ts) -> int:
    """Ingest a batch and bring ``history_trends`` up to date; returns the mart's rows.

    Only documents that mention a touched day are parsed, and only places with
    such a day are worked out again; one restated day can change the moving
    averages of later ones.  Touched days are noted in ``restated_days`` before
    the archive changes and stay there until the mart is done, so a run after a
    failure catches up.  Each table stays readable until its replacement is whole.
    """
    refresh(upsert.split_batch(batch)[0], wh.raw_applied, allow_empty=True)
    documents = restatements.documents_by_side(read_archive(spark, wh), read(spark, wh.raw_applied))
    touched = restatements.touched_days(documents).select("location_name", F.explode("days").alias("event_date"))
    if table_exists(spark, wh.restated_days):
        touched = touched.unionByName(read(spark, wh.restated_days)).distinct()
    refresh(touched, wh.restated_days, allow_empty=True)
    ingest_batch(spark, wh, batch, run_ts)

    touched = read(spark, wh.restated_days)
    per_location = touched.groupBy("location_name").agg(F.collect_set("event_date").alias("days"))
    hours = payloads.merge_readings(restatements.readings_of_days(read_archive(spark, wh), per_location))
    refresh(history_trends.location_days(hours), wh.history_days_restated, allow_empty=True)
    before, restated = read(spark, wh.history_days), read(spark, wh.history_days_restated)
    replaced = before.join(touched, history_trends.LOCATION_DAY, "left_semi")
    places = broadcast_if_small(replaced.unionByName(restated).select(*marts.PLACE).distinct())
    kept = before.join(touched, history_trends.LOCATION_DAY, "left_anti")
    refresh(kept.unionByName(restated), wh.history_days_next, allow_empty=True)

    days, at = read(spark, wh.history_days_next), marts.PLACE
    trends = history_trends.history_trends(matching(days, places, at), matching(read(spark, wh.forecast), places, at))
    elsewhere = matching(read(spark, wh.history_trends), places, at, "left_anti")
    rows = refresh(elsewhere.unionByName(trends), wh.history_trends, allow_empty=True)
    # The old days name the places to work out, so they go last.
    refresh(days, wh.history_days, allow_empty=True)
    refresh(touched.limit(0), wh.restated_days, allow_empty=True)
    return rows


# -- forecasts --------------------------------------------------------------------


def publish_forecasts(spark: SparkSession, wh: Warehouse, new: DataFrame) -> int:
    """Write model forecasts into ``forecast``, replacing the same model's same issue.

    Rows already in the table for a (model, version, issue time) present in
    ``new`` are dropped first, so publishing twice gives one copy.
    """
    issues = new.select("model_name", "model_version", "issued_ts_utc").distinct()
    current = read(spark, wh.forecast)
    kept = current.join(issues, ["model_name", "model_version", "issued_ts_utc"], "left_anti")
    stamped = new.withColumn("load_ts_utc", F.col("issued_ts_utc"))
    return refresh(kept.unionByName(stamped), wh.forecast, allow_empty=True, ddl=schemas.FORECASTS)


# -- the daily run ------------------------------------------------------------------

STEPS = ["ingest", "transform", "union", "validate", "marts", "tests", "snapshot"]


def _log(spark: SparkSession, wh: Warehouse, run_ts, step: str, status: str, rows_out, error: str | None = None) -> None:
    ddl = RUN_LOG[RUN_LOG.index("(") + 1 : -1]
    entry = spark.createDataFrame(
        [(step, status, rows_out, error)], "step string, status string, rows_out bigint, error string"
    )
    entry = entry.select(ntz(run_ts).alias("run_ts"), "step", "status", "rows_out", "error")
    kept = read(spark, wh.run_log).where(~((F.col("run_ts") == ntz(run_ts)) & (F.col("step") == step)))
    refresh(kept.unionByName(entry), wh.run_log, allow_empty=True, ddl=ddl)


def _log_attempt(spark: SparkSession, wh: Warehouse, run_ts) -> None:
    """Add the run's log as it stands now to the attempts kept so far."""
    now = read(spark, wh.run_log).where(F.col("run_ts") == ntz(run_ts))
    create_table(spark, wh.run_attempts, "attempt bigint, " + RUN_LOG[RUN_LOG.index("(") + 1 : -1])
    kept = read(spark, wh.run_attempts)
    last = kept.where(F.col("run_ts") == ntz(run_ts)).agg(F.max("attempt")).first()[0] or 0
    refresh(kept.unionByName(now.withColumn("attempt", F.lit(last + 1).cast("bigint"))), wh.run_attempts, allow_empty=True)


def daily_run(
    spark: SparkSession,
    wh: Warehouse,
    batch: DataFrame,
    forecasts: DataFrame,
    run_ts,
    stop_after: str | None = None,
) -> DataFrame:
    """Ingest, transform, union, validate, build marts, test and snapshot, in order.

    A failed step skips all later ones, except that failing tests skip only
    the snapshot.  Steps already finished for this ``run_ts`` are not redone.
    ``stop_after`` ends the run after the named step, as an interruption would.
    Returns the run log of ``run_ts``: one row per step.  ``rows_out`` is what
    the step wrote, or the number of failed checks.  The table ``run_log`` also
    keeps the text of the error that failed a step, and ``run_attempts`` keeps
    both for every attempt at a run.
    """
    create_table(spark, wh.run_log, RUN_LOG[RUN_LOG.index("(") + 1 : -1])
    done = {
        r["step"]: r["rows_out"]
        for r in read(spark, wh.run_log).where((F.col("run_ts") == ntz(run_ts)) & (F.col("status") == "ok")).collect()
    }
    actions = {
        "ingest": lambda: ingest_batch(spark, wh, batch, run_ts),
        "transform": lambda: transform(spark, wh, run_ts),
        "union": lambda: build_final(spark, wh, forecasts, run_ts),
        "validate": lambda: validate(spark, wh),
        "marts": lambda: build_marts(spark, wh),
        "tests": lambda: _tests_or_raise(spark, wh),
        "snapshot": lambda: snapshot_final(spark, wh, run_ts),
    }
    blocked = False
    for step in STEPS:
        if step in done:
            continue
        if blocked:
            _log(spark, wh, run_ts, step, "skipped", None)
            continue
        try:
            rows = actions[step]()
            _log(spark, wh, run_ts, step, "ok", rows)
        except Exception as error:
            failed_checks = getattr(error, "failed", None)
            _log(spark, wh, run_ts, step, "failed", failed_checks, f"{type(error).__name__}: {error}")
            blocked = True
        if stop_after == step:
            break
    _log_attempt(spark, wh, run_ts)
    return read(spark, wh.run_log).where(F.col("run_ts") == ntz(run_ts)).select("step", "status", "rows_out")


def _tests_or_raise(spark: SparkSession, wh: Warehouse) -> int:
    failed = test_models(spark, wh).where(~F.col("passed")).orderBy("model", "column_name").collect()
    if failed:
        names = ", ".join(f"{r['model']}.{r['column_name']}" for r in failed)
        raise ModelTestsFailed(f"{len(failed)} not-null tests failed: {names}", len(failed))
    return 0
