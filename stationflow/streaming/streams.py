"""Streams over arriving forecast and document files.

* ``forecast_daily_stream``: per-day forecast count and mean per place.
* ``latest_forecast_stream``: newest issue per place, hour, model and version.
* ``payload_upsert_stream``: upsert arriving documents into the archive.
* ``hourly_history_stream``: merged hourly history from arriving documents.

Sources are folders of Parquet files with the input schemas.  Runs use an
``availableNow`` trigger: everything that has arrived is processed, in
micro-batches of ``max_files_per_trigger`` files, and the query stops; the next
run resumes from the checkpoint.  No row is dropped for lateness, so state and
tables keep every key (one per place and day, or per place and hour).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow import schemas
from stationflow.functions.keys import matching
from stationflow.functions.text import ntz_micros
from stationflow.operators import forecasts, payloads, upsert
from stationflow.operators.payloads import HOURLY_MEASURES, asc_nulls_last_fields, pick_min
from stationflow.operators.sizing import broadcast_if_small
from stationflow.sources.tables import applied_mark, create_table, read, refresh, replace_partitions, table_exists


def read_stream(spark: SparkSession, folder: str, ddl: str, max_files_per_trigger: int = 1) -> DataFrame:
    """A stream of the Parquet files arriving in ``folder``, read with a fixed schema."""
    return (
        spark.readStream.schema(ddl)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(folder)
    )


def run_to_end(stream: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None], mode: str) -> None:
    """Process everything that has arrived, one micro-batch at a time, then stop."""
    query = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handle)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


MICRO_BATCH = "_micro_batch"


def run_and_merge(
    stream: DataFrame,
    checkpoint: str,
    reduced: Callable[[DataFrame], DataFrame],
    arrived: str,
    ddl: str,
    merge: Callable[[DataFrame], None],
) -> None:
    """Process everything that has arrived, and merge it once at the end of the run.

    What ``reduced`` leaves of a micro-batch is kept in the table ``arrived``, in
    a partition of its own, so a repeated micro-batch replaces itself.
    ``merge`` gets the rows of all micro-batches and must give the same when it
    is repeated: after a failure the next run merges what is still kept.
    """
    spark = stream.sparkSession
    create_table(spark, arrived, f"{ddl}, {MICRO_BATCH} bigint", partition_by=MICRO_BATCH)
    columns = schemas.column_names(ddl)

    def keep(batch: DataFrame, number: int) -> None:
        batch.sparkSession.sql(
            f"INSERT OVERWRITE TABLE {arrived} PARTITION ({MICRO_BATCH} = {number}) SELECT * FROM {{rows}}",
            rows=reduced(batch).select(*columns),
        )

    run_to_end(stream, checkpoint, keep, "append")
    rows = read(spark, arrived).select(*columns)
    if not rows.isEmpty():
        merge(rows)
    spark.sql(f"DROP TABLE {arrived}")


def merge_by_key_in_partitions(updates: DataFrame, table: str, keys: list[str], part: str, stored_ddl: str) -> int:
    """Merge ``updates`` into ``table`` (stored by ``part``), rewriting only touched partitions.

    Every key lives in one partition (``part`` is derived from the key), so
    the new content of a touched partition is its rows whose key is not
    updated plus the updates that fall in it.  Other partitions are not read
    or written.  Merging the same micro-batch twice gives the same table.
    """
    spark = updates.sparkSession
    create_table(spark, table, stored_ddl, partition_by=part)
    staged = f"{table}__batch"
    refresh(updates, staged, allow_empty=True, ddl=stored_ddl)
    incoming = read(spark, staged)
    touched = incoming.select(part).distinct()
    current = read(spark, table)
    in_touched = current.join(touched, current[part].eqNullSafe(touched[part]), "left_semi").alias("cur")
    cond = [F.col(f"cur.{k}").eqNullSafe(F.col(f"upd.{k}")) for k in keys]
    kept = in_touched.join(incoming.alias("upd").select(*[F.col(f"upd.{k}") for k in keys]), cond, "left_anti")
    columns = schemas.column_names(stored_ddl)
    return replace_partitions(
        kept.select(*columns).unionByName(incoming.select(*columns)), table, part, stored_ddl
    )


# -- forecasts ------------------------------------------------------------------

DAILY_FORECAST = "event_date date, lat double, lon double, avg_forecast_temp double, forecast_count bigint"
# Stored with the date as the partition column (partition columns come last).
DAILY_FORECAST_STORED = "lat double, lon double, avg_forecast_temp double, forecast_count bigint, event_date date"
DAY_PLACE = ["event_date", "lat", "lon"]


def forecast_daily_stream(
    spark: SparkSession, source: str, table: str, checkpoint: str, max_files_per_trigger: int = 1
) -> None:
    """Keep per-day forecast counts and means per place up to date as files arrive.

    The streaming aggregate keeps a sum and a count per (day, place) in state
    and emits the groups a micro-batch changed; they are merged into ``table``,
    stored by date, rewriting only the dates they fall on.
    """
    rows = forecasts.clean_forecasts(read_stream(spark, source, schemas.FORECASTS, max_files_per_trigger))
    stats = rows.groupBy(F.to_date("forecast_ts_utc").alias("event_date"), "lat", "lon").agg(
        F.count(F.lit(1)).alias("forecast_count"),
        F.sum("pred_temp_c").alias("_sum"),
        F.count("pred_temp_c").alias("_values"),
    )

    def handle(batch: DataFrame, _: int) -> None:
        updates = batch.select(
            *DAY_PLACE,
            (F.col("_sum") / F.col("_values")).alias("avg_forecast_temp"),
            "forecast_count",
        )
        merge_by_key_in_partitions(updates, table, DAY_PLACE, "event_date", DAILY_FORECAST_STORED)

    run_to_end(stats, checkpoint, handle, "update")


def forecast_daily_rows(spark: SparkSession, table: str) -> DataFrame:
    """The streamed per-day forecast table with its columns in the published order."""
    return read(spark, table).select(*schemas.column_names(DAILY_FORECAST))


LATEST_FORECAST = (
    "lat double, lon double, forecast_ts_utc timestamp_ntz, model_name string, model_version string, "
    "issued_ts_utc timestamp_ntz, pred_temp_c double, load_ts_utc timestamp_ntz"
)
LATEST_FORECAST_STORED = LATEST_FORECAST + ", forecast_date date"


def latest_forecast_stream(
    spark: SparkSession, source: str, table: str, checkpoint: str, max_files_per_trigger: int = 1
) -> None:
    """Keep the newest issued forecast per place, hour, model and version as files arrive.

    Micro-batches are kept as they arrive.  At the end of the run their rows and
    the stored ones are reduced together by ``forecasts.latest_forecast_per_hour``:
    a late older issue never replaces a newer one, and rows are grouped once.
    The table is stored by target date, and a run rewrites only the dates of its
    forecasts; the first run writes it directly.
    """
    columns = schemas.column_names(LATEST_FORECAST)

    def merge(arrived: DataFrame) -> None:
        if not table_exists(spark, table):
            latest = forecasts.latest_forecast_per_hour(arrived)
            dated = latest.withColumn("forecast_date", F.to_date("forecast_ts_utc"))
            replace_partitions(dated, table, "forecast_date", LATEST_FORECAST_STORED, whole=True)
            return
        dates = broadcast_if_small(arrived.select(F.to_date("forecast_ts_utc").alias("forecast_date")).distinct())
        current = matching(read(spark, table), dates, ["forecast_date"]).select(*columns)
        latest = forecasts.latest_forecast_per_hour(current.unionByName(arrived))
        dated = latest.withColumn("forecast_date", F.to_date("forecast_ts_utc"))
        replace_partitions(dated, table, "forecast_date", LATEST_FORECAST_STORED)

    arriving = read_stream(spark, source, schemas.FORECASTS, max_files_per_trigger)
    run_and_merge(arriving, checkpoint, lambda batch: batch, f"{table}__arrived", LATEST_FORECAST, merge)
    create_table(spark, table, LATEST_FORECAST_STORED, partition_by="forecast_date")


def latest_forecast_rows(spark: SparkSession, table: str) -> DataFrame:
    """The streamed latest-forecast table with its published columns."""
    return read(spark, table).select(*schemas.column_names(LATEST_FORECAST))


# -- documents ------------------------------------------------------------------


def payload_upsert_stream(
    spark: SparkSession,
    source: str,
    base: str,
    received: str,
    archive: str,
    checkpoint: str,
    max_files_per_trigger: int = 1,
) -> None:
    """Upsert arriving documents into ``archive``, starting from the archive ``base``.

    A key may conflict only once a later file brings a second version, and a
    conflicting key must not be applied at all.  So at the end of a run what
    arrived is added to the distinct ``received`` rows, and the archive dates it
    touches are recomputed from ``base`` and everything received for those
    dates: the result equals one upsert of all rows, whatever the split, and
    rows that come again add nothing new.  ``received`` and ``archive`` are stored by
    ingest date, and a key never spans two dates, so other dates are not
    read or written.  Rows that are not applied are kept with their reason in
    ``<received>_quarantine``, for all dates so far.
    """
    part = schemas.ARCHIVE_PARTITION
    stored = schemas.RAW_STORED
    raw_columns = schemas.column_names(schemas.RAW)

    def dated(rows: DataFrame) -> DataFrame:
        return rows.select(*raw_columns, F.to_date("ingest_ts_utc").alias(part))

    def on_dates(rows: DataFrame, dates: DataFrame) -> DataFrame:
        return rows.join(dates, rows[part].eqNullSafe(dates[part]), "left_semi")

    create_table(spark, received, stored, partition_by=part)
    if not spark.catalog.tableExists(archive) or applied_mark(spark, archive) is None:
        replace_partitions(dated(read(spark, base)), archive, part, stored, mark="seeded", whole=True)

    def merge(rows: DataFrame) -> None:
        arrived = dated(rows)
        dates = broadcast_if_small(arrived.select(part).distinct())
        seen = on_dates(read(spark, received), dates).select(*schemas.column_names(stored))
        replace_partitions(seen.unionByName(arrived).distinct(), received, part, stored)
        applied, _ = upsert.split_batch(on_dates(read(spark, received), dates).select(*raw_columns))
        start = on_dates(dated(read(spark, base)), dates).select(*raw_columns)
        changed = upsert.apply_batch(start, applied.select(*upsert.KEY, *upsert.UPDATED))
        replace_partitions(dated(changed), archive, part, stored)

    arriving = read_stream(spark, source, schemas.RAW, max_files_per_trigger)
    run_and_merge(arriving, checkpoint, DataFrame.distinct, f"{received}__arrived", schemas.RAW, merge)
    _, quarantined = upsert.split_batch(read(spark, received).select(*raw_columns))
    refresh(quarantined, f"{received}_quarantine", allow_empty=True)


def archive_rows(spark: SparkSession, table: str) -> DataFrame:
    """The streamed archive with its seven raw columns."""
    return read(spark, table).select(*schemas.column_names(schemas.RAW))


HOURLY_HISTORY = (
    "location_name string, obs_ts_utc timestamp_ntz, lat double, lon double, temp_c double, "
    "rel_humidity_pct double, wind_speed_ms double, precip_mm double, source_ingest_ts_utc timestamp_ntz, "
    "_doc_sha string, _pos int"
)
HOURLY_HISTORY_STORED = HOURLY_HISTORY + ", _obs_date date"
HOUR_KEY = ["location_name", "obs_ts_utc"]
DOC_KEY = ["location_name", "source_ingest_ts_utc", "lat", "lon"]


def _hours_of_batch(docs: DataFrame) -> DataFrame:
    """The reading that counts for each hour and slice of documents, with its document's digest and its position there.

    Documents are dealt out by location and slice, so hours are not shuffled.
    """
    found = payloads.readings(docs.withColumn("_doc_sha", F.sha2("response_json", 256)), keep=("_doc_sha",))
    values = ["lat", "lon", *HOURLY_MEASURES, "ingest_ts_utc", "_doc_sha", "_pos"]
    best = found.groupBy("location_name", "_slice", "obs_ts_utc").agg(pick_min(payloads.newest_first(), values))
    return best.select(
        *HOUR_KEY, *[F.col(f"_best.{c}").alias("source_ingest_ts_utc" if c == "ingest_ts_utc" else c) for c in values]
    )


def merge_hours(current: DataFrame, candidates: DataFrame, texts: DataFrame | None) -> DataFrame:
    """Per (location, hour), the better of the stored winner and the new candidates.

    Newest ingest first, then smallest lat and lon; documents sharing those
    compare by text (``texts``: key, digest and text of such documents), and
    an hour repeated in one document takes its first position.

    Rows are dealt out by location and day.  The hours of a day mostly come
    from one document, so they take little room side by side.
    """
    pool = current.unionByName(candidates)
    if texts is not None:
        pool = pool.join(broadcast_if_small(texts), [*DOC_KEY, "_doc_sha"], "left")
    else:
        pool = pool.withColumn("_tie_text", F.lit(None).cast("string"))
    order = [
        -ntz_micros(F.col("source_ingest_ts_utc")),
        *asc_nulls_last_fields("lat", "lon", "_tie_text"),
        F.col("_pos"),
    ]
    values = ["lat", "lon", *HOURLY_MEASURES, "source_ingest_ts_utc", "_doc_sha", "_pos"]
    dealt = pool.withColumn("_obs_date", F.to_date("obs_ts_utc")).repartition("location_name", "_obs_date")
    return dealt.groupBy("location_name", "_obs_date", "obs_ts_utc").agg(pick_min(order, values)).select(
        *HOUR_KEY, *[F.col(f"_best.{c}").alias(c) for c in values], "_obs_date"
    ).select(*schemas.column_names(HOURLY_HISTORY_STORED))


def hourly_history_stream(
    spark: SparkSession,
    source: str,
    lookup: DataFrame,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int = 1,
) -> None:
    """Maintain the merged hourly history in ``table`` as documents arrive.

    A document ingested earlier than the stored winner of an hour never
    replaces it, whatever the arrival order.  Text decides only between
    documents sharing location, ingest time and coordinates; when such a pair
    arrives, their texts are looked up in ``lookup`` (the document archive) and
    among the arrived files for those keys only.  The result after the whole
    stream equals ``payloads.hourly_history`` over the same documents.

    Each micro-batch is parsed once and reduced to about one row per hour.  These
    rows are merged into the table at the end of the run; it is stored by
    observation date, and only the dates that documents cover are rewritten.
    """
    create_table(spark, table, HOURLY_HISTORY_STORED, partition_by="_obs_date")
    columns = schemas.column_names(HOURLY_HISTORY)

    def merge(candidates: DataFrame) -> None:
        dates = broadcast_if_small(candidates.select(F.to_date("obs_ts_utc").alias("_obs_date")).distinct())
        current = matching(read(spark, table), dates, ["_obs_date"]).select(*columns)
        pool_docs = current.select(*DOC_KEY, "_doc_sha").unionByName(candidates.select(*DOC_KEY, "_doc_sha"))
        contested = broadcast_if_small(
            pool_docs.distinct().groupBy(*DOC_KEY).agg(F.count(F.lit(1)).alias("_docs")).where(F.col("_docs") > 1)
            .select(*DOC_KEY)
        )
        texts = None
        if not contested.isEmpty():
            arrived = spark.read.schema(schemas.RAW).parquet(source)
            known = lookup.unionByName(arrived.select(*lookup.columns)).withColumnRenamed("ingest_ts_utc", "source_ingest_ts_utc")
            texts = known.join(contested, DOC_KEY, "left_semi").select(
                *DOC_KEY, F.sha2("response_json", 256).alias("_doc_sha"), F.col("response_json").alias("_tie_text")
            ).dropDuplicates([*DOC_KEY, "_doc_sha"])
        replace_partitions(merge_hours(current, candidates, texts), table, "_obs_date", HOURLY_HISTORY_STORED)

    arriving = read_stream(spark, source, schemas.RAW, max_files_per_trigger)
    run_and_merge(arriving, checkpoint, _hours_of_batch, f"{table}__arrived", HOURLY_HISTORY, merge)


def hourly_history_rows(spark: SparkSession, table: str) -> DataFrame:
    """The public columns of a streamed hourly history table."""
    return read(spark, table).select(*[c for c in schemas.column_names(HOURLY_HISTORY) if not c.startswith("_")])
