"""Data-quality checks and feed monitoring.

Checks return report DataFrames; the jobs decide what fails a run.  Each
check scans only the columns it needs, so document text stays out of key-only
checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationflow.functions.text import date_lit, hours_between, ntz, plain_decimal, timestamp_text
from stationflow.operators.sizing import broadcast_if_small

RAW_KEY = ["location_name", "ingest_ts_utc"]


def duplicate_raw_keys(raw: DataFrame) -> DataFrame:
    """Archive keys (location, ingest time) held by more than one row.

    NULL key parts group together.  Repeated keys are found first with a
    partial count over the key columns; only rows of those keys (measured and
    broadcast when small) go on to the distinct counts, so the archive is not
    expanded and shuffled for them.  ``distinct_documents`` compares document
    text by its SHA-256 digest; ``distinct_coordinates`` counts non-NULL
    (lat, lon) pairs.
    """
    repeated = broadcast_if_small(
        raw.groupBy(*RAW_KEY).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
    ).alias("k")
    rows = raw.alias("r").join(
        repeated, [F.col(f"r.{c}").eqNullSafe(F.col(f"k.{c}")) for c in RAW_KEY], "inner"
    )
    return rows.groupBy(*[F.col(f"k.{c}").alias(c) for c in RAW_KEY]).agg(
        F.first("k.rows").alias("rows"),
        F.count_distinct(F.sha2(F.col("r.response_json"), 256)).alias("distinct_documents"),
        F.count_distinct(F.col("r.lat"), F.col("r.lon")).alias("distinct_coordinates"),
    )


def duplicate_key_count(raw: DataFrame) -> DataFrame:
    """Number of archive keys held by more than one row (keys, not surplus rows)."""
    return (
        raw.groupBy(*RAW_KEY)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
        .agg(F.count(F.lit(1)).alias("value"))
    )


def row_count_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """One ``row_count`` check per table, passing when the table has rows."""
    reports = [
        df.agg(F.count(F.lit(1)).alias("value")).select(
            F.lit("row_count").alias("check_name"), F.lit(name).alias("table_name"), "value"
        )
        for name, df in tables.items()
    ]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out.withColumn("passed", F.col("value") > 0)


def validate_loaded(raw: DataFrame, hourly: DataFrame, daily: DataFrame, final: DataFrame) -> DataFrame:
    """Row counts of raw, hourly, daily and final, plus a duplicate-key warning.

    The report has five rows.  The duplicate-key row always passes.  Use
    ``raise_on_empty`` to fail a run on the first empty table.
    """
    counts = row_count_checks({"raw": raw, "hourly": hourly, "daily": daily, "final": final})
    dupes = duplicate_key_count(raw).select(
        F.lit("duplicate_keys").alias("check_name"),
        F.lit("raw").alias("table_name"),
        "value",
        F.lit(True).alias("passed"),
    )
    return counts.unionByName(dupes)


TABLE_ORDER = ["raw", "hourly", "daily", "final"]


class ChecksFailed(ValueError):
    """Raised when checks fail; ``failed`` is their number."""

    def __init__(self, message: str, failed: int):
        super().__init__(message)
        self.failed = failed


def raise_on_empty(report_rows) -> None:
    """Raise naming the first empty table, in the order raw, hourly, daily, final."""
    failed = {r["table_name"] for r in report_rows if r["check_name"] == "row_count" and not r["passed"]}
    for name in TABLE_ORDER:
        if name in failed:
            raise ChecksFailed(f"validation failed: table {name} is empty", len(failed))


def null_tests(models: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Not-null tests: one row per model and column with its NULL row count.

    Each model is scanned once, counting all its tested columns together.
    """
    reports = []
    for model, (df, cols) in models.items():
        counted = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stack = F.stack(
            F.lit(len(cols)), *[x for c in cols for x in (F.lit(c), F.col(c))]
        ).alias("column_name", "null_rows")
        reports.append(counted.select(F.lit(model).alias("model"), stack))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out.withColumn("passed", F.col("null_rows") == 0)


# Columns the staging view and the marts must always fill.
MODEL_NOT_NULL = {
    "staging_events": ["event_ts_utc", "event_date", "lat", "lon", "record_type"],
    "daily_summary": ["event_date", "lat", "lon"],
    "temp_trends": ["event_date", "lat", "lon"],
    "location_summary": ["lat", "lon"],
}


def weather_model_tests(
    staging: DataFrame, summary: DataFrame, trends: DataFrame, locations: DataFrame
) -> DataFrame:
    """The thirteen not-null tests of the staging view and the three marts."""
    frames = {
        "staging_events": staging,
        "daily_summary": summary,
        "temp_trends": trends,
        "location_summary": locations,
    }
    return null_tests({m: (frames[m], cols) for m, cols in MODEL_NOT_NULL.items()})


def stage_batch_check(batch: DataFrame) -> DataFrame:
    """One row judging a fetched batch before it is merged into the archive.

    Problems are reported, not fatal; only an empty batch is refused.
    """
    is_json = F.try_parse_json("response_json").isNotNull()
    totals = batch.agg(
        F.count(F.lit(1)).alias("batch_rows"),
        F.count_if(F.col("location_name").isNull() | F.col("ingest_ts_utc").isNull()).alias("null_key_rows"),
        F.count_if(~is_json | F.col("response_json").isNull()).alias("not_json_rows"),
    )
    distinct_rows = batch.distinct().agg(F.count(F.lit(1)))
    conflicts = (
        batch.where(F.col("location_name").isNotNull() & F.col("ingest_ts_utc").isNotNull())
        .groupBy(*RAW_KEY)
        .agg(F.count_distinct(F.struct("lat", "lon", "response_json")).alias("variants"))
        .agg(F.count_if(F.col("variants") > 1))
    )
    return totals.select(
        "batch_rows",
        (F.col("batch_rows") - distinct_rows.scalar()).alias("repeated_rows"),
        "null_key_rows",
        conflicts.scalar().alias("conflicting_keys"),
        "not_json_rows",
        (F.col("batch_rows") > 0).alias("accepted"),
    )


def location_identity_conflicts(raw: DataFrame) -> DataFrame:
    """Names archived under several coordinates, and coordinates under several names.

    Works on distinct (name, lat, lon) triples, so the windows see one row per
    triple, not one per document.
    """
    triples = (
        raw.where(F.col("location_name").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull())
        .groupBy("location_name", "lat", "lon")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return (
        triples.select(
            "location_name",
            "lat",
            "lon",
            "rows",
            F.count(F.lit(1)).over(Window.partitionBy("location_name")).alias("name_places"),
            F.count(F.lit(1)).over(Window.partitionBy("lat", "lon")).alias("place_names"),
        )
        .where((F.col("name_places") > 1) | (F.col("place_names") > 1))
    )


def ingest_freshness(sites: DataFrame, raw: DataFrame, latest_reasons: DataFrame, run_ts) -> DataFrame:
    """Per configured site: documents held, newest ingest, hours since, newest usable.

    ``latest_reasons`` is each location's newest document with its validation
    reason (``latest_payload_per_location`` plus ``with_problem_reason``).
    """
    held = (
        raw.where(F.col("location_name").isNotNull() & F.col("ingest_ts_utc").isNotNull())
        .groupBy("location_name")
        .agg(F.count(F.lit(1)).alias("documents"), F.max("ingest_ts_utc").alias("last_ingest_ts_utc"))
    )
    usable = latest_reasons.select("location_name", F.col("reason").isNull().alias("newest_valid"))
    return (
        sites.select("site_id", "location_name")
        .join(held, "location_name", "left")
        .join(usable, "location_name", "left")
        .select(
            "site_id",
            "location_name",
            F.coalesce("documents", F.lit(0)).cast("bigint").alias("documents"),
            "last_ingest_ts_utc",
            hours_between(F.col("last_ingest_ts_utc"), ntz(run_ts)).alias("hours_since"),
            "newest_valid",
        )
    )


def orphan_forecasts(forecasts: DataFrame, sites: DataFrame) -> DataFrame:
    """Forecast coordinates matching no configured site exactly (NULLs are orphans)."""
    places = sites.select("lat", "lon").where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).distinct()
    return (
        forecasts.select("lat", "lon", "forecast_ts_utc")
        .join(places, ["lat", "lon"], "left_anti")
        .groupBy("lat", "lon")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("forecast_ts_utc").alias("first_forecast_ts_utc"),
            F.max("forecast_ts_utc").alias("last_forecast_ts_utc"),
        )
    )


def missing_ingest_days(sites: DataFrame, raw: DataFrame, start, end) -> DataFrame:
    """Per site, the calendar days in ``[start, end]`` without an ingested document.

    Each site row expands to its own calendar (a generator, not a cross join);
    the archive is first reduced to distinct (name, day) pairs.
    """
    seen = (
        raw.where(F.col("location_name").isNotNull() & F.col("ingest_ts_utc").isNotNull())
        .select("location_name", F.to_date("ingest_ts_utc").alias("day"))
        .distinct()
    )
    calendar = sites.select(
        "site_id",
        "location_name",
        F.explode(F.sequence(date_lit(start), date_lit(end), F.expr("INTERVAL 1 DAY"))).alias("day"),
    )
    return calendar.join(seen, ["location_name", "day"], "left_anti").select("site_id", "location_name", "day")


def request_urls(sites: DataFrame, template: str) -> DataFrame:
    """One fetch URL per site: ``{lat}``, ``{lon}`` and ``{tz}`` filled in the template.

    Coordinates are written as their shortest plain decimal text; the time
    zone is inserted as stored.  NULL when lat, lon or tz is NULL.
    """
    url = F.lit(template)
    url = F.replace(url, F.lit("{lat}"), plain_decimal(F.col("lat")))
    url = F.replace(url, F.lit("{lon}"), plain_decimal(F.col("lon")))
    url = F.replace(url, F.lit("{tz}"), F.col("tz"))
    missing = F.col("lat").isNull() | F.col("lon").isNull() | F.col("tz").isNull()
    return sites.select(
        "site_id", "location_name", "active", F.when(~missing, url).alias("api_url")
    )


def snapshot_key(ts, lat, lon, record_type):
    """Text key of an event: time, lat, lon and tag joined with ``-`` (NULL if a part is)."""
    return F.concat(
        timestamp_text(ts), F.lit("-"), plain_decimal(lat), F.lit("-"), plain_decimal(lon), F.lit("-"), record_type
    )
