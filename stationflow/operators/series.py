"""Hourly series derived from the archive: without gaps, and in real UTC."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationflow.functions.text import date_lit, hours_between
from stationflow.operators import payloads

BAD_OFFSET = "bad_utc_offset"
BAD_WIND_UNIT = "bad_wind_unit"
MAX_OFFSET_SECONDS = 86_400
#: What each wind unit is divided by to give metres per second.
WIND_UNITS = {"km/h": 3.6, "m/s": 1.0}

_NUMBER = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\([0-9]+,[0-9]+\))$"


def complete_hourly(history: DataFrame, start, end) -> DataFrame:
    """A gapless hourly temperature series per location, from its first to its last known hour.

    Known are full hours of ``payloads.hourly_history`` from day ``start`` to
    day ``end`` that have a temperature.  The hours between two of them lie on
    the straight line over time and are marked ``interpolated``; ``gap_hours``
    is the distance of the two known hours, by which readers choose how long a
    gap they accept.

    A location has one known row per hour, so its window is bounded by the
    days asked for, however many documents cover them.
    """
    at = F.col("obs_ts_utc")
    known = history.where(
        F.to_date(at).between(date_lit(start), date_lit(end))
        & (F.date_trunc("hour", at).cast("timestamp_ntz") == at)
        & F.col("temp_c").isNotNull()
    ).select("location_name", "obs_ts_utc", "temp_c")
    in_order = Window.partitionBy("location_name").orderBy("obs_ts_utc")
    following = known.withColumn("_next", F.lead(F.struct("obs_ts_utc", "temp_c")).over(in_order)).withColumn(
        "_gap", F.coalesce(hours_between(at, F.col("_next.obs_ts_utc")).cast("bigint"), F.lit(1))
    )
    step = F.col("_step")
    line = F.col("temp_c") + (F.col("_next.temp_c") - F.col("temp_c")) * step / F.col("_gap")
    return following.withColumn("_step", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_gap") - 1))).select(
        "location_name",
        (at + F.make_dt_interval(hours=step.cast("int"))).alias("hour_ts"),
        F.when(step == 0, F.col("temp_c")).otherwise(F.round(line, 9)).alias("temp_c"),
        (step > 0).alias("interpolated"),
        F.when(step > 0, F.col("_gap")).alias("gap_hours"),
    )


def with_units(checked: DataFrame) -> DataFrame:
    """Add ``offset_seconds`` and ``wind_divisor`` to checked documents; ``reason`` covers both.

    The offset must be a whole number of at most a day, the wind unit one of
    ``WIND_UNITS``; a document that can't be flattened keeps its first reason.
    """
    field = lambda path, kind: F.try_variant_get(F.col("_doc"), path, kind)
    is_number = F.schema_of_variant(field("$.utc_offset_seconds", "variant")).rlike(_NUMBER)
    offset = F.when(is_number, field("$.utc_offset_seconds", "double"))
    is_text = F.schema_of_variant(field("$.hourly_units.wind_speed_10m", "variant")) == "STRING"
    unit = F.when(is_text, field("$.hourly_units.wind_speed_10m", "string"))
    divisor = F.lit(None).cast("double")
    for name, value in WIND_UNITS.items():
        divisor = F.when(unit == name, F.lit(value)).otherwise(divisor)
    whole = (F.abs("offset_seconds") <= MAX_OFFSET_SECONDS) & (F.floor("offset_seconds") == F.col("offset_seconds"))
    reason = (
        F.when(F.col("reason").isNotNull(), F.col("reason"))
        .when(~F.coalesce(whole, F.lit(False)), F.lit(BAD_OFFSET))
        .when(F.col("wind_divisor").isNull(), F.lit(BAD_WIND_UNIT))
    )
    return checked.withColumns({"offset_seconds": offset, "wind_divisor": divisor}).withColumn("reason", reason)


def utc_hourly_history(checked: DataFrame) -> DataFrame:
    """The merged hourly history in real UTC and metres per second.

    Takes ``with_units`` of ``payloads.checked_documents``.  Documents hold
    local times; each is converted before documents are merged, so documents
    of one location with different offsets, as after a clock change, meet at
    the right hour.  The newest document wins as in ``payloads.hourly_history``.
    """
    hours = payloads.hours_of(checked, ("offset_seconds", "wind_divisor"))
    converted = hours.withColumn(
        "utc_ts", F.col("obs_ts_utc") - F.make_dt_interval(secs=F.col("offset_seconds").cast("decimal(18,6)"))
    ).withColumn("wind_speed_ms", F.col("wind_speed_ms") / F.col("wind_divisor"))
    values = ["lat", "lon", *payloads.HOURLY_MEASURES, "ingest_ts_utc"]
    return (
        converted.groupBy("location_name", "utc_ts")
        .agg(payloads.pick_min(payloads.newest_first(), values))
        .select(
            "location_name",
            "utc_ts",
            *[f"_best.{c}" for c in values[:-1]],
            F.col("_best.ingest_ts_utc").alias("source_ingest_ts_utc"),
        )
    )
