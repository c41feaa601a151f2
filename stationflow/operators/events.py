"""Daily rollup of hourly rows, the combined event table and its staging view."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow import schemas
from stationflow.functions.text import ntz


def daily_rollup(hourly: DataFrame, run_ts) -> DataFrame:
    """One row per location, calendar date, lat and lon of hourly observations.

    Rows with a NULL location, time, lat or lon are dropped.  Extremes and
    means skip NULLs and are NULL without values; the precipitation total is
    ``0.0`` when every value is NULL.  Humidity is not rolled up.  A location
    and date can repeat when its coordinates differ.
    """
    keys = ["location_name", "obs_ts_utc", "lat", "lon"]
    kept = hourly.dropna(subset=keys).withColumn("date", F.to_date("obs_ts_utc"))
    return kept.groupBy("location_name", "date", "lat", "lon").agg(
        F.max("temp_c").alias("temp_max"),
        F.min("temp_c").alias("temp_min"),
        F.avg("temp_c").alias("temp_mean"),
        F.coalesce(F.sum("precip_mm"), F.lit(0.0)).alias("precip_total"),
        F.avg("wind_speed_ms").alias("wind_speed_avg"),
        ntz(run_ts).alias("load_ts_utc"),
    )


def daily_history(hourly_history: DataFrame) -> DataFrame:
    """Daily weather per location over the merged hourly history.

    Rows with NULL lat or lon are dropped.  Same rules as ``daily_rollup``,
    plus ``hours``, the number of hourly rows in the day.
    """
    kept = hourly_history.dropna(subset=["lat", "lon"]).withColumn("date", F.to_date("obs_ts_utc"))
    return kept.groupBy("location_name", "date", "lat", "lon").agg(
        F.max("temp_c").alias("temp_max"),
        F.min("temp_c").alias("temp_min"),
        F.avg("temp_c").alias("temp_mean"),
        F.coalesce(F.sum("precip_mm"), F.lit(0.0)).alias("precip_total"),
        F.avg("wind_speed_ms").alias("wind_speed_avg"),
        F.count(F.lit(1)).alias("hours"),
    )


def daily_table_rows(daily: DataFrame) -> DataFrame:
    """The daily table as stored: the rollup without lat and lon, nothing merged."""
    return daily.select(*schemas.column_names(schemas.DAILY))


def final_union(hourly: DataFrame, forecasts: DataFrame, run_ts) -> DataFrame:
    """Observations and forecasts as one event table tagged ``OBS`` or ``FCST``.

    A bag union: every hourly row and every forecast row stays, repeats
    included, with no time or coordinate filter.  A NaN forecast becomes NULL.
    Issue time and model are dropped; every row gets ``run_ts`` as load time.
    Both branches are narrow, so the union moves no data.
    """
    load_ts = ntz(run_ts).alias("load_ts_utc")
    obs = hourly.select(
        F.col("obs_ts_utc").alias("event_ts_utc"),
        "lat",
        "lon",
        "temp_c",
        F.lit(None).cast("double").alias("pred_temp_c"),
        F.lit(schemas.OBS).alias("record_type"),
        load_ts,
    )
    fcst = forecasts.select(
        F.col("forecast_ts_utc").alias("event_ts_utc"),
        "lat",
        "lon",
        F.lit(None).cast("double").alias("temp_c"),
        F.nanvl("pred_temp_c", F.lit(None).cast("double")).alias("pred_temp_c"),
        F.lit(schemas.FCST).alias("record_type"),
        load_ts,
    )
    return obs.unionByName(fcst)


def staging_events(final: DataFrame) -> DataFrame:
    """The event table with its calendar date added; nothing is removed or cleaned."""
    return final.select(
        "event_ts_utc",
        F.to_date("event_ts_utc").alias("event_date"),
        "lat",
        "lon",
        "temp_c",
        "pred_temp_c",
        "record_type",
        "load_ts_utc",
    )
