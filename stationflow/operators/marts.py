"""The three marts built from the staging events, and dashboard datasets.

Groups compare lat and lon exactly, and NULL keys form their own groups.  All
aggregations are partial (combined in each task before the shuffle), so a
place holding a large share of the rows does not overload one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationflow import schemas
from stationflow.functions.text import date_lit

PLACE = ["lat", "lon"]
DAY_PLACE = ["event_date", "lat", "lon"]
MOVING_ROWS = 7


def _is(tag: str):
    return F.col("record_type") == F.lit(tag)


def daily_summary(staging: DataFrame) -> DataFrame:
    """Per date and place: mean actual and forecast temperature, actual extremes, tag counts.

    Counts include rows whose temperature is NULL and are 0 when none match.
    """
    return staging.groupBy(*DAY_PLACE).agg(
        F.avg("temp_c").alias("avg_actual_temp"),
        F.avg("pred_temp_c").alias("avg_forecast_temp"),
        F.min("temp_c").alias("min_actual_temp"),
        F.max("temp_c").alias("max_actual_temp"),
        F.count_if(_is(schemas.OBS)).alias("obs_count"),
        F.count_if(_is(schemas.FCST)).alias("forecast_count"),
    )


def location_summary(staging: DataFrame) -> DataFrame:
    """Per place: record totals, means over rows (not days) and actual extremes."""
    return staging.groupBy(*PLACE).agg(
        F.count(F.lit(1)).alias("total_records"),
        F.avg("temp_c").alias("overall_actual_temp"),
        F.avg("pred_temp_c").alias("overall_forecast_temp"),
        F.min("temp_c").alias("min_actual_temp"),
        F.max("temp_c").alias("max_actual_temp"),
        F.count_if(_is(schemas.OBS)).alias("total_obs_records"),
        F.count_if(_is(schemas.FCST)).alias("total_forecast_records"),
    )


def daily_means(staging: DataFrame) -> DataFrame:
    """Per date and place: mean actual and mean forecast temperature."""
    return staging.groupBy(*DAY_PLACE).agg(
        F.avg("temp_c").alias("avg_actual_temp"),
        F.avg("pred_temp_c").alias("avg_forecast_temp"),
    )


def temp_trends(means: DataFrame, rows: int = MOVING_ROWS) -> DataFrame:
    """Daily means with signed forecast error and a trailing moving average.

    The moving average spans this row and the ``rows - 1`` rows before it for
    the same place, ordered by date (NULL dates last).  It counts rows, not
    calendar days, and is rounded to six decimals.  The window sees one row
    per place and day, so its partitions are bounded by the time span.
    """
    trailing = (
        Window.partitionBy(*PLACE)
        .orderBy(F.col("event_date").asc_nulls_last())
        .rowsBetween(-(rows - 1), Window.currentRow)
    )
    return means.select(
        *DAY_PLACE,
        "avg_actual_temp",
        "avg_forecast_temp",
        (F.col("avg_forecast_temp") - F.col("avg_actual_temp")).alias("forecast_error"),
        F.round(F.avg("avg_actual_temp").over(trailing), 6).alias("moving_avg_7d_actual"),
    )


def _in_range(start, end):
    cond = F.col("event_date").isNotNull()
    if start is not None:
        cond = cond & (F.col("event_date") >= date_lit(start))
    if end is not None:
        cond = cond & (F.col("event_date") <= date_lit(end))
    return cond


def dashboard_trend_series(trends: DataFrame, start=None, end=None) -> DataFrame:
    """Daily average and moving average within inclusive, optional date bounds.

    The filter applies after the moving average, so the first values in the
    range still reflect earlier days.
    """
    return trends.where(_in_range(start, end)).select(*DAY_PLACE, "avg_actual_temp", "moving_avg_7d_actual")


def dashboard_range_series(summary: DataFrame, start=None, end=None) -> DataFrame:
    """Daily extremes and observation counts within inclusive, optional date bounds."""
    return summary.where(_in_range(start, end)).select(
        *DAY_PLACE, "min_actual_temp", "max_actual_temp", "obs_count"
    )


def dashboard_tiles(staging: DataFrame, start=None, end=None) -> DataFrame:
    """Average, minimum and maximum actual temperature per place over a date range.

    Weighted by hourly row, not by day.  The date filter reaches the scan.
    """
    return (
        staging.where(_in_range(start, end))
        .groupBy(*PLACE)
        .agg(
            F.avg("temp_c").alias("avg_temp"),
            F.min("temp_c").alias("min_temp"),
            F.max("temp_c").alias("max_temp"),
        )
    )


def staging_overview(staging: DataFrame) -> DataFrame:
    """Per day, tag and load time: rows and mean temperature, observed for ``OBS`` and forecast for ``FCST``."""
    value = F.when(F.col("record_type") == schemas.OBS, F.col("temp_c")).otherwise(F.col("pred_temp_c"))
    return staging.groupBy("event_date", "record_type", "load_ts_utc").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(value).alias("mean_temp")
    )
