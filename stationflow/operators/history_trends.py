"""Trends over the whole archived history, from daily sums per location that can be replaced day by day.

The mart needs means per place, and several locations can share a place.  Sums
are therefore kept per location and day: a batch replaces those of the days
it touches, and no other document is read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.operators import marts
from stationflow.operators.forecasts import clean_forecasts

LOCATION_DAY = ["location_name", "event_date"]


def location_days(hourly: DataFrame) -> DataFrame:
    """Sum and number of temperatures per location, day and place of the hourly history."""
    return hourly.groupBy("location_name", F.to_date("obs_ts_utc").alias("event_date"), *marts.PLACE).agg(
        F.sum("temp_c").alias("temp_sum"), F.count("temp_c").alias("temps")
    )


def history_trends(days: DataFrame, forecasts: DataFrame) -> DataFrame:
    """The trends mart from ``location_days`` and supplied forecasts, rounded to 9 decimals."""
    observed = days.select(*marts.DAY_PLACE, "temp_sum", "temps")
    predicted = clean_forecasts(forecasts).select(
        F.to_date("forecast_ts_utc").alias("event_date"), *marts.PLACE, "pred_temp_c"
    )
    temps = F.sum("temps")
    means = (
        observed.unionByName(predicted, allowMissingColumns=True)
        .groupBy(*marts.DAY_PLACE)
        .agg(
            F.when(temps > 0, F.sum("temp_sum") / temps).alias("avg_actual_temp"),
            F.avg("pred_temp_c").alias("avg_forecast_temp"),
        )
    )
    rounded = ["avg_actual_temp", "avg_forecast_temp", "forecast_error"]
    return marts.temp_trends(means).withColumns({c: F.round(c, 9) for c in rounded})
