"""stationflow: a Spark batch and streaming engine for hourly weather station data.

The library archives fetched weather documents, flattens them into hourly and
daily tables, unions observations with supplied forecasts, builds daily,
per-location and trend marts, checks data quality, keeps a type-2 change
history and prepares date-filtered dashboard datasets.  Every transform is a
function from DataFrames to a DataFrame; only ``sources.tables`` and the jobs in
``plans`` write.
"""

from stationflow.session import build_session, configure_session

__all__ = ["build_session", "configure_session"]
