"""Builders for small hand-made inputs."""

from __future__ import annotations

import json
import os
from datetime import datetime

from stationflow import schemas


def data_root() -> str:
    """Folder that holds the data sets of all sizes."""
    return os.environ["TEST_DATA_DIR"]


ALPHA = ("alpha", 37.25, -121.75)

# A made-up document with four hours around midnight; two values are missing.
G1_DOCUMENT = {
    "hourly": {
        "time": ["2026-04-01T22:00", "2026-04-01T23:00", "2026-04-02T00:00", "2026-04-02T01:00"],
        "temperature_2m": [10, 14.0, None, 8.0],
        "relative_humidity_2m": [80, 70, 65, None],
        "wind_speed_10m": [2.0, 4.0, 1.0, 3.0],
        "precipitation": [0.5, 0.25, None, None],
    }
}


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


def raw_frame(spark, rows):
    """Archive rows from (location, ingest time text, lat, lon, document dict or text[, ingest_id])."""
    out = []
    for row in rows:
        location, ingest, lat, lon, doc = row[:5]
        ingest_id = row[5] if len(row) > 5 else None
        text = doc if isinstance(doc, str) or doc is None else json.dumps(doc)
        out.append((ingest_id, ts(ingest) if ingest else None, location, lat, lon, None, text))
    return spark.createDataFrame(out, schemas.RAW)


def forecast_frame(spark, rows):
    """Forecast rows from (target time, issue time, lat, lon, prediction[, model, version, load time])."""
    out = []
    for row in rows:
        target, issued, lat, lon, pred = row[:5]
        model = row[5] if len(row) > 5 else "m"
        version = row[6] if len(row) > 6 else "1"
        loaded = row[7] if len(row) > 7 else issued
        out.append(
            (ts(target) if target else None, ts(issued) if issued else None, lat, lon, pred, model, version,
             ts(loaded) if loaded else None)
        )
    return spark.createDataFrame(out, schemas.FORECASTS)


def empty_forecasts(spark):
    return spark.createDataFrame([], schemas.FORECASTS)


def rows_by(df, *keys):
    """Rows as dicts keyed by the given columns."""
    return {tuple(r[k] for k in keys): r.asDict() for r in df.collect()}
