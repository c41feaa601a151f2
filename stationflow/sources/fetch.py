"""Fetching one weather document per site from an HTTP service, in parallel.

The request table is split into partitions and each task fetches its sites
with ``mapInPandas``; the partition count bounds the number of concurrent
requests.  Fetching is a side effect, so callers write the result to a stage
table once (``plans.jobs.ingest_batch``) before reusing it: Spark may rerun a
task or a plan.  The fetch function is injected, so tests and offline runs
pass their own.
"""

from __future__ import annotations

import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow import schemas
from stationflow.functions.text import ntz

TIMEOUT_SECONDS = 60

# A fetcher takes (url, timeout in seconds) and returns the response body.
Fetcher = Callable[[str, float], str]


class FetchError(RuntimeError):
    """Raised when the service answers with an HTTP error."""


def http_get(url: str, timeout: float = TIMEOUT_SECONDS) -> str:
    """GET ``url`` and return the body as text; HTTP errors raise ``FetchError``."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as response:
            return response.read().decode("utf-8")
    except urllib.error.HTTPError as exc:
        raise FetchError(f"{url}: HTTP {exc.code}") from exc


def fetch_payloads(
    requests: DataFrame,
    run_ts,
    fetch: Fetcher = http_get,
    timeout: float = TIMEOUT_SECONDS,
    concurrency: int | None = None,
) -> DataFrame:
    """Fetch the document of every request row (``location_name, lat, lon, api_url``).

    Returns raw archive rows stamped with ``run_ts``.  Rows without a URL are
    skipped; any failed request fails the job.
    """
    wanted = requests.where(F.col("api_url").isNotNull()).select("location_name", "lat", "lon", "api_url")
    if concurrency:
        wanted = wanted.repartition(concurrency)

    def fetch_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bodies = [fetch(url, timeout) for url in batch["api_url"]]
            yield batch.assign(response_json=bodies)

    fetched = wanted.mapInPandas(
        fetch_all, "location_name string, lat double, lon double, api_url string, response_json string"
    )
    return fetched.select(
        F.lit(None).cast("string").alias("ingest_id"),
        ntz(run_ts).alias("ingest_ts_utc"),
        "location_name",
        "lat",
        "lon",
        "api_url",
        "response_json",
    ).to(requests.sparkSession.createDataFrame([], schemas.RAW).schema)
