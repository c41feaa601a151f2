"""Which daily figures change when a batch of documents enters the archive.

Only days that the batch touches are worked out: the days covered by its
documents and by the archived documents that these replace.  A document's times
are plain text, so a document that does not mention a touched day is not parsed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.operators import payloads, upsert
from stationflow.operators.sizing import broadcast_if_small

TOLERANCE = 1e-6
DAY = ["location_name", "date", "lat", "lon"]
#: JSON text may write the characters of a time as escapes; such a document is always parsed.
_ESCAPED_TIME = r"(?i)\\u00(2d|3[0-9a]|54)"


def documents_by_side(archive: DataFrame, applied: DataFrame) -> DataFrame:
    """Archived and new documents with ``before`` and ``after``: is it in the archive then?

    A batch document replaces all archived documents of its location and ingest
    time, and is added where there are none.
    """
    columns = payloads.PAYLOAD_COLUMNS
    keyed = applied.select(*upsert.KEY).dropna().distinct().withColumn("_replaced", F.lit(True))
    old = archive.join(broadcast_if_small(keyed), upsert.KEY, "left").select(
        *columns, F.lit(True).alias("before"), F.col("_replaced").isNull().alias("after")
    )
    return old.unionByName(applied.select(*columns, F.lit(False).alias("before"), F.lit(True).alias("after")))


def touched_days(documents: DataFrame) -> DataFrame:
    """Per location, the ``days`` covered by documents that are there only before or only after."""
    changed = payloads.readings(documents.where(F.col("before") != F.col("after")))
    return changed.groupBy("location_name").agg(F.collect_set(F.to_date("obs_ts_utc")).alias("days"))


def readings_of_days(documents: DataFrame, days: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Readings on each location's ``days``; documents that mention none of them are not parsed."""
    # The document mentions one of the days, or hides its times behind escapes.
    covers = F.exists("days", lambda d: F.col("response_json").contains(d.cast("string"))) | F.col("response_json").rlike(_ESCAPED_TIME)
    relevant = documents.join(broadcast_if_small(days), "location_name").where(covers)
    return payloads.readings(relevant, keep=(*keep, "days")).where(F.array_contains("days", F.to_date("obs_ts_utc")))


def _newest(side: str) -> Column:
    """The reading that counts for an hour on one side."""
    order = [c.alias(f"_o{i}") for i, c in enumerate(payloads.newest_first())]
    return F.min(F.when(F.col(side), F.struct(*order, "lat", "lon", *payloads.HOURLY_MEASURES)))


def _figures(side: str) -> list[Column]:
    """A day's figures on one side, under the rules of the daily history."""
    of = lambda column: F.when(F.col("side") == side, F.col(column))
    hours = F.count_if(F.col("side") == side)
    return [
        F.max(of("temp_c")).alias(f"{side}_temp_max"),
        F.min(of("temp_c")).alias(f"{side}_temp_min"),
        F.avg(of("temp_c")).alias(f"{side}_temp_mean"),
        F.when(hours > 0, F.coalesce(F.sum(of("precip_mm")), F.lit(0.0))).alias(f"{side}_precip_total"),
        F.avg(of("wind_speed_ms")).alias(f"{side}_wind_speed_avg"),
        F.when(hours > 0, hours).alias(f"{side}_hours"),
    ]


FIGURES = ["temp_max", "temp_min", "temp_mean", "precip_total", "wind_speed_avg", "hours"]


def restated_days(documents: DataFrame, days: DataFrame) -> DataFrame:
    """Days per location and place that the batch adds, removes or changes.

    Takes ``documents_by_side`` and its ``touched_days``.  Numbers less
    than ``TOLERANCE`` apart are equal, and so are two NULLs.  A document sent
    again with other coordinates can remove a day at one place and add it at
    another.
    """
    hours = readings_of_days(documents, days, keep=("before", "after"))
    newest = hours.groupBy("location_name", "obs_ts_utc").agg(_newest("before").alias("old"), _newest("after").alias("new"))
    sides = F.array(*[F.when(F.col(s).isNotNull(), F.struct(F.lit(s).alias("side"), f"{s}.lat", f"{s}.lon", *[f"{s}.{m}" for m in payloads.HOURLY_MEASURES])) for s in ("old", "new")])
    daily = (
        newest.select("location_name", F.to_date("obs_ts_utc").alias("date"), F.inline(F.array_compact(sides)))
        .dropna(subset=["lat", "lon"])
        .groupBy(*DAY)
        .agg(*_figures("old"), *_figures("new"))
    )
    differs = F.lit(False)
    for c in FIGURES:
        old, new = F.col(f"old_{c}"), F.col(f"new_{c}")
        differs = differs | (old.isNull() != new.isNull()) | F.coalesce(F.abs(old - new) >= TOLERANCE, F.lit(False))
    change = F.when(F.col("old_hours").isNull(), "new").when(F.col("new_hours").isNull(), "removed").when(differs, "changed")
    shown = [f"{side}_{c}" for c in ("temp_mean", "precip_total", "hours") for side in ("old", "new")]
    return daily.withColumn("change", change).where("change IS NOT NULL").select(*DAY, "change", *shown)

