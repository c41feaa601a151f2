"""Which configured station a document or a forecast belongs to.

Documents are filed by name and forecasts by coordinates, and both can be a
little off.  Stations are looked up for each distinct combination of them, which
are few next to the rows, and the answer is then joined to the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.operators.sizing import broadcast_if_small

#: Decimals of configured coordinates.
PLACE_DECIMALS = 4
IDENTITY = ["location_name", "lat", "lon"]


def plain_name(name: Column) -> Column:
    """A name without surrounding white space, in lower case."""
    return F.lower(F.regexp_replace(name, r"(?U)^\s+|\s+$", ""))


def _place(column: str) -> Column:
    return F.round(column, PLACE_DECIMALS)


def _identities(rows: DataFrame, source: str) -> DataFrame:
    name = F.col("location_name") if "location_name" in rows.columns else F.lit(None).cast("string")
    return (
        rows.select(F.lit(source).alias("source"), name.alias("location_name"), "lat", "lon")
        .groupBy("source", *IDENTITY)
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def assign_stations(documents: DataFrame, forecasts: DataFrame, sites: DataFrame) -> DataFrame:
    """One row per distinct identity of documents and forecasts, with its ``site_id``.

    A station of the same name comes first, ignoring case and surrounding white
    space, wherever it lies.  Without one, a station at the same place counts,
    compared to four decimals.  Of several such stations the least id is taken.
    ``matched_by`` tells which rule decided; it and the id are NULL if none did.
    """
    found = _identities(documents, "document").unionByName(_identities(forecasts, "forecast"))
    by_name = sites.groupBy(plain_name(F.col("location_name")).alias("_name")).agg(F.min("site_id").alias("_named"))
    by_place = sites.groupBy(_place("lat").alias("_lat"), _place("lon").alias("_lon")).agg(F.min("site_id").alias("_placed"))
    return (
        found.join(by_name, plain_name(F.col("location_name")) == F.col("_name"), "left")
        .join(by_place, (_place("lat") == F.col("_lat")) & (_place("lon") == F.col("_lon")), "left")
        .select(
            "source", *IDENTITY,
            F.coalesce("_named", "_placed").alias("site_id"),
            F.when(F.col("_named").isNotNull(), "name").when(F.col("_placed").isNotNull(), "place").alias("matched_by"),
            "rows",
        )
    )


def with_site_id(rows: DataFrame, assigned: DataFrame, source: str) -> DataFrame:
    """``rows`` with the ``site_id`` assigned to their identity; no row is lost or repeated.

    ``assigned`` has one row per identity, so each row meets exactly one.
    """
    keys = [c for c in IDENTITY if c in rows.columns]
    ids = broadcast_if_small(assigned.where(F.col("source") == source).select(*keys, "site_id")).alias("i")
    r = rows.alias("r")
    same = [F.col(f"r.{k}").eqNullSafe(F.col(f"i.{k}")) for k in keys]
    return r.join(ids, same, "left").select("r.*", "i.site_id")
