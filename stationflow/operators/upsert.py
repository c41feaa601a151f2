"""Upserting fetched batches into the raw document archive.

The archive key is (location name, ingest time).  A batch row whose key
matches archive rows overwrites their document, lat and lon and keeps their
ingest id and URL; other batch rows are added.  NULL key parts never match.

The batch is small next to the archive.  Its size is measured first; when it
fits under the broadcast threshold it is broadcast, and neither the archive's
rows nor its keys are shuffled.  Beyond the threshold the joins stay shuffle
joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow import schemas
from stationflow.operators.sizing import broadcast_if_small

RAW_COLUMNS = schemas.column_names(schemas.RAW)
KEY = ["location_name", "ingest_ts_utc"]
UPDATED = ["response_json", "lat", "lon"]


def _has_key() -> F.Column:
    return F.col("location_name").isNotNull() & F.col("ingest_ts_utc").isNotNull()


def split_batch(batch: DataFrame, batch_col: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Split a batch into rows to apply and quarantined rows with a reason.

    Identical rows count once.  Rows whose document is not JSON are
    quarantined as ``not_json``; every row of a non-NULL key carrying more
    than one distinct (lat, lon, document) is quarantined as
    ``conflicting_key``.  With ``batch_col``, rows hold several batches and
    each batch is judged on its own.

    Versions per key are counted by a partial aggregation that also keeps the
    lone version's values, so a key sent very many times is reduced in every
    task before the shuffle instead of being buffered in one task.
    """
    per_batch = [batch_col] if batch_col else []
    rows = batch.select(*per_batch, *KEY, "lat", "lon", "response_json").distinct()
    is_json = F.try_parse_json("response_json").isNotNull()
    keyed, unkeyed = rows.where(_has_key()), rows.where(~_has_key())
    per_key = keyed.groupBy(*per_batch, *KEY).agg(
        F.count(F.lit(1)).alias("_versions"), F.min(F.struct(*UPDATED)).alias("_only")
    )
    lone = per_key.where(F.col("_versions") == 1).select(
        *per_batch, *KEY, *[F.col(f"_only.{c}").alias(c) for c in UPDATED]
    )
    candidates = lone.unionByName(unkeyed.select(*per_batch, *KEY, *UPDATED))
    applied = candidates.where(is_json).select(*per_batch, *KEY, "lat", "lon", "response_json")
    conflicting = per_key.where(F.col("_versions") > 1).select(*per_batch, *KEY)
    quarantined = (
        rows.join(conflicting, [*per_batch, *KEY], "left_semi")
        .withColumn("reason", F.lit("conflicting_key"))
        .unionByName(candidates.where(~is_json).withColumn("reason", F.lit("not_json")))
    )
    return applied, quarantined


def apply_batch(archive: DataFrame, applied: DataFrame) -> DataFrame:
    """The archive after applying checked batch rows (one per non-NULL key).

    Matched archive rows take the batch document, lat and lon; unmatched batch
    rows, and every batch row with a NULL key part, are added with NULL ingest
    id and URL.  Archive rows without a match stay, repeats included.
    """
    keyed = applied.where(_has_key())
    incoming = broadcast_if_small(
        keyed.select(*KEY, *[F.col(c).alias(f"_new_{c}") for c in UPDATED], F.lit(True).alias("_hit"))
    )
    updated = archive.join(incoming, KEY, "left").select(
        *[
            F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in UPDATED else F.col(c)
            for c in RAW_COLUMNS
        ]
    )
    # Keys of the batch already in the archive: at most one row per batch key.
    matched = archive.select(*KEY).join(incoming.select(*KEY), KEY, "left_semi").distinct()
    added = applied.join(matched, KEY, "left_anti")
    added = added.select(
        F.lit(None).cast("string").alias("ingest_id"),
        "ingest_ts_utc",
        "location_name",
        "lat",
        "lon",
        F.lit(None).cast("string").alias("api_url"),
        "response_json",
    )
    return updated.unionByName(added)


def upsert(archive: DataFrame, batch: DataFrame) -> DataFrame:
    """Split the batch, then apply its accepted rows to the archive."""
    applied, _ = split_batch(batch)
    return apply_batch(archive, applied.select(*KEY, *UPDATED))


def upsert_in_order(archive: DataFrame, batches: DataFrame, batch_col: str) -> DataFrame:
    """The archive after upserting several batches one after another, in ``batch_col`` order.

    Applying upserts in sequence leaves each key with the values of the last
    batch that carried it (a key quarantined in a batch is not carried by it),
    and adds every batch's NULL-key rows.  That is computed in one pass: each
    batch is judged on its own, a max-by aggregate picks the last accepted row
    of every key, and the archive is rewritten once instead of once per batch.
    """
    applied, _ = split_batch(batches, batch_col)
    last = (
        applied.where(_has_key())
        .groupBy(*KEY)
        .agg(F.max_by(F.struct(*UPDATED), F.col(batch_col)).alias("_last"))
        .select(*KEY, *[F.col(f"_last.{c}").alias(c) for c in UPDATED])
    )
    unkeyed = applied.where(~_has_key()).select(*KEY, *UPDATED)
    return apply_batch(archive, last.unionByName(unkeyed))


def row_digest(df: DataFrame) -> F.Column:
    """SHA-256 of a row's JSON rendering: equal rows, equal digests."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in df.columns])), 256)


def same_bag(left: DataFrame, right: DataFrame) -> DataFrame:
    """One boolean row: the two DataFrames hold the same rows with the same counts.

    Rows are compared by digest, so the shuffle moves 32 bytes per distinct
    row instead of the documents.
    """
    l_counts = left.groupBy(row_digest(left).alias("_row")).agg(F.count(F.lit(1)).alias("_left"))
    r_counts = right.groupBy(row_digest(right).alias("_row")).agg(F.count(F.lit(1)).alias("_right"))
    unmatched = l_counts.join(r_counts, "_row", "full_outer").where(
        ~F.col("_left").eqNullSafe(F.col("_right"))
    )
    return unmatched.agg((F.count(F.lit(1)) == 0).alias("same"))
