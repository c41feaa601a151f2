"""Accounting for the input rows of a run: each was applied, or left out for one reason.

Every function returns its step's input rows with their ``outcome``, so the
counts of a step add up to its input by construction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow import schemas
from stationflow.operators import payloads
from stationflow.operators.sizing import broadcast_if_small

APPLIED = "applied"
BATCH_KEY = payloads.RAW_KEY


def batch_outcomes(batch: DataFrame) -> DataFrame:
    """Fetched rows, identical ones once: ``not_json``, else ``conflicting_key``, else applied.

    A key conflicts if it comes with several documents or places.
    """
    rows = batch.distinct()
    variants = rows.select(*BATCH_KEY, "lat", "lon", "response_json").dropna(subset=BATCH_KEY).distinct()
    conflicting = variants.groupBy(*BATCH_KEY).agg(F.count(F.lit(1)).alias("_variants")).where("_variants > 1")
    is_json = F.try_parse_json("response_json").isNotNull()
    outcome = F.when(~is_json, "not_json").when(F.col("_variants") > 1, "conflicting_key").otherwise(APPLIED)
    return rows.join(broadcast_if_small(conflicting), BATCH_KEY, "left").withColumn("outcome", outcome).drop("_variants")


def document_outcomes(archive: DataFrame) -> DataFrame:
    """Each location's newest document: its validation problem, or applied."""
    latest = payloads.latest_payload_per_location(archive)
    checked = payloads.with_problem_reason(latest)
    return checked.select(*latest.columns, F.coalesce("reason", F.lit(APPLIED)).alias("outcome"))


def event_outcomes(final: DataFrame, left_out: DataFrame) -> DataFrame:
    """Events offered to the history: ``null_key``, else ``repeated_key``, else applied.

    ``left_out`` has the keys that the snapshot did not take, one row each.
    """
    missing = F.lit(False)
    for k in schemas.EVENT_KEY:
        missing = missing | F.col(f"e.{k}").isNull()
    keys = broadcast_if_small(left_out.select(*schemas.EVENT_KEY, F.lit(True).alias("_left_out"))).alias("k")
    same = [F.col(f"e.{k}").eqNullSafe(F.col(f"k.{k}")) for k in schemas.EVENT_KEY]
    outcome = F.when(missing, "null_key").when(F.col("_left_out"), "repeated_key").otherwise(APPLIED)
    return final.alias("e").join(keys, same, "left").select("e.*", outcome.alias("outcome"))


def left_out_rows(outcomes: DataFrame, step: str) -> DataFrame:
    """The rows of a step that were not applied, with step and reason and the row itself as JSON."""
    row = F.to_json(F.struct(*[c for c in outcomes.columns if c != "outcome"]))
    return outcomes.where(F.col("outcome") != APPLIED).select(F.lit(step).alias("step"), F.col("outcome").alias("reason"), row.alias("row"))


def totals(outcomes: DataFrame, step: str) -> DataFrame:
    """Rows per outcome of a step."""
    return outcomes.groupBy(F.lit(step).alias("step"), "outcome").agg(F.count(F.lit(1)).alias("rows"))
