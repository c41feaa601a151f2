"""Sizing joins and partitions: measured broadcasts, and tasks of a bounded size for parsing.

Spark broadcasts by its own size estimate, which for a derived table can be
far from the truth in either direction.  ``broadcast_if_small`` measures the
side first (one pass over its rows, summing the width of every value) and
hints a broadcast only when the total is under the limit; otherwise the join
stays a shuffle join, which works at any size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType

# Limit used when the session's broadcast threshold cannot be read.
DEFAULT_LIMIT_BYTES = 64 * 1024 * 1024
_UNITS = {"b": 1, "k": 1024, "kb": 1024, "m": 1024**2, "mb": 1024**2, "g": 1024**3, "gb": 1024**3}


def broadcast_limit(df: DataFrame) -> int:
    """The session's broadcast threshold in bytes (-1 when broadcasting is off)."""
    text = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold", str(DEFAULT_LIMIT_BYTES)).strip().lower()
    digits = text.rstrip("kmgb")
    unit = text[len(digits):] or "b"
    try:
        return int(float(digits) * _UNITS.get(unit, 1))
    except ValueError:
        return DEFAULT_LIMIT_BYTES


def measured_bytes(df: DataFrame) -> int:
    """Bytes the rows of ``df`` occupy: 8 per fixed-width value or array element plus text and binary lengths."""
    widths = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (StringType, BinaryType)):
            widths.append(F.coalesce(F.octet_length(F.col(field.name)), F.lit(0)) + F.lit(8))
        elif isinstance(field.dataType, ArrayType):
            widths.append(F.coalesce(F.array_size(F.col(field.name)), F.lit(0)) * 8 + F.lit(8))
        else:
            widths.append(F.lit(8))
    total = widths[0]
    for w in widths[1:]:
        total = total + w
    return int(df.agg(F.sum(total.cast("bigint"))).collect()[0][0] or 0)


def broadcast_if_small(df: DataFrame, limit: int | None = None) -> DataFrame:
    """``df`` with a broadcast hint when its measured size is within ``limit`` bytes."""
    limit = broadcast_limit(df) if limit is None else limit
    if limit < 0:
        return df
    return F.broadcast(df) if measured_bytes(df) <= limit else df


#: Document text that one task parses.  Its hours take about ten times as much memory when they are sorted.
TEXT_BYTES_PER_TASK = 32 * 1024 * 1024
#: A location's month with more text than this share of a task is cut into slices of that size.
SLICES_PER_TASK = 4


#: Rows that one task sorts, joins or compares with each other.
ROWS_PER_TASK = 200_000


def tasks_for_rows(df: DataFrame) -> int:
    """Tasks for a shuffle of ``df``, which is counted: at least one per core, each of about ``ROWS_PER_TASK`` rows.

    Spark's own number of shuffle partitions is fixed, so the memory of its
    tasks grows with the table.
    """
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // ROWS_PER_TASK))


def deal_by_station(documents: DataFrame) -> tuple[DataFrame, int]:
    """Documents dealt out by location and month of ingest, into tasks of about ``TEXT_BYTES_PER_TASK``, and their number.

    Successive documents of a location cover mostly the same hours.  Where they
    meet in one task, its partial aggregate leaves one row per hour to be
    shuffled.  Larger archives get more tasks, not larger ones.  A location with
    so many documents that a month of them would fill a task is cut finer, by
    document.  The part is kept as ``_slice``: what is grouped by location and
    slice stays in its task.
    """
    spark = documents.sparkSession
    month = ["location_name", "_month"]
    dated = documents.withColumn("_month", F.trunc("ingest_ts_utc", "month"))
    text = dated.groupBy(*month).agg(F.sum(F.octet_length("response_json").cast("bigint")).alias("_bytes"))
    slices = F.ceil(F.col("_bytes") * SLICES_PER_TASK / TEXT_BYTES_PER_TASK).cast("int").alias("_slices")
    # Only months that exceed a slice are listed, so the list is far shorter than the archive.
    size, large = text.agg(
        F.sum("_bytes"), F.collect_list(F.when(F.col("_bytes") * SLICES_PER_TASK > TEXT_BYTES_PER_TASK, F.struct(*month, slices)))
    ).first()
    tasks = max(spark.sparkContext.defaultParallelism, -(-(size or 0) // TEXT_BYTES_PER_TASK))
    part = F.lit(0)
    if large:
        found = F.broadcast(spark.createDataFrame(large, "location_name string, _month date, _slices int"))
        dated = dated.join(found, month, "left")
        part = F.when(F.col("_slices").isNotNull(), F.pmod(F.xxhash64("ingest_ts_utc", "response_json"), "_slices"))
    sliced = dated.withColumn("_slice", F.xxhash64("_month", part))
    return sliced.select(*documents.columns, "_slice").repartition(tasks, "location_name", "_slice"), tasks


def spread_for_parsing(df: DataFrame) -> DataFrame:
    """``df`` spread over all cores when it has fewer partitions than cores.

    Parsing documents is CPU-bound.  A Parquet file is split by row groups,
    so a small archive can arrive as one or two partitions and leave most
    cores idle.  Large inputs already have more partitions than cores and are
    returned unchanged, without a shuffle.  ``df`` should be a scan (possibly
    filtered and projected): counting its partitions then runs nothing.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
