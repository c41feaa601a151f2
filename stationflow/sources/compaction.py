"""Merging the small files of a partitioned table.

Repeated upserts leave many small files in a partition.  Which of them are
merged follows from file sizes alone, and where a row goes from its position in
its file, so the rows are neither counted nor sorted to deal them out evenly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationflow.operators.sizing import broadcast_if_small
from stationflow.sources.tables import FILE_NUMBER, read, replace_partitions

TARGET_BYTES = 128 * 1024 * 1024


def data_files(spark: SparkSession, table: str, partition_by: str) -> DataFrame:
    """One row per data file with rows: its partition value, path, size in bytes and number of rows.

    No column of the table is read, only file metadata.
    """
    return (
        read(spark, table)
        .select(partition_by, F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("bytes"))
        .groupBy(partition_by, "path", "bytes")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def plan_merges(files: DataFrame, partition_by: str, target_bytes: int) -> DataFrame:
    """For each file of a partition to compact, the new files that its rows go to.

    A partition needs it if two or more of its files are smaller than half the
    target.  These are merged into files of about the target size, at least one;
    larger files keep their rows together.  So every merge leaves fewer files.
    ``start`` and ``span`` are positions in bytes: a row at byte ``x`` of its
    file belongs to new file ``first + (start + x) / span``.

    The windows see one row per file.
    """
    small = F.col("bytes") < target_bytes / 2
    part = Window.partitionBy(partition_by)
    in_order = part.orderBy(small.desc(), "path")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    small_bytes = F.sum(F.when(small, F.col("bytes")).otherwise(0)).over(part)
    planned = (
        files.withColumn("small", small)
        .withColumn("small_files", F.count_if(small).over(part))
        .where(F.col("small_files") > 1)
        .withColumn("merged", F.greatest(F.lit(1), F.round(small_bytes / target_bytes)).cast("int"))
        .withColumn("span", F.when(F.col("small"), small_bytes / F.col("merged")).otherwise(F.col("bytes")))
        .withColumn("start", F.when(F.col("small"), F.coalesce(F.sum("bytes").over(before), F.lit(0))).otherwise(0))
        .withColumn("number", F.when(F.col("small"), 0).otherwise(F.col("merged") + F.row_number().over(in_order) - F.col("small_files") - 1))
    )
    per_part = planned.groupBy(F.col(partition_by).alias("_part")).agg(
        (F.first("merged") + F.count_if(~F.col("small"))).alias("_files")
    )
    offset = F.coalesce(F.sum("_files").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    per_part = per_part.select("_part", offset.cast("int").alias("_offset"))
    return planned.join(per_part, F.col(partition_by).eqNullSafe(F.col("_part"))).select(
        partition_by, "path", "bytes", "rows", "start", "span", "merged", "small", (F.col("_offset") + F.col("number")).alias("first")
    )


def compact(spark: SparkSession, table: str, partition_by: str, ddl: str, target_bytes: int = TARGET_BYTES) -> int:
    """Merge the small files of each partition; returns the number of passes, 0 if nothing had to be done.

    Partitions that are compact are neither read nor written.  A stop at any
    point loses and repeats no row (see ``replace_partitions``).  Merging packs
    values better, so new files can come out smaller than planned; then they
    are merged once more, into fewer.
    """
    passes = 0
    while True:
        plan = plan_merges(data_files(spark, table, partition_by), partition_by, target_bytes).persist()
        parts = [r[0] for r in plan.select(partition_by).distinct().collect()]
        if not parts:
            return passes
        part = F.col(partition_by)
        chosen = part.isin([p for p in parts if p is not None])
        rows = read(spark, table).where(chosen | part.isNull() if None in parts else chosen)
        marked = rows.select("*", F.col("_metadata.file_path").alias("path"), F.col("_metadata.row_index").alias("row_index"))
        at = F.col("start") + (F.col("row_index") + 0.5) / F.col("rows") * F.col("bytes")
        within = F.when(F.col("small"), F.least(F.floor(at / F.col("span")), F.col("merged") - 1)).otherwise(0)
        dealt = marked.join(broadcast_if_small(plan.drop(partition_by)), "path")
        dealt = dealt.select(*rows.columns, (F.col("first") + within).cast("int").alias(FILE_NUMBER))
        replace_partitions(dealt, table, partition_by, ddl)
        plan.unpersist()
        passes += 1
