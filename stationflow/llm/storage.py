"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from stationflow.sources.tables import shared_root


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for files of one run, in the shared folder; nothing exists there yet."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str, **options: str) -> DataFrame:
    """``df`` written as Parquet, with these ``options``, and read back.

    Later steps start from the files, so a lost executor never causes the work
    before them to run again, and Spark plans joins by the table's real size.
    """
    path = new_folder(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
