"""Session construction and the settings the library relies on."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job expects.  Timestamps are zone-less, so the session zone only
# matters where Spark converts to zoned time; UTC keeps such conversions exact.
LIBRARY_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    # JSON objects may repeat a key; such a document is still JSON.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


# Settings for sessions the library builds.  Streaming state (one row per place
# and day, or per place, hour and model) is kept in RocksDB on local disk rather
# than on the JVM heap.  Not applied to a session handed in, because a stream's
# checkpoint records its state store and cannot switch later.
BUILD_SETTINGS = {
    # Each session lists a table's files anew, so a dashboard sees what another session has refreshed.
    "spark.sql.filesourceTableRelationCacheSize": "0",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the library relies on to an existing session."""
    for key, value in LIBRARY_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def build_session(
    master: str = "local[*]",
    app_name: str = "stationflow",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the library's settings.

    On a cluster, leave ``master`` to the launcher and size
    ``shuffle_partitions`` so each shuffle partition holds roughly 128-256 MB.
    """
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in {**LIBRARY_SETTINGS, **BUILD_SETTINGS}.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return configure_session(spark)
