"""Input tables, catalog tables and the guarded all-or-nothing refresh.

Parquet tables have no row-level ``MERGE`` or ``DELETE`` and an overwrite
deletes the old files before the new ones exist.  ``refresh`` therefore writes
the new content as a sibling table, checks its row count, and only then swaps
it in by renaming.  A failed or rejected refresh leaves the previous table
readable.  The two renames are not one atomic step: a crash between them
leaves the previous version set aside, and the next refresh of that table
restores it first.  Assume one writer per table.

``replace_partitions`` changes some partitions of a stored table.  Spark swaps
them one after another, so the new rows are first stored whole under a fixed
name beside the table and stay there until the swap is over.  If it stops in
between, the next ``read`` or write of the table does it again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.observation import Observation

from stationflow import schemas


class EmptyRefreshError(ValueError):
    """Raised when a refresh that must not be empty produced no rows."""


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table ``<data_dir>/<name>.parquet`` with its fixed schema."""
    # Documents that repeat a key are still JSON, in sessions that the library did not build too.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark.read.schema(schemas.INPUT_TABLES[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def shared_root(spark: SparkSession) -> str:
    """Folder for tables the jobs write, shared by all executors.

    The cluster names it in ``spark.checkpoint.dir``.  Only a local session,
    which has one machine, may do without and use its warehouse folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def new_database(spark: SparkSession, prefix: str = "stationflow") -> str:
    """Create a fresh database for one job run under the shared root."""
    name = f"{prefix}_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{shared_root(spark)}/{name}.db'")
    return name


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


_ASIDE = "__previous"
_PENDING = "__pending"
APPLIED, _WHOLE = "applied", "whole"
# Column of changed rows that is true where a row only names a partition to be emptied.
_EMPTIED = "_emptied"
# Column of changed rows that says which file each row goes to, counted from 0.
FILE_NUMBER = "_file_number"


def _restore_if_interrupted(spark: SparkSession, table: str) -> None:
    aside = table + _ASIDE
    if table_exists(spark, aside):
        if table_exists(spark, table):
            spark.sql(f"DROP TABLE {aside}")
        else:
            spark.sql(f"ALTER TABLE {aside} RENAME TO {table}")


def create_table(
    spark: SparkSession, table: str, ddl: str, replace: bool = False, partition_by: str | None = None
) -> None:
    """Create an empty Parquet table with a fixed schema; replace it only on request.

    ``partition_by`` names the (last) column the table's files are partitioned by.
    """
    _restore_if_interrupted(spark, table)
    if replace:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
    if not table_exists(spark, table):
        empty = spark.createDataFrame([], ddl)
        if partition_by:
            empty.write.format("parquet").partitionBy(partition_by).saveAsTable(table)
        else:
            spark.catalog.createTable(table, schema=empty.schema, source="parquet")


def create_tables(
    spark: SparkSession, database: str, replace: bool = False, keep: tuple[str, ...] = ()
) -> list[str]:
    """Create the pipeline's tables in ``database`` and list them.

    Raw and its stage share one shape.  Existing tables are kept unless
    ``replace`` is set, and those named in ``keep`` even then.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    layout = {
        "raw": schemas.RAW_STORED,
        "raw_stage": schemas.RAW,
        "hourly": schemas.HOURLY,
        "daily": schemas.DAILY,
        "forecast": schemas.FORECASTS,
        "final": schemas.FINAL,
        "final_history": schemas.HISTORY,
    }
    stored_by = {"final_history": HISTORY_PARTITION, "raw": schemas.ARCHIVE_PARTITION}
    for name, ddl in layout.items():
        partitions = stored_by.get(name)
        create_table(spark, f"{database}.{name}", ddl, replace=replace and name not in keep, partition_by=partitions)
    return [t.name for t in spark.catalog.listTables(database)]


def read(spark: SparkSession, table: str) -> DataFrame:
    """Read a catalog table as it is now (read again after a refresh)."""
    _finish_pending(spark, table)
    spark.catalog.refreshTable(table)
    return spark.table(table)


def refresh(
    df: DataFrame,
    table: str,
    allow_empty: bool = False,
    ddl: str | None = None,
    properties: dict[str, str] | None = None,
) -> int:
    """Replace ``table`` with the rows of ``df``, all or nothing.

    The rows are written once, to a sibling table, while an observation counts
    them.  An error while computing or writing them, or an empty result when
    ``allow_empty`` is false, drops the sibling and leaves ``table`` as it was.
    Columns are bound by name: with ``ddl`` the rows are conformed to that
    schema after checking that every column exists.  ``properties`` are
    set on the table.  Returns the row count.
    """
    spark = df.sparkSession
    _restore_if_interrupted(spark, table)
    if ddl is not None:
        wanted = schemas.column_names(ddl)
        missing = [c for c in wanted if c not in df.columns]
        if missing:
            raise ValueError(f"refresh of {table}: missing columns {missing}")
        df = df.select(*wanted).to(spark.createDataFrame([], ddl).schema)
    sibling = f"{table}__new_{uuid.uuid4().hex[:8]}"
    observation = Observation(f"refresh_{uuid.uuid4().hex[:8]}")
    try:
        df.observe(observation, F.count(F.lit(1)).alias("rows")).write.format("parquet").saveAsTable(sibling)
        for key, value in (properties or {}).items():
            spark.sql(f"ALTER TABLE {sibling} SET TBLPROPERTIES ('{key}' = '{value}')")
        rows = int(observation.get["rows"])
        if rows == 0 and not allow_empty:
            raise EmptyRefreshError(f"no rows generated for {table}; previous rows kept")
    except BaseException:
        spark.sql(f"DROP TABLE IF EXISTS {sibling}")
        raise
    aside = table + _ASIDE
    if table_exists(spark, table):
        spark.sql(f"ALTER TABLE {table} RENAME TO {aside}")
    spark.sql(f"ALTER TABLE {sibling} RENAME TO {table}")
    spark.sql(f"DROP TABLE IF EXISTS {aside}")
    spark.catalog.refreshTable(table)
    return rows


# The history is stored by the run that closed each version (NULL: still open).
HISTORY_PARTITION = "valid_to"


def applied_mark(spark: SparkSession, table: str) -> str | None:
    """The ``mark`` of the last marked write to ``table``."""
    _finish_pending(spark, table)
    return _properties(spark, table).get(APPLIED)


def _properties(spark: SparkSession, table: str) -> dict[str, str]:
    return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}


def _finish_pending(spark: SparkSession, table: str) -> None:
    """Swap in partitions that ``replace_partitions`` has stored whole but not yet moved."""
    pending = table + _PENDING
    if not table_exists(spark, pending):
        return
    spark.catalog.refreshTable(pending)
    columns = spark.catalog.listColumns(table)
    rows = spark.table(pending)
    emptied = []
    if _EMPTIED in rows.columns:
        partition = next(c.name for c in columns if c.isPartition)
        without_rows = rows.groupBy(partition).agg(F.count_if(F.col(_EMPTIED).isNull()).alias("_rows")).where("_rows = 0")
        emptied = [r[0] for r in without_rows.select(F.col(partition).cast("string")).collect()]
        rows = rows.where(F.col(_EMPTIED).isNull())
    if FILE_NUMBER in rows.columns:
        files = (rows.agg(F.max(FILE_NUMBER)).first()[0] or 0) + 1
        rows = rows.repartitionById(files, FILE_NUMBER)
    else:
        rows = rows.hint("rebalance", *[c.name for c in columns if c.isPartition])
    rows = rows.select(*[c.name for c in columns])
    properties = _properties(spark, pending)
    # insertInto follows the session's overwrite mode, so set it for this write only.
    mode_key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(mode_key, None)
    spark.conf.set(mode_key, "static" if _WHOLE in properties else "dynamic")
    try:
        rows.write.insertInto(table, overwrite=True)
    finally:
        if previous is None:
            spark.conf.unset(mode_key)
        else:
            spark.conf.set(mode_key, previous)
    for value in emptied:
        spec = "null" if value is None else f"'{value}'"
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({partition} = {spec})")
    if APPLIED in properties:
        spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{APPLIED}' = '{properties[APPLIED]}')")
    spark.sql(f"DROP TABLE {pending}")
    spark.catalog.refreshTable(table)


def _create_with_rows(df: DataFrame, table: str, partition_by: str, ddl: str) -> int:
    """Create ``table`` with its first rows.  It exists once all are written, so they need not be stored twice."""
    spark = df.sparkSession
    observation = Observation(f"create_{uuid.uuid4().hex[:8]}")
    rows = df.select(*schemas.column_names(ddl)).to(spark.createDataFrame([], ddl).schema)
    counted = rows.hint("rebalance", partition_by).observe(observation, F.count(F.lit(1)).alias("rows"))
    counted.write.format("parquet").partitionBy(partition_by).saveAsTable(table)
    spark.catalog.refreshTable(table)
    return int(observation.get["rows"])


def replace_partitions(
    df: DataFrame,
    table: str,
    partition_by: str,
    ddl: str,
    mark: str | None = None,
    whole: bool = False,
    emptied: DataFrame | None = None,
) -> int:
    """Replace only the partitions of ``table`` that the rows of ``df`` fall in.

    A failure while computing the rows changes nothing.  Once they are stored,
    the change is certain: a swap that stops half way is repeated by the next
    access.  Partitions without rows in ``df`` are untouched, unless ``emptied``
    has their value in its column ``partition_by``; ``whole`` empties them all,
    which replaces the table (one that does not exist yet is written directly).  ``mark`` is set on
    the table with the change, so a restarted job can tell that it was made
    (``applied_mark``).  With a column ``FILE_NUMBER``, rows of one number go to
    one file; a number must not span partitions.  Returns the number of rows written.
    """
    spark = df.sparkSession
    _restore_if_interrupted(spark, table)
    if whole and FILE_NUMBER not in df.columns and not table_exists(spark, table):
        rows = _create_with_rows(df, table, partition_by, ddl)
        if mark is not None:
            spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{APPLIED}' = '{mark}')")
        return rows
    create_table(spark, table, ddl, partition_by=partition_by)
    _finish_pending(spark, table)
    properties = ({} if mark is None else {APPLIED: mark}) | ({_WHOLE: "true"} if whole else {})
    stored = ddl + f", {FILE_NUMBER} int" if FILE_NUMBER in df.columns else ddl
    named = 0
    if emptied is not None:
        names = emptied.select(partition_by, F.lit(True).alias(_EMPTIED)).distinct()
        named = names.count()
        df = df.withColumn(_EMPTIED, F.lit(None).cast("boolean")).unionByName(names, allowMissingColumns=True)
        stored += f", {_EMPTIED} boolean"
    rows = refresh(df, table + _PENDING, allow_empty=True, ddl=stored, properties=properties)
    _finish_pending(spark, table)
    return rows - named
