"""Type-2 history of the combined event table.

A snapshot run compares this run's events with the open versions of the
history by the typed key (time, lat, lon, tag).  One full outer join of the
open versions with the source decides every transition, and ``inline`` emits
the closed and the new version from the same joined row, so the history is
read once and shuffled once by key.  Closed versions pass through untouched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow import schemas
from stationflow.functions.text import ntz
from stationflow.operators.quality import snapshot_key

KEY = schemas.EVENT_KEY


def _key_has_null() -> Column:
    cond = F.lit(False)
    for k in KEY:
        cond = cond | F.col(k).isNull()
    return cond


def snapshot_key_conflicts(final: DataFrame) -> DataFrame:
    """Event keys that block a snapshot: a NULL part, or more than one row.

    ``distinct_values`` counts distinct non-NULL temperatures of an ``OBS`` key
    or predictions of any other key.
    """
    value = F.when(F.col("record_type") == schemas.OBS, F.col("temp_c")).otherwise(F.col("pred_temp_c"))
    return (
        final.groupBy(*KEY)
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(value).alias("distinct_values"))
        .where(_key_has_null() | (F.col("rows") > 1))
        .select(*KEY[:3], "record_type", snapshot_key(*[F.col(k) for k in KEY]).alias("snapshot_key"),
                "rows", "distinct_values")
    )


def snapshot_source(final: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split this run's events into snapshot-ready rows and quarantined keys.

    A key with a NULL part, or carried by more than one row, is quarantined:
    it produces no version and its history stays untouched.
    """
    return split_source(rows_per_key(final))


def rows_per_key(final: DataFrame) -> DataFrame:
    """Per event key its number of ``rows``, and the values if there is one.

    One partial aggregation per key counts the rows and keeps the values of a
    lone row, so a key carried by very many rows is reduced in every task before
    the shuffle.  The least of each column is that of a lone row; numbers and
    times alone are aggregated by hash, without sorting the events.
    """
    values = [c for c in schemas.FINAL_COLUMNS if c not in KEY]
    return final.groupBy(*KEY).agg(F.count(F.lit(1)).alias("rows"), *[F.min(c).alias(c) for c in values])


def split_source(per_key: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Snapshot-ready rows and quarantined keys of ``rows_per_key``."""
    bad = _key_has_null() | (F.col("rows") > 1)
    return per_key.where(~bad).select(*schemas.FINAL_COLUMNS), per_key.where(bad).select(*KEY, "rows")


def _new_version(src: str, run_ts: Column) -> Column:
    return F.struct(
        *[F.col(f"{src}.{c}").alias(c) for c in schemas.FINAL_COLUMNS],
        snapshot_key(*[F.col(f"{src}.{k}") for k in KEY]).alias("snapshot_key"),
        run_ts.alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
    )


def snapshot(
    history: DataFrame,
    final: DataFrame,
    run_ts,
    check_cols: list[str] | None = None,
) -> DataFrame:
    """The whole history after merging this run's events.

    Per ready source key: no open version adds one; an open version whose
    ``check_cols`` are equal (NULL equals NULL) stays; a different one is
    closed at ``run_ts`` and the source opens a new version.  Open versions of
    keys absent from the source stay open.  Replaying the same ``run_ts`` gives
    the same history.  Fails when an open version starts after ``run_ts``, or
    when one starting at ``run_ts`` would have to close.
    """
    closed = history.where(F.col("valid_to").isNotNull()).select(*schemas.HISTORY_COLUMNS)
    return closed.unionByName(snapshot_changes(history, final, run_ts, check_cols))


def snapshot_changes(
    history: DataFrame,
    final: DataFrame,
    run_ts,
    check_cols: list[str] | None = None,
) -> DataFrame:
    """The versions that a snapshot of the events ``final`` rewrites (``changes_from``)."""
    return changes_from(history, snapshot_source(final)[0], run_ts, check_cols)


def changes_from(history: DataFrame, ready: DataFrame, run_ts, check_cols: list[str] | None = None) -> DataFrame:
    """The versions a snapshot run rewrites: every version open before it, and the new ones.

    These are all the versions whose ``valid_to`` is NULL or ``run_ts`` after
    the run; versions closed by earlier runs are not touched.  A history
    stored by ``valid_to`` therefore needs only those two partitions replaced.
    """
    check_cols = list(check_cols or schemas.TRACKED_COLUMNS)
    ts = ntz(run_ts)
    open_rows = history.where(F.col("valid_to").isNull()).select(
        *KEY, F.struct(*schemas.HISTORY_COLUMNS).alias("old")
    )
    src = ready.select(*KEY, F.struct(*schemas.FINAL_COLUMNS).alias("src"))
    joined = open_rows.join(src, KEY, "full_outer")
    same = F.lit(True)
    for c in check_cols:
        same = same & F.col(f"old.{c}").eqNullSafe(F.col(f"src.{c}"))
    both = F.col("old").isNotNull() & F.col("src").isNotNull()
    changed = both & ~same
    starts = F.col("old.valid_from")
    guard = (
        F.when(starts > ts, F.raise_error(F.lit("run time is not after an open version's start")))
        .when(changed & (starts == ts), F.raise_error(F.lit("run time would close a version it opened")))
    )
    kept_old = F.struct(
        *[F.col(f"old.{c}").alias(c) for c in schemas.HISTORY_COLUMNS[:-1]],
        F.coalesce(guard.cast("timestamp_ntz"), F.when(changed, ts)).alias("valid_to"),
    )
    versions = F.array(
        F.when(F.col("old").isNotNull(), kept_old),
        F.when(F.col("src").isNotNull() & (F.col("old").isNull() | changed), _new_version("src", ts)),
    )
    return joined.select(F.inline(F.filter(versions, lambda v: v.isNotNull())))


def undo_runs(history: DataFrame, run_ts) -> DataFrame:
    """The history as it stood before the run at ``run_ts``; later runs are undone with it.

    Versions opened since are gone, and versions closed since are open again.
    ``history_as_of`` gives the same rows for every earlier time.
    """
    ts = ntz(run_ts)
    return (
        history.where(F.col("valid_from") < ts)
        .withColumn("valid_to", F.when(F.col("valid_to") < ts, F.col("valid_to")))
        .select(*schemas.HISTORY_COLUMNS)
    )


def snapshot_first_run(final: DataFrame, run_ts) -> DataFrame:
    """The history started from nothing: one open version per ready source row."""
    ready, _ = snapshot_source(final)
    ts = ntz(run_ts)
    return ready.select(
        *schemas.FINAL_COLUMNS,
        snapshot_key(*[F.col(k) for k in KEY]).alias("snapshot_key"),
        ts.alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
    )


def current_history(history: DataFrame) -> DataFrame:
    """The open version of each key, repeated identical rows once."""
    return (
        history.where(F.col("valid_to").isNull())
        .select(*schemas.FINAL_COLUMNS, "snapshot_key", "valid_from")
        .distinct()
    )


def history_as_of(history: DataFrame, as_of) -> DataFrame:
    """The event table as it stood at ``as_of``, repeated identical rows once."""
    ts = ntz(as_of)
    live = (F.col("valid_from") <= ts) & (F.col("valid_to").isNull() | (F.col("valid_to") > ts))
    return history.where(live).select(*schemas.FINAL_COLUMNS, "snapshot_key").distinct()


def history_change_counts(history: DataFrame) -> DataFrame:
    """Per run time: versions opened, closed, and open right after it.

    Each version contributes +1 at its start and -1 at its end; the running
    sum over run times is the open count.  The running sum sees one row per
    distinct run time, so its single ordered window stays small.
    """
    versions = history.select(*schemas.HISTORY_COLUMNS).distinct()
    moves = versions.select(
        F.explode(
            F.array(
                F.struct(F.col("valid_from").alias("run_ts"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
                F.struct(F.col("valid_to").alias("run_ts"), F.lit(0).alias("opened"), F.lit(1).alias("closed")),
            )
        ).alias("m")
    ).select("m.*").where(F.col("run_ts").isNotNull())
    per_run = moves.groupBy("run_ts").agg(
        F.sum("opened").cast("bigint").alias("opened"), F.sum("closed").cast("bigint").alias("closed")
    )
    running = Window.orderBy("run_ts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_run.select(
        "run_ts",
        "opened",
        "closed",
        F.sum(F.col("opened") - F.col("closed")).over(running).cast("bigint").alias("open_after"),
    )


# What makes two versions of a key the same but for the load time.
MEASURED = [c for c in schemas.FINAL_COLUMNS if c != "load_ts_utc"]


def _by_key(history: DataFrame) -> tuple[DataFrame, Window]:
    """Versions without repeated rows, dealt out by key, and the window of a key's versions in time order.

    A key has at most one version per run, so its window stays small.
    """
    versions = history.select(*schemas.HISTORY_COLUMNS).repartition("snapshot_key").distinct()
    return versions, Window.partitionBy("snapshot_key").orderBy("valid_from")


def mark_continuing(history: DataFrame) -> DataFrame:
    """Versions with ``continues``: it takes over where the key's version before it ends, with equal values."""
    versions, in_order = _by_key(history)
    before = F.lag(F.struct(*schemas.HISTORY_COLUMNS)).over(in_order)
    same = F.col("_before.valid_to") == F.col("valid_from")
    for c in MEASURED:
        same = same & F.col(f"_before.{c}").eqNullSafe(F.col(c))
    return versions.withColumn("_before", before).withColumn("continues", F.coalesce(same, F.lit(False))).drop("_before")


def compact_history(history: DataFrame) -> DataFrame:
    """The history with each run of continuing versions joined into one.

    The joined version starts and was loaded with the first of the run and ends
    with the last.  Versions with a gap, an overlap or another value between
    them stay apart.  For every point in time ``history_as_of`` gives the same
    rows as before, but for their load time.  One shuffle by key serves all steps.
    """
    marked = mark_continuing(history)
    in_order = Window.partitionBy("snapshot_key").orderBy("valid_from")
    runs = marked.withColumn("_run", F.count_if(~F.col("continues")).over(in_order))
    first = F.min_by(F.struct(*[c for c in schemas.HISTORY_COLUMNS if c not in ("snapshot_key", "valid_to")]), "valid_from")
    return (
        runs.groupBy("snapshot_key", "_run")
        .agg(first.alias("_first"), F.max_by("valid_to", "valid_from").alias("valid_to"))
        .select("_first.*", "snapshot_key", "valid_to")
        .select(*schemas.HISTORY_COLUMNS)
    )


def snapshot_growth(history: DataFrame) -> DataFrame:
    """Versions that each run added per record type, split by what made them.

    A version is compared with the key's version that started before it, open
    or closed: there is none (``new_keys``), a temperature differs
    (``value_changes``), or only the load time made it (``load_only``).
    ``total_after`` sums up to the run; its window sees one row per run.
    """
    versions, in_order = _by_key(history)
    values = ["temp_c", "pred_temp_c"]
    before = F.col("_before")
    equal = F.lit(True)
    for c in values:
        equal = equal & F.col(f"_before.{c}").eqNullSafe(F.col(c))
    so_far = Window.partitionBy("record_type").orderBy("run_ts")
    return (
        versions.withColumn("_before", F.lag(F.struct(*values)).over(in_order))
        .groupBy(F.col("valid_from").alias("run_ts"), "record_type")
        .agg(
            F.count(F.lit(1)).alias("added"),
            F.count_if(before.isNull()).alias("new_keys"),
            F.count_if(before.isNotNull() & ~equal).alias("value_changes"),
            F.count_if(before.isNotNull() & equal).alias("load_only"),
        )
        .withColumn("total_after", F.sum("added").over(so_far))
    )
