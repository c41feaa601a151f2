"""Choosing, validating and flattening archived weather documents.

The archive is the largest table in bytes, and one station may hold a large
share of its rows.  Nothing here partitions by station alone: the newest
document per station is a partial aggregate (each task reduces its rows to one
per station before the shuffle), and the merged history groups by station
and hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow.functions import payload as P
from stationflow.functions.keys import matching
from stationflow.functions.text import ntz, ntz_micros, whole_hours_floor
from stationflow.operators.sizing import broadcast_if_small, deal_by_station, spread_for_parsing

RAW_KEY = ["location_name", "ingest_ts_utc"]
PAYLOAD_COLUMNS = ["location_name", "ingest_ts_utc", "lat", "lon", "response_json"]


def asc_nulls_last_fields(*cols: str) -> list[Column]:
    # Struct fields compare NULL as smallest; a leading null flag puts NULLs last.
    fields = []
    for c in cols:
        fields += [F.col(c).isNull(), F.col(c)]
    return fields


def pick_min(order: list[Column], values: list[str], name: str = "_best") -> Column:
    """Aggregate keeping the ``values`` of the row with the smallest ``order``.

    Ordering fields are renamed so that ``<name>.<value>`` is unambiguous.
    """
    fields = [c.alias(f"_o{i}") for i, c in enumerate(order)] + [F.col(v).alias(v) for v in values]
    return F.min(F.struct(*fields)).alias(name)


def latest_payload(raw: DataFrame) -> DataFrame:
    """The single newest archived document over the whole archive.

    Greatest ``ingest_ts_utc``; ties go to the smallest location name, lat, lon
    and document text, NULLs last.  Each task keeps only its own top row, so
    nothing but one row per task is shuffled.  Fails when no row has an ingest
    time.
    """
    top = (
        raw.where(F.col("ingest_ts_utc").isNotNull())
        .select(*PAYLOAD_COLUMNS)
        .orderBy(
            F.col("ingest_ts_utc").desc(),
            *[F.col(c).asc_nulls_last() for c in ["location_name", "lat", "lon", "response_json"]],
        )
        .limit(1)
    )
    anchor = raw.sparkSession.range(1).select(F.lit(1).alias("_anchor"))
    found = anchor.join(top.withColumn("_anchor", F.lit(1)), "_anchor", "left")
    missing = F.raise_error(F.lit("no archived document has an ingest time")).cast("boolean")
    # A condition on the row, so that it holds whichever columns are read.
    return found.where(F.when(F.col("ingest_ts_utc").isNull(), missing).otherwise(F.lit(True))).select(*PAYLOAD_COLUMNS)


def latest_payload_per_location(raw: DataFrame) -> DataFrame:
    """The newest archived document for each exact location name.

    Rows need a location name and an ingest time.  Greatest ``ingest_ts_utc``
    wins; ties go to the smallest lat, lon and document text, NULLs last.
    """
    best = pick_min(asc_nulls_last_fields("lat", "lon", "response_json"), PAYLOAD_COLUMNS[1:])
    usable = raw.where(F.col("location_name").isNotNull() & F.col("ingest_ts_utc").isNotNull())
    # The greatest time is a hash aggregate over two short columns; only documents of that time are compared.
    newest = usable.groupBy("location_name").agg(F.max("ingest_ts_utc").alias("ingest_ts_utc"))
    return (
        usable.join(broadcast_if_small(newest), RAW_KEY, "left_semi")
        .groupBy("location_name")
        .agg(best)
        .select("location_name", *[F.col(f"_best.{c}").alias(c) for c in PAYLOAD_COLUMNS[1:]])
    )


def with_problem_reason(raw: DataFrame) -> DataFrame:
    """Add the parsed document ``_doc`` and its first validation reason (NULL when valid)."""
    return P.add_problem_reason(raw)


def problem_rows(checked: DataFrame, keep: list[str]) -> DataFrame:
    """The ``keep`` columns and reason of each checked document that fails validation."""
    return checked.select(*keep, F.explode(P.problem_of(F.col("reason"))).alias("reason"))


def payload_problems(raw: DataFrame) -> DataFrame:
    """One row per archived document that cannot be flattened, with its first reason."""
    return problem_rows(with_problem_reason(spread_for_parsing(raw)), ["location_name", "ingest_ts_utc"])


def payload_problem_summary(raw: DataFrame) -> DataFrame:
    """Per location and reason (``ok`` for valid documents): document count and share."""
    counted = (
        with_problem_reason(spread_for_parsing(raw))
        .select("location_name", F.coalesce("reason", F.lit(P.OK)).alias("reason"))
        .groupBy("location_name", "reason")
        .agg(F.count(F.lit(1)).alias("documents"))
    )
    # The window sees at most one row per reason and location, not documents.
    per_name = F.sum("documents").over(Window.partitionBy("location_name"))
    return counted.select(
        "location_name", "reason", "documents", (F.col("documents") / per_name).cast("double").alias("share")
    )


def _explode_hours(checked: DataFrame, keep: list[str]) -> DataFrame:
    """One row per array position of each valid checked document."""
    hours = P.valid_hours(F.col("reason"), F.col("_doc"))
    return checked.select(*keep, F.posexplode(hours).alias("_pos", "_hour")).select(*keep, "_pos", "_hour.*")


HOURLY_MEASURES = list(P.MEASURE_ARRAYS.values())
#: What queries about temperatures alone take from the hourly history.
TEMPERATURE = ["temp_c"]


def flatten_hourly(latest: DataFrame, run_ts) -> DataFrame:
    """Hourly observation rows from each location's chosen document.

    ``latest`` holds one document per location (``latest_payload_per_location``).
    A document with a validation problem yields no rows; there is no fallback to
    older documents.  Times keep their wall clock; values pass through without
    unit conversion; ``load_ts_utc`` is ``run_ts``.
    """
    hours = _explode_hours(with_problem_reason(latest), ["location_name", "lat", "lon"])
    return hours.select(
        "location_name", "obs_ts_utc", "lat", "lon", *HOURLY_MEASURES, ntz(run_ts).alias("load_ts_utc")
    )


_TIE_KEYS = ["location_name", "ingest_ts_utc", "lat", "lon"]


def _shared_keys(raw: DataFrame) -> DataFrame:
    """Keys carried by several documents, measured and broadcast when small."""
    return broadcast_if_small(
        raw.groupBy(*_TIE_KEYS)
        .agg(F.count(F.lit(1)).alias("_copies"))
        .where(F.col("_copies") > 1)
        .select(*_TIE_KEYS, F.lit(True).alias("_shared"))
    )


def _usable(raw: DataFrame) -> DataFrame:
    return raw.where(F.col("location_name").isNotNull() & F.col("ingest_ts_utc").isNotNull())


def _with_shared(raw: DataFrame, shared: DataFrame, columns: list[str]) -> DataFrame:
    d, s = raw.alias("d"), shared.alias("s")
    same = [F.col(f"d.{k}").eqNullSafe(F.col(f"s.{k}")) for k in _TIE_KEYS]
    return d.join(s, same, "left").select(*[F.col(f"d.{c}") for c in columns], F.col("s._shared"))


def once(raw: DataFrame) -> DataFrame:
    """Usable archive rows, identical ones once.

    Only rows that share place and ingest time with others are compared in
    full, so the archive's documents are not shuffled.
    """
    usable = _usable(raw)
    marked = _with_shared(usable, _shared_keys(usable), usable.columns)
    alone = marked.where(F.col("_shared").isNull()).drop("_shared")
    return alone.unionByName(marked.where("_shared").drop("_shared").distinct())


def checked_documents(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Documents with a name and an ingest time, parsed and checked, ready for ``hours_of``.

    Document text only decides between documents that share location, ingest
    time and coordinates, which is rare; ``_tie_text`` carries it only for
    those, so later aggregations do not move document text.  ``_newest`` is
    least for the newest document.
    """
    return _checked_in_tasks(raw, keep)[0]


def _checked_in_tasks(raw: DataFrame, keep: tuple[str, ...] = ()) -> tuple[DataFrame, int]:
    """``checked_documents`` and the number of tasks that they are dealt out to."""
    usable = _usable(raw)
    shared = _shared_keys(usable)
    spread, tasks = deal_by_station(usable.select(*_TIE_KEYS, *keep, "response_json"))
    docs = _with_shared(spread, shared, spread.columns).withColumns(
        {"_tie_text": F.when(F.col("_shared"), F.col("response_json")), "_newest": -ntz_micros(F.col("ingest_ts_utc"))}
    )
    return with_problem_reason(docs), tasks


def hours_of(checked: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every hour that each valid one of the ``checked_documents`` gives."""
    return _explode_hours(checked, [*_TIE_KEYS, *keep, "_tie_text", "_newest", "_slice"]).where(F.col("obs_ts_utc").isNotNull())


def readings(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every hour that each valid document with a name and an ingest time gives.

    Rows have the document's place, its ``keep`` columns, the position ``_pos``
    and what ``newest_first`` needs to order readings of one hour.
    """
    return hours_of(checked_documents(raw, keep), keep)


def newest_first() -> list[Column]:
    """Order of the readings of one hour: newest document, then least lat, lon and text, then first position."""
    return [F.col("_newest"), *asc_nulls_last_fields("lat", "lon", "_tie_text"), F.col("_pos")]


def hourly_history(raw: DataFrame, measures: list[str] = HOURLY_MEASURES) -> DataFrame:
    """Merged hourly history from every valid archived document (``merge_readings``)."""
    checked, tasks = _checked_in_tasks(raw)
    return merge_readings(hours_of(checked), measures, tasks)


def merge_readings(found: DataFrame, measures: list[str] = HOURLY_MEASURES, tasks: int | None = None) -> DataFrame:
    """The reading that counts for each hour.

    One row per exact (location name, hour).  The value comes from the newest
    document covering the hour; ties go to the smallest lat, lon and document
    text, and an hour repeated inside one document takes its first position.
    Only ``measures`` are kept, and only they are sorted and shuffled.

    With ``tasks``, readings dealt out by location and slice are merged where
    they are, and then in so many tasks, whose size doesn't grow with the archive.
    """
    best = pick_min(newest_first(), ["lat", "lon", *measures, "ingest_ts_utc"])
    hour = ["location_name", "obs_ts_utc"]
    if tasks:
        found = found.groupBy(*hour, "_slice").agg(best).repartition(tasks, *hour)
        best = F.min("_best").alias("_best")
    return (
        found.groupBy(*hour)
        .agg(best)
        .select(
            "location_name",
            "obs_ts_utc",
            "_best.lat",
            "_best.lon",
            *[f"_best.{c}" for c in measures],
            F.col("_best.ingest_ts_utc").alias("source_ingest_ts_utc"),
        )
    )


# What makes two archive rows the same document; the text is compared by its SHA-256 digest.
DOCUMENT = [*_TIE_KEYS, "digest"]


def with_digest(raw: DataFrame) -> DataFrame:
    return raw.withColumn("digest", F.unhex(F.sha2("response_json", 256)))


def rows_of_documents(raw: DataFrame, documents: DataFrame, how: str = "left_semi") -> DataFrame:
    """Archive rows that are one of ``documents``, or with ``left_anti`` those that are none."""
    return matching(with_digest(raw), documents, DOCUMENT, how).select(*raw.columns)


def superseded_documents(raw: DataFrame) -> DataFrame:
    """Documents that neither the hourly history nor the newest per location needs.

    These are documents whose every hour a newer one covers, invalid ones that
    are not their location's newest, and those without a name or an ingest
    time.  Only keys and digests are compared, so document text is not shuffled.
    """
    all_documents = with_digest(raw)
    best = pick_min(newest_first(), DOCUMENT[1:])
    supplies_an_hour = (
        readings(all_documents, keep=("digest",))
        .groupBy("location_name", "obs_ts_utc")
        .agg(best)
        .select("location_name", *[f"_best.{c}" for c in DOCUMENT[1:]])
    )
    needed = supplies_an_hour.unionByName(with_digest(latest_payload_per_location(raw)).select(*DOCUMENT)).distinct()
    return matching(all_documents.select(*DOCUMENT).distinct(), needed, DOCUMENT, "left_anti")


def observation_settling(raw: DataFrame) -> DataFrame:
    """How much later documents still revise an hour's temperature, by the hour's age.

    A reading is compared with the hour's settled value, that of the newest
    document covering it.  Readings of documents as new as that one are not
    counted.  ``age_hours`` is the hour's age when the document was fetched,
    rounded down, so hours still ahead have a negative one.

    Each document is parsed once: all readings of an hour meet in one window.
    An hour that a document repeats counts at its first position, which is the
    one least in order.
    """
    found = readings(once(raw), keep=("ingest_id", "api_url"))
    hour = Window.partitionBy("location_name", "obs_ts_utc")
    settled = F.min(F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(newest_first())], "temp_c", "ingest_ts_utc"))
    document = Window.partitionBy(
        "location_name", "obs_ts_utc", "ingest_ts_utc", "lat", "lon", "_tie_text", "ingest_id", "api_url"
    )
    change = F.abs(F.col("temp_c") - F.col("_settled.temp_c"))
    return (
        found.withColumn("_settled", settled.over(hour))
        .withColumn("_first", F.min("_pos").over(document))
        .where(F.col("_pos") == F.col("_first"))
        .where(F.col("ingest_ts_utc") < F.col("_settled.ingest_ts_utc"))
        .select(whole_hours_floor(F.col("obs_ts_utc"), F.col("ingest_ts_utc")).alias("age_hours"), change.alias("change"))
        .where(F.col("change").isNotNull())
        .groupBy("age_hours")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count_if(F.col("change") > 0).alias("revised"),
            F.avg("change").alias("mean_abs_change"),
            F.max("change").alias("max_abs_change"),
        )
    )
