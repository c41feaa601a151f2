"""Forecast operators: newest issue per hour, pairing with observations, skill, models.

The forecast table is the largest in rows, and one place may hold a large
share of them.  Keys here are fine-grained (place, hour, model, version), and
every aggregation is combined in each task before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow import schemas
from stationflow.functions.text import hours_between, ntz, ntz_micros, whole_hours_floor
from stationflow.operators.payloads import pick_min
from stationflow.operators.sizing import broadcast_if_small, tasks_for_rows

FORECAST_KEY = ["lat", "lon", "forecast_ts_utc", "model_name", "model_version"]


def clean_forecasts(forecasts: DataFrame) -> DataFrame:
    """Forecast rows with a NaN prediction read as NULL."""
    return forecasts.withColumn("pred_temp_c", F.nanvl("pred_temp_c", F.lit(None).cast("double")))


def latest_forecast_per_hour(forecasts: DataFrame) -> DataFrame:
    """The most recently issued forecast per place, target hour, model and version.

    Rows missing any key part or the issue time are dropped.  Ties on issue
    time go to the latest load time, then to the greatest prediction with NULL
    last.  Forecasts issued after their target hour are kept.
    """
    kept = clean_forecasts(forecasts).dropna(subset=[*FORECAST_KEY, "issued_ts_utc"])
    # The smallest order is the greatest issue time, then the greatest load
    # time, then the greatest prediction; NULL load times and predictions last.
    order = [
        -ntz_micros(F.col("issued_ts_utc")),
        F.col("load_ts_utc").isNull(),
        -ntz_micros(F.col("load_ts_utc")),
        F.col("pred_temp_c").isNull(),
        -F.col("pred_temp_c"),
    ]
    best = pick_min(order, ["issued_ts_utc", "pred_temp_c", "load_ts_utc"])
    return (
        kept.groupBy(*FORECAST_KEY)
        .agg(best)
        .select(*FORECAST_KEY, "_best.issued_ts_utc", "_best.pred_temp_c", "_best.load_ts_utc")
    )


def observed_by_place_hour(history: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Mean observed temperature per exact (lat, lon, hour) of the hourly history.

    Several stations can share coordinates; their values are averaged.  Only
    hours with a non-NULL temperature are kept.  ``keep`` names columns that
    follow from place and hour.
    """
    return (
        history.where(F.col("temp_c").isNotNull())
        .groupBy(*keep, "lat", "lon", F.col("obs_ts_utc").alias("forecast_ts_utc"))
        .agg(F.avg("temp_c").alias("obs_temp_c"))
    )


PAIRED_COLUMNS = [
    "lat",
    "lon",
    "forecast_ts_utc",
    "issued_ts_utc",
    "model_name",
    "model_version",
    "load_ts_utc",
    "lead_hours",
    "pred_temp_c",
    "obs_temp_c",
    "error",
]


def paired_forecast_errors(forecasts: DataFrame, history: DataFrame) -> DataFrame:
    """Each distinct forecast paired with the observation at its place and hour.

    Forecasts need a prediction and an issue time; pairs need an observed
    value.  Repeated forecast rows are removed after the join.

    Both sides are dealt out once by a hash of place and hour, into tasks whose
    size doesn't grow with the forecasts.  Averaging, joining and removing
    repeated rows all happen there: Spark would shuffle again for keys that are
    floating point numbers.
    """
    tasks = tasks_for_rows(forecasts)
    dealt = lambda df, hour: df.withColumn("_spot", F.xxhash64("lat", "lon", hour)).repartition(tasks, "_spot")
    fc = clean_forecasts(forecasts).where(
        F.col("pred_temp_c").isNotNull() & F.col("issued_ts_utc").isNotNull()
        & F.col("lat").isNotNull() & F.col("lon").isNotNull() & F.col("forecast_ts_utc").isNotNull()
    )
    places = history.where(F.col("temp_c").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull())
    f = dealt(fc, "forecast_ts_utc").alias("f")
    o = observed_by_place_hour(dealt(places, "obs_ts_utc"), ("_spot",)).alias("o")
    # Ranges of one value compare exactly, but do not become keys to shuffle by.
    same = [F.col(f"f.{c}").between(F.col(f"o.{c}"), F.col(f"o.{c}")) for c in ("lat", "lon", "forecast_ts_utc")]
    paired = f.join(o, [F.col("f._spot") == F.col("o._spot"), *same], "inner").select("f.*", "o.obs_temp_c")
    return (
        paired.select(
            "_spot",
            "lat",
            "lon",
            "forecast_ts_utc",
            "issued_ts_utc",
            "model_name",
            "model_version",
            "load_ts_utc",
            whole_hours_floor(F.col("issued_ts_utc"), F.col("forecast_ts_utc")).alias("lead_hours"),
            "pred_temp_c",
            "obs_temp_c",
            (F.col("pred_temp_c") - F.col("obs_temp_c")).alias("error"),
        )
        .distinct()
        .drop("_spot")
    )


def forecast_error_by_lead(pairs: DataFrame) -> DataFrame:
    """Forecast skill per model and lead time: pairs, mean, mean absolute and RMS error."""
    return pairs.groupBy("model_name", "lead_hours").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg("error").alias("mean_error"),
        F.avg(F.abs("error")).alias("mean_abs_error"),
        F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"),
    )


def skill_over_persistence(pairs: DataFrame, forecasts: DataFrame, observed: DataFrame) -> DataFrame:
    """Per model and lead time, whether forecasts beat repeating the last observed temperature.

    ``pairs`` are ``paired_forecast_errors`` and ``observed`` is
    ``observed_by_place_hour``.  The persistence forecast is the place's latest
    observation strictly before the issue time, however old; pairs without one,
    and forecasts issued after their hour, are left out.  ``skill`` is 1 for a
    perfect forecast and below 0 for one worse than persistence.

    The last observation is looked up once per place and issue time, not per
    forecast, so the window of a place grows with the time span, not with its
    number of forecasts.
    """
    issues = forecasts.select("lat", "lon", F.col("issued_ts_utc").alias("at")).dropna().distinct()
    timeline = issues.select("*", F.lit(None).cast("double").alias("obs_temp_c"), F.lit(True).alias("issue")).unionByName(
        observed.select("lat", "lon", F.col("forecast_ts_utc").alias("at"), "obs_temp_c", F.lit(False).alias("issue"))
    )
    # An observation at the very issue time comes after the issue, so it is not yet known.
    until_now = Window.partitionBy("lat", "lon").orderBy("at", F.col("issue").desc())
    last_known = (
        timeline.withColumn("persistence_c", F.last("obs_temp_c", ignorenulls=True).over(until_now))
        .where("issue AND persistence_c IS NOT NULL")
        .select("lat", "lon", F.col("at").alias("issued_ts_utc"), "persistence_c")
    )
    square = lambda c: F.avg(F.pow(F.col(c) - F.col("obs_temp_c"), 2))
    return (
        pairs.where(F.col("issued_ts_utc") <= F.col("forecast_ts_utc"))
        .join(last_known, ["lat", "lon", "issued_ts_utc"])
        .groupBy("model_name", "lead_hours")
        .agg(F.count(F.lit(1)).alias("pairs"), square("pred_temp_c").alias("_mse"), square("persistence_c").alias("_base"))
        .select(
            "model_name",
            "lead_hours",
            "pairs",
            F.sqrt("_mse").alias("rmse"),
            F.sqrt("_base").alias("persistence_rmse"),
            F.when(F.col("_base") > 0, 1 - F.col("_mse") / F.col("_base")).alias("skill"),
        )
    )


def stale_models(forecasts: DataFrame, as_of, max_age_hours: float) -> DataFrame:
    """Model versions of a place whose newest issue is more than ``max_age_hours`` before ``as_of``.

    ``model_newest_issued_ts_utc`` is the newest issue of any version of the
    model at the place: later than the version's own where a newer version has
    replaced it, equal where the feed has stopped.  Rows without an issue time
    are ignored; NULL keys form groups of their own.
    """
    version = ["lat", "lon", "model_name", "model_version"]
    newest = forecasts.where(F.col("issued_ts_utc").isNotNull()).groupBy(*version).agg(
        F.max("issued_ts_utc").alias("newest_issued_ts_utc"), F.count(F.lit(1)).alias("forecasts")
    )
    # The window sees one row per version.
    of_model = F.max("newest_issued_ts_utc").over(Window.partitionBy(*version[:3]))
    return (
        newest.withColumn("age_hours", hours_between(F.col("newest_issued_ts_utc"), ntz(as_of)))
        .withColumn("model_newest_issued_ts_utc", of_model)
        .where(F.col("age_hours") > max_age_hours)
        .select(*version, "newest_issued_ts_utc", "age_hours", "forecasts", "model_newest_issued_ts_utc")
    )


def temperature_quantiles_by_location(staging: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of observed temperature per place.

    ``percentile_approx`` keeps a bounded sketch per place and merges sketches
    across tasks, so a place with many rows never gathers them in one place.
    The rank error is at most ``1 / accuracy`` of the place's row count.
    """
    obs = staging.where((F.col("record_type") == schemas.OBS) & F.col("temp_c").isNotNull())
    q = F.percentile_approx("temp_c", [0.1, 0.5, 0.9], accuracy)
    return (
        obs.groupBy("lat", "lon")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("lat", "lon", "n", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"))
    )


def daily_distinct_places(staging: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Approximate distinct places reporting observations and forecasts per day.

    HyperLogLog++ sketches (``approx_count_distinct``) merge across tasks; a
    place is the exact (lat, lon) pair, and rows missing either are skipped.
    """
    place = F.when(F.col("lat").isNotNull() & F.col("lon").isNotNull(), F.struct("lat", "lon"))
    return (
        staging.where(F.col("event_date").isNotNull())
        .groupBy("event_date")
        .agg(
            F.approx_count_distinct(F.when(F.col("record_type") == schemas.OBS, place), relative_sd).alias(
                "obs_places"
            ),
            F.approx_count_distinct(F.when(F.col("record_type") == schemas.FCST, place), relative_sd).alias(
                "fcst_places"
            ),
        )
    )


def forecast_bias_correction(pairs: DataFrame, cutoff, shrink: float = 24.0) -> DataFrame:
    """Learn a per-place, per-model additive correction and apply it to later forecasts.

    Training uses only pairs whose target hour is before ``cutoff``.  The
    correction is the mean training error shrunk towards zero by
    ``n / (n + shrink)`` so that groups with few pairs move little; groups
    without training pairs keep their forecast.
    """
    group = ["lat", "lon", "model_name", "model_version"]
    before = F.col("forecast_ts_utc") < ntz(cutoff)
    bias = (
        pairs.where(before)
        .groupBy(*group)
        .agg(F.sum("error").alias("_sum"), F.count(F.lit(1)).alias("_n"))
        .select(*group, (F.col("_sum") / (F.col("_n") + F.lit(shrink))).alias("_bias"))
    )
    later = pairs.where(~before)
    return later.join(bias, [later[c].eqNullSafe(bias[c]) for c in group], "left").select(
        *[later[c] for c in ["lat", "lon", "forecast_ts_utc", "issued_ts_utc", "model_name", "model_version"]],
        later["pred_temp_c"],
        later["obs_temp_c"],
        (later["pred_temp_c"] - F.coalesce(bias["_bias"], F.lit(0.0))).alias("corrected_temp_c"),
    )


# -- a learned hourly forecaster ---------------------------------------------------

FORECASTER_NAME = "level-shape"
SHAPE_DAYS = 14


def fit_level_shape(history: DataFrame, cutoff, shape_days: int = SHAPE_DAYS) -> tuple[DataFrame, DataFrame]:
    """Fit a per-place forecaster on observations before ``cutoff``.

    The model has two parts, both plain aggregations:

    * level: the mean temperature of the place's most recent observed day
      (falling back to the place's mean over all training rows);
    * shape: per clock hour, the mean deviation of the hour from its day's
      mean over the last ``shape_days`` days, i.e. the diurnal cycle.

    Co-located stations are averaged first.  Returns ``(levels, shapes)``.
    """
    cut = ntz(cutoff)
    train = history.where(
        (F.col("obs_ts_utc") < cut) & F.col("lat").isNotNull() & F.col("lon").isNotNull()
    )
    hourly = (
        train.where(F.col("temp_c").isNotNull())
        .groupBy("lat", "lon", F.to_date("obs_ts_utc").alias("day"), F.hour("obs_ts_utc").alias("hour"))
        .agg(F.avg("temp_c").alias("t"))
    )
    days = hourly.groupBy("lat", "lon", "day").agg(F.avg("t").alias("day_mean"))
    overall = train.agg(F.avg("temp_c").alias("_global"))
    levels = (
        train.groupBy("lat", "lon")
        .agg(F.avg("temp_c").alias("_place_mean"))
        .join(days.groupBy("lat", "lon").agg(F.max_by("day_mean", "day").alias("_last_day")), ["lat", "lon"], "left")
        .select("lat", "lon", F.coalesce("_last_day", "_place_mean", overall.scalar()).alias("level"))
    )
    recent = F.col("day") >= F.date_sub(F.to_date(cut), shape_days)
    shapes = (
        hourly.where(recent)
        .join(days, ["lat", "lon", "day"])
        .groupBy("lat", "lon", "hour")
        .agg(F.avg(F.col("t") - F.col("day_mean")).alias("shape"))
    )
    return levels, shapes


def forecast_level_shape(
    levels: DataFrame, shapes: DataFrame, issued, first_hour, last_hour, version: str = f"{SHAPE_DAYS}d"
) -> DataFrame:
    """Hourly forecasts from ``first_hour`` to ``last_hour`` for every fitted place.

    Each place expands to its own hours (a generator, not a cross join); the
    prediction is the place's level plus the shape of the clock hour (0 when
    that hour was never observed).
    """
    grid = levels.select(
        "lat",
        "lon",
        "level",
        F.explode(F.sequence(ntz(first_hour), ntz(last_hour), F.expr("INTERVAL 1 HOUR"))).alias("forecast_ts_utc"),
    ).withColumn("hour", F.hour("forecast_ts_utc"))
    return grid.join(shapes, ["lat", "lon", "hour"], "left").select(
        "forecast_ts_utc",
        ntz(issued).alias("issued_ts_utc"),
        "lat",
        "lon",
        (F.col("level") + F.coalesce("shape", F.lit(0.0))).alias("pred_temp_c"),
        F.lit(FORECASTER_NAME).alias("model_name"),
        F.lit(version).alias("model_version"),
    )


def forecast_error_by_place(pairs: DataFrame) -> DataFrame:
    """Forecast skill per place, model and version: pairs, mean, mean absolute and RMS error.

    Finds stations whose supplied forecasts drift.  One partial aggregation;
    a place with many pairs is reduced in every task before the shuffle.
    """
    return pairs.groupBy("lat", "lon", "model_name", "model_version").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg("error").alias("mean_error"),
        F.avg(F.abs("error")).alias("mean_abs_error"),
        F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"),
    )


# -- one forecast out of several -------------------------------------------------

#: Forecasts are weighed by lead time in bands of so many hours.
LEAD_BAND_HOURS = 3
#: Errors counted in addition for a model, at zero bias and at the usual spread of its lead time.
PRIOR_ERRORS = 30.0


def _lead_band(lead_hours: Column) -> Column:
    return F.floor(lead_hours / LEAD_BAND_HOURS)


def fit_blend(pairs: DataFrame, cutoff) -> DataFrame:
    """Each model version's bias, and the spread of its errors per lead time, from hours before ``cutoff``.

    Both are sums that Spark aggregates per model.  Versions with few errors
    stay near no bias and near the spread of all models at that lead time.
    One row per model version and lead band; ``spread`` is a mean squared error
    and ``usual`` that of all models at this lead time.
    """
    version = ["model_name", "model_version"]
    past = pairs.where((F.col("forecast_ts_utc") < ntz(cutoff)) & (F.col("lead_hours") >= 0))
    moments = past.groupBy(*version, _lead_band(F.col("lead_hours")).alias("band")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("error").alias("total"), F.sum(F.col("error") * F.col("error")).alias("squares")
    )
    # The windows see one row per model version and lead band.
    of_version, of_band = Window.partitionBy(*version), Window.partitionBy("band")
    bias = F.sum("total").over(of_version) / (F.sum("n").over(of_version) + PRIOR_ERRORS)
    left = moments.withColumn("bias", bias).withColumn(
        "squares", F.col("squares") - 2 * F.col("bias") * F.col("total") + F.col("n") * F.col("bias") * F.col("bias")
    )
    usual = F.sum("squares").over(of_band) / F.sum("n").over(of_band)
    spread = (F.col("squares") + PRIOR_ERRORS * usual) / (F.col("n") + PRIOR_ERRORS)
    return left.select(*version, "band", "bias", spread.alias("spread"), usual.alias("usual"))


def blend_forecasts(forecasts: DataFrame, fitted: DataFrame, cutoff) -> DataFrame:
    """One forecast per place and hour from ``cutoff`` on, combined from all that were issued for it.

    Each forecast is corrected by its version's bias and weighed by the inverse
    of its expected squared error.  ``fitted`` holds both, learned on earlier
    hours by ``fit_blend``; it is read several times, so store it first.  A version without errors at a lead time gets the usual
    spread there, or that of the longest lead time known.  Identical forecast
    rows count once; forecasts issued after their hour are left out.  Without
    anything to learn from, the result is the plain mean.
    """
    usable = clean_forecasts(forecasts).where(
        (F.col("forecast_ts_utc") >= ntz(cutoff))
        & (F.col("issued_ts_utc") <= F.col("forecast_ts_utc"))
        & F.col("lat").isNotNull() & F.col("lon").isNotNull() & F.col("pred_temp_c").isNotNull()
    )
    # Rows dealt out by place and hour stay there for both steps below.
    rows = usable.repartition(tasks_for_rows(usable), "lat", "lon", "forecast_ts_utc").distinct()
    band = _lead_band(whole_hours_floor(F.col("issued_ts_utc"), F.col("forecast_ts_utc")))
    biases, spreads = fitted.select("model_name", "model_version", "bias").distinct(), fitted.drop("bias")
    usual = fitted.groupBy(F.col("band").alias("_band")).agg(F.first("usual").alias("_usual"))
    longest = fitted.agg(F.max_by("usual", "band"))
    f, b, s = rows.withColumn("band", band).alias("f"), broadcast_if_small(biases).alias("b"), broadcast_if_small(spreads).alias("s")
    version = lambda other: [F.col(f"f.{c}").eqNullSafe(F.col(f"{other}.{c}")) for c in ("model_name", "model_version")]
    judged = (
        f.join(b, version("b"), "left")
        .join(s, [*version("s"), F.col("f.band") == F.col("s.band")], "left")
        .join(broadcast_if_small(usual), F.col("f.band") == F.col("_band"), "left")
    )
    expected = F.coalesce(F.col("s.spread"), F.col("_usual"), longest.scalar(), F.lit(1.0))
    weight = 1 / F.greatest(expected, F.lit(1e-6))
    corrected = F.col("f.pred_temp_c") - F.coalesce(F.col("b.bias"), F.lit(0.0))
    return (
        judged.select("f.forecast_ts_utc", "f.lat", "f.lon", "f.pred_temp_c", corrected.alias("corrected"), weight.alias("weight"))
        .groupBy("forecast_ts_utc", "lat", "lon")
        .agg(
            F.count(F.lit(1)).alias("forecasts"),
            F.avg("pred_temp_c").alias("mean_temp_c"),
            (F.sum(F.col("corrected") * F.col("weight")) / F.sum("weight")).alias("blended_temp_c"),
        )
    )
