"""Parsing and validation of fetched weather documents.

A document is JSON text whose ``hourly`` object holds five arrays aligned by
position.  Parsing uses Spark's variant type, so validation and flattening run
inside the JVM without a Python round trip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Payload arrays under ``hourly`` and the hourly column each one feeds.
TIME_ARRAY = "time"
MEASURE_ARRAYS = {
    "temperature_2m": "temp_c",
    "relative_humidity_2m": "rel_humidity_pct",
    "wind_speed_10m": "wind_speed_ms",
    "precipitation": "precip_mm",
}
PAYLOAD_ARRAYS = [TIME_ARRAY, *MEASURE_ARRAYS]

# Validation reasons, in the order they are tested; a document gets the first.
NOT_JSON = "not_json"
NO_HOURLY = "no_hourly"
MISSING_ARRAY = "missing_array"
UNEQUAL_LENGTHS = "unequal_lengths"
EMPTY = "empty"
BAD_TIME = "bad_time"
BAD_VALUE = "bad_value"
REASONS = [NOT_JSON, NO_HOURLY, MISSING_ARRAY, UNEQUAL_LENGTHS, EMPTY, BAD_TIME, BAD_VALUE]
OK = "ok"

# Wall-clock time text: YYYY-MM-DDTHH:MM with optional :SS, no zone or offset.
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?\z"

# Type names ``schema_of_variant`` gives a whole array.  Numbers of mixed kinds
# widen to one numeric element type; any other element kind makes the element
# type STRING, BOOLEAN, OBJECT, ARRAY or VARIANT.  VOID means only nulls.
_NUMBER_ARRAY = r"^ARRAY<(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\([0-9]+,[0-9]+\)|VOID)>$"
_TEXT_ARRAY = r"^ARRAY<(STRING|VOID)>$"


def parse_document(text: Column) -> Column:
    """The document as a variant; NULL when the text is not JSON."""
    return F.try_parse_json(text)


_HOURLY_FIELDS = "struct<" + ", ".join(f"{name}: variant" for name in PAYLOAD_ARRAYS) + ">"


def add_problem_reason(df: DataFrame, text: str = "response_json") -> DataFrame:
    """Add ``_doc`` (the parsed document) and ``reason``, its first validation problem.

    ``reason`` is NULL for a document that can be flattened.  Each array's
    type and length are computed once, in their own projection, and the
    element types come from one ``schema_of_variant`` per array (numbers of
    mixed kinds widen to one numeric type), so only time text is examined
    element by element.
    """
    hourly = F.try_variant_get(F.col("_doc"), "$.hourly", _HOURLY_FIELDS)
    staged = df.withColumn("_doc", parse_document(F.col(text))).withColumn("_hourly", hourly)
    kinds = {
        f"_kind_{i}": F.schema_of_variant(F.col(f"_hourly.{name}")) for i, name in enumerate(PAYLOAD_ARRAYS)
    }
    sizes = {
        f"_size_{i}": F.array_size(F.try_variant_get(F.col(f"_hourly.{name}"), "$", "array<variant>"))
        for i, name in enumerate(PAYLOAD_ARRAYS)
    }
    staged = staged.withColumns({**kinds, **sizes})
    kind = [F.col(k) for k in kinds]
    size = [F.col(n) for n in sizes]
    missing = F.lit(False)
    for k in kind:
        missing = missing | ~F.coalesce(k.startswith("ARRAY<"), F.lit(False))
    unequal = F.lit(False)
    for n in size[1:]:
        unequal = unequal | (n != size[0])
    times = F.variant_get(F.col(f"_hourly.{TIME_ARRAY}"), "$", "array<string>")
    bad_text = F.exists(
        times, lambda t: t.isNotNull() & (~t.rlike(TIME_PATTERN) | t.try_cast("timestamp_ntz").isNull())
    )
    bad_value = F.lit(False)
    for k in kind[1:]:
        bad_value = bad_value | ~k.rlike(_NUMBER_ARRAY)
    reason = (
        F.when(F.col("_doc").isNull(), F.lit(NOT_JSON))
        .when(F.col("_hourly").isNull(), F.lit(NO_HOURLY))
        .when(missing, F.lit(MISSING_ARRAY))
        .when(unequal, F.lit(UNEQUAL_LENGTHS))
        .when(size[0] == 0, F.lit(EMPTY))
        .when(~kind[0].rlike(_TEXT_ARRAY) | bad_text, F.lit(BAD_TIME))
        .when(bad_value, F.lit(BAD_VALUE))
    )
    return staged.withColumn("reason", reason).drop("_hourly", *kinds, *sizes)


def valid_hours(reason: Column, doc: Column) -> Column:
    """Position and hour struct of each array element of a valid document (for ``posexplode``).

    Invalid documents give NULL, so the generator emits nothing for them.
    Rows are chosen by the generator rather than by a filter: a filter on
    ``reason`` would be pushed below the projections and re-parse each
    document for every reference.
    """
    return F.when(reason.isNull(), hourly_arrays(doc))


def problem_of(reason: Column) -> Column:
    """One-element array with the reason of an invalid document (for ``explode``)."""
    return F.when(reason.isNotNull(), F.array(reason))


def hourly_arrays(doc: Column) -> Column:
    """The five arrays of a valid document zipped by position.

    Elements are structs of ``obs_ts_utc`` (zone-less, seconds optional) and
    the four measures as doubles; a JSON null element gives NULL.
    """
    times = F.transform(
        F.variant_get(doc, f"$.hourly.{TIME_ARRAY}", "array<string>"),
        lambda t: t.cast("timestamp_ntz"),
    ).alias("obs_ts_utc")
    measures = [
        F.variant_get(doc, f"$.hourly.{name}", "array<double>").alias(column)
        for name, column in MEASURE_ARRAYS.items()
    ]
    return F.arrays_zip(times, *measures)
