"""Parse the event store's tab-separated export of feed events.

The format has no quoting, escaping or padding. Spark's CSV reader and casts accept all three,
so each field is validated against a strict pattern before it is cast.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, TimestampNTZType

from feedgauge.sources.schemas import FEED_ACTIONS

NULL_MARKER = "\\N"
FIELDS = [field for field in FEED_ACTIONS if field.name != "loaded_at"]
FIELD_NAMES = [field.name for field in FIELDS]

_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)


def _parse_field(raw_value: Column, field: StructField) -> Column:
    if isinstance(field.dataType, StringType):
        return F.when(raw_value != NULL_MARKER, raw_value)
    pattern = (
        _TIMESTAMP_PATTERN
        if isinstance(field.dataType, TimestampNTZType)
        else _INTEGER_PATTERN
    )
    return F.when(raw_value.rlike(pattern), raw_value.try_cast(field.dataType))


def parse_export(lines: DataFrame) -> DataFrame:
    """Parse each line into a ``status`` and typed event fields, which are null unless it is ``ok``.

    The status is ``bad_shape`` for the wrong number of fields, and ``bad_value`` for a missing or
    invalid timestamp or a malformed or out-of-range number.
    """
    raw_values = {
        name: F.get("fields", position) for position, name in enumerate(FIELD_NAMES)
    }
    parsed = lines.withColumn("fields", F.split("raw_line", "\t")).withColumns(
        {field.name: _parse_field(raw_values[field.name], field) for field in FIELDS}
    )
    is_valid = F.col("time").isNotNull()
    for name, raw_value in raw_values.items():
        is_valid &= F.col(name).isNotNull() | (raw_value == NULL_MARKER)
    status = F.when(
        F.array_size("fields") == len(FIELDS),
        F.when(is_valid, "ok").otherwise("bad_value"),
    ).otherwise("bad_shape")
    event_columns = [
        F.when(F.col("status") == "ok", F.col(name)).alias(name) for name in FIELD_NAMES
    ]
    return parsed.withColumn("status", status).select(
        *lines.columns, "status", *event_columns
    )
