"""Declared schemas of the input tables and of the stored slice table."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


class SchemaMismatch(ValueError):
    """Raised when a table or batch does not match its declared schema."""


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


FEED_ACTIONS = _build_schema(
    user_id=LongType(),
    post_id=LongType(),
    action=StringType(),
    time=TimestampNTZType(),
    gender=IntegerType(),
    age=IntegerType(),
    os=StringType(),
    exp_group=IntegerType(),
    loaded_at=TimestampNTZType(),
)

MESSAGE_ACTIONS = _build_schema(
    user_id=LongType(),
    receiver_id=LongType(),
    time=TimestampNTZType(),
    gender=IntegerType(),
    age=IntegerType(),
    os=StringType(),
    loaded_at=TimestampNTZType(),
)

FEED_EXPORT = _build_schema(
    line_id=LongType(), file_name=StringType(), raw_line=StringType()
)

EXPERIMENTS = _build_schema(
    experiment_id=LongType(),
    title=StringType(),
    kind=StringType(),
    start_date=DateType(),
    end_date=DateType(),
    control_group=IntegerType(),
    treatment_group=IntegerType(),
    hypothesis=StringType(),
)

ETL_RUNS = _build_schema(
    run_id=LongType(),
    run_date=DateType(),
    attempt=IntegerType(),
    started_at=TimestampNTZType(),
    outcome=StringType(),
    error_text=StringType(),
)

SLICES = _build_schema(
    event_date=DateType(),
    dimension=StringType(),
    dimension_value=StringType(),
    views=LongType(),
    likes=LongType(),
    messages_received=LongType(),
    messages_sent=LongType(),
    users_received=LongType(),
    users_sent=LongType(),
)

EVENT_TABLES = {"feed_actions": FEED_ACTIONS, "message_actions": MESSAGE_ACTIONS}
TABLES = EVENT_TABLES | {
    "trial_actions": FEED_ACTIONS,
    "feed_export": FEED_EXPORT,
    "experiments": EXPERIMENTS,
    "etl_runs": ETL_RUNS,
}


def add_event_date_field(schema: StructType) -> StructType:
    """Return the event schema with the ``event_date`` partition column appended."""
    return StructType([*schema.fields, StructField("event_date", DateType())])


def enforce_schema(
    df: DataFrame, schema: StructType, dataset_name: str, exact: bool = False
) -> DataFrame:
    """Select the declared columns, raising ``SchemaMismatch`` on a missing column or wrong type.

    Extra columns are dropped, or rejected if ``exact`` is true.
    """
    actual_types = dict(df.dtypes)
    expected_types = {field.name: field.dataType.simpleString() for field in schema}
    errors = [
        f"{name} should be {data_type} but is {actual_types.get(name, 'missing')}"
        for name, data_type in expected_types.items()
        if actual_types.get(name) != data_type
    ]
    if exact:
        errors += [
            f"{name} is not declared"
            for name in actual_types
            if name not in expected_types
        ]
    if errors:
        raise SchemaMismatch(f"{dataset_name}: {'; '.join(errors)}")
    return df if df.columns == schema.names else df.select(schema.names)
