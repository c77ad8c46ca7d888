"""Schemas for all of the library's input and output tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tarncast.functions.values import finite_or_null

_TEXT = StringType()
_NUMBER = DoubleType()
_DATE = DateType()
_TIME = TimestampNTZType()
_INT = IntegerType()
_ID = LongType()
_FLAG = BooleanType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


OBSERVATIONS = _build_schema(
    datetime=_TIME, site_id=_TEXT, depth_m=_NUMBER, variable=_TEXT, observation=_NUMBER
)
OBSERVATION_LINES = _build_schema(line_id=_ID, file_name=_TEXT, line=_TEXT)
OBSERVATION_UPDATES = _build_schema(
    update_id=_ID,
    received_at=_TIME,
    datetime=_TIME,
    site_id=_TEXT,
    depth_m=_NUMBER,
    variable=_TEXT,
    observation=_NUMBER,
    withdrawn=_FLAG,
)
SITES = _build_schema(site_id=_TEXT, site_name=_TEXT, depth_m=_NUMBER)
WEATHER_HISTORY = _build_schema(
    datetime=_TIME, site_id=_TEXT, variable=_TEXT, prediction=_NUMBER
)
WEATHER_RUNS = _build_schema(
    datetime=_TIME,
    site_id=_TEXT,
    variable=_TEXT,
    prediction=_NUMBER,
    parameter=_INT,
    run_date=_DATE,
)
DAILY_FEATURES = _build_schema(
    site_id=_TEXT,
    datetime=_DATE,
    air_temperature=_NUMBER,
    shortwave=_NUMBER,
    longwave=_NUMBER,
    cumul_wind=_NUMBER,
    high_rad=_INT,
)
FORECAST_SUMMARIES = _build_schema(
    datetime=_TIME,
    reference_datetime=_TIME,
    site_id=_TEXT,
    mean=_NUMBER,
    sd=_NUMBER,
    project_id=_TEXT,
    duration=_TEXT,
    variable=_TEXT,
    model_id=_TEXT,
)
BACKTEST_MEMBERS = _build_schema(
    datetime=_DATE,
    site_id=_TEXT,
    parameter=_INT,
    prediction=_NUMBER,
    reference_datetime=_DATE,
    variable=_TEXT,
)
MEMBER_FORECASTS = StructType([*BACKTEST_MEMBERS, StructField("model_id", _TEXT)])

# The eleven columns of the standard forecast file, in order.
FORECAST = _build_schema(
    datetime=_DATE,
    reference_datetime=_DATE,
    duration=_TEXT,
    site_id=_TEXT,
    family=_TEXT,
    depth_m=_NUMBER,
    parameter=_TEXT,
    variable=_TEXT,
    prediction=_NUMBER,
    model_id=_TEXT,
    project_id=_TEXT,
)
SUBMISSIONS = _build_schema(
    submission_id=_ID, file_name=_TEXT, header=_TEXT, submitted_at=_TIME
)
SUBMISSION_ROWS = _build_schema(
    row_id=_ID, submission_id=_ID, **dict.fromkeys(FORECAST.names, _TEXT)
)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order, replacing NaN and infinite values with null.

    Every reader applies this last, so null is the only missing value that downstream code has to handle.
    """
    return df.select(
        *(
            finite_or_null(f.name).alias(f.name) if f.dataType == _NUMBER else f.name
            for f in schema
        )
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognises as empty."""
    return (
        spark.range(0)
        .limit(0)
        .select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in schema))
    )
