"""Input table locations and readers that apply their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarncast.functions.dates import utc_time
from tarncast.operators.weather import history_features
from tarncast.sources import deliveries, files, schemas
from tarncast.sources.csv_files import read_csv
from tarncast.sources.feeds import Feed

TABLES = {
    "observations": schemas.OBSERVATIONS,
    "observation_lines": schemas.OBSERVATION_LINES,
    "observation_updates": schemas.OBSERVATION_UPDATES,
    "sites": schemas.SITES,
    "driver_history": schemas.WEATHER_HISTORY,
    "driver_forecast": schemas.WEATHER_RUNS,
    "baseline_summaries": schemas.FORECAST_SUMMARIES,
    "member_forecasts": schemas.MEMBER_FORECASTS,
    "submissions": schemas.SUBMISSIONS,
    "submission_rows": schemas.SUBMISSION_ROWS,
}

# Also includes derived tables, which are computed from the other inputs unless provided explicitly.
SCHEMAS = TABLES | {"daily_features": schemas.DAILY_FEATURES}

_CSV_EXTENSIONS = (".csv", ".csv.gz")


class Inputs:
    """Input tables, read from `<folder>/<table>.parquet` unless overridden with a path or DataFrame.

        Inputs(spark, "/data/inputs", observations="/data/readings.csv.gz", sites=spark.table("sites"))

    Paths ending in .csv or .csv.gz are read as CSV, and all others as a Parquet file or folder, partitioned or not.
    Only the tables that a job reads have to exist.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        **overrides: str | DataFrame,
    ) -> None:
        if unknown_tables := sorted(overrides.keys() - SCHEMAS.keys()):
            raise ValueError(
                f"unknown input tables {unknown_tables}; expected some of {list(SCHEMAS)}"
            )
        self.spark = spark
        self._sources = {
            table: f"{folder}/{table}.parquet" for table in TABLES if folder
        } | overrides

    def replace(self, **overrides: str | DataFrame) -> Inputs:
        """Return a copy with the given table sources overridden."""
        return Inputs(self.spark, **(self._sources | overrides))

    def read(self, table: str) -> DataFrame:
        """Read a table with its declared schema, replacing non-finite numbers with null."""
        source = self._source(table)
        schema = SCHEMAS[table]
        if isinstance(source, DataFrame):
            utc_cols = {
                name: utc_time(name)
                for name, data_type in source.dtypes
                if data_type == "timestamp"
            }
            return schemas.conform_to_schema(
                source.withColumns(utc_cols).to(schema), schema
            )
        if source.endswith(_CSV_EXTENSIONS):
            return read_csv(self.spark, schema, source)
        return schemas.conform_to_schema(
            deliveries.read(self.spark, source, schema), schema
        )

    def can_follow(self, table: str) -> bool:
        """Return whether `follow` supports the table, i.e. its source is Parquet or a streaming DataFrame."""
        source = self._source(table)
        return (
            source.isStreaming
            if isinstance(source, DataFrame)
            else not source.endswith(_CSV_EXTENSIONS)
        )

    def follow(self, table: str, files_per_batch: int = 1000) -> Feed:
        """Stream a table's new rows, with the same cleaning as `read`.

        Depending on the source, rows come from an archive's committed deliveries, new files in a plain Parquet
        table, or the provided streaming DataFrame.
        """
        source = self._source(table)
        schema = SCHEMAS[table]
        if isinstance(source, DataFrame):
            return Feed(self.read(table))
        if deliveries.is_archive(self.spark, source):
            return deliveries.follow(self.spark, source, schema)

        def ensure_not_archive(batch_df: DataFrame) -> DataFrame:
            if deliveries.is_archive(self.spark, source):
                raise RuntimeError(
                    f"{source} has become an archive of deliveries; follow it from a new folder"
                )
            return batch_df

        pattern = source
        if files.Folder(self.spark, source).is_file():
            # The streaming file source accepts only folders and globs, so match a single file with a glob.
            folder, slash, name = files.escape_glob(source).rpartition("/")
            pattern = f"{folder}{slash}{{{name}}}"
        # Raise maxFileAge because, by default, Spark skips files more than a week older than the newest one.
        reader = self.spark.readStream.options(
            maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
        )
        return Feed(
            schemas.conform_to_schema(reader.schema(schema).parquet(pattern), schema),
            ensure_not_archive,
        )

    @property
    def observations(self) -> DataFrame:
        """Water observations in long format."""
        return self.read("observations")

    @property
    def sites(self) -> DataFrame:
        """Display name and forecast depth per site."""
        return self.read("sites")

    @property
    def weather_history(self) -> DataFrame:
        """Historical weather in long format."""
        return self.read("driver_history")

    @property
    def daily_features(self) -> DataFrame:
        """Model features per site and day. Providing this table avoids reading raw weather history for every fit."""
        if "daily_features" in self._sources:
            return self.read("daily_features")
        return schemas.conform_to_schema(
            history_features(self.weather_history), schemas.DAILY_FEATURES
        )

    @property
    def weather_runs(self) -> DataFrame:
        """Ensemble weather forecasts in long format."""
        return self.read("driver_forecast")

    @property
    def forecast_summaries(self) -> DataFrame:
        """Mean and standard deviation of the forecasts published by the baselines and other models."""
        return self.read("baseline_summaries")

    @property
    def member_forecasts(self) -> DataFrame:
        """Saved ensemble members."""
        return self.read("member_forecasts")

    def _source(self, table: str) -> str | DataFrame:
        if table not in self._sources:
            raise ValueError(
                f"no path for {table}: give an input folder or a path for this table"
            )
        return self._sources[table]
