"""Daily forecast job: refit every site, run the ensemble, validate and publish.

Each issue date is written under the output directory to `<theme>-<date>-<model>.csv`, a directory of CSV part files
sorted by site and date. A CSV report of excluded sites and reasons is nested inside it as `_withheld`, so forecast and
report are always updated together. If no site can be forecast, the report goes to `unpublished/<model>-<date>` instead.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarncast.forecasting import standard
from tarncast.forecasting.ensemble import (
    SITE_ISSUE_KEY,
    get_issue_weather,
    simulate,
    compute_site_outcomes,
)
from tarncast.models.selection import fit_expanding_windows
from tarncast.models.site_fits import fit_sites, fill_missing_models
from tarncast.operators.sites import (
    build_site_calendar,
    get_target_sites,
    with_site_column,
)
from tarncast.operators.training import build_training_days
from tarncast.operators.weather import flag_high_radiation
from tarncast.settings import (
    BLOOM_PRODUCT,
    DEFAULT_SEED,
    STANDARD_DESIGN,
    TRAINING_START,
    EnsembleDesign,
    Product,
)
from tarncast.sources.csv_files import read_csv_exact_schema, write_csv
from tarncast.sources.inputs import Inputs
from tarncast.sources.releases import ReleaseStore
from tarncast.sources.schemas import FORECAST, create_empty_df
from tarncast.sources.workspace import materialise

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class DailyForecast:
    """Daily forecast job for one set of inputs and one output directory.

    A site is withheld, without failing the job, if it has no usable fit, is missing any weather member on any day,
    or has an ID that would be read from CSV as null. No forecast is written for a date if all sites are withheld.
    If a forecast violates the standard format, `InvalidForecast` is raised and nothing is published.
    In both cases, and after a crash, any existing forecast for that date is preserved along with its report.
    """

    inputs: Inputs
    output: str
    seed: int = DEFAULT_SEED
    training_start: date = TRAINING_START
    design: EnsembleDesign = STANDARD_DESIGN
    product: Product = BLOOM_PRODUCT

    def run(self, issue_date: date | None = None) -> standard.Publication:
        """Fit on all available readings and publish one issue date (default: today in UTC).

        A rerun overwrites only this issue date's output.
        """
        issue_date = issue_date or datetime.now(UTC).date()
        models = fit_sites(self._training_days()).withColumn(
            "reference_datetime", F.lit(issue_date)
        )
        outcomes = self._forecast(models, [issue_date])
        return standard.Publication(
            self.read(self._publish(outcomes, [issue_date])),
            _select_withheld_sites(outcomes),
        )

    def catch_up(self, issue_dates: Sequence[date]) -> list[date]:
        """Backfill the issue dates that have no completed output, and return the dates published.

        Each date is fitted on earlier days only, as if it had run on schedule. All share one pass over the inputs.
        """
        missing_dates = sorted(
            set(issue_dates) - set(self.published_dates(issue_dates))
        )
        if not missing_dates:
            return []
        models = fit_expanding_windows(
            self._training_days(before=missing_dates[-1]),
            missing_dates,
            "reference_datetime",
        )
        return self._publish(self._forecast(models, missing_dates), missing_dates)

    def published_dates(self, issue_dates: Sequence[date]) -> list[date]:
        """Return the given issue dates that have fully written output."""
        releases = ReleaseStore(self.inputs.spark, self.output)
        return [day for day in issue_dates if releases.current(self._name(day))]

    def read(self, issue_dates: Sequence[date]) -> DataFrame:
        """Read the completed forecasts for the given issue dates."""
        releases = ReleaseStore(self.inputs.spark, self.output)
        paths = [
            path for day in issue_dates if (path := releases.current(self._name(day)))
        ]
        return (
            read_csv_exact_schema(self.inputs.spark, FORECAST, *paths)
            if paths
            else create_empty_df(self.inputs.spark, FORECAST)
        )

    def _name(self, issue_date: date) -> str:
        return standard.file_name(issue_date, self.product)

    def _training_days(self, before: date | None = None) -> DataFrame:
        features = flag_high_radiation(
            self.inputs.daily_features, self.design.high_radiation
        )
        return build_training_days(
            self.inputs.observations,
            features,
            self.training_start,
            before,
            self.product.variable,
        )

    def _forecast(self, models: DataFrame, issue_dates: Sequence[date]) -> DataFrame:
        """Run `compute_site_outcomes` for every site with a target series and add its forecast depth."""
        site_calendar = build_site_calendar(
            get_target_sites(self.inputs.observations, self.product.variable),
            issue_dates,
        )
        models = materialise(fill_missing_models(site_calendar, models))
        weather = get_issue_weather(self.inputs.weather_runs, issue_dates, self.design)
        outcomes = compute_site_outcomes(
            simulate(weather, models, self.seed, self.design), models, self.design
        )
        return materialise(with_site_column(outcomes, self.inputs.sites, "depth_m"))

    def _publish(self, outcomes: DataFrame, issue_dates: Sequence[date]) -> list[date]:
        """Validate all issue dates, then write each one. Return the dates with a published forecast."""
        model_id = F.lit(self.product.model_id).alias("model_id")
        forecast_days = outcomes.filter(F.col("reason").isNull()).select(
            *SITE_ISSUE_KEY, "depth_m", model_id, F.inline("days")
        )
        formatted_df = standard.as_cells(
            standard.standard_forecast(forecast_days, self.product)
        )
        row_counts = standard.require_valid(formatted_df)

        for day in issue_dates:
            file_name = self._name(day)
            withheld_df = _select_withheld_sites(outcomes).filter(
                F.col("reference_datetime") == day
            )
            if file_name in row_counts:
                forecast_df = formatted_df.filter(F.col("file_name") == file_name).drop(
                    "file_name"
                )
                with ReleaseStore(self.inputs.spark, self.output).new(
                    file_name
                ) as path:
                    write_csv(forecast_df.orderBy("site_id", "datetime"), path)
                    write_csv(withheld_df, f"{path}/_withheld")
                logger.info(
                    "published %s with %d rows", file_name, row_counts[file_name]
                )
            else:
                write_csv(
                    withheld_df,
                    report_path := f"{self.output}/unpublished/{self.product.model_id}-{day}",
                )
                logger.warning(
                    "no site can be forecast for %s; see %s", day, report_path
                )
        return [day for day in issue_dates if self._name(day) in row_counts]


def _select_withheld_sites(outcomes: DataFrame) -> DataFrame:
    return outcomes.filter(F.col("reason").isNotNull()).select(
        *SITE_ISSUE_KEY, "reason"
    )
