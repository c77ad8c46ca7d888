"""Live tables built from the historical and forecast weather streams."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarncast.forecasting.ensemble import FORECAST_DAY_KEY
from tarncast.functions.dates import day_of
from tarncast.models.samples import repartition_by_site
from tarncast.models.site_fits import fit_sites, load_models, predict
from tarncast.operators import coverage, weather
from tarncast.operators.training import build_training_days
from tarncast.settings import BACKTEST_CUTOFF, STANDARD_DESIGN, EnsembleDesign
from tarncast.sources import files
from tarncast.sources.inputs import Inputs
from tarncast.streaming.live_table import LiveTable, Summary


def daily_means(inputs: Inputs, folder: str) -> LiveTable:
    """Build a live table of daily mean historical weather per site and variable."""
    value = F.col("prediction")
    columns = {
        "datetime": day_of("datetime"),
        "n_values": value.isNotNull().cast("int"),
        "total": value,
    }
    mean = weather.to_model_units(F.try_divide(F.sum("total"), F.sum("n_values")))
    return LiveTable(
        inputs.follow("driver_history").map(
            lambda history: history.withColumns(columns)
        ),
        folder,
        keys=[*weather.SITE_DAY_KEY, "variable"],
        time="datetime",
        aggregates={
            "n_values": F.sum("n_values"),
            "total": F.sum("total"),
            "prediction": mean,
        },
        hidden=["total"],
    )


def run_readiness(
    inputs: Inputs, folder: str, design: EnsembleDesign = STANDARD_DESIGN
) -> LiveTable:
    """Build a live table of cell counts and forecast readiness per site and weather run."""
    return LiveTable(
        inputs.follow("driver_forecast").map(
            lambda runs: coverage.build_cell_bitmasks(runs, design)
        ),
        folder,
        keys=coverage.MASK_KEY,
        time="run_date",
        aggregates=coverage.mask_aggregates(),
        summary=Summary(
            lambda masks: coverage.compute_run_readiness(masks, design),
            coverage.SITE_RUN_KEY,
        ),
    )


def bloom_outlook(
    inputs: Inputs,
    folder: str,
    cutoff: date = BACKTEST_CUTOFF,
    design: EnsembleDesign = STANDARD_DESIGN,
) -> LiveTable:
    """Build a live table of the mean bloom probability per site, issue date and future day.

    The mean covers the weather members received so far, using unrounded coefficients and no random terms. The site
    models are fitted once, on the days before the cutoff, and saved to `<folder>/models`; a restart reloads them.
    """
    if "models" not in files.Folder(inputs.spark, folder).finished():
        training_days = build_training_days(
            inputs.observations, inputs.daily_features, before=cutoff
        )
        files.write_table(fit_sites(training_days), f"{folder}/models")
    models = load_models(inputs.spark, f"{folder}/models")
    keys = [*FORECAST_DAY_KEY, "parameter"]

    def compute_outlook(partial_totals: DataFrame) -> DataFrame:
        # Summing the partial totals, joining the models and averaging over members all reuse one shuffle.
        totals = (
            repartition_by_site(partial_totals)
            .groupBy(*keys)
            .agg(*(F.sum(name).alias(name) for name in weather.TOTAL_COLUMNS))
        )
        by_day = predict(weather.with_features_from_totals(totals), models).groupBy(
            *FORECAST_DAY_KEY
        )
        return by_day.agg(
            F.count("probability").alias("n_driver_members"),
            F.avg("probability").alias("prediction"),
        )

    def to_forecast_totals(runs: DataFrame) -> DataFrame:
        within_horizon = runs.filter(
            coverage.issue_horizon(design).between(1, design.horizon)
        )
        return weather.to_totals(within_horizon).withColumn(
            "reference_datetime", coverage.issue_date(design)
        )

    return LiveTable(
        inputs.follow("driver_forecast").map(to_forecast_totals),
        folder,
        keys=keys,
        time="reference_datetime",
        aggregates={name: F.sum(name) for name in weather.TOTAL_COLUMNS},
        summary=Summary(compute_outlook, FORECAST_DAY_KEY, of_shares=True),
    )
