"""Verification job: score ensembles and the two baselines against held-out observations, by date and by horizon.

All forecasts are scored as normal distributions. The comparison is unpaired, so each model is scored on all of its
own issue dates; `n` is the sample size of each mean.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarncast.forecasting.ensemble import compute_ensemble_moments
from tarncast.forecasting.summaries import moments, product_members
from tarncast.functions.cells import MISSING
from tarncast.jobs.backtest import run_backtest
from tarncast.operators.keys import filter_time_range
from tarncast.operators.observations import (
    build_binary_targets,
    find_duplicate_keys,
    series,
)
from tarncast.operators.sites import with_site_column
from tarncast.settings import (
    BACKTEST_CUTOFF,
    BACKTEST_END,
    BLOOM_PRODUCT,
    DEFAULT_SEED,
    STANDARD_DESIGN,
    EnsembleDesign,
    Product,
    generate_issue_dates,
)
from tarncast.sources.csv_files import read_csv_exact_schema, write_csv
from tarncast.sources.files import write_and_reload_table
from tarncast.sources.inputs import Inputs
from tarncast.sources.workspace import materialise
from tarncast.verification.comparison import crps_by_date, crps_by_horizon
from tarncast.verification.pairing import (
    select_baseline_forecasts,
    deduplicate_with_counts,
    moments_to_forecasts,
)

COMPARISONS = {"date": crps_by_date, "horizon": crps_by_horizon}


@dataclass(frozen=True)
class Verification:
    """Forecast verification job for the period from `cutoff` to `last_day`.

    Each comparison in `by` is written to a `crps_by_<name>` table in the output directory and returned keyed by name.
    """

    inputs: Inputs
    output: str
    by: Sequence[str] = tuple(COMPARISONS)
    cutoff: date = BACKTEST_CUTOFF
    last_day: date = BACKTEST_END
    product: Product = BLOOM_PRODUCT

    def of_backtest(
        self,
        seed: int = DEFAULT_SEED,
        design: EnsembleDesign = STANDARD_DESIGN,
        resume: bool = False,
    ) -> dict[str, DataFrame]:
        """Run and save the period's weekly backtest, write `heldout_targets.csv`, and compare with the baselines."""
        backtest = run_backtest(
            self.inputs,
            self.output,
            self.cutoff,
            generate_issue_dates(self.cutoff, self.last_day),
            seed,
            resume=resume,
            design=design,
            variable=self.product.variable,
        )
        ensemble_moments = compute_ensemble_moments(backtest.members).withColumn(
            "model_id", F.lit(self.product.model_id)
        )
        targets = materialise(self._targets())
        self._write_targets(targets)
        return self._compare(
            moments_to_forecasts(ensemble_moments).unionByName(self._baselines()),
            targets,
            ["model_id"],
        )

    def of_archive(self) -> dict[str, DataFrame]:
        """Compare saved ensembles with the baselines. `source` distinguishes them even if they share a model ID."""
        ensembles = moments_to_forecasts(
            moments(product_members(self.inputs.member_forecasts, self.product))
        )
        members = ensembles.withColumn("source", F.lit("members"))
        baselines = self._baselines().withColumn("source", F.lit("baseline"))
        return self._compare(
            members.unionByName(baselines),
            self._reusable(self._targets()),
            ["source", "model_id"],
        )

    def export_targets(self) -> DataFrame:
        """Write the targets on or after the cutoff to `heldout_targets.csv` and return the reloaded data.

        Keys with conflicting readings have no value in the export and are listed in `conflicting_targets.csv`.
        """
        conflicts = (
            find_duplicate_keys(self._readings()).filter("conflict").drop("conflict")
        )
        write_csv(conflicts, f"{self.output}/conflicting_targets.csv")
        return self._write_targets(self._targets())

    def _readings(self) -> DataFrame:
        return series(
            filter_time_range(self.inputs.observations, self.cutoff),
            self.product.variable,
        )

    def _targets(self) -> DataFrame:
        return build_binary_targets(self._readings(), self.product.variable)

    def _baselines(self) -> DataFrame:
        summaries = self.inputs.forecast_summaries
        return deduplicate_with_counts(
            select_baseline_forecasts(
                summaries, self.cutoff, self.last_day, self.product
            )
        )

    def _write_targets(self, targets: DataFrame) -> DataFrame:
        path = f"{self.output}/heldout_targets.csv"
        value = F.col("y").cast("double").alias(self.product.variable.lower())
        wide_df = targets.select("datetime", "site_id", "depth_m", value)
        write_csv(wide_df, path)
        # Site IDs are never null, so restore any literal "NA" ID that the CSV reader parsed as null.
        return read_csv_exact_schema(self.inputs.spark, wide_df.schema, path).fillna(
            MISSING, ["site_id"]
        )

    def _reusable(self, df: DataFrame) -> DataFrame:
        return materialise(df) if len(self.by) > 1 else df

    def _compare(
        self, forecasts: DataFrame, targets: DataFrame, model_keys: Sequence[str]
    ) -> dict[str, DataFrame]:
        forecasts, tables = self._reusable(forecasts), {}
        for name in self.by:
            # Join site names after aggregating, so sites with duplicate or null names are not grouped together.
            scores = COMPARISONS[name](forecasts, targets, model_keys)
            scores_with_names = with_site_column(scores, self.inputs.sites, "site_name")
            columns = [
                *model_keys,
                "site_id",
                "site_name",
                *scores.drop(*model_keys, "site_id").columns,
            ]
            tables[name] = write_and_reload_table(
                scores_with_names.select(*columns), f"{self.output}/crps_by_{name}"
            )
        return tables
