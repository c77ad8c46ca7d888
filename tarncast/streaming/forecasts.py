"""Publish each site's ensemble forecast as soon as its run is complete in the weather archive.

Output folder layout:

    <theme>-<date>-<model>.csv   the standard forecast for an issue date, covering the sites that are ready so far
    run_status/                  CSV partitioned by issue date: each run's status, `published` or why it is withheld
    withheld_sites/              CSV: sites in the model table that cannot be published even with a complete run
    stream/                      the stream's checkpoint, persisted tables and model snapshot

Each micro-batch adds its deliveries to the stored totals per run, day and weather member, simulates only the affected
runs, and releases only the files that contain them. Every step is idempotent, so a restart is safe at any point.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarncast.forecasting import standard
from tarncast.forecasting.ensemble import (
    FORECAST_DAY_KEY,
    SITE_ISSUE_KEY,
    reason_to_withhold,
    simulate,
)
from tarncast.functions.dates import horizon_days
from tarncast.functions.values import deterministic_mean
from tarncast.models.samples import repartition_by_site
from tarncast.models.site_fits import load_models
from tarncast.operators import coverage, weather
from tarncast.operators.sites import with_site_column
from tarncast.operators.skew import SkewAwareLookup
from tarncast.settings import (
    BLOOM_PRODUCT,
    DEFAULT_SEED,
    STANDARD_DESIGN,
    EnsembleDesign,
    Product,
)
from tarncast.sources import archives, files
from tarncast.sources.csv_files import (
    read_csv_exact_schema,
    write_csv,
    write_partitioned_csv,
)
from tarncast.sources.deliveries import DELIVERIES_PER_BATCH
from tarncast.sources.releases import ReleaseStore
from tarncast.sources.schemas import FORECAST, create_empty_df
from tarncast.sources.workspace import materialise
from tarncast.streaming.live_table import LiveTable, Summary

logger = logging.getLogger(__name__)

_SETTINGS_MARKER = "_SETTINGS"


class LiveForecasts(LiveTable):
    """Streams weather deliveries from `archive` and forecasts with the fitted site models stored in `models`.

    A run is ready once every weather member has a row for every day, and late-arriving rows revise its forecast.
    A run is withheld if it is incomplete, if its site has no usable fit or id, or if it fails validation against the
    standard format. Withheld runs do not block other runs. For a given seed, the output is bitwise identical
    regardless of delivery order and batching.

    The models are snapshotted on first start, so that a refit cannot change them mid-stream. A restart must use the
    same seed, design and product.
    """

    def __init__(
        self,
        archive: str,
        models: str,
        sites: DataFrame,
        output: str,
        seed: int = DEFAULT_SEED,
        design: EnsembleDesign = STANDARD_DESIGN,
        product: Product = BLOOM_PRODUCT,
        deliveries_per_batch: int = DELIVERIES_PER_BATCH,
    ) -> None:
        self._spark = sites.sparkSession
        self._sites = sites
        self._output = output
        self._seed = seed
        self._design = design
        self._product = product
        self._releases = ReleaseStore(self._spark, output)
        self._models = self._own_copy(models, f"{output}/stream/models")
        super().__init__(
            archives.stream_weather_runs(
                self._spark, archive, deliveries_per_batch
            ).map(self._as_cells),
            f"{output}/stream",
            keys=[*FORECAST_DAY_KEY, "driver_member"],
            time="reference_datetime",
            aggregates={
                name: F.sum(name) for name in ("n_rows", *weather.EXACT_TOTAL_COLUMNS)
            },
            summary=Summary(
                self._outcomes, SITE_ISSUE_KEY, on_change=self._publish, of_shares=True
            ),
        )

    def read(self) -> DataFrame:
        """Return the published forecast rows, each with the `n_weather_rows` and `n_members` used to compute it."""
        days = _get_publishable_days(super().read())
        file_names = (
            standard.file_name(day, self._product)
            for (day,) in _get_issue_dates(days).collect()
        )
        paths = list(filter(None, map(self._releases.current, file_names)))
        published = (
            read_csv_exact_schema(self._spark, FORECAST, *paths)
            if paths
            else create_empty_df(self._spark, FORECAST)
        )
        count_columns = ["n_weather_rows", "n_members"]
        with_counts = published.join(
            days.select(*FORECAST_DAY_KEY, *count_columns),
            list(FORECAST_DAY_KEY),
            "left",
        )
        return with_counts.select(
            *FORECAST_DAY_KEY, "depth_m", *count_columns, "prediction"
        )

    def withheld(self) -> DataFrame:
        """Return the site, issue date and `reason` for each run that has data but is not published."""
        return (
            super()
            .read()
            .filter(F.col("reason").isNotNull())
            .select(*SITE_ISSUE_KEY, "reason")
        )

    def _own_copy(self, models_path: str, snapshot_path: str) -> DataFrame:
        settings_hash = hashlib.sha256(
            repr((self._seed, self._design, self._product)).encode()
        ).hexdigest()[:16]
        folder = files.Folder(self._spark, snapshot_path)
        marker = f"{_SETTINGS_MARKER}-{settings_hash}"
        if not folder.find(f"{_SETTINGS_MARKER}-*"):
            snapshot = files.write_and_reload_table(
                load_models(self._spark, models_path), snapshot_path
            )
            site_reasons = snapshot.select(
                "site_id", reason_to_withhold(F.lit(1), n_needed=1)
            )
            write_csv(
                site_reasons.dropna(subset="reason"), f"{self._output}/withheld_sites"
            )
            folder.touch(marker)
        if not folder.exists(marker):
            raise ValueError(
                f"the stream in {self._output} was started with another seed, design or product"
            )
        return load_models(self._spark, files.escape_glob(snapshot_path))

    def _as_cells(self, runs: DataFrame) -> DataFrame:
        """Convert weather rows to cell totals, nulling unused days and members to bound the state size per run."""
        in_horizon = coverage.issue_horizon(self._design).between(
            0, self._design.horizon
        )
        return weather.to_exact_totals(runs).withColumns(
            {
                "reference_datetime": coverage.issue_date(self._design),
                "datetime": F.when(in_horizon, F.col("datetime")),
                "driver_member": F.when(
                    coverage.is_required_cell(self._design), F.col("parameter")
                ),
            }
        )

    def _outcomes(self, partial_totals: DataFrame) -> DataFrame:
        """Compute each run's cell count (`n_present`), withholding `reason` if any, `depth_m` and forecast `days`."""
        daily_coverage = materialise(_count_daily_coverage(partial_totals))
        design = self._design
        runs = daily_coverage.groupBy(*SITE_ISSUE_KEY).agg(
            F.sum("n_present").alias("n_present")
        )
        runs = runs.join(
            self._models.select("site_id", "status"), "site_id", "left"
        ).fillna({"status": "no_model"})
        reason = reason_to_withhold(
            F.col("n_present"), design.weather_members * design.days
        )
        runs = runs.select(*SITE_ISSUE_KEY, "n_present", reason)
        ready_totals = SkewAwareLookup(
            runs.filter(F.col("reason").isNull()).select(*SITE_ISSUE_KEY),
            *SITE_ISSUE_KEY,
        ).select(partial_totals)
        # A site's cell count is bounded by the date range, and every step up to its forecasts reuses this shuffle.
        cells = self._combine(repartition_by_site(ready_totals))
        outcomes = runs.join(
            self._forecasts(cells, daily_coverage), list(SITE_ISSUE_KEY), "left"
        )
        return self._validated(
            materialise(with_site_column(outcomes, self._sites, "depth_m"))
        )

    def _forecasts(self, cells: DataFrame, daily_coverage: DataFrame) -> DataFrame:
        future_cells = cells.withColumn("horizon", horizon_days()).filter(
            F.col("horizon") > 0
        )
        features = weather.flag_high_radiation(
            weather.with_features_from_exact_totals(future_cells),
            self._design.high_radiation,
        )
        members = simulate(
            features.dropna(subset="driver_member"),
            self._models,
            self._seed,
            self._design,
        )
        means = members.groupBy(*FORECAST_DAY_KEY).agg(
            F.count("prediction").alias("n_members"),
            deterministic_mean("prediction").alias("prob"),
        )
        days = means.join(daily_coverage, list(FORECAST_DAY_KEY))
        day_struct = F.struct("datetime", "n_weather_rows", "n_members", "prob")
        return days.groupBy(*SITE_ISSUE_KEY).agg(
            F.sort_array(F.collect_list(day_struct)).alias("days")
        )

    def _validated(self, outcomes: DataFrame) -> DataFrame:
        """Validate each run as a separate file, recording the first violated rule as its `reason`."""
        cells = self._as_text(outcomes).withColumn("run", F.struct(*SITE_ISSUE_KEY))
        violations = standard.count_violations(cells, "run").filter(
            ~standard.breaks_no_rule()
        )
        first_violation = F.coalesce(
            *(F.when(F.col(rule) > 0, rule) for rule in standard.RULES)
        ).alias("rule")
        violations = violations.select("run.*", first_violation).withColumn(
            "reference_datetime", F.to_date("reference_datetime")
        )
        validated = outcomes.join(violations, list(SITE_ISSUE_KEY), "left")
        return validated.withColumn("reason", F.coalesce("reason", "rule")).drop("rule")

    def _as_text(self, outcomes: DataFrame) -> DataFrame:
        days = _get_publishable_days(outcomes).withColumn(
            "model_id", F.lit(self._product.model_id)
        )
        return standard.as_cells(standard.standard_forecast(days, self._product))

    def _publish(self, changed_keys: DataFrame) -> None:
        """Release the files that contain a changed run, and write the status report for the affected issue dates."""
        outcomes = materialise(
            self._stored_result().read_matching(_get_issue_dates(changed_keys))
        )
        revised_dates = _get_issue_dates(
            outcomes.filter(F.col("days").isNotNull()).join(
                changed_keys, list(SITE_ISSUE_KEY), "left_semi"
            )
        )
        if dates := [day for (day,) in revised_dates.collect()]:
            cells = self._as_text(
                outcomes.filter(F.col("reference_datetime").isin(dates))
            )
            with self._releases.new_per_value("file_name") as path:
                write_partitioned_csv(
                    cells.orderBy("file_name", "site_id", "datetime"), path, "file_name"
                )
            logger.info(
                "revised the forecasts of %d issue dates, up to %s",
                len(dates),
                max(dates),
            )
        report = outcomes.select(
            *SITE_ISSUE_KEY,
            "n_present",
            F.coalesce("reason", F.lit("published")).alias("status"),
        )
        report = report.hint("rebalance", "reference_datetime")
        write_partitioned_csv(
            report, f"{self._output}/run_status", "reference_datetime"
        )


def _count_daily_coverage(partial_totals: DataFrame) -> DataFrame:
    """Count `n_weather_rows` and `n_present` members per forecast day, deduplicating members with a bitmask."""
    bitmasks = partial_totals.groupBy(
        *FORECAST_DAY_KEY, F.shiftright("driver_member", 6)
    ).agg(
        F.bit_or(F.expr("shiftleft(1L, driver_member % 64)")).alias("present"),
        F.sum("n_rows").alias("n_rows"),
    )
    n_present = F.sum(F.coalesce(F.bit_count("present"), F.lit(0)))
    return bitmasks.groupBy(*FORECAST_DAY_KEY).agg(
        n_present.alias("n_present"), F.sum("n_rows").alias("n_weather_rows")
    )


def _get_publishable_days(outcomes: DataFrame) -> DataFrame:
    return outcomes.filter(F.col("reason").isNull()).select(
        *SITE_ISSUE_KEY, "depth_m", F.inline("days")
    )


def _get_issue_dates(df: DataFrame) -> DataFrame:
    return df.select("reference_datetime").distinct()
