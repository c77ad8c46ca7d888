"""Input table constants and default forecast settings."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta

# Water variable names as they appear in the observation tables.
BLOOM = "Bloom_binary_mean"
LOW_OXYGEN = "Low_oxygen_binary"
CHLOROPHYLL = "chlorophyll_ugl"
WATER_VARIABLES = (BLOOM, LOW_OXYGEN, CHLOROPHYLL, "water_temp_c", "secchi_m")

# Maps each daily mean feature column to its source weather variable.
WEATHER_VARIABLES = {
    "air_temperature": "air_temperature",
    "northward_wind": "northward_wind",
    "eastward_wind": "eastward_wind",
    "shortwave": "surface_downwelling_shortwave_flux_in_air",
    "longwave": "surface_downwelling_longwave_flux_in_air",
}
ZERO_CELSIUS_IN_KELVIN = 273.15

# Minimum daily mean shortwave flux, in W/m2, for a high-radiation day.
HIGH_RADIATION_THRESHOLD = 150.0

# The bloom model: a logistic regression on these daily features.
PREDICTORS = ("cumul_wind", "longwave", "high_rad")
TERMS = ("intercept", *PREDICTORS)

# The daily forecast trains on all data from TRAINING_START onwards. The backtest trains on all data before
# BACKTEST_CUTOFF; its forecasts are issued and compared with the baselines from that date to BACKTEST_END.
TRAINING_START = date(2022, 7, 6)
BACKTEST_CUTOFF = date(2025, 1, 1)
BACKTEST_END = date(2026, 1, 1)

# Model IDs of the published baselines.
CLIMATOLOGY = "climatology"
PERSISTENCE = "persistenceRW"
BASELINES = (CLIMATOLOGY, PERSISTENCE)

# Metadata values that identify a published row as a daily event probability.
DAILY = "P1D"
FORECAST_LABELS = {"duration": DAILY, "family": "bernoulli", "parameter": "prob"}

DEFAULT_SEED = 1


@dataclass(frozen=True)
class EnsembleDesign:
    """Configuration of a forecast ensemble.

    Attributes:
        members: number of forecast members per site and day, indexed from 1.
        horizon: maximum lead time in days; an ensemble covers the issue date and this many days after it.
        weather_members: number of members in a weather run, indexed from 0.
        weather_lag: days between the start of a weather run and the issue date that uses it.
        digits: decimal places to round coefficient estimates to before sampling; None disables rounding.
        high_radiation: minimum daily mean shortwave flux for a high-radiation day, in both training and forecasting.
    """

    members: int = 300
    horizon: int = 30
    weather_members: int = 31
    weather_lag: int = 1
    digits: int | None = 2
    high_radiation: float = HIGH_RADIATION_THRESHOLD

    def __post_init__(self) -> None:
        if (
            min(self.members, self.horizon, self.weather_members) < 1
            or self.weather_lag < 0
        ):
            raise ValueError(
                f"sizes must be positive and the lag must not be negative: {self}"
            )

    @property
    def days(self) -> int:
        """Number of forecast days per issue date, including the issue date itself."""
        return self.horizon + 1

    def run_dates(self, issue_dates: Iterable[date]) -> list[date]:
        """Return the weather run start date for each issue date."""
        return [
            issue_date - timedelta(days=self.weather_lag) for issue_date in issue_dates
        ]


@dataclass(frozen=True)
class Product:
    """A forecast's target variable and the identifiers it is published under."""

    variable: str = BLOOM
    model_id: str = "site_logit"
    project_id: str = "reservoir_challenge"
    theme: str = "biological"


STANDARD_DESIGN = EnsembleDesign()
BLOOM_PRODUCT = Product()


def generate_issue_dates(
    start_date: date, end_date: date, step_days: int = 7
) -> tuple[date, ...]:
    """Return dates from `start_date` to `end_date` inclusive, at intervals of `step_days` days."""
    if step_days < 1:
        raise ValueError(f"step_days must be positive, not {step_days}")
    return tuple(
        start_date + timedelta(days=offset)
        for offset in range(0, (end_date - start_date).days + 1, step_days)
    )


BACKTEST_ISSUE_DATES = generate_issue_dates(BACKTEST_CUTOFF, BACKTEST_END)
