"""Small input tables with every kind of odd row. All of it, the damaged text included, is made up for the tests."""

from __future__ import annotations

import math
import random
from collections.abc import Iterable, Iterator, Mapping, Sequence
from datetime import date, datetime, timedelta
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType
from pyspark.sql.pandas.types import to_arrow_schema
from tarncast.settings import BLOOM, LOW_OXYGEN, WEATHER_VARIABLES
from tarncast.sources.inputs import TABLES

QUOTED_SITE = ' birch, "upper" Ünï\\ '
MULTILINE_SITE = "two\nlines"

# Sites with a valid model fit. The first four also have a complete weather run for the daily forecast.
FITTED_SITES = ("alder", QUOTED_SITE, MULTILINE_SITE, "NA", "", "short_run", "no_run")

# Sites without a valid fit, except that "late" can be fitted once its data starts in 2025.
DEGENERATE_SITES = (
    "few",
    "one_class",
    "never_bright",
    "separated",
    "quasi",
    "no_depth",
    "no_weather",
    "late",
)

# The wave emoji sorts last by code point, but before the fullwidth tilde in UTF-16 order.
RANKED_SITES = ("\U0001f30a", "～", "Zed", *(f"pond{i}" for i in range(6)))

NOT_FINITE = (None, math.nan, math.inf, -math.inf)
DAY = timedelta(days=1)

Rows = list[tuple]


def to_arrow(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from rows and a StructType or DDL schema."""
    schema = DataType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(to_arrow(rows, schema), schema)


def write_input_tables(folder: Path, tables: Mapping[str, Rows]) -> str:
    """Write every input table to `folder` as Parquet. Tables missing from `tables` are written empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            to_arrow(tables.get(name, []), schema),
            folder / f"{name}.parquet",
            row_group_size=20_000,
        )
    return str(folder)


def _inject_dirty_data(
    rng: random.Random, rows: Iterable[tuple], *col_indices: int, fraction: float = 0.02
) -> Rows:
    """Set a fraction of the values in the given columns to null, NaN or infinity, duplicate some rows, and shuffle."""
    dirty_rows = [
        tuple(
            (
                rng.choice(NOT_FINITE)
                if i in col_indices and rng.random() < fraction
                else v
            )
            for i, v in enumerate(row)
        )
        for row in rows
    ]
    dirty_rows += rng.sample(dirty_rows, len(dirty_rows) // 20)
    rng.shuffle(dirty_rows)
    return dirty_rows


def _generate_weather(rng: random.Random) -> dict[str, float]:
    """Generate weather values as multiples of 1/8 so that floating-point sums are order-independent."""
    return {
        "air_temperature": 270 + rng.randrange(240) / 8,
        "northward_wind": rng.randint(-24, 24) / 8,
        "eastward_wind": rng.randint(-24, 24) / 8,
        "shortwave": rng.choice([60, 110, 125, 149.875, 150, 150, 180, 240]),
        "longwave": 240 + rng.randrange(1000) / 8,
    }


def _generate_label(rng: random.Random, site: str, weather: dict[str, float]) -> float:
    label = rng.random() < 1 / (1 + math.exp(-(weather["longwave"] - 300) / 30))
    overrides = {
        "one_class": True,
        "separated": weather["longwave"] > 300,
        "quasi": label and weather["shortwave"] >= 150,
    }
    return float(overrides.get(site, label))


def _generate_readings_and_weather(rng: random.Random) -> tuple[Rows, Rows]:
    sample_days = [datetime(2022, 7, 6) + 9 * i * DAY for i in range(-3, 144)]
    sample_days += [
        start + i * DAY
        for start in (datetime(2024, 12, 30), datetime(2025, 6, 28))
        for i in range(16)
    ]
    sample_days = sorted(
        {
            *sample_days,
            datetime(2025, 9, 7),
            datetime(2025, 12, 15),
            datetime(2026, 1, 1),
        }
    )
    days_by_site = {
        "few": sample_days[10:13],
        "late": [day for day in sample_days if day.year > 2024],
    }
    depths = {"alder": [0.5, 1.5, None], "no_depth": [None]}
    readings, history = [], []
    for site in (*FITTED_SITES, *DEGENERATE_SITES):
        for day in days_by_site.get(site, sample_days):
            weather = _generate_weather(rng) | (
                {"shortwave": 80.0} if site == "never_bright" else {}
            )
            if site != "no_weather" and rng.random() < 0.97:
                for hour, (feature, variable) in product(
                    (0, 18), WEATHER_VARIABLES.items()
                ):
                    history.append(
                        (day.replace(hour=hour), site, variable, weather[feature])
                    )
            readings += [
                (day, site, depth, BLOOM, _generate_label(rng, site, weather))
                for depth in depths.get(site, [1.5])
            ]
            readings.append((day, site, 1.5, LOW_OXYGEN, float(rng.random() < 0.3)))

    edge_cases = [
        (BLOOM, 0.5),
        (BLOOM, -999.0),
        (BLOOM, -0.0),
        (BLOOM.lower(), 1.0),
        (f"{BLOOM} ", 1.0),
        ("secchi_m", 2.5),
    ]
    for day in sample_days[::3]:
        readings += [
            (day, "alder", rng.choice([0.0, 1.5, None]), *rng.choice(edge_cases))
            for _ in range(2)
        ]
        readings.append(
            (
                day + timedelta(microseconds=rng.choice([1, 43_200_000_000])),
                "alder",
                1.5,
                BLOOM,
                1.0,
            )
        )
        readings.append((day, "no_target", 1.5, "water_temp_c", 12.25))
        history += [
            (day - timedelta.resolution, site, "relative_humidity", 0.5)
            for site in ("alder", "no_target")
        ]
    history += [
        (day, "no_target", "air_temperature", value)
        for day, value in zip(sample_days, (180.0, -999.0, 21.5))
    ]
    return readings, history


def _generate_weather_runs(rng: random.Random) -> Iterator[tuple]:
    full_runs = [(site, date(2026, 1, 31)) for site in (*FITTED_SITES[:4], "separated")]
    full_runs += [
        ("alder", run)
        for run in (date(2024, 12, 31), date(2025, 7, 1), date(2026, 1, 29))
    ]
    keys = [
        (site, run, lead, member)
        for site, run in full_runs
        for lead, member in product(range(33), range(31))
    ]
    short_runs = [date(2026, 1, 31), date(2025, 6, 24), date(2025, 3, 1)]
    keys += product(["short_run"], short_runs, range(-1, 9), range(-1, 33))
    keys += product(
        [QUOTED_SITE], [date(2024, 12, 31), date(2025, 1, 1)], [1, 2, 5], [30]
    )
    for site, run, lead, member in keys:
        weather = _generate_weather(rng) | (
            {"shortwave": None} if (site, lead) == (MULTILINE_SITE, 4) else {}
        )
        valid_time = (
            datetime(run.year, run.month, run.day, rng.choice([0, 23])) + lead * DAY
        )
        yield from (
            (valid_time, site, name, weather[feature], member, run)
            for feature, name in WEATHER_VARIABLES.items()
        )


def _generate_summaries(rng: random.Random) -> Iterator[tuple]:
    issue_times = [
        datetime(2024, 12, 29),
        datetime(2025, 1, 1),
        datetime(2025, 6, 27),
        datetime(2025, 7, 2),
    ]
    issue_times += [datetime(2025, 7, 2, 12), datetime(2025, 12, 28)]
    models = ("climatology", "persistenceRW", "Climatology", "a/b=c d")
    defaults = ("reservoir_challenge", "P1D", BLOOM)
    metadata = [defaults] * 20 + [
        ("", "P1D", BLOOM),
        (defaults[0], "PT1H", BLOOM),
        (*defaults[:2], LOW_OXYGEN),
    ]
    for site, model, issue_time, lead in product(
        ("alder", QUOTED_SITE, "no_depth", "unknown"), models, issue_times, range(-1, 9)
    ):
        valid_time = issue_time.replace(hour=rng.choice([0] * 9 + [12])) + lead * DAY
        mean = rng.choice([rng.randint(-2, 12) / 10, rng.randrange(65) / 64])
        sd = rng.choice([0.0, -0.5, 1e-9, 0.1, 0.25, 0.4, 30.0])
        if rng.random() < 0.9:
            yield valid_time, issue_time, site, mean, sd, *rng.choice(metadata), model
    for model, lead in product(("climatology", "persistenceRW", "twin"), (9, 10)):
        yield issue_times[1] + lead * DAY, issue_times[
            1
        ], "no_run", 0.25, 0.5, *defaults, model


def _generate_members(rng: random.Random) -> Iterator[tuple]:
    models = {
        "single": (1, ["alder", "no_depth"]),
        "climatology": (3, ["alder", QUOTED_SITE, MULTILINE_SITE]),
        "a/b=c d": (12, ["alder", *RANKED_SITES, "late"]),
        "flat": (4, RANKED_SITES),
        "too_sure": (2, ["alder"]),
        "odd_sites": (2, ["alder", "NA", ""]),
        "NA": (2, ["alder"]),
    }
    fixed_predictions = {"flat": 0.3, "too_sure": 1.25}
    for (model, (n_members, sites)), issue_date in product(
        models.items(), (date(2024, 12, 29), date(2025, 7, 2))
    ):
        for site, lead, member in product(sites, range(-1, 9), range(1, n_members + 1)):
            value = fixed_predictions.get(
                model, rng.choice([0.0, 1.0, rng.random(), rng.random()])
            )
            yield issue_date + lead * DAY, site, member, value, issue_date, rng.choice(
                [BLOOM] * 30 + [LOW_OXYGEN]
            ), model


def _generate_updates(rng: random.Random, observations: Rows) -> Iterator[tuple]:
    keys = rng.sample(
        [
            row[:4]
            for row in observations
            if row[1] in ("alder", QUOTED_SITE) and row[0].year == 2025
        ],
        150,
    )
    keys += [(datetime(2025, 7, day), "new", 1.5, BLOOM) for day in range(1, 9)]
    values = [0.0, 1.0] * 6 + [0.5, *NOT_FINITE]
    changes = [
        (*rng.choice(keys), rng.choice(values), rng.random() < 0.2) for _ in range(400)
    ]
    deleted_keys = [row[:2] for row in observations if row[1] == "few"]
    changes += [
        (*key, depth, BLOOM, None, True)
        for key in deleted_keys
        for depth in (1.5, None)
    ]
    for update_id, change in enumerate(changes):
        yield update_id, datetime(2025, 11, 1) + rng.randrange(80) * DAY, *change
    yield 2**63 - 1, datetime.max, datetime.min, "new", 1.5, BLOOM, 1.0, False


# Synthetic raw CSV lines, many deliberately malformed, mapped to their expected status (None if skipped).
LINES = {
    "datetime,site_id,depth_m,variable,observation": None,
    "": None,
    "2025-09-07T00:30:00Z,alder,1.5,secchi_m,2": "ok",
    "2024-02-29,alder,,secchi_m,NA": "ok",
    '"2025-03-04"," a, ""b"" ","NA",Ünï,-1.E+2': "ok",
    '2025-03-04,"""",.5,"two\nlines",""': "ok",
    " ": "bad_shape",
    "2025-03-04,alder,1.5,secchi_m": "bad_shape",
    "2025-03-04,alder,1.5,secchi_m,2,": "bad_shape",
    '2025-03-04,al"der,1.5,secchi_m,2': "bad_shape",
    '2025-03-04,"alder" ,1.5,secchi_m,2': "bad_shape",
    '2025-03-04,"alder,1.5,secchi_m,2': "bad_shape",
    '"' + '""x' * 50_000: "bad_shape",
    ",,,,": "missing_key",
    'soon,"NA",deep,secchi_m,2': "missing_key",
    "2025-02-29,alder,deep,secchi_m,2": "bad_datetime",
    "2025-03-04T24:00:00Z,alder,1.5,secchi_m,2": "bad_datetime",
    "2025-03-04T23:59:60Z,alder,1.5,secchi_m,2": "bad_datetime",
    "2025-03-04 00:00:00,alder,1.5,secchi_m,2": "bad_datetime",
    "0000-01-01,alder,1.5,secchi_m,2": "bad_datetime",
    "2025-3-4,alder,1.5,secchi_m,2": "bad_datetime",
    "DATETIME,SITE_ID,DEPTH_M,VARIABLE,OBSERVATION": "bad_datetime",
    "2025-03-04,alder, 1.5,secchi_m,2": "bad_number",
    "2025-03-04,alder,1.5,secchi_m,NaN": "bad_number",
    "2025-03-04,alder,1.5,secchi_m,1e999": "bad_number",
    "2025-03-04,alder,1.5,secchi_m,2f": "bad_number",
    "2025-03-04,alder,1.5,secchi_m,２": "bad_number",
    "2025-03-04,alder,1.5,secchi_m,2\r": "bad_number",
}
