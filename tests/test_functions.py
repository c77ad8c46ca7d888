"""Tests that compare column expressions with known values and plain Python references."""

from __future__ import annotations

import csv
import io
import math
from datetime import date, datetime
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tarncast.functions import cells, dates, draws, normal, values
from tarncast.functions.losses import brier_score, log_loss
from tarncast.settings import BACKTEST_ISSUE_DATES, EnsembleDesign, generate_issue_dates
from tests import brute_force
from tests.comparing import to_pandas
from tests.tables import make_df


def evaluate(spark, rows, schema, expression) -> list:
    return (
        make_df(spark, rows, schema).select(expression).toArrow().column(0).to_pylist()
    )


def test_crps_matches_known_values(spark):
    cases = {
        (0, 0.0, 1.0): 0.233694977,
        (1, 0.5, 0.25): 0.363197955,
        (0, 0.2, 0.1): 0.145279182,
        (1, 0.2, 0.1): 0.743581042,
        (1, 0.2, 0.0): 0.8,
        (1, 1.0, 0.0): 0.0,
        (1, 0.2, -0.1): None,
        (None, 0.2, 0.1): None,
        (1, None, 0.0): None,
        (1, 0.2, None): None,
    }
    scores = evaluate(
        spark,
        cases,
        "y int, mean double, sd double",
        normal.normal_crps("y", "mean", "sd"),
    )
    assert scores == pytest.approx(list(cases.values()), abs=1e-9)


def test_crps_is_accurate_for_extreme_standard_deviations(spark):
    cases = list(
        product(
            (0, 1),
            np.linspace(-3, 4, 57),
            (1e-300, 1e-9, 0.01, 0.1, 0.3, 1.0, 50.0, 1e200),
        )
    )
    scores = evaluate(
        spark,
        cases,
        "y int, mean double, sd double",
        normal.normal_crps("y", "mean", "sd"),
    )
    with np.errstate(over="ignore"):
        assert scores == pytest.approx(
            [brute_force.crps(*case) for case in cases], rel=1e-13
        )


def test_clamped_moments_match_brute_force(spark):
    cases = list(product((0.0, 0.02, 0.5, 0.9, 1.0), (0.0, 0.05, 0.3, 2.0)))
    moments = F.array(
        *(
            moment(F.col("p"), F.col("sd"))
            for moment in (normal.clamped_mean, normal.clamped_sd)
        )
    )
    expected = [brute_force.normal_moments(brute_force.clamp, *case) for case in cases]
    np.testing.assert_allclose(
        evaluate(spark, cases, "p double, sd double", moments), expected, atol=1e-5
    )


def test_null_and_non_finite_inputs_return_null(spark):
    rows = [
        (-0.1,),
        (0.0,),
        (0.5,),
        (1.0,),
        (1.2,),
        (None,),
        (math.nan,),
        (math.inf,),
        (-math.inf,),
    ]
    finite = values.finite_or_null("x")
    assert evaluate(spark, rows, "x double", values.clamp(finite)) == [
        0,
        0,
        0.5,
        1,
        1,
        *[None] * 4,
    ]
    assert evaluate(spark, rows, "x double", values.binary_label("x")) == [
        None,
        0,
        None,
        1,
        *[None] * 5,
    ]


def test_extreme_logits_do_not_overflow(spark):
    assert evaluate(
        spark, [(-1e4,), (0.0,), (1e4,)], "x double", values.inverse_logit(F.col("x"))
    ) == [0, 0.5, 1]
    counts_df = make_df(
        spark, [(1e4, 4, 3), (None, 9, 9)], "x double, n int, n_events int"
    )
    assert counts_df.agg(
        log_loss(F.col("x")), brier_score(values.inverse_logit(F.col("x")))
    ).first() == (2500, 0.25)


def test_deterministic_moments_are_identical_across_partition_counts(spark):
    numbers = np.random.default_rng(0).random(3000)
    df = make_df(spark, zip(numbers), "x double")
    moments = {
        df.repartition(n)
        .agg(values.deterministic_mean("x"), values.deterministic_sd("x"))
        .first()
        for n in (1, 7)
    }
    assert len(moments) == 1
    assert tuple(moments.pop()) == pytest.approx(
        (numbers.mean(), numbers.std(ddof=1)), abs=1e-11
    )


def test_keyed_draws_are_standard_normal_and_uncorrelated(spark):
    keys = [
        F.col("id"),
        F.col("id") + 1,
        draws.random_stream(1, "id"),
        draws.random_stream(2, "id"),
    ]
    samples = to_pandas(
        spark.range(200_000).select(*map(draws.keyed_normal, keys))
    ).to_numpy()
    np.testing.assert_allclose(np.cov(samples.T), np.eye(len(keys)), atol=0.01)
    for z in (-3, -1.5, 0, 0.5, 2):
        assert (samples < z).mean() == pytest.approx(
            (1 + math.erf(z / math.sqrt(2))) / 2, abs=0.003
        )


def test_horizon_counts_calendar_days(spark):
    issued_at = datetime(2025, 9, 6, 23)
    rows = [
        (issued_at, datetime(2025, 9, day, hour))
        for day, hour in ((6, 0), (7, 0), (8, 23), (5, 0))
    ]
    schema = "reference_datetime timestamp_ntz, datetime timestamp_ntz"
    assert evaluate(spark, rows, schema, dates.horizon_days()) == [0, 1, 2, -1]
    assert evaluate(spark, rows, schema, dates.is_midnight("datetime")) == [
        True,
        True,
        False,
        True,
    ]


def test_issue_dates_run_dates_and_design_validation():
    assert (len(BACKTEST_ISSUE_DATES), BACKTEST_ISSUE_DATES[-1]) == (
        53,
        date(2025, 12, 31),
    )
    assert generate_issue_dates(date(2025, 1, 2), date(2025, 1, 1)) == ()
    assert EnsembleDesign().run_dates([date(2025, 1, 1)]) == [date(2024, 12, 31)]
    with pytest.raises(ValueError, match="positive"):
        EnsembleDesign(members=0)


@settings(max_examples=10, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.text(' ,"aé\\\n'), min_size=3, max_size=3), min_size=20, max_size=40
    )
)
def test_cells_round_trip_through_standard_csv_writer(spark, records):
    def to_csv_row(record: list[str]) -> tuple[str]:
        buffer = io.StringIO()
        csv.writer(buffer).writerow(record)
        return (buffer.getvalue().removesuffix("\r\n"),)

    parsed = F.transform(cells.split_cells("line", 3), cells.unquote)
    assert evaluate(spark, map(to_csv_row, records), "line string", parsed) == records


def test_split_sum_is_identical_across_partition_counts(spark):
    df = spark.range(5000).select((F.sin("id") * 300 + 1 / 3).alias("value"))
    coarse, remainder = values.split_for_exact_sum("value")
    totals = {
        df.repartition(n).agg(F.sum(coarse) + F.sum(remainder)).first()[0]
        for n in (1, 3, 7)
    }
    assert list(totals) == [
        pytest.approx(math.fsum(value for (value,) in df.collect()), abs=1e-12)
    ]
