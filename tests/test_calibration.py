"""Test probability calibration on both query plans: small groups and groups too large for a single task."""

from __future__ import annotations

from datetime import date, datetime

import numpy as np
import pytest

from tarncast.models import calibration
from tarncast.operators.observations import build_binary_targets
from tarncast.operators.skew import TASK_ROWS
from tarncast.verification.pairing import (
    build_probability_pairs,
    select_published_forecasts,
)
from tests.tables import make_df

SPLIT_DATE = date(2025, 7, 1)


@pytest.mark.parametrize("task_rows", [TASK_ROWS, 1])
def test_recalibration_fits_iff_mle_is_unique_and_finite(spark, task_rows):
    points = {
        "constant": [(0.5, 0), (0.5, 1)],
        "one_class": [(0.2, 1), (0.7, 1)],
        "separated": [(0.2, 0), (0.5, 0), (0.5, 1), (0.7, 1)],
        "three_pairs": [(0.2, 0), (0.5, 1), (0.8, 0)],
    }
    rows = [
        (model, datetime(2025, 1, 1), p, y, 1)
        for model in points
        for p, y in points[model]
    ]
    pairs_df = make_df(
        spark,
        rows,
        "model_id string, datetime timestamp_ntz, p double, y int, weight bigint",
    )
    slopes = dict(
        calibration.fit_logistic_recalibration(pairs_df, SPLIT_DATE, task_rows)
        .select("model_id", "slope")
        .collect()
    )
    assert slopes == dict.fromkeys(points) | {"three_pairs": pytest.approx(0, abs=1e-9)}
