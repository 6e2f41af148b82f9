import random
from math import inf, nan

import numpy as np
import pytest
from flowwarden.operators.drift import compute_feature_drift
from tests.builders import table
from tests.compare import assert_same_rows

SCORED_SCHEMA = "attack_category string, predicted_category string, confidence double"


def test_feature_drift_equals_kolmogorov_smirnov_statistic(spark):
    rng = np.random.default_rng(5)
    baseline = np.round(rng.normal(0, 1, 3_000), 3)
    current = np.round(rng.normal(0.2, 2, 900), 3)
    schema = "x double, y double, z int"
    labelled_df = table(spark, [(x, 1.0, None) for x in baseline.tolist()], schema)
    live_df = table(
        spark, [(x, nan, None) for x in [*current.tolist(), inf, None]], schema
    )
    ks_statistic = max(
        abs((baseline <= x).mean() - (current <= x).mean())
        for x in [*baseline, *current]
    )
    assert_same_rows(
        compute_feature_drift(labelled_df, live_df, ["x", "y", "z"]),
        [
            (
                "x",
                3_000,
                900,
                float(baseline.mean()),
                float(current.mean()),
                float(ks_statistic),
            ),
            ("y", 3_000, 0, 1.0, None, None),
            ("z", 0, 0, None, None, None),
        ],
    )
