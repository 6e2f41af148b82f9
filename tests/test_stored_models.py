import subprocess
import sys
from math import exp, inf, nan

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from flowwarden.models import scoring, stored
from flowwarden.models.stored import StoredForest, StoredLinearModel, load_stored_models
from flowwarden.sources.tables import TABLE_SCHEMAS
from tests.builders import make_arrow_table, at, make_messages_df, payload, table
from tests.compare import assert_same_rows

FLOWS_SCHEMA = "id int, fwd_bytes double, protocol double"
LINEAR_MODEL = StoredLinearModel(
    "linear",
    ["protocol", "fwd_bytes"],
    ["DDOS", "BENIGN"],
    [0.0, 0.5],
    [[9, 2], [1, -2]],
    [0, 1],
)


def make_small_forest() -> StoredForest:
    def make_split(
        feature: int, threshold: float, left: int, right: int, attack_prob: float
    ) -> tuple:
        return feature, threshold, left, right, [1 - attack_prob, attack_prob]

    def make_leaf(attack_prob: float) -> tuple:
        return make_split(-1, 0.0, -1, -1, attack_prob)

    trees = [
        [
            make_split(0, 5, 2, 1, 0.5),
            make_split(1, 6, 3, 4, 0.75),
            make_leaf(0),
            make_leaf(1),
            make_leaf(0.5),
        ],
        [make_leaf(0.5)],
    ]
    nodes = make_arrow_table(enumerate(trees), TABLE_SCHEMAS["forest_trees"])[
        "nodes"
    ].combine_chunks()
    return StoredForest.from_trees(
        "forest", ["fwd_bytes", "protocol"], ["BENIGN", "DDOS"], nodes
    )


def test_split_routes_left_at_or_below_threshold_and_right_for_null_or_nan(spark):
    rows = [
        (1, 5.0, 6.0),
        (2, -inf, 6.0),
        (3, None, 6.0),
        (4, nan, 6.0),
        (5, 5.1, None),
    ]
    scored_df = scoring.predict(make_small_forest(), table(spark, rows, FLOWS_SCHEMA))
    assert_same_rows(
        scored_df.select("id", "probabilities", "predicted_category", "confidence"),
        [(row_id, [0.75, 0.25], "BENIGN", 0.75) for row_id in (1, 2)]
        + [(row_id, [0.25, 0.75], "DDOS", 0.75) for row_id in (3, 4)]
        + [(5, [0.5, 0.5], "BENIGN", 0.5)],
    )


def test_linear_model_is_stable_for_large_inputs_and_predicts_unknown_for_non_finite(
    spark,
):
    rows = [
        (1, 1.0, 1e300),
        (2, 1.7e308, 0.0),
        (3, -1.7e308, 0.0),
        (4, inf, 0.0),
        (5, 1.0, None),
    ]
    scored_df = scoring.predict(LINEAR_MODEL, table(spark, rows, FLOWS_SCHEMA))
    assert_same_rows(
        scored_df.select("id", "class_index", "predicted_category", "confidence"),
        [(1, 0, "DDOS", 1 / (1 + exp(-7))), (2, 0, "DDOS", 1.0), (3, 1, "BENIGN", 1.0)]
        + [(row_id, None, "UNKNOWN", None) for row_id in (4, 5)],
    )


def test_each_model_uses_its_own_label_order(spark):
    flows_df = table(spark, [(1, 9.0, 6.0)] * 2, FLOWS_SCHEMA)
    scored_df = scoring.predict_with_models(
        [make_small_forest(), LINEAR_MODEL], flows_df
    )
    assert_same_rows(
        scored_df.select("model_name", "class_index", "predicted_category"),
        [("forest", 1, "DDOS"), ("linear", 0, "DDOS")] * 2,
    )


def test_raises_error_listing_missing_features(spark):
    with pytest.raises(ValueError, match="fwd_bytes, protocol"):
        scoring.predict(make_small_forest(), spark.range(1))
    with pytest.raises(ValueError, match="fwd_bytes"):
        scoring.score_stream(
            make_messages_df(spark, []), LINEAR_MODEL, message_features=["protocol"]
        )


def test_invalid_messages_are_scored_flagged_or_dropped(spark):
    messages_df = make_messages_df(
        spark, [payload(), b"ping", payload(fwd_bytes=inf, protocol=5.5)]
    )

    def score(on_invalid: str):
        return scoring.score_stream(
            messages_df, make_small_forest(), on_invalid, clock=F.lit(at(9))
        )

    assert_same_rows(
        score("score").select(
            "msg_offset", "protocol", "predicted_class", "processed_at"
        ),
        [(0, 1, "BENIGN", at(9)), (1, None, "BENIGN", at(9)), (2, None, "DDOS", at(9))],
    )
    assert_same_rows(
        score("flag").select("msg_offset", "valid"), enumerate([True, False, False])
    )
    assert_same_rows(score("drop").select("msg_offset"), [(0,)])
    with pytest.raises(ValueError, match="on_invalid"):
        score("ignore")


def test_pickled_model_runs_without_flowwarden_installed(tmp_path):
    script = (
        "import pickle, sys, numpy; sys.modules['flowwarden'] = None; "
        "print(pickle.load(sys.stdin.buffer)(numpy.array([[9.0, 6.0]])))"
    )
    pickled_fn = cloudpickle.dumps(make_small_forest().probabilities)
    stdout = subprocess.check_output(
        [sys.executable, "-c", script], input=pickled_fn, cwd=tmp_path
    )
    assert stdout.strip() == b"[[0.25 0.75]]"


def test_baseline_plus_feature_contributions_equals_probability(spark, small_data_dir):
    forest = load_stored_models(spark, small_data_dir)["forest"]
    rng = np.random.default_rng(0)
    features = rng.choice(
        [0, 1, 60, 1e3, 1e6, nan, -inf], (1_000, len(forest.features))
    )
    class_indices = rng.integers(len(forest.labels), size=len(features))
    baseline = forest.shares[forest.roots].mean(axis=0)[class_indices]
    reconstructed = baseline + forest.contributions(features, class_indices).sum(axis=1)
    assert np.allclose(
        reconstructed,
        forest.probabilities(features)[np.arange(len(features)), class_indices],
    )


def test_forest_size_limit_uses_in_memory_size_not_file_size(
    spark, small_data_dir, monkeypatch
):
    forest = load_stored_models(spark, small_data_dir)["forest"]
    size_bytes = sum(getattr(value, "nbytes", 0) for value in vars(forest).values())
    monkeypatch.setattr(stored, "MAX_FOREST_BYTES", size_bytes - 1)
    with pytest.raises(ValueError, match=f"this one takes {size_bytes}"):
        load_stored_models(spark, small_data_dir)
