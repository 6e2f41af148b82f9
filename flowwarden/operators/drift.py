"""Measure feature drift between training data and live traffic."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowwarden.functions.numbers import feature_array, is_finite
from flowwarden.operators.ordered import OrderedGroups, sum_preceding
from flowwarden.schema import FEATURES
from flowwarden.sources.storage import materialize
from flowwarden.sources.tables import create_small_df

_DATASET_NAMES = ("labelled", "live")


def compute_feature_drift(
    labelled: DataFrame, live: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute per-feature counts, means and exact Kolmogorov-Smirnov distance for both datasets.

    Non-finite values are ignored per feature, so a flow with one still counts for its other features.
    """
    histogram = materialize(_build_histogram(labelled, live, features))
    totals = histogram.groupBy("feature_no").agg(
        *(F.expr(f"sum({dataset}) AS {dataset}_count") for dataset in _DATASET_NAMES)
    )
    cumulative = OrderedGroups.of(histogram, ["feature_no"], ["value"]).look_back(
        **{
            f"{dataset}_below": sum_preceding(F.col(dataset))
            for dataset in _DATASET_NAMES
        }
    )

    def empirical_cdf(dataset: str) -> Column:
        return F.expr(f"try_divide({dataset}_below + {dataset}, {dataset}_count)")

    means = (
        f"try_divide(sum(value * {dataset}), {dataset}_count) AS {dataset}_mean"
        for dataset in _DATASET_NAMES
    )
    ks_distance = F.max(F.abs(empirical_cdf("labelled") - empirical_cdf("live"))).alias(
        "ks_distance"
    )
    feature = F.get(F.lit(list(features)), "feature_no").alias("feature")
    # The totals have one row per feature, so they are small enough to broadcast.
    return (
        cumulative.rows.join(F.broadcast(totals), "feature_no")
        .groupBy(feature, "labelled_count", "live_count")
        .agg(*map(F.expr, means), ks_distance)
    )


def _build_histogram(
    labelled: DataFrame, live: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Count each finite feature value in both datasets. Every feature gets at least one row."""
    values = F.posexplode(feature_array(features)).alias("feature_no", "value")
    placeholders = create_small_df(
        labelled.sparkSession,
        [(feature_no, 0.0, 0, 0) for feature_no in range(len(features))],
        "feature_no int, value double, labelled int, live int",
    )
    return (
        placeholders.union(labelled.select(values, F.lit(1), F.lit(0)))
        .union(live.select(values, F.lit(0), F.lit(1)))
        .filter(is_finite(F.col("value")))
        .groupBy("feature_no", "value")
        .agg(*(F.sum(dataset).alias(dataset) for dataset in _DATASET_NAMES))
    )
