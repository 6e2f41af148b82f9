"""Anomaly detection against a benign traffic baseline, for attacks outside the known classes.

The score is the Mahalanobis distance from the benign mean. Flow statistics span ten orders of
magnitude, so a signed log transform is applied first.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowwarden.functions.numbers import feature_array
from flowwarden.models.matrices import as_matrix, apply_matrix_udf
from flowwarden.operators.cleaning import drop_non_finite, feature_columns

# Added to the covariance diagonal so that features constant in training have nonzero variance.
_RIDGE_REGULARIZATION = 1e-3


@dataclass(frozen=True, eq=False)
class BenignProfile:
    """The mean and whitening matrix of benign traffic, and the distance threshold for anomalies."""

    features: Sequence[str]
    mean: np.ndarray
    whitening: np.ndarray
    cut_off: float

    def distances(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return the Mahalanobis distance for each row of the feature matrix."""
        # Unlike a BLAS product, einsum gives bit-identical results for equal rows at any position.
        whitened = np.einsum(
            "nf,wf->nw", _signed_log1p(feature_matrix) - self.mean, self.whitening
        )
        return np.linalg.norm(whitened, axis=1, keepdims=True)

    def score(self, flows: DataFrame) -> DataFrame:
        """Add ``anomaly_score`` and ``flagged``, which is true if the score exceeds ``cut_off``."""
        scored_df = flows.withColumn(
            "anomaly_score", apply_matrix_udf(self.distances, self.features)[0]
        )
        return scored_df.withColumn("flagged", F.col("anomaly_score") > self.cut_off)


def fit_benign_profile(
    benign_df: DataFrame, false_alarm_rate: float = 0.01
) -> BenignProfile:
    """Fit a profile to benign flows, with a threshold that about ``false_alarm_rate`` of them exceed."""
    features = feature_columns(benign_df)
    benign_df = drop_non_finite(benign_df, features)
    gram_matrix = _compute_gram_matrix(benign_df, features)
    if not gram_matrix[0, 0]:
        raise ValueError("There are no benign flows to learn from")
    mean = gram_matrix[0, 1:] / gram_matrix[0, 0]
    covariance = gram_matrix[1:, 1:] / gram_matrix[0, 0] - np.outer(mean, mean)
    whitening = np.linalg.inv(
        np.linalg.cholesky(covariance + _RIDGE_REGULARIZATION * np.eye(len(features)))
    )
    profile = BenignProfile(features, mean, whitening, cut_off=np.inf)
    quantile = F.approx_percentile("anomaly_score", 1 - false_alarm_rate)
    return replace(profile, cut_off=profile.score(benign_df).agg(quantile).first()[0])


def _signed_log1p(values: np.ndarray) -> np.ndarray:
    return np.sign(values) * np.log1p(np.abs(values))


def _compute_gram_matrix(flows: DataFrame, features: Sequence[str]) -> np.ndarray:
    """Compute ``X.T @ X``, where each row of X is a 1 followed by a flow's log-scaled features.

    This gives the row count, feature sums and second moments in a single pass.
    """
    dim = len(features) + 1

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((dim, dim))
        for batch in batches:
            x = np.insert(_signed_log1p(as_matrix(batch[0], dim - 1)), 0, 1.0, axis=1)
            sums += x.T @ x
        yield pa.record_batch({"cell": np.arange(sums.size), "part": sums.ravel()})

    partial_sums_df = flows.select(
        feature_array(features).alias("features")
    ).mapInArrow(sum_partition, "cell bigint, part double")
    cell_totals = sorted(partial_sums_df.groupBy("cell").sum("part").collect())
    return np.array([total for _, total in cell_totals] or np.zeros(dim * dim)).reshape(
        dim, dim
    )
