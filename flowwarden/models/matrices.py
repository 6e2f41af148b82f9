"""Handing feature columns to NumPy inside tasks, one Arrow batch at a time."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from flowwarden.functions.numbers import feature_array


def as_matrix(rows: pa.Array, width: int) -> np.ndarray:
    """Equally long lists as the rows of a matrix."""
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), width)


def apply_matrix_udf(
    function: Callable[..., np.ndarray], features: Sequence[str], *others: Column
) -> Column:
    """An array column from a function that maps a matrix of features to a matrix of results.

    Nulls arrive as NaN, and a row of results with a NaN in it leaves as null. The function, with
    the model that it belongs to, reaches each executor once, as a broadcast.
    """
    width = len(features)
    shipped = SparkSession.active().sparkContext.broadcast(cloudpickle.dumps(function))

    def on_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        apply = cloudpickle.loads(shipped.value)
        for batch in batches:
            rows, *rest = batch.flatten()
            results = apply(
                as_matrix(rows, width), *(column.to_numpy() for column in rest)
            )
            offsets = np.arange(len(results) + 1, dtype=np.int32) * results.shape[1]
            undefined = pa.array(np.isnan(results).any(axis=1))
            yield pa.ListArray.from_arrays(offsets, results.ravel(), mask=undefined)

    on_batches.__name__ = function.__name__
    # Unless marked so, the function is run once more for every filter on its result.
    evaluate = F.arrow_udf(on_batches, "array<double>").asNondeterministic()
    return evaluate(F.struct(feature_array(features), *others))
