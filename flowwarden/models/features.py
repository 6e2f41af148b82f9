"""Label indexing, feature assembly and scaling for MLlib."""

from collections.abc import Sequence

from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowwarden.functions.classes import class_index, predicted_category
from flowwarden.functions.numbers import feature_array
from flowwarden.operators.cleaning import feature_columns
from flowwarden.schema import TARGET
from flowwarden.sources.tables import MAX_LABELS, collect_at_most, create_small_df


def count_rows_by_class(train_df: DataFrame, target: str = TARGET) -> dict[str, int]:
    """Count rows per class, in label index order: most frequent first, ties broken alphabetically."""
    counts_df = train_df.filter(F.col(target).isNotNull()).groupBy(target).count()
    class_counts = collect_at_most(counts_df, MAX_LABELS, "classes")
    return dict(sorted(class_counts, key=lambda row: (-row[1], row[0])))


def build_label_table(train_df: DataFrame, target: str = TARGET) -> DataFrame:
    """Return one row per training class with its index and row count."""
    class_counts = count_rows_by_class(train_df, target)
    rows = [
        (label, index, row_count)
        for index, (label, row_count) in enumerate(class_counts.items())
    ]
    schema = f"{target} string, class_index int, train_rows bigint"
    return create_small_df(train_df.sparkSession, rows, schema)


def index_labels(
    flows: DataFrame, labels: Sequence[str], target: str = TARGET
) -> DataFrame:
    """Add ``label``, the index of each flow's class; null and unseen classes get a reserved index."""
    return flows.withColumn("label", class_index(F.col(target), labels).cast("double"))


def decode_predictions(
    scored_df: DataFrame, labels: Sequence[str], strict: bool = True
) -> DataFrame:
    """Add ``predicted_class``, the class name for the index in ``prediction``."""
    class_name = predicted_category(F.col("prediction"), labels, strict)
    return scored_df.withColumn("predicted_class", class_name)


def assemble_features(
    flows: DataFrame, features: Sequence[str] | None = None
) -> DataFrame:
    """Add ``features``, an array of the given (default: all) features as doubles, with NaN for null."""
    return flows.withColumn(
        "features", feature_array(features or feature_columns(flows))
    )


def feature_vector(features: Sequence[str]) -> Column:
    """Build an MLlib feature vector. Unlike `build_assembler`, this supports dots in column names."""
    size_metadata = {"ml_attr": {"num_attrs": len(features)}}
    return array_to_vector(feature_array(features)).alias(
        "features", metadata=size_metadata
    )


def build_assembler(features: Sequence[str]) -> VectorAssembler:
    """Build the stage equivalent to `feature_vector`, so a saved pipeline can be used standalone."""
    return VectorAssembler(
        inputCols=list(features), outputCol="features", handleInvalid="keep"
    )


def build_scaler() -> StandardScaler:
    """Build a stage that divides by the sample standard deviation without centring, preserving zeros."""
    return StandardScaler(
        inputCol="features", outputCol="scaled_features", withMean=False
    )


def scale_features(flows: DataFrame, train_df: DataFrame) -> DataFrame:
    """Add ``scaled_features``, using a scaler fitted only on ``train_df``.

    Features with zero variance in the training data are scaled to 0.
    """
    features = feature_columns(train_df)
    if train_df.isEmpty():
        return flows.withColumn("scaled_features", F.lit([0.0] * len(features)))
    scaler_model = build_scaler().fit(train_df.select(feature_vector(features)))
    scaled_df = scaler_model.transform(
        flows.select("*", feature_vector(features))
    ).drop("features")
    return scaled_df.withColumn("scaled_features", vector_to_array("scaled_features"))
