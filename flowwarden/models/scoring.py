"""Apply a classifier to flows or messages. Scoring needs no shuffle and supports streaming."""

from collections.abc import Iterable, Sequence
from typing import Literal, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowwarden.functions.classes import (
    confidence,
    most_probable,
    predicted_category,
    round_confidence,
)
from flowwarden.functions.numbers import all_finite, whole_number
from flowwarden.operators.messages import decode_messages
from flowwarden.schema import FEATURES

OnInvalid = Literal["score", "flag", "drop"]


class Classifier(Protocol):
    """A fitted model that defines its own feature and label order."""

    name: str
    features: Sequence[str]
    labels: Sequence[str]

    def with_probabilities(self, flows: DataFrame, output_col: str) -> DataFrame:
        """Add an array column with one probability per label, or null where they are undefined."""


def require_features(available_columns: Iterable[str], model: Classifier) -> None:
    """Raise ``ValueError`` listing any of the model's features that are missing from the input."""
    present = set(available_columns)
    missing = [name for name in model.features if name not in present]
    if missing:
        raise ValueError(
            f"Model '{model.name}' needs missing columns: {', '.join(missing)}"
        )


def _prediction_columns(model: Classifier, probability_col: str) -> dict[str, Column]:
    index = most_probable(F.col(probability_col))
    return {
        "probabilities": F.col(probability_col),
        "class_index": index,
        "predicted_category": predicted_category(index, model.labels),
        "confidence": confidence(F.col(probability_col)),
    }


def predict(model: Classifier, flows: DataFrame) -> DataFrame:
    """Add ``probabilities``, ``class_index``, ``predicted_category`` and ``confidence``."""
    require_features(flows.columns, model)
    scored_df = model.with_probabilities(flows, "probabilities")
    return scored_df.withColumns(_prediction_columns(model, "probabilities"))


def predict_with_models(models: Sequence[Classifier], flows: DataFrame) -> DataFrame:
    """Like `predict`, but return one row per flow and ``model_name``, using a single scan."""
    output_cols = [f"_probabilities_{i}" for i in range(len(models))]
    prediction_structs = []
    for model, output_col in zip(models, output_cols, strict=True):
        require_features(flows.columns, model)
        flows = model.with_probabilities(flows, output_col)
        columns = {"model_name": F.lit(model.name)} | _prediction_columns(
            model, output_col
        )
        prediction_structs.append(
            F.struct(*(value.alias(name) for name, value in columns.items()))
        )
    return flows.select("*", F.inline(F.array(*prediction_structs))).drop(*output_cols)


def decode_messages_for_models(
    messages: DataFrame,
    models: Sequence[Classifier],
    message_features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Decode the features the models require, raising if any is not in ``message_features``."""
    for model in models:
        require_features(message_features, model)
    required_features = list(
        dict.fromkeys(name for model in models for name in model.features)
    )
    return decode_messages(messages, required_features, protocol_as_feature=True)


def to_prediction_records(
    scored_df: DataFrame, *extra_columns: str, clock: Column | None = None
) -> DataFrame:
    """Convert scored live flows to log records, timestamped with ``clock`` or else the batch time."""
    return scored_df.select(
        "msg_offset",
        "source_file",
        "src_ip",
        "dst_ip",
        "src_port",
        "dst_port",
        whole_number(F.col("protocol")).alias("protocol"),
        F.col("predicted_category").alias("predicted_class"),
        round_confidence(F.col("confidence")).alias("confidence"),
        (F.current_timestamp() if clock is None else clock).alias("processed_at"),
        *extra_columns,
    )


def score_stream(
    messages: DataFrame,
    model: Classifier,
    on_invalid: OnInvalid = "score",
    message_features: Sequence[str] = FEATURES,
    clock: Column | None = None,
) -> DataFrame:
    """Return a prediction record per message, with ``model_name`` and ``msg_partition`` if present.

    A random forest returns a confident prediction even for a malformed message. By default every
    message is still scored, so that a corrupt feature cannot hide an attack. ``on_invalid="flag"``
    adds a ``valid`` column indicating whether all features were finite, and ``"drop"`` keeps only
    valid rows.
    """
    if on_invalid not in ("score", "flag", "drop"):
        raise ValueError(
            f"on_invalid must be 'score', 'flag' or 'drop', not {on_invalid!r}"
        )
    scored_df = predict(
        model, decode_messages_for_models(messages, [model], message_features)
    ).withColumns(
        {"model_name": F.lit(model.name), "valid": all_finite(model.features)}
    )
    if on_invalid == "drop":
        scored_df = scored_df.filter("valid")
    extra_columns = ["model_name", "valid"] if on_invalid == "flag" else ["model_name"]
    partition_columns = [name for name in messages.columns if name == "msg_partition"]
    return to_prediction_records(
        scored_df, *partition_columns, *extra_columns, clock=clock
    )


def model_agreement(messages: DataFrame, models: Sequence[Classifier]) -> DataFrame:
    """Count messages per combination of predictions, with a ``<model name>_class`` column per model."""
    flows = decode_messages_for_models(messages, models)
    class_columns = [f"{model.name}_class" for model in models]
    for model, column in zip(models, class_columns, strict=True):
        flows = predict(model, flows).withColumnRenamed("predicted_category", column)
    return flows.groupBy(*class_columns).agg(F.count("*").alias("message_count"))
