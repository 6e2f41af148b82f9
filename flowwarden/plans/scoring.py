"""Plans for scoring historical labelled flows and evaluating the saved models."""

from pyspark.sql import DataFrame, SparkSession

from flowwarden.models.explain import explain_alerts
from flowwarden.models.scoring import predict, predict_with_models
from flowwarden.models.stored import StoredForest, load_stored_models
from flowwarden.operators import cleaning, evaluation
from flowwarden.operators.drift import compute_feature_drift
from flowwarden.operators.messages import decode_messages
from flowwarden.operators.profiling import count_flows
from flowwarden.plans.flows import read_labelled_flows, read_usable_flows
from flowwarden.sources.tables import read_table, read_taxonomy

_MODEL_GROUP_KEYS = ["model_name"]


def read_forest(spark: SparkSession, data_dir: str) -> StoredForest:
    """Load the saved production random forest model."""
    return load_stored_models(spark, data_dir)["forest"]


def _score_with_all_models(
    spark: SparkSession, data_dir: str, flows_df: DataFrame
) -> DataFrame:
    return predict_with_models(
        list(load_stored_models(spark, data_dir).values()), flows_df
    )


def _score_with_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    return predict(
        read_forest(spark, data_dir), read_usable_flows(spark, data_dir, spread=True)
    )


def score_labelled_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all labelled flows with each saved model, including flows that cleaning drops."""
    flows_df = cleaning.cast_rate_columns(
        read_labelled_flows(spark, data_dir, spread=True)
    )
    return _score_with_all_models(spark, data_dir, flows_df).select(
        "id", "model_name", "class_index", "predicted_category", "confidence"
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flows by true and predicted class for each saved model."""
    scored_df = _score_with_all_models(
        spark, data_dir, read_usable_flows(spark, data_dir, spread=True)
    )
    return evaluation.confusion_matrix(scored_df, _MODEL_GROUP_KEYS)


def model_accuracy_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's accuracy and weighted F1 on the same flows."""
    metrics_df = evaluation.overall_scores(
        confusion_matrix(spark, data_dir), _MODEL_GROUP_KEYS
    )
    return metrics_df.drop("correct_count")


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per model and class to expose errors on rare attacks."""
    return evaluation.class_metrics(
        confusion_matrix(spark, data_dir), _MODEL_GROUP_KEYS
    )


def alert_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the detection rate and false alarm rate at each confidence threshold."""
    return evaluation.threshold_sweep(_score_with_forest(spark, data_dir))


def confidence_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the forest's mean confidence with its observed accuracy per confidence bin."""
    return evaluation.calibration(_score_with_forest(spark, data_dir))


def class_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the forest's one-vs-rest ROC AUC for each class."""
    forest = read_forest(spark, data_dir)
    scored_df = predict(forest, read_usable_flows(spark, data_dir, spread=True))
    return evaluation.roc_auc(scored_df, forest.labels)


def excluded_flow_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count forest predictions for flows excluded from training but still seen in live scoring."""
    flows_df = read_labelled_flows(spark, data_dir, spread=True)
    excluded_df = cleaning.find_excluded_flows(flows_df, read_taxonomy(spark, data_dir))
    scored_df = predict(read_forest(spark, data_dir), excluded_df)
    return count_flows(scored_df, "reason", "raw_label", "predicted_category")


def explain_live_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three contributing features for each alert on the flow topic."""
    messages_df = read_table(spark, data_dir, "flow_messages", spread=True)
    return explain_alerts(messages_df, read_forest(spark, data_dir))


def live_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-feature drift between the flow topic and the usable labelled flows."""
    messages_df = read_table(spark, data_dir, "flow_messages", spread=True)
    live_df = decode_messages(messages_df, protocol_as_feature=True)
    return compute_feature_drift(
        read_usable_flows(spark, data_dir, spread=True), live_df
    )
