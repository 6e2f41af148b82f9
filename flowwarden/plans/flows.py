"""Plans for profiling, cleaning and splitting the labelled flows."""

from pyspark.sql import DataFrame, SparkSession

from flowwarden.jobs import preparation
from flowwarden.models import features
from flowwarden.operators import cleaning, profiling, splitting
from flowwarden.schema import RATES, TARGET
from flowwarden.sources.storage import make_unique_path
from flowwarden.sources.tables import read_table, read_taxonomy

INFINITE_BYTE_RATES = """
    SELECT id, flow_id, flow_bytes_s
    FROM {flows}
    WHERE abs(flow_bytes_s) = double('inf')
"""


def read_labelled_flows(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> DataFrame:
    """Read the raw labelled flows."""
    return read_table(spark, data_dir, "labelled_flows", spread)


def read_usable_flows(
    spark: SparkSession,
    data_dir: str,
    spread: bool = False,
    keep_cols: tuple[str, ...] = ("id",),
) -> DataFrame:
    """Read the cleaned flows with finite features, used for model training and testing."""
    flows = read_labelled_flows(spark, data_dir, spread)
    return cleaning.usable_flows(flows, read_taxonomy(spark, data_dir), keep_cols)


def flow_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw table's row count, schema, null counts and feature ranges."""
    return profiling.profile_table(read_labelled_flows(spark, data_dir))


def flow_identity_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the identifying columns of the first five flows to sanity-check a load."""
    return profiling.preview(
        profiling.select_flow_identity(read_labelled_flows(spark, data_dir)),
        order_by="id",
    )


def protocol_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw flows per protocol, including the invalid protocol 0."""
    return profiling.protocol_counts(read_labelled_flows(spark, data_dir))


def protocol_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ICMP, TCP and UDP flows per protocol and raw label."""
    return profiling.protocol_label_counts(read_labelled_flows(spark, data_dir))


def day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flows per daily file."""
    return profiling.day_counts(read_labelled_flows(spark, data_dir))


def adhoc_flow_sql(
    spark: SparkSession, data_dir: str, sql: str = INFINITE_BYTE_RATES
) -> DataFrame:
    """Run an ad hoc SQL query on the flows. The default query finds infinite byte rates."""
    return profiling.query_flows(read_labelled_flows(spark, data_dir), sql)


def infinite_rate_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flows with an infinite byte or packet rate, before cleaning removes them."""
    infinite_rates_df = cleaning.find_infinite_rates(
        read_labelled_flows(spark, data_dir)
    )
    return infinite_rates_df.select("id", "protocol", "flow_duration", *RATES)


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the input, removed and retained row counts for each cleaning rule."""
    return cleaning.cleaning_funnel(
        read_labelled_flows(spark, data_dir), read_taxonomy(spark, data_dir)
    )


def label_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid flows per raw label and attack category."""
    taxonomy = read_taxonomy(spark, data_dir)
    return profiling.label_category_counts(
        read_labelled_flows(spark, data_dir), taxonomy
    )


def prepare_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned training table and read it back."""
    flows = read_labelled_flows(spark, data_dir)
    path = make_unique_path(spark, "training-table")
    taxonomy = read_taxonomy(spark, data_dir)
    return preparation.prepare_training_table(spark, flows, path, taxonomy).table


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each usable flow as ``train`` or ``test`` using the shared 70/30 split."""
    return read_usable_flows(spark, data_dir).select(
        "id", TARGET, splitting.split_name()
    )


def split_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size and class distribution of the training and test sets."""
    return splitting.split_class_counts(read_usable_flows(spark, data_dir))


def class_index_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the classes by descending frequency in the training set."""
    train_df, _ = splitting.train_test_split(read_usable_flows(spark, data_dir))
    return features.build_label_table(train_df)


def assemble_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each cleaned flow's features into a vector, in table column order."""
    taxonomy = read_taxonomy(spark, data_dir)
    cleaned_df = cleaning.clean_flows(
        read_labelled_flows(spark, data_dir), taxonomy, keep=["id"]
    )
    return features.assemble_features(cleaned_df).select("id", TARGET, "features")


def scale_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each usable flow's features by their standard deviation in the training set."""
    usable_df = read_usable_flows(spark, data_dir)
    train_df, _ = splitting.train_test_split(usable_df)
    scaled_df = features.scale_features(usable_df, train_df)
    return scaled_df.select("id", splitting.split_name(), "scaled_features")


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each feature per class."""
    return profiling.feature_quantiles(read_usable_flows(spark, data_dir, spread=True))
