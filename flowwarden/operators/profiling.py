"""Data profiling reports for exploring a flow table before model training."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowwarden.functions.text import day_from_path, protocol_name, quoted
from flowwarden.operators.cleaning import (
    cast_rate_columns,
    feature_columns,
    build_rate_casts,
    filter_valid_flows,
)
from flowwarden.schema import (
    DEFAULT_TAXONOMY,
    FIVE_TUPLE,
    PROTOCOL_NAMES,
    TARGET,
    Taxonomy,
)


def select_flow_identity(flows: DataFrame) -> DataFrame:
    """Select the ID and five-tuple columns that identify each flow."""
    return flows.select("id", "flow_id", *FIVE_TUPLE)


def preview(
    df: DataFrame,
    columns: Sequence[str] = ("*",),
    n: int = 5,
    order_by: str | None = None,
) -> DataFrame:
    """Return the first ``n`` rows sorted by ``order_by``, or any ``n`` rows if it is not set."""
    ordered_df = df.orderBy(order_by) if order_by else df
    return ordered_df.select(*columns).limit(n)


def query_flows(flows: DataFrame, sql: str, **parameters) -> DataFrame:
    """Run an ad hoc SQL query on the flows, with the rate columns cast to numbers.

    The query refers to the table as ``{flows}`` and may use ``:name`` markers for ``parameters``.
    All other braces are passed through literally. Spark binds the table for this statement only,
    so no temporary view is left in the session, even after an error.
    """
    typed_df = flows.withColumns(build_rate_casts(flows))
    escaped_parts = (
        part.replace("{", "{{").replace("}", "}}") for part in sql.split("{flows}")
    )
    return flows.sparkSession.sql(
        "{flows}".join(escaped_parts), args=parameters, flows=typed_df
    )


def profile_table(flows: DataFrame) -> DataFrame:
    """Return one row per column with its type, null count and, for features, finite value range."""
    features = feature_columns(flows)
    # Flag nulls before casting, since the cast turns unparseable rates into additional nulls.
    flagged_df = flows.selectExpr(
        "*",
        *(
            f"{quoted(name)} IS NULL AS _null_{i}"
            for i, name in enumerate(flows.columns)
        ),
    )
    stat_exprs = []
    for i, name in enumerate(flows.columns):
        value_expr = f"double({quoted(name)})" if name in features else "double(NULL)"
        finite_expr = f"if(abs({value_expr}) < double('inf'), {value_expr}, NULL)"
        stat_exprs.append(
            f"struct(count_if(_null_{i}) AS null_count, "
            + (
                f"count({finite_expr}) AS finite_count, "
                f"min({finite_expr}) AS min_value, max({finite_expr}) AS max_value)"
                if name in features
                else f"bigint(NULL) AS finite_count, {value_expr} AS min_value, {value_expr} AS max_value)"
            )
        )
    stats_df = cast_rate_columns(flagged_df).selectExpr(
        "count(*) AS row_count", f"array({', '.join(stat_exprs)}) AS measures"
    )
    names, types = zip(*flows.dtypes, strict=True)
    return stats_df.select(
        "row_count", F.posexplode("measures").alias("i", "measure")
    ).select(
        F.get(F.lit(list(names)), "i").alias("column_name"),
        (F.col("i") + 1).alias("position"),
        F.get(F.lit(list(types)), "i").alias("data_type"),
        "row_count",
        "measure.*",
    )


def count_flows(df: DataFrame, *keys) -> DataFrame:
    """Group by ``keys`` and return each group's row count as ``flow_count``."""
    return df.groupBy(*keys).agg(F.count("*").alias("flow_count"))


def protocol_counts(flows: DataFrame) -> DataFrame:
    """Count flows per protocol number, including null and the invalid protocol 0."""
    name_col = protocol_name(F.col("protocol")).alias("protocol_name")
    return (
        count_flows(flows, "protocol")
        .select("protocol", name_col, "flow_count")
        .orderBy("protocol")
    )


def protocol_label_counts(flows: DataFrame) -> DataFrame:
    """Count ICMP, TCP and UDP flows per raw label, sorted by protocol and descending count."""
    known_protocols_df = flows.filter(F.col("protocol").isin(*PROTOCOL_NAMES))
    return (
        count_flows(
            known_protocols_df, F.col("protocol").alias("protocol_id"), "raw_label"
        )
        .select(protocol_name(F.col("protocol_id")).alias("protocol_name"), "*")
        .orderBy("protocol_id", F.desc("flow_count"))
    )


def day_counts(flows: DataFrame, path_column: str = "source_file") -> DataFrame:
    """Count flows per daily file, to reconcile a load with its inputs."""
    return count_flows(flows, day_from_path(F.col(path_column)).alias("day")).orderBy(
        "day"
    )


def label_category_counts(
    flows: DataFrame, taxonomy: Taxonomy = DEFAULT_TAXONOMY
) -> DataFrame:
    """Count valid flows per raw label and attack category."""
    counts_df = count_flows(filter_valid_flows(flows, taxonomy), "raw_label", TARGET)
    return counts_df.orderBy(TARGET, "raw_label")


def feature_quantiles(
    flows: DataFrame,
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
    accuracy: int = 2_000,
) -> DataFrame:
    """Estimate feature quantiles per class, with a relative rank error of at most ``1 / accuracy``.

    Each task shuffles one sketch per class and feature, so the majority class does not cause skew.
    """
    features = feature_columns(flows)
    probabilities_sql = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    quantile_exprs = (
        f"approx_percentile(double({quoted(name)}), array({probabilities_sql}), {accuracy})"
        for name in features
    )
    return (
        flows.groupBy(TARGET)
        .agg(
            F.count("*").alias("flow_count"),
            F.expr(f"array({', '.join(quantile_exprs)}) AS features"),
        )
        .select(
            TARGET,
            "flow_count",
            F.posexplode("features").alias("feature_no", "estimates"),
        )
        .select("*", F.posexplode("estimates").alias("percent_no", "estimate"))
        .select(
            TARGET,
            F.get(F.lit(features), "feature_no").alias("feature"),
            F.get(F.lit(list(percentiles)), "percent_no").alias("pct"),
            "flow_count",
            "estimate",
        )
    )
