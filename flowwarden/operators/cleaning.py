"""Clean raw labelled flows for model training. Cleaning never requires a shuffle."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowwarden.functions.classes import attack_category
from flowwarden.functions.numbers import all_finite, is_infinite, number_text
from flowwarden.functions.text import quoted
from flowwarden.operators.once import with_columns_once
from flowwarden.schema import DEFAULT_TAXONOMY, LEAKAGE_COLUMNS, RATES, TARGET, Taxonomy


def _is_confirmed() -> Column:
    return F.col("attempted_category") == -1


def _has_valid_endpoints() -> Column:
    return F.expr("src_port != 0 AND dst_port != 0 AND protocol != 0")


def _has_known_label(taxonomy: Taxonomy) -> Column:
    return F.col("raw_label").isin(*taxonomy)


def _any_infinite(columns: Iterable[str]) -> Column:
    return reduce(operator.or_, (is_infinite(F.col(quoted(name))) for name in columns))


def build_cleaning_rules(taxonomy: Taxonomy = DEFAULT_TAXONOMY) -> dict[str, Column]:
    """Return the predicates a flow must pass, by rule name and in order. Null counts as failure."""
    return {
        "attempted": _is_confirmed(),
        "zero_endpoints": _has_valid_endpoints(),
        "other_category": _has_known_label(taxonomy),
        "infinite_rates": ~_any_infinite(RATES),
    }


def _first_failed_rule(rules: dict[str, Column]) -> Column:
    """Return the name of the first rule a flow fails, or null if it passes them all."""
    return F.coalesce(
        *(F.when(~rule.eqNullSafe(True), name) for name, rule in rules.items())
    )


def build_rate_casts(
    flows: DataFrame, columns: Sequence[str] = RATES
) -> dict[str, Column]:
    """Build casts to double for string rate columns, skipping missing and numeric ones."""
    string_columns = [
        name for name, dtype in flows.dtypes if name in columns and dtype == "string"
    ]
    return {name: number_text(F.col(quoted(name))) for name in string_columns}


def cast_rate_columns(flows: DataFrame, columns: Sequence[str] = RATES) -> DataFrame:
    """Cast string rate columns to double."""
    return with_columns_once(flows, build_rate_casts(flows, columns))


def find_infinite_rates(flows: DataFrame, columns: Sequence[str] = RATES) -> DataFrame:
    """Return flows with an infinite rate, caused by the flow meter dividing by a zero duration."""
    return cast_rate_columns(flows, columns).filter(_any_infinite(columns))


def drop_attempted(flows: DataFrame) -> DataFrame:
    """Keep benign flows and confirmed attacks. Attempted attacks can resemble either class."""
    return flows.filter(_is_confirmed())


def drop_zero_endpoints(flows: DataFrame) -> DataFrame:
    """Keep flows whose ports and protocol are non-null and non-zero."""
    return flows.filter(_has_valid_endpoints())


def drop_other_category(
    flows: DataFrame, taxonomy: Taxonomy = DEFAULT_TAXONOMY
) -> DataFrame:
    """Keep flows whose label is in the taxonomy. The filter is pushed down to the scan."""
    return flows.filter(_has_known_label(taxonomy))


def drop_infinite_rates(flows: DataFrame, columns: Sequence[str] = RATES) -> DataFrame:
    """Keep flows whose rates are neither infinite nor null. NaN rates are kept."""
    return cast_rate_columns(flows, columns).filter(~_any_infinite(columns))


def drop_non_finite(
    flows: DataFrame, features: Sequence[str] | None = None
) -> DataFrame:
    """Keep flows whose features are all finite, as required for training."""
    return flows.filter(all_finite(features or feature_columns(flows)))


def drop_leakage_columns(flows: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Drop the columns that identify or label a flow, except those in ``keep``."""
    return flows.drop(*(set(LEAKAGE_COLUMNS) - set(keep)))


def with_attack_category(
    flows: DataFrame, taxonomy: Taxonomy = DEFAULT_TAXONOMY
) -> DataFrame:
    """Add the attack category for each flow's raw label."""
    return flows.withColumn(TARGET, attack_category(F.col("raw_label"), taxonomy))


def feature_columns(
    flows: DataFrame, target: str = TARGET, exclude: Iterable[str] = LEAKAGE_COLUMNS
) -> list[str]:
    """Return all columns except the target and ``exclude``, in feature vector order."""
    non_features = {target, *exclude}
    return [name for name in flows.columns if name not in non_features]


def filter_valid_flows(
    flows: DataFrame, taxonomy: Taxonomy = DEFAULT_TAXONOMY
) -> DataFrame:
    """Keep confirmed flows with valid endpoints and a known label, adding the attack category."""
    return (
        flows.transform(drop_attempted)
        .transform(drop_zero_endpoints)
        .transform(drop_other_category, taxonomy)
        .transform(with_attack_category, taxonomy)
    )


def clean_flows(
    flows: DataFrame, taxonomy: Taxonomy = DEFAULT_TAXONOMY, keep: Iterable[str] = ()
) -> DataFrame:
    """Build the training table: the features and category of each flow that passes all rules."""
    return drop_leakage_columns(
        drop_infinite_rates(filter_valid_flows(flows, taxonomy)), keep
    )


def usable_flows(
    flows: DataFrame,
    taxonomy: Taxonomy = DEFAULT_TAXONOMY,
    keep: Iterable[str] = ("id",),
) -> DataFrame:
    """Return the cleaned flows whose features are all finite."""
    return drop_non_finite(clean_flows(flows, taxonomy, keep))


def find_excluded_flows(
    flows: DataFrame, taxonomy: Taxonomy = DEFAULT_TAXONOMY
) -> DataFrame:
    """Return the flows that `usable_flows` drops, with the first failed rule as ``reason``."""
    rules = build_cleaning_rules(taxonomy) | {
        "non_finite_feature": all_finite(feature_columns(flows))
    }
    checked = cast_rate_columns(flows).withColumn("reason", _first_failed_rule(rules))
    return checked.filter(F.col("reason").isNotNull())


def cleaning_funnel(
    flows: DataFrame, taxonomy: Taxonomy = DEFAULT_TAXONOMY
) -> DataFrame:
    """Count the input, removed and kept rows for each cleaning rule in a single scan."""
    rules = build_cleaning_rules(taxonomy)
    counts = (
        cast_rate_columns(flows)
        .select(_first_failed_rule(rules).alias("failed"))
        .agg(
            F.count("*").alias("total"),
            *(F.count_if(F.col("failed") == name).alias(name) for name in rules),
        )
    )
    steps, rows_in = [], F.col("total")
    for step_no, name in enumerate(rules, start=1):
        rows_kept = rows_in - F.col(name)
        steps.append(
            F.struct(
                F.lit(step_no).alias("step_no"),
                F.lit(name).alias("step_name"),
                rows_in.alias("rows_in"),
                F.col(name).alias("rows_removed"),
                rows_kept.alias("rows_kept"),
            )
        )
        rows_in = rows_kept
    return counts.select(F.inline(F.array(*steps)))
