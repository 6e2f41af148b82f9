"""Aggregations over the prediction log. All except `top_attackers` also support streaming."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowwarden.functions.times import MICROSECOND
from flowwarden.operators.profiling import count_flows
from flowwarden.operators.ranking import top_rows
from flowwarden.schema import BENIGN


def is_attack(benign_label: str = BENIGN) -> Column:
    """Check whether the predicted class is not benign, regardless of confidence."""
    return F.col("predicted_class") != benign_label


def filter_attacks(predictions: DataFrame, benign_label: str = BENIGN) -> DataFrame:
    """Keep the predictions that are not benign."""
    return predictions.filter(is_attack(benign_label))


def filter_attacks_with_known_hosts(predictions: DataFrame) -> DataFrame:
    """Keep the attacks with non-null source and destination IPs."""
    return filter_attacks(predictions).filter(
        "src_ip IS NOT NULL AND dst_ip IS NOT NULL"
    )


def summarize_predictions(predictions: DataFrame) -> DataFrame:
    """Count predictions per source file and class."""
    return count_flows(predictions, "source_file", "predicted_class")


def attack_summary(predictions: DataFrame) -> DataFrame:
    """Count attacks per source file, attacker, target and class."""
    attacks = filter_attacks(predictions)
    return count_flows(attacks, "source_file", "src_ip", "dst_ip", "predicted_class")


def class_timeline(
    predictions: DataFrame, window: timedelta = timedelta(minutes=1)
) -> DataFrame:
    """Aggregate counts and confidence per class and tumbling window of ``processed_at``."""
    time_window = F.window("processed_at", f"{window // MICROSECOND} microseconds")
    return (
        predictions.groupBy(time_window, "predicted_class")
        .agg(
            F.count("*").alias("flow_count"),
            F.avg("confidence").alias("mean_confidence"),
            F.min("confidence").alias("min_confidence"),
        )
        .select(F.col("window.start").alias("window_start"), "*")
        .drop("window")
    )


def top_attackers(predictions: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` sources per attack class, with their share of that class's flows."""
    attacks = filter_attacks(predictions).filter(F.col("src_ip").isNotNull())
    source_counts = attacks.groupBy("predicted_class", "src_ip").agg(
        F.count("*").alias("flow_count"),
        F.count_distinct("dst_ip").alias("target_count"),
    )
    class_totals = attacks.groupBy("predicted_class").agg(
        F.count("*").alias("class_flows")
    )
    top_sources = top_rows(
        source_counts, [F.desc("flow_count"), "src_ip"], k, per=["predicted_class"]
    )
    return top_sources.join(class_totals, "predicted_class").selectExpr(
        "predicted_class",
        "position",
        "src_ip",
        "flow_count",
        "target_count",
        "flow_count / class_flows AS share",
    )


def estimate_source_fanout(predictions: DataFrame, log2_buckets: int = 13) -> DataFrame:
    """Estimate the distinct hosts and services each source contacted, to help detect scanners.

    The HyperLogLog sketches are small and nearly exact for typical hosts, and stay within 8 KiB
    and about 1.2% standard error for a source that scans the whole network.
    """

    def approx_distinct(*columns: str) -> Column:
        return F.hll_sketch_estimate(
            F.hll_sketch_agg(F.xxhash64(*columns), log2_buckets)
        )

    return (
        predictions.dropna(subset=["src_ip", "dst_ip", "dst_port"])
        .groupBy("src_ip")
        .agg(
            F.count("*").alias("flow_count"),
            approx_distinct("dst_ip").alias("host_estimate"),
            approx_distinct("dst_ip", "dst_port").alias("service_estimate"),
        )
    )
