"""Batch and streaming analytics on the prediction log."""

from pyspark.sql import DataFrame, SparkSession

from flowwarden.jobs import archive
from flowwarden.operators import attack_graph, detections
from flowwarden.sources.storage import make_unique_path
from flowwarden.sources.tables import read_table, stream_table
from flowwarden.streaming import incidents, summaries
from flowwarden.streaming.job import StreamJob


def _run_prediction_log_job(
    spark: SparkSession, data_dir: str, job_cls: type[StreamJob]
) -> DataFrame:
    job = job_cls(spark, make_unique_path(spark, job_cls.__name__))
    return job.catch_up(stream_table(spark, data_dir, "prediction_log"))


def stream_attack_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a separate log containing only attack predictions."""
    return _run_prediction_log_job(spark, data_dir, summaries.AttackLog)


def stream_prediction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running count of predictions per source file and class."""
    return _run_prediction_log_job(spark, data_dir, summaries.PredictionSummary)


def stream_attack_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running count of attacks per source file, attacker, target and class."""
    return _run_prediction_log_job(spark, data_dir, summaries.AttackSummary)


def stream_windowed_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count predictions per class in one-minute tumbling windows."""
    return _run_prediction_log_job(spark, data_dir, summaries.ClassTimeline)


def stream_target_attack_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count attacks and distinct attackers per target over a five-minute sliding window."""
    return _run_prediction_log_job(spark, data_dir, summaries.TargetAttackRates)


def stream_attacker_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain one up-to-date record per attacker IP address."""
    return _run_prediction_log_job(spark, data_dir, summaries.AttackerLedger)


def stream_attack_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize per-flow alerts into incidents by attacker, target and attack class."""
    return _run_prediction_log_job(spark, data_dir, incidents.IncidentTracker)


def stream_scan_then_attack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag attacks that follow a port scan of the same target within an hour."""
    return _run_prediction_log_job(spark, data_dir, incidents.ScanFollowUps)


def top_attackers_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most active source IPs for each attack class."""
    return detections.top_attackers(read_table(spark, data_dir, "prediction_log"))


def approx_source_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct hosts and services contacted by each source IP."""
    return detections.estimate_source_fanout(
        read_table(spark, data_dir, "prediction_log")
    )


def attack_campaign_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group attackers and targets into campaigns, the connected components of the attack graph."""
    return attack_graph.find_attack_campaigns(
        read_table(spark, data_dir, "prediction_log")
    )


def attack_chain_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find which internal hosts an external attacker could reach by chaining attacks, and when."""
    return attack_graph.find_reachable_hosts(
        read_table(spark, data_dir, "prediction_log")
    )


def compact_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the prediction log into a date-partitioned archive and read it back."""
    predictions_df = read_table(spark, data_dir, "prediction_log")
    return archive.compact_prediction_log(
        predictions_df, make_unique_path(spark, "log-archive")
    )
