"""Correlate alerts over time: merge bursts into incidents and find attacks that follow a scan."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowwarden.functions.times import MICROSECOND, micros_between, period_index
from flowwarden.operators.detections import filter_attacks_with_known_hosts
from flowwarden.operators.joins import skew_aware_join
from flowwarden.operators.ordered import OrderedGroups, max_preceding, sum_preceding
from flowwarden.schema import PORTSCAN

HOST_PAIR = ("src_ip", "dst_ip")
ATTACK_KEYS = (*HOST_PAIR, "predicted_class")
INCIDENT_GAP = timedelta(seconds=120)
SCAN_HORIZON = timedelta(hours=1)


def aggregate_alert_bursts(
    predictions: DataFrame, gap: timedelta = INCIDENT_GAP
) -> DataFrame:
    """Aggregate alerts per attack, port and tumbling window of length ``gap``.

    No gap within such a window is long enough to end an incident, so map-side aggregation can
    reduce a flood of alerts to a few rows.
    """
    period = period_index(F.col("processed_at"), gap).alias("period")
    bursts = filter_attacks_with_known_hosts(predictions).groupBy(
        *ATTACK_KEYS, "dst_port", period
    )
    return bursts.agg(
        F.min("processed_at").alias("started_at"),
        F.max("processed_at").alias("ended_at"),
        F.count("*").alias("flow_count"),
        F.max("confidence").alias("max_confidence"),
    ).drop("period")


def incidents_to_bursts(incidents: DataFrame) -> DataFrame:
    """Explode incidents into one burst per port, so that they can be merged with new alerts."""
    return (
        incidents.select("*", F.posexplode_outer("ports").alias("port_no", "dst_port"))
        .withColumn("flow_count", F.expr("if(port_no > 0, 0, flow_count)"))
        .drop("ports", "port_count", "port_no")
    )


def merge_bursts(bursts: DataFrame, gap: timedelta = INCIDENT_GAP) -> DataFrame:
    """Merge the bursts of each attack that are at most ``gap`` apart into incidents."""
    groups = OrderedGroups.of(
        bursts, ATTACK_KEYS, ["started_at", "dst_port"]
    ).look_back(quiet_since=max_preceding(F.col("ended_at")))
    idle_micros = micros_between(F.col("quiet_since"), F.col("started_at"))
    new_incident_flag = F.when(idle_micros <= gap // MICROSECOND, 0).otherwise(1)
    numbered = groups.look_back(opened=sum_preceding(new_incident_flag)).rows
    return (
        numbered.groupBy(
            *ATTACK_KEYS, (F.col("opened") + new_incident_flag).alias("incident_no")
        )
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("flow_count").alias("flow_count"),
            F.max("max_confidence").alias("max_confidence"),
            # Ports are 16-bit, so the set stays small regardless of the number of alerts.
            F.collect_set("dst_port").alias("ports"),
        )
        .withColumn("port_count", F.size("ports").cast("bigint"))
        .drop("incident_no")
    )


def count_alerts_by_time(
    predictions: DataFrame, horizon: timedelta = SCAN_HORIZON
) -> DataFrame:
    """Count alerts per attack and timestamp, and add the ``horizon``-long ``period`` of each."""
    grouped = filter_attacks_with_known_hosts(predictions).groupBy(
        *ATTACK_KEYS, "processed_at"
    )
    period = period_index(F.col("processed_at"), horizon)
    return grouped.agg(F.count("*").alias("flow_count")).withColumn("period", period)


def scan_follow_ups(
    alert_counts: DataFrame, horizon: timedelta = SCAN_HORIZON
) -> DataFrame:
    """Aggregate, per attack and period, the alerts at most ``horizon`` after a scan of the target.

    Avoids a pairwise join of alerts and scans: an alert follows a scan if and only if its period's
    first scan is not later than it, or the previous period's last scan is within the horizon.
    """
    alert_time = F.col("processed_at")
    horizon_micros = horizon // MICROSECOND
    join_keys = [*HOST_PAIR, "period"]
    # A scan can match alerts in its own period and in the next one.
    scans = alert_counts.filter(F.col("predicted_class") == PORTSCAN).select(
        *HOST_PAIR,
        alert_time.alias("scanned_at"),
        F.posexplode(F.array("period", F.col("period") + 1)).alias("age", "period"),
    )
    scan_bounds = scans.groupBy(*join_keys).agg(
        F.min(F.when(F.col("age") == 0, F.col("scanned_at"))).alias("first_inside"),
        F.max(F.when(F.col("age") == 1, F.col("scanned_at"))).alias("last_before"),
    )
    follows_scan = (F.col("first_inside") <= alert_time) | (
        micros_between(F.col("last_before"), alert_time) <= horizon_micros
    )
    follow_ups = (
        skew_aware_join(
            alert_counts.filter(F.col("predicted_class") != PORTSCAN),
            scan_bounds,
            join_keys,
        )
        .filter(follows_scan)
        .groupBy(*ATTACK_KEYS, "period")
        .agg(
            F.sum("flow_count").alias("attack_count"),
            F.min(alert_time).alias("first_attack_at"),
            F.max(alert_time).alias("last_attack_at"),
        )
    )
    # The earliest matching scan matches the first attack. Join fan-out is one row per class.
    lead_micros = micros_between(F.col("scanned_at"), F.col("first_attack_at"))
    return (
        skew_aware_join(scans, follow_ups, join_keys)
        .filter(lead_micros.between(0, horizon_micros))
        .groupBy(*follow_ups.columns)
        .agg(F.min("scanned_at").alias("first_scan_at"))
    )


def sum_follow_ups(follow_ups: DataFrame) -> DataFrame:
    """Roll up the output of `scan_follow_ups` across all periods."""
    return follow_ups.groupBy(*ATTACK_KEYS).agg(
        F.sum("attack_count").alias("attack_count"),
        F.min("first_attack_at").alias("first_attack_at"),
        F.max("last_attack_at").alias("last_attack_at"),
        F.min("first_scan_at").alias("first_scan_at"),
    )
