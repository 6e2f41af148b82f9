"""Audit a batch of packet captures and quarantine the failed ones."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowwarden.operators.captures import assign_capture_status, inspect_captures
from flowwarden.operators.deliveries import FAILED
from flowwarden.operators.joins import broadcast_if_small
from flowwarden.sources.storage import materialize

log = logging.getLogger(__name__)


def audit_captures(captures: DataFrame, quarantine_path: str) -> DataFrame:
    """Return each capture's status, and write failed captures and their errors to a new table."""
    inspected = inspect_captures(
        captures.withColumnRenamed("capture_id", "delivery_id")
    )
    statuses = assign_capture_status(materialize(inspected)).withColumnRenamed(
        "delivery_id", "capture_id"
    )
    errors = statuses.filter(F.col("status") == FAILED).select("capture_id", "error")
    failed = captures.join(broadcast_if_small(errors, errors.count()), "capture_id")
    failed.write.parquet(quarantine_path)
    log.info("Failed captures are in %s", quarantine_path)
    return statuses
