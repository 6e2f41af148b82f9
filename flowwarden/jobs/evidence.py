"""Extract the packets that triggered alerts from their captures, for analyst review."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowwarden.models.scoring import Classifier, predict
from flowwarden.operators import captures
from flowwarden.operators.detections import filter_attacks
from flowwarden.operators.flows import assemble_flows, compute_flow_features
from flowwarden.operators.joins import broadcast_if_small, skew_aware_join
from flowwarden.session import preferring
from flowwarden.sources.drop_folders import read_captures
from flowwarden.sources.storage import stored
from flowwarden.sources.whole_files import (
    ARROW_BATCH_CONF,
    make_safe_stem,
    with_content,
    write_and_list,
)


def export_evidence(
    spark: SparkSession, source: DataFrame | str, model: Classifier, output_dir: str
) -> DataFrame:
    """Write one capture file per processed capture and attack class detected in it.

    ``source`` is a DataFrame of deliveries or a directory of captures. Each evidence file has the
    source capture's header followed by the records of all flows predicted as that class, unchanged
    and in order. Returns each file's ``source_file``, ``predicted_class``, ``flow_count`` and
    ``evidence_file``, plus its ``packet_count``, ``byte_count`` and ``content_md5`` as read back.
    """
    deliveries = read_captures(spark, source) if isinstance(source, str) else source
    with preferring(spark, ARROW_BATCH_CONF):
        written_files = with_content(
            write_and_list(
                _extract_attack_captures(
                    _filter_processed_deliveries(deliveries), model
                ),
                output_dir,
            )
        )
    return written_files.select(
        "source_file",
        "predicted_class",
        "flow_count",
        captures.inspect_capture_content(F.col("content"))["packet_count"].alias(
            "packet_count"
        ),
        "byte_count",
        F.md5("content").alias("content_md5"),
        F.col("file_path").alias("evidence_file"),
    )


def _extract_attack_captures(deliveries: DataFrame, model: Classifier) -> DataFrame:
    # No need to split hot keys: no connection exceeds its capture, which must fit in one task anyway.
    flow_packets = stored(
        assemble_flows(captures.decode_headers(deliveries), split_hot=False), "placed"
    )
    scored = predict(model, compute_flow_features(flow_packets))
    attacks = filter_attacks(
        scored.withColumnRenamed("predicted_category", "predicted_class")
    )
    join_keys = ["source_file", "first_packet_no"]
    file_label = F.concat_ws("-", "predicted_class", captures.stem("source_file"))
    attack_packets = (
        skew_aware_join(
            flow_packets, attacks.select(*join_keys, "predicted_class"), join_keys
        )
        .groupBy("source_file", "predicted_class")
        .agg(
            F.count_if(F.col("position") == 1).alias("flow_count"),
            F.sort_array(F.collect_list("packet_no")).alias("packet_nos"),
        )
        .withColumn(
            "file_path",
            F.concat(
                make_safe_stem(file_label, "source_file"),
                F.lit(captures.CAPTURE_SUFFIX),
            ),
        )
    )
    contents = deliveries.select(F.col("file_path").alias("source_file"), "content")
    evidence = contents.join(
        attack_packets.hint("shuffle_hash"), "source_file"
    ).withColumn(
        "content",
        captures.extract_capture_records(F.col("content"), F.col("packet_nos")),
    )
    return evidence.drop("packet_nos")


def _filter_processed_deliveries(deliveries: DataFrame) -> DataFrame:
    inspected = captures.inspect_captures(
        deliveries.withColumnRenamed("capture_id", "delivery_id")
    )
    statuses = captures.assign_capture_status(stored(inspected, "inspected"))
    processed = statuses.filter(F.col("status") == captures.PROCESSED)
    processed = stored(processed.selectExpr("delivery_id AS capture_id"), "processed")
    return deliveries.join(
        broadcast_if_small(processed, processed.count()), "capture_id", "semi"
    )
