"""Plans for decoding packet captures and aggregating packets into flows."""

from pyspark.sql import DataFrame, SparkSession

from flowwarden.jobs.capture_audit import audit_captures
from flowwarden.operators import captures, flows
from flowwarden.sources.storage import make_unique_path
from flowwarden.sources.tables import read_table, stream_deliveries, stream_table
from flowwarden.streaming.intake import CaptureMeter
from flowwarden.streaming.packets import HeavyHitterDestinations, SensorFlowAssembler


def decode_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the header fields of every IPv4 TCP, UDP and ICMP packet in the captures."""
    return captures.decode_packets(read_table(spark, data_dir, "captures"))


def capture_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the processing status of each delivered capture and quarantine the failed ones."""
    status_df = audit_captures(
        read_table(spark, data_dir, "captures"),
        make_unique_path(spark, "capture-quarantine"),
    )
    return status_df.select(
        "capture_id", "file_path", "status", "packet_count", "skipped_count"
    )


def assign_packets_to_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each packet to a flow within its capture, with its position and direction."""
    assigned_df = flows.assemble_flows(read_table(spark, data_dir, "packets"))
    return assigned_df.select(
        "source_file", "packet_no", "first_packet_no", "position", "is_forward"
    )


def packet_flow_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-flow duration, volume, packet size, inter-arrival, rate and flag features."""
    return flows.meter_flows(read_table(spark, data_dir, "packets"))


def tcp_handshake_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count TCP handshake outcomes per host pair as packet-level evidence of scans and floods."""
    return flows.summarize_handshakes(read_table(spark, data_dir, "packets"))


def meter_capture_inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the capture stream to flow CSV files and read them back."""
    meter = CaptureMeter(
        spark, make_unique_path(spark, "meter"), make_unique_path(spark, "inbox")
    )
    return meter.catch_up(stream_deliveries(spark, data_dir, "captures")).drop(
        "flow_id"
    )


def stream_flows_across_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble flows per sensor across capture boundaries so slow attacks are not split."""
    job = SensorFlowAssembler(spark, make_unique_path(spark, "sensor-flows"))
    return job.catch_up(stream_table(spark, data_dir, "packets"))


def stream_heavy_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find destination IPs that receive at least 1% of all packets (likely flood targets)."""
    job = HeavyHitterDestinations(spark, make_unique_path(spark, "heavy-destinations"))
    return job.catch_up(stream_table(spark, data_dir, "packets").select("dst_ip"))
