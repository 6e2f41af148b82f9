"""Column names and schemas shared across the pipeline."""

from collections.abc import Mapping

# Columns of a labelled day file, in file order, as (column name, CSV header, data type).
# The two rate columns are strings because flow meters represent infinity in several ways.
FLOW_COLUMNS = (
    ("id", "id", "bigint"),
    ("flow_id", "Flow ID", "string"),
    ("src_ip", "Src IP", "string"),
    ("src_port", "Src Port", "int"),
    ("dst_ip", "Dst IP", "string"),
    ("dst_port", "Dst Port", "int"),
    ("protocol", "Protocol", "int"),
    ("ts", "Timestamp", "timestamp"),
    ("flow_duration", "Flow Duration", "bigint"),
    ("fwd_packets", "Fwd Packets", "int"),
    ("bwd_packets", "Bwd Packets", "int"),
    ("fwd_bytes", "Fwd Bytes", "bigint"),
    ("bwd_bytes", "Bwd Bytes", "bigint"),
    ("packet_length_min", "Packet Length Min", "int"),
    ("packet_length_max", "Packet Length Max", "int"),
    ("packet_length_mean", "Packet Length Mean", "double"),
    ("packet_length_std", "Packet Length Std", "double"),
    ("flow_bytes_s", "Flow Bytes/s", "string"),
    ("flow_packets_s", "Flow Packets/s", "string"),
    ("flow_iat_min", "Flow IAT Min", "bigint"),
    ("flow_iat_max", "Flow IAT Max", "bigint"),
    ("flow_iat_mean", "Flow IAT Mean", "double"),
    ("flow_iat_std", "Flow IAT Std", "double"),
    ("fin_flag_count", "FIN Flag Count", "int"),
    ("syn_flag_count", "SYN Flag Count", "int"),
    ("rst_flag_count", "RST Flag Count", "int"),
    ("psh_flag_count", "PSH Flag Count", "int"),
    ("ack_flag_count", "ACK Flag Count", "int"),
    ("urg_flag_count", "URG Flag Count", "int"),
    ("total_tcp_flow_time", "Total TCP Flow Time", "bigint"),
    ("raw_label", "Label", "string"),
    ("attempted_category", "Attempted Category", "int"),
)
HEADERS = {name: header for name, header, _ in FLOW_COLUMNS}

# Header aliases that live flow meters use instead of the day file headers.
LIVE_HEADERS = {"total_tcp_flow_time": "Total Connection Flow Time"}

# Identifier, time and label columns, excluded from the features to prevent data leakage.
# A model trained on them would memorize the dataset instead of learning traffic behaviour.
LEAKAGE_COLUMNS = (
    "id",
    "flow_id",
    "src_ip",
    "dst_ip",
    "src_port",
    "dst_port",
    "ts",
    "raw_label",
    "attempted_category",
    "source_file",
    "file_name",
    "day",
)

FIVE_TUPLE = ("src_ip", "src_port", "dst_ip", "dst_port", "protocol")
RATES = ("flow_bytes_s", "flow_packets_s")
FEATURES = tuple(name for name in HEADERS if name not in LEAKAGE_COLUMNS)
STATISTICS = tuple(name for name in FEATURES if name != "protocol")
TARGET = "attack_category"

BENIGN = "BENIGN"
PORTSCAN = "PORTSCAN"
OTHER = "OTHER"
UNKNOWN = "UNKNOWN"

Taxonomy = Mapping[str, str]

# Maps each raw label used for training to its attack family.
DEFAULT_TAXONOMY: Taxonomy = {
    "BENIGN": "BENIGN",
    "FTP-Patator": "BRUTE_FORCE",
    "SSH-Patator": "BRUTE_FORCE",
    "DoS Hulk": "DOS_FLOODING",
    "DoS GoldenEye": "DOS_FLOODING",
    "DoS Slowloris": "DOS_SLOW_HTTP",
    "DoS Slowhttptest": "DOS_SLOW_HTTP",
    "DDoS": "DDOS",
    "Portscan": "PORTSCAN",
    "Infiltration - Portscan": "PORTSCAN",
}

# IANA protocol numbers and TCP flag bitmasks.
ICMP, TCP, UDP = 1, 6, 17
PROTOCOL_NAMES = {ICMP: "ICMP", TCP: "TCP", UDP: "UDP"}
TCP_FLAGS = {"fin": 1, "syn": 2, "rst": 4, "psh": 8, "ack": 16, "urg": 32}

DAY_FILE_SCHEMA = ", ".join(f"{name} {dtype}" for name, _, dtype in FLOW_COLUMNS)
MESSAGE_SCHEMA = "msg_offset bigint, sent_at timestamp, payload binary"
PACKET_SCHEMA = (
    "source_file string, packet_no bigint, sensor string, ts timestamp, src_ip string, "
    "src_port int, dst_ip string, dst_port int, protocol int, payload_len int, tcp_flags int"
)
PREDICTION_SCHEMA = (
    "source_file string, src_ip string, dst_ip string, src_port int, dst_port int, "
    "protocol int, predicted_class string, confidence double, processed_at timestamp"
)

_HEADER_TO_COLUMN = {header: name for name, header in HEADERS.items()}


def column_name(header: str) -> str:
    """Return the canonical column name for a CSV header.

    A statistic not listed in ``FLOW_COLUMNS`` keeps its trimmed header as its name, so a model
    trained on it can look it up by the same key in live messages.
    """
    trimmed = header.strip()
    return _HEADER_TO_COLUMN.get(trimmed, trimmed)


def get_header(name: str) -> str:
    """Return the CSV header that day files use for a column."""
    return HEADERS.get(name, name)


def get_live_headers(name: str) -> tuple[str, ...]:
    """Return the keys that live data may use for a column, in order of preference."""
    if name in LIVE_HEADERS:
        return LIVE_HEADERS[name], get_header(name)
    return (get_header(name),)
