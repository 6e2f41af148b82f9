"""Row-by-row Python reference implementations of logic that cannot be expressed in SQL."""

import socket
import statistics
import struct
from collections import defaultdict
from datetime import UTC, datetime, timedelta
from itertools import pairwise

from flowwarden.schema import TCP_FLAGS

MICROSECOND = timedelta(microseconds=1)


def parse_capture_records(content: bytes) -> list[dict | None] | None:
    """Parse a capture into one packet (or None) per record. Return None if it is invalid."""
    for byte_order in "<>":
        if len(content) >= 24:
            magic, link_type = struct.unpack(byte_order + "I16xI", content[:24])
            if magic in (0xA1B2C3D4, 0xA1B23C4D) and link_type == 1:
                break
    else:
        return None
    records, remaining = [], memoryview(content)[24:]
    while remaining:
        if len(remaining) < 16:
            return None
        seconds, fraction, length, _ = struct.unpack(
            byte_order + "IIII", remaining[:16]
        )
        data = bytes(remaining[16 : 16 + length])
        remaining = remaining[16 + length :]
        if len(data) < length:
            return None
        micros = fraction // 1000 if magic == 0xA1B23C4D else fraction
        timestamp = datetime.fromtimestamp(seconds, UTC) + micros * MICROSECOND
        fields = _parse_frame(data)
        records.append(
            fields and {"packet_no": len(records) + 1, "ts": timestamp, **fields}
        )
    return records


def _parse_frame(data: bytes) -> dict | None:
    ip = data[14:]
    if data[12:14] != b"\x08\x00" or len(ip) < 20:
        return None
    version_ihl, total_len, fragment, protocol, src, dst = struct.unpack(
        ">BxH2xHxB2x4s4s", ip[:20]
    )
    ip_header_len = version_ihl % 16 * 4
    transport = ip[ip_header_len:]
    if (
        version_ihl >> 4 != 4
        or ip_header_len < 20
        or fragment % 0x2000
        or protocol not in (1, 6, 17)
    ):
        return None
    if len(transport) < (20 if protocol == 6 else 8):
        return None
    ports = (0, 0) if protocol == 1 else struct.unpack(">HH", transport[:4])
    l4_header_len, flags = (
        ((transport[12] >> 4) * 4, transport[13]) if protocol == 6 else (8, 0)
    )
    return {
        "src_ip": socket.inet_ntoa(src),
        "src_port": ports[0],
        "dst_ip": socket.inet_ntoa(dst),
        "dst_port": ports[1],
        "protocol": protocol,
        "payload_len": max(total_len - ip_header_len - l4_header_len, 0),
        "tcp_flags": flags,
    }


def classify_captures(captures: list[dict]) -> list[tuple[dict, str, list]]:
    """Return each capture with its status and parsed records."""
    classified, processed_paths = [], set()
    for row in sorted(captures, key=lambda row: (row["arrived_at"], row["capture_id"])):
        path = row["file_path"]
        records = parse_capture_records(row["content"]) or []
        if "/" in path or not path.endswith(".pcap") or not row["content"]:
            status = "ignored"
        elif path in processed_paths:
            status = "duplicate"
        elif not any(records):
            status = "failed"
        else:
            status = "processed"
            processed_paths.add(path)
        classified.append((row, status, records))
    return classified


def compute_capture_flows(captures: list[dict]) -> list[dict]:
    """Compute the features of every flow in the processed captures."""
    return [
        {"source_file": path, **_compute_flow_features(packets)}
        for path, packets in _split_into_flows(captures)
    ]


def build_evidence_files(captures: list[dict], predict) -> list[tuple]:
    """Return the flow count, packet count and filtered pcap per processed capture and attack class."""
    attacks = defaultdict(list)
    for path, packets in _split_into_flows(captures):
        if (predicted := predict(_compute_flow_features(packets))) != "BENIGN":
            attacks[path, predicted].append({packet["packet_no"] for packet in packets})
    classified = classify_captures(captures)
    contents = {
        row["file_path"]: row["content"] for row, s, _ in classified if s == "processed"
    }
    files = []
    for (path, predicted), flows in attacks.items():
        pcap = contents[path]
        attack_packet_nos = set().union(*flows)
        evidence, start, packet_no = pcap[:24], 24, 1
        while start < len(pcap):
            length = int.from_bytes(
                pcap[start + 8 :][:4], "big" if pcap[0] == 0xA1 else "little"
            )
            evidence += pcap[start : start + 16 + length] * (
                packet_no in attack_packet_nos
            )
            start = start + 16 + length
            packet_no = packet_no + 1
        files.append((path, predicted, len(flows), len(attack_packet_nos), evidence))
    return files


def _split_into_flows(captures: list[dict]) -> list[tuple[str, list[dict]]]:
    connections = defaultdict(list)
    for row, status, records in classify_captures(captures):
        for p in filter(None, records if status == "processed" else []):
            endpoints = frozenset(
                [(p["src_ip"], p["src_port"]), (p["dst_ip"], p["dst_port"])]
            )
            connections[row["file_path"], p["protocol"], endpoints].append(p)
    flows = []
    for (path, _, _), packets in connections.items():
        previous = None
        for p in sorted(packets, key=lambda p: (p["ts"], p["packet_no"])):
            timed_out = previous and p["ts"] - previous["ts"] > timedelta(seconds=120)
            if (
                previous is None
                or timed_out
                or previous["tcp_flags"] & TCP_FLAGS["rst"]
            ):
                flows.append((path, []))
            flows[-1][1].append(p)
            previous = p
    return flows


def _compute_flow_features(packets: list[dict]) -> dict:
    def summarize(prefix: str, values: list[int]) -> dict:
        return {
            f"{prefix}_min": min(values, default=0),
            f"{prefix}_max": max(values, default=0),
            f"{prefix}_mean": statistics.fmean(values or [0]),
            f"{prefix}_std": statistics.stdev(values) if len(values) > 1 else 0.0,
        }

    first = packets[0]
    lengths = [p["payload_len"] for p in packets]
    sender = (first["src_ip"], first["src_port"])
    fwd_lengths = [
        p["payload_len"] for p in packets if (p["src_ip"], p["src_port"]) == sender
    ]
    iat_micros = [(b["ts"] - a["ts"]) // MICROSECOND for a, b in pairwise(packets)]
    seconds = sum(iat_micros) / 1e6
    return {
        "first_packet_no": first["packet_no"],
        **{
            k: first[k]
            for k in ("src_ip", "src_port", "dst_ip", "dst_port", "protocol", "ts")
        },
        "flow_duration": sum(iat_micros),
        "fwd_packets": len(fwd_lengths),
        "bwd_packets": len(packets) - len(fwd_lengths),
        "fwd_bytes": sum(fwd_lengths),
        "bwd_bytes": sum(lengths) - sum(fwd_lengths),
        **summarize("packet_length", lengths),
        "flow_bytes_s": sum(lengths) / seconds if seconds else None,
        "flow_packets_s": len(packets) / seconds if seconds else None,
        **summarize("flow_iat", iat_micros),
        **{
            f"{flag}_flag_count": sum(bool(p["tcp_flags"] & bit) for p in packets)
            for flag, bit in TCP_FLAGS.items()
        },
        "total_tcp_flow_time": sum(iat_micros) if first["protocol"] == 6 else 0,
    }


def forest_class(bundle: dict, trees: list[dict], flow: dict) -> str:
    """Predict the class with the highest summed leaf probability, breaking ties by lowest index."""
    features = [flow[name] for name in bundle["feature_names"]]
    leaf_probs = []
    for tree in trees:
        node = tree["nodes"][0]
        while node["feature_index"] >= 0:
            value = features[node["feature_index"]]
            go_left = value is not None and value <= node["threshold"]
            node = tree["nodes"][node["left_child" if go_left else "right_child"]]
        leaf_probs.append(node["class_shares"])
    class_scores = [sum(probs) for probs in zip(*leaf_probs, strict=True)]
    return bundle["label_names"][class_scores.index(max(class_scores))]
