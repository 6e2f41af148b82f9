"""Builders for small test inputs. All addresses, captures and messages are synthetic."""

import json
import random
import socket
import struct
from collections.abc import Callable, Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flowwarden.schema import (
    DAY_FILE_SCHEMA,
    FEATURES,
    MESSAGE_SCHEMA,
    get_live_headers,
)
from flowwarden.sources.tables import stream_parquet
from flowwarden.streaming.job import StreamJob

LABELLED_SCHEMA = f"{DAY_FILE_SCHEMA}, source_file string"
FIN, SYN, RST, PSH, ACK = 1, 2, 4, 8, 16
CLIENT = ("10.0.0.1", 40000)
SERVER = ("10.0.0.2", 80)


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after midnight UTC on a fixed Monday."""
    return datetime(2025, 3, 10, tzinfo=UTC) + timedelta(seconds=seconds)


def make_arrow_table(rows: Iterable[dict | Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def table(
    spark: SparkSession, rows: Iterable[dict | Sequence], schema: str
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def read_stored_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def make_flow(id: int, **overrides) -> dict:
    """Build a labelled flow whose defaults pass every cleaning rule, then apply ``overrides``."""
    return {
        **dict.fromkeys(FEATURES, 1),
        "id": id,
        "flow_id": f"flow-{id}",
        "src_ip": CLIENT[0],
        "src_port": CLIENT[1],
        "dst_ip": SERVER[0],
        "dst_port": SERVER[1],
        "protocol": 6,
        "ts": at(id),
        "flow_bytes_s": "1.5",
        "flow_packets_s": "2.5",
        "raw_label": "BENIGN",
        "attempted_category": -1,
        "source_file": "/days/monday.csv",
        **overrides,
    }


def payload(without: Sequence[str] = (), **overrides) -> bytes:
    """Build a JSON payload with all features set to 1, apply ``overrides`` and omit ``without``."""
    values = {
        "source_file": "a.csv",
        "src_ip": CLIENT[0],
        **dict.fromkeys(FEATURES, 1),
        **overrides,
    }
    fields = {get_live_headers(k)[0]: v for k, v in values.items() if k not in without}
    return json.dumps(fields).encode()


def make_messages_df(
    spark: SparkSession, payloads: Sequence[bytes | None]
) -> DataFrame:
    return table(
        spark, [(i, at(i), body) for i, body in enumerate(payloads)], MESSAGE_SCHEMA
    )


def make_packet(
    number: int, seconds: float, flags: int = ACK, forward: bool = True, **overrides
) -> dict:
    source, target = (CLIENT, SERVER) if forward else (SERVER, CLIENT)
    return {
        "source_file": "a.pcap",
        "packet_no": number,
        "sensor": "tap",
        "ts": at(seconds),
        "src_ip": source[0],
        "src_port": source[1],
        "dst_ip": target[0],
        "dst_port": target[1],
        "protocol": 6,
        "payload_len": 10,
        "tcp_flags": flags,
        **overrides,
    }


def make_random_packets(count: int, seed: int, seconds: int = 3_000) -> list[dict]:
    """Generate packets with tied timestamps, resets and idle gaps, about half on one connection."""
    rng, packets = random.Random(seed), []
    for number in range(1, count + 1):
        time = rng.randrange(0, seconds, 30) + rng.choice([0, 0, 0.000001, 7.5])
        flags = rng.choice(
            [ACK] * 12 + [SYN, SYN, SYN | ACK, PSH | ACK, FIN | ACK, RST]
        )
        row = make_packet(
            number, time, flags, rng.random() < 0.5, payload_len=rng.randrange(1500)
        )
        row["source_file"] = f"{int(time + rng.choice([0, 0, 0, 60])) // 1000:03}.pcap"
        if rng.random() < 0.5:
            row.update(src_ip=rng.choice(["10.0.0.9", "10.0.0.10"]), dst_ip="10.0.0.9")
            row.update(src_port=rng.randrange(2), dst_port=rng.randrange(2))
        packets.append(row)
    return packets


def make_alert(
    seconds: float, src="100.64.0.1", dst="10.0.0.2", kind="DDOS", **overrides
) -> dict:
    return {
        "source_file": "a.csv",
        "src_ip": src,
        "dst_ip": dst,
        "src_port": 40000,
        "dst_port": 80,
        "protocol": 6,
        "predicted_class": kind,
        "confidence": 0.9,
        "processed_at": at(seconds),
        **overrides,
    }


def make_random_alerts(count: int, seed: int) -> list[dict]:
    """Generate predictions with nulls and duplicates, often exactly a session gap or hour apart."""
    rng = random.Random(seed)
    alerts = [
        make_alert(
            rng.randrange(0, 6 * 3600, 1200)
            + rng.choice([0, 60, 120, 240, 240.000001, 360]),
            rng.choice(["100.64.0.1"] * 4 + ["10.0.0.2", "10.0.0.3", None]),
            rng.choice(["10.0.0.2"] * 4 + ["10.0.0.3", None]),
            rng.choice(["BENIGN", "DDOS", "DDOS", "DDOS", "BRUTE_FORCE", "PORTSCAN"]),
            source_file=rng.choice(["a.csv", "A.csv", None]),
            dst_port=rng.choice([22, 80, 443, None]),
            confidence=rng.choice([0.5, 0.75, 1.0]),
        )
        for _ in range(count)
    ]
    return alerts + alerts[: count // 10]


def frame(
    source=CLIENT,
    target=SERVER,
    protocol: int = 6,
    flags: int = ACK,
    payload_len: int = 10,
    ip_options: int = 0,
    tcp_options: int = 0,
    fragment: int = 0,
    ether_type: int = 0x0800,
) -> bytes:
    """Build the headers of an Ethernet frame. The payload is omitted, as it is in a capture."""
    ports = struct.pack(">HH", source[1], target[1])
    if protocol == 6:
        offset_and_flags = bytes([(20 + tcp_options) // 4 << 4, flags])
        transport = ports + bytes(8) + offset_and_flags + bytes(6 + tcp_options)
    else:
        transport = ports + bytes(4)
    total_len = 20 + ip_options + len(transport) + payload_len
    ip = struct.pack(
        ">BBHHHBBH", 0x45 + ip_options // 4, 0, total_len, 0, fragment, 64, protocol, 0
    )
    addresses = socket.inet_aton(source[0]) + socket.inet_aton(target[0])
    ethernet = bytes(12) + struct.pack(">H", ether_type)
    return ethernet + ip + addresses + bytes(ip_options) + transport


def make_pcap(
    frames: Sequence[bytes], order: str = "<", nanos: bool = False, link: int = 1
) -> bytes:
    """Build a pcap file with frames one second apart, each 0.000123456 s past the second."""
    magic, fraction = (0xA1B23C4D, 123_456) if nanos else (0xA1B2C3D4, 123)
    content = struct.pack(order + "IHHIIII", magic, 2, 4, 0, 0, 96, link)
    for i, data in enumerate(frames):
        header = (int(at(i).timestamp()), fraction, len(data), len(data))
        content += struct.pack(order + "IIII", *header) + data
    return content


class ParquetFeed:
    """A Parquet streaming source directory that a test populates one file at a time."""

    def __init__(self, spark: SparkSession, folder: Path, schema: str):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.files = 0
        folder.mkdir(parents=True)

    def add(self, rows: Iterable[dict | Sequence]) -> DataFrame:
        """Write ``rows`` to a new file and return a streaming DataFrame over all files."""
        self.files += 1
        pq.write_table(make_arrow_table(rows, self.schema), self.folder / "_incoming")
        (self.folder / "_incoming").rename(self.folder / f"{self.files}.parquet")
        return stream_parquet(self.spark, str(self.folder), self.schema)


def delete_last_commit(job: StreamJob) -> None:
    """Delete the latest checkpoint commit to simulate a crash between batch output and commit."""
    commits_dir = Path(job.path("checkpoint"), "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def run_with_crash(
    make_job: Callable[[], StreamJob], feed: ParquetFeed, batches: Sequence
) -> DataFrame:
    """Restart the job for each input batch, forcing a replay of the second-to-last batch."""
    for batch_no, rows in enumerate(batches, start=1):
        job = make_job()
        if batch_no == len(batches):
            delete_last_commit(job)
        result = job.catch_up(feed.add(rows))
    return result
