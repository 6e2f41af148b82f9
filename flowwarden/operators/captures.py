"""Decode classic pcap captures into packet headers.

A record's offset in a capture depends on the lengths of all preceding records, which SQL cannot
express. Tasks therefore scan captures in Python and extract header fields with vectorized NumPy
reads, about a megabyte of captures at a time. Parallelism depends on the number of files.
"""

import struct
from collections.abc import Iterator, Sequence
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from flowwarden.operators.deliveries import (
    assign_delivery_status,
    when_status,
    is_watched,
)
from flowwarden.schema import ICMP, TCP, UDP

CAPTURE_SUFFIX = ".pcap"
PROCESSED = "processed"

# Maps each on-disk pcap magic number to its byte order and clock ticks per microsecond.
_MAGIC_NUMBERS = {
    bytes.fromhex("a1b2c3d4"): (">", 1),
    bytes.fromhex("d4c3b2a1"): ("<", 1),
    bytes.fromhex("a1b23c4d"): (">", 1000),
    bytes.fromhex("4d3cb2a1"): ("<", 1000),
}
_FILE_HEADER = 24
_RECORD_HEADER = 16
_ETHERNET_HEADER = 14
_MIN_IP_HEADER = 20
_MIN_TCP_HEADER = 20
_DATAGRAM_HEADER = 8
_MAX_HEADER_BYTES = 128
_MAX_BATCH_BYTES = 1 << 20
_LINK_ETHERNET = 1
_ETHER_TYPE_IPV4 = 0x0800
_FRAGMENT_OFFSET = 0x1FFF

_DECODED_SCHEMA = pa.schema(
    [
        ("capture_id", pa.int64()),
        ("packet_no", pa.int64()),
        ("source_file", pa.string()),
        ("ts", pa.int64()),
        ("src_ip", pa.int64()),
        ("src_port", pa.int32()),
        ("dst_ip", pa.int64()),
        ("dst_port", pa.int32()),
        ("protocol", pa.int32()),
        ("payload_len", pa.int32()),
        ("tcp_flags", pa.int32()),
    ]
)


class _CaptureLayout(NamedTuple):
    """A capture's record offsets, byte order and clock resolution, or an ``error`` if invalid."""

    starts: Sequence[int] = ()
    big_endian: bool = False
    ticks_per_microsecond: int = 1
    error: str | None = None


def _parse_capture_layout(content: bytes) -> _CaptureLayout:
    if len(content) < _FILE_HEADER:
        return _CaptureLayout(error="the file header is incomplete")
    if content[:4] not in _MAGIC_NUMBERS:
        return _CaptureLayout(error="not a classic pcap file")
    byte_order, ticks = _MAGIC_NUMBERS[content[:4]]
    unpack_uint32 = struct.Struct(byte_order + "I").unpack_from
    if unpack_uint32(content, 20)[0] != _LINK_ETHERNET:
        return _CaptureLayout(error="the link type is not Ethernet")
    offsets = []
    offset = _FILE_HEADER
    max_offset = len(content) - _RECORD_HEADER
    while offset <= max_offset:
        offsets.append(offset)
        offset += _RECORD_HEADER + unpack_uint32(content, offset + 8)[0]
    if offset != len(content):
        return _CaptureLayout(error="the last record is cut short")
    return _CaptureLayout(offsets, byte_order == ">", ticks)


class _CaptureRecords:
    """The records in a batch of captures, as arrays with one entry per record."""

    def __init__(self, contents: pa.Array):
        files = contents.to_pylist()
        offsets, big_endian, ticks, self.errors = zip(
            *map(_parse_capture_layout, files), strict=True
        )
        self.per_file = np.array([len(record_offsets) for record_offsets in offsets])
        self.file = np.repeat(np.arange(len(files)), self.per_file)
        self.big_endian, self.ticks = np.take(big_endian, self.file), np.take(
            ticks, self.file
        )
        # Fields are read before record lengths are validated, so pad to keep the reads in bounds.
        self.data = b"".join([*files, bytes(_MAX_HEADER_BYTES)])
        file_offsets = np.cumsum([0, *map(len, files)])
        self.start = np.fromiter(chain(*offsets), np.int64) + file_offsets[self.file]
        self.ip = self.start + _RECORD_HEADER + _ETHERNET_HEADER
        self.ip_header = self._read("u1", self.ip) % 16 * 4
        self.protocol = self._read("u1", self.ip + 9)

    def _read(self, dtype: str, offsets: np.ndarray) -> np.ndarray:
        count = len(self.data) - np.dtype(dtype).itemsize + 1
        strided_view = np.ndarray((count,), dtype, self.data, strides=(1,))
        return strided_view[offsets].astype(np.int64)

    def _header_word(self, offset: int) -> np.ndarray:
        offsets = self.start + offset
        return np.where(
            self.big_endian, self._read(">u4", offsets), self._read("<u4", offsets)
        )

    def decodable(self) -> np.ndarray:
        """Which records hold the whole headers of an IPv4 TCP, UDP or ICMP packet."""
        transport_header = np.where(
            self.protocol == TCP, _MIN_TCP_HEADER, _DATAGRAM_HEADER
        )
        return (
            (
                self._header_word(8)
                >= _ETHERNET_HEADER + self.ip_header + transport_header
            )
            & (self._read(">u2", self.ip - 2) == _ETHER_TYPE_IPV4)
            & (self._read("u1", self.ip) // 16 == 4)
            & (self.ip_header >= _MIN_IP_HEADER)
            & (self._read(">u2", self.ip + 6) & _FRAGMENT_OFFSET == 0)
            & np.isin(self.protocol, (ICMP, TCP, UDP))
        )

    def fields(self) -> dict[str, np.ndarray]:
        """Return the header fields. Values are only valid for `decodable` records."""
        transport_offset = self.ip + self.ip_header
        is_tcp = self.protocol == TCP
        has_ports = self.protocol != ICMP
        tcp_header_len = self._read("u1", transport_offset + 12) // 16 * 4
        header_len = self.ip_header + np.where(is_tcp, tcp_header_len, _DATAGRAM_HEADER)
        first_record_indexes = np.cumsum(self.per_file) - self.per_file
        return {
            "packet_no": np.arange(len(self.file))
            - first_record_indexes[self.file]
            + 1,
            "ts": self._header_word(0) * 1_000_000 + self._header_word(4) // self.ticks,
            "src_ip": self._read(">u4", self.ip + 12),
            "src_port": self._read(">u2", transport_offset) * has_ports,
            "dst_ip": self._read(">u4", self.ip + 16),
            "dst_port": self._read(">u2", transport_offset + 2) * has_ports,
            "protocol": self.protocol,
            "payload_len": np.maximum(self._read(">u2", self.ip + 2) - header_len, 0),
            "tcp_flags": self._read("u1", transport_offset + 13) * is_tcp,
        }


def _slice_by_size(contents: pa.Array) -> Iterator[slice]:
    """Split captures into slices under ``_MAX_BATCH_BYTES``, excluding each slice's last capture.

    Decoding uses several times a capture's size in memory, too much for a full Arrow batch.
    """
    sizes = pc.binary_length(contents).fill_null(0).to_numpy()
    _, starts = np.unique(
        (np.cumsum(sizes) - sizes) // _MAX_BATCH_BYTES, return_index=True
    )
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)]))


def _decode_captures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[part] for batch in batches for part in _slice_by_size(batch["content"])
    ):
        records = _CaptureRecords(chunk["content"])
        source_columns = {
            "capture_id": chunk["capture_id"].take(records.file),
            "source_file": chunk["file_path"].take(records.file),
        }
        packets = pa.RecordBatch.from_pydict(
            source_columns | records.fields(), _DECODED_SCHEMA
        )
        yield packets.filter(records.decodable())


def _inspect_in_batches(contents: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [_inspect_batch(contents[part]) for part in _slice_by_size(contents)]
    )


def _inspect_batch(contents: pa.Array) -> pa.Array:
    records = _CaptureRecords(contents)
    packet_counts = np.bincount(
        records.file[records.decodable()], minlength=len(contents)
    )
    errors = [
        error or (None if count else "no IPv4 TCP, UDP or ICMP packet")
        for error, count in zip(records.errors, packet_counts, strict=True)
    ]
    return pa.StructArray.from_arrays(
        [
            pa.array(errors, pa.string()),
            packet_counts,
            records.per_file - packet_counts,
        ],
        ["error", "packet_count", "skipped_count"],
    )


def _extract_records_in_batches(contents: pa.Array, numbers: pa.Array) -> pa.Array:
    def extract_records(content: bytes, packet_nos: list[int]) -> bytes:
        offsets = [0, *_parse_capture_layout(content).starts, len(content)]
        return b"".join(content[offsets[i] : offsets[i + 1]] for i in (0, *packet_nos))

    rows = zip(contents, numbers, strict=True)
    extracted = [
        pa.array([extract_records(content.as_py(), packet_nos.as_py())])
        for content, packet_nos in rows
    ]
    return pa.concat_arrays(extracted)


def decode_headers(captures: DataFrame) -> DataFrame:
    """Like `decode_packets`, but with integer addresses, which are cheaper to shuffle and sort."""
    watched = captures.where(is_watched(CAPTURE_SUFFIX)).select(
        "capture_id", "file_path", "content"
    )
    decoded = watched.mapInArrow(_decode_captures, from_arrow_schema(_DECODED_SCHEMA))
    return decoded.withColumn("ts", F.timestamp_micros("ts"))


def format_ip_addresses(df: DataFrame) -> DataFrame:
    """Convert ``src_ip`` and ``dst_ip`` from integers to dotted-decimal strings."""

    def to_dotted_decimal(column: str) -> Column:
        octet_lookup = "cast(sequence(0, 255) AS array<string>)"
        octets = (
            f"{octet_lookup}[shiftright({column}, {shift}) & 255]"
            for shift in (24, 16, 8, 0)
        )
        return F.expr(f"concat_ws('.', {', '.join(octets)})")

    return df.withColumns(
        {name: to_dotted_decimal(name) for name in ("src_ip", "dst_ip")}
    )


def decode_packets(captures: DataFrame) -> DataFrame:
    """One row per IPv4 TCP, UDP or ICMP packet of every sound, watched capture.

    ``packet_no`` counts all records of the file from 1. Fragments after the first and records
    that end inside a header are skipped. ``payload_len`` comes from the IP header, so it is
    right although captures keep only the start of each frame.
    """
    return format_ip_addresses(decode_headers(captures))


def stem(column: str) -> Column:
    """Strip the capture suffix from a column of file names."""
    return F.left(column, F.length(column) - len(CAPTURE_SUFFIX))


def inspect_capture_content(content: Column) -> Column:
    """Return a struct of a capture's ``error`` (if any), ``packet_count`` and ``skipped_count``."""
    result_schema = "error string, packet_count bigint, skipped_count bigint"
    return F.arrow_udf(_inspect_in_batches, result_schema)(content)


def extract_capture_records(content: Column, packet_nos: Column) -> Column:
    """Extract the file header and the records numbered ``packet_nos`` from a valid capture."""
    return F.arrow_udf(_extract_records_in_batches, "binary")(content, packet_nos)


def inspect_captures(deliveries: DataFrame) -> DataFrame:
    """Replace each delivery's content with ``watched``, ``error`` and its record counts."""
    watched = is_watched(CAPTURE_SUFFIX) & (F.length("content") > 0)
    return deliveries.withColumn(
        "found", inspect_capture_content(F.col("content"))
    ).select(*deliveries.drop("content").columns, watched.alias("watched"), "found.*")


def assign_capture_status(
    inspected: DataFrame, accepted_paths: DataFrame | None = None
) -> DataFrame:
    """Mark inspected captures as processed, failed, duplicate or ignored."""
    counts = {
        name: when_status(PROCESSED, name) for name in ("packet_count", "skipped_count")
    }
    return assign_delivery_status(inspected, PROCESSED, accepted_paths).withColumns(
        counts
    )
