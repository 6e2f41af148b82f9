"""Memory usage tests for Python workers that process whole files, using synthetic captures."""

import tracemalloc
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowwarden.operators import captures
from flowwarden.sources.whole_files import write_files
from tests.builders import at, make_pcap, frame

FILES, PACKETS = 100, 1_000
CAPTURE_BYTES = make_pcap([frame() + bytes(30)] * PACKETS)


def measure_peak_memory(func: Callable) -> tuple:
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def enforce_batch_size_limit(df: DataFrame) -> DataFrame:
    def check_batch_sizes(batches):
        for batch in batches:
            if batch.nbytes > 4 << 20:
                raise MemoryError(f"a batch of {batch.nbytes} bytes")
            yield batch

    return df.mapInArrow(check_batch_sizes, df.schema)


def test_write_files_limits_arrow_batch_size(spark, tmp_path):
    columns = {"file_path": F.col("id").cast("string"), "content": F.lit(CAPTURE_BYTES)}
    files_df = spark.range(FILES, numPartitions=1).withColumns(columns)
    write_files(enforce_batch_size_limit(files_df), str(tmp_path))
    assert [path.read_bytes() for path in tmp_path.iterdir()] == [CAPTURE_BYTES] * FILES


def test_inspection_peak_memory_is_below_batch_size():
    contents = pa.array([b"", *[CAPTURE_BYTES] * FILES, CAPTURE_BYTES[:-1]])
    results, peak_bytes = measure_peak_memory(
        lambda: captures._inspect_in_batches(contents)
    )
    assert results.field("packet_count").to_pylist() == [0, *[PACKETS] * FILES, 0]
    assert peak_bytes < contents.nbytes


def test_record_extraction_processes_one_capture_at_a_time():
    contents = pa.array([CAPTURE_BYTES] * FILES)
    packet_numbers = pa.array([[1, 2]] * FILES)
    extracted, peak_bytes = measure_peak_memory(
        lambda: captures._extract_records_in_batches(contents, packet_numbers)
    )
    assert extracted.to_pylist() == [make_pcap([frame() + bytes(30)] * 2)] * FILES
    assert peak_bytes < 10 * len(CAPTURE_BYTES)


def test_decoding_peak_memory_is_below_batch_size():
    capture_ids = list(range(FILES))
    batch = pa.record_batch(
        {
            "capture_id": capture_ids,
            "file_path": [f"{i}.pcap" for i in capture_ids],
            "content": [CAPTURE_BYTES] * FILES,
        }
    )
    decoded_batches, peak_bytes = measure_peak_memory(
        lambda: list(captures._decode_captures(iter([batch])))
    )
    packets = pa.concat_batches(decoded_batches)
    assert packets["capture_id"].to_pylist() == [
        i for i in capture_ids for _ in range(PACKETS)
    ]
    assert packets["packet_no"].to_pylist() == list(range(1, PACKETS + 1)) * FILES
    assert peak_bytes < batch.nbytes
