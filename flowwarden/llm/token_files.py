"""Store token ids in seekable Zstandard files that support random access by document.

A *token store* is a directory with ``files/*.zst`` and a Parquet ``manifest``. Each file contains

1. one independent Zstandard frame per document, with its token ids as little-endian integers,
2. a skippable frame with the byte width of those integers and the document ids, and
3. the seek table of the Zstandard seekable format: each frame's sizes and checksum.

Any Zstandard tool can decompress a file to the raw token ids. Each task attempt writes to unique
file names, and readers only use files listed in the manifest, which Spark commits last, so a lost
executor leaves at worst an orphaned file. Tasks access the directory through ``pyarrow.fs``.
"""

import struct
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.taskcontext import TaskContext

from flowwarden.llm.batches import (
    MAX_BATCH_BYTES,
    lengths_to_offsets,
    split_ranges_by_size,
    split_batches,
)
from flowwarden.llm.corpus import document_key, select_id_and_text
from flowwarden.llm.tokens import TOKEN_ID_DTYPE, broadcast_tokenizer
from flowwarden.operators.joins import broadcast_if_small
from flowwarden.operators.ordered import OrderedGroups, sum_preceding
from flowwarden.session import get_shuffle_partitions
from flowwarden.sources.storage import StoragePath, stored
from flowwarden.sources.whole_files import open_folder

TARGET_FILE_BYTES = 128 << 20
MAX_FILE_DOCUMENTS = 250_000

# Magic numbers and record layouts of the Zstandard seekable format.
_DOC_INDEX_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_SKIPPABLE_HEADER_FORMAT = "<II"
_FOOTER_FORMAT = "<IBI"
_SEEK_ENTRY_DTYPE = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
_DOC_INDEX_ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("unnumbered", "?")])

_WRITE_RESULT_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "serial": pa.int32(),
        "file": pa.string(),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
    }
)


def write_token_files(
    docs: DataFrame,
    store_path: str,
    end_id: int,
    tokenizer_path: str | None = None,
    file_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Tokenize documents, append ``end_id`` to each, and write them in ascending ``doc_id`` order.

    Null or empty text produces only ``end_id``, and long text is never truncated. Every row is
    written: rows with the same id are adjacent in a deterministic order, and null ids sort last.
    Other columns are ignored. Empty input creates an empty store. Raises ``FileExistsError`` if
    the store already exists.
    """
    spark = docs.sparkSession
    store = StoragePath(spark, store_path)
    if (store / "manifest").exists():
        raise FileExistsError(store_path)
    (store / "files").make_folder()
    files_uri = (store / "files").uri()
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = tokenizer.codec()
        partition_id = TaskContext.get().partitionId()
        file_system, root = open_folder(files_uri)
        documents = chain.from_iterable(
            zip(
                batch["doc_id"].to_pylist(),
                codec.encode(batch["text"], end_id),
                strict=True,
            )
            for batch in split_batches(batches)
        )
        for file_index, first_doc in zip(count(), documents):
            byte_width = 2 if max(codec.greatest_id, end_id) < 1 << 16 else 4
            file_name = (
                f"tokens-{partition_id:06d}-{file_index:05d}-{uuid.uuid4().hex}.zst"
            )
            with file_system.open_output_stream(
                f"{root}/{file_name}", None, MAX_BATCH_BYTES
            ) as sink:
                file_metadata = _write_file(
                    sink, chain([first_doc], documents), byte_width, file_bytes
                )
            row = {
                "part": partition_id,
                "serial": file_index,
                "file": file_name,
                **file_metadata,
            }
            yield pa.RecordBatch.from_pylist([row], _WRITE_RESULT_SCHEMA)

    # Use the input partition id as a tiebreaker so that even duplicate rows are spread across tasks.
    keyed_df = select_id_and_text(docs).withColumns(
        {"key": document_key(), "tie": F.spark_partition_id()}
    )
    sorted_df = keyed_df.repartitionByRange(
        get_shuffle_partitions(spark), "key", "tie"
    ).sortWithinPartitions("key")
    files_df = sorted_df.select("doc_id", "text").mapInArrow(
        write_partition, from_arrow_schema(_WRITE_RESULT_SCHEMA)
    )
    files_df = stored(files_df, "token-files")
    file_sizes = OrderedGroups.of(files_df.drop("doc_ids"), [], ["part", "serial"])
    offsets_df = file_sizes.look_back(
        start=sum_preceding(F.col("n_tokens"))
    ).rows.select("file", "start")
    manifest = files_df.join(broadcast_if_small(offsets_df, files_df.count()), "file")
    manifest.write.parquet(str(store / "manifest"))


def read_token_files(
    spark: SparkSession, store_path: str, requested_docs: DataFrame | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    If ``requested_docs`` is given, only the frames for its ``doc_id`` values are fetched and
    decompressed; unknown and null ids match nothing. A corrupt frame or seek table raises an error.
    """
    store = StoragePath(spark, store_path)
    files_uri = (store / "files").uri()
    manifest = spark.read.parquet(str(store / "manifest"))
    if requested_docs is None:
        requests = manifest.select(
            "file", "start", F.lit(None).cast("array<int>").alias("frames")
        )
    else:
        requests = (
            manifest.select(
                "file", "start", F.posexplode("doc_ids").alias("frame", "doc_id")
            )
            .join(requested_docs.select("doc_id"), "doc_id", "left_semi")
            .groupBy("file", "start")
            .agg(F.sort_array(F.collect_list("frame")).alias("frames"))
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = open_folder(files_uri)
        for request in chain.from_iterable(
            batch.to_struct_array() for batch in batches
        ):
            file_name, start_offset, frames = request.as_py().values()
            with file_system.open_input_file(f"{root}/{file_name}") as source:
                try:
                    yield from _read_file(source, start_offset, frames)
                except (ValueError, zstandard.ZstdError) as error:
                    raise ValueError(
                        f"Token file {file_name} is damaged: {error}"
                    ) from error

    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return requests.repartition(get_shuffle_partitions(spark)).mapInArrow(
        read_partition, schema
    )


def _write_file(
    sink: pa.NativeFile, documents: Iterable[tuple], byte_width: int, file_bytes: int
) -> dict:
    """Write documents until the input ends or the file is full; return the token count and doc ids."""
    compressor = zstandard.ZstdCompressor(level=1)
    seek_entries = []
    doc_ids = []
    bytes_written = 0
    n_tokens = 0
    for doc_id, ids in documents:
        uncompressed = (
            np.frombuffer(ids.as_buffer(), TOKEN_ID_DTYPE)
            .astype(f"<u{byte_width}")
            .tobytes()
        )
        frame = compressor.compress(uncompressed)
        bytes_written += sink.write(frame)
        n_tokens += len(uncompressed) // byte_width
        seek_entries.append((len(frame), len(uncompressed), _checksum(uncompressed)))
        doc_ids.append(doc_id)
        if bytes_written >= file_bytes or len(doc_ids) == MAX_FILE_DOCUMENTS:
            break
    doc_index = np.array(
        [(doc_id or 0, doc_id is None) for doc_id in doc_ids], _DOC_INDEX_ENTRY_DTYPE
    )
    index_compressor = zstandard.ZstdCompressor(write_checksum=True)
    index_frame = _build_skippable_frame(
        _DOC_INDEX_MAGIC,
        index_compressor.compress(bytes([byte_width]) + doc_index.tobytes()),
    )
    seek_entries.append((len(index_frame), 0, _checksum(b"")))
    footer = struct.pack(
        _FOOTER_FORMAT, len(seek_entries), _CHECKSUM_FLAG, _SEEKABLE_MAGIC
    )
    sink.write(index_frame)
    sink.write(
        _build_skippable_frame(
            _SEEK_TABLE_MAGIC,
            np.array(seek_entries, _SEEK_ENTRY_DTYPE).tobytes() + footer,
        )
    )
    return {"n_tokens": n_tokens, "doc_ids": doc_ids}


def _read_file(
    source: pa.NativeFile, start_offset: int, frames: list[int] | None
) -> Iterator[pa.RecordBatch]:
    """Yield the documents in the given frames of one file, or all documents if ``frames`` is None."""
    seek_entries = _read_seek_table(source)
    frame_offsets = lengths_to_offsets(seek_entries["packed"]).tolist()
    decompressor = zstandard.ZstdDecompressor()

    def decompress_frame(frame: int, header_size: int = 0) -> bytes:
        offset = frame_offsets[frame] + header_size
        return decompressor.decompress(
            source.read_at(frame_offsets[frame + 1] - offset, offset)
        )

    doc_index = decompress_frame(
        len(seek_entries) - 1, struct.calcsize(_SKIPPABLE_HEADER_FORMAT)
    )
    byte_width = doc_index[0]
    doc_index = np.frombuffer(doc_index, _DOC_INDEX_ENTRY_DTYPE, offset=1)

    def read_token_ids(frame: int) -> bytes:
        uncompressed = decompress_frame(frame)
        if (len(uncompressed), _checksum(uncompressed)) != seek_entries[frame].item()[
            1:
        ]:
            raise ValueError(f"frame {frame} fails its checksum")
        return (
            np.frombuffer(uncompressed, f"<u{byte_width}")
            .astype(TOKEN_ID_DTYPE)
            .tobytes()
        )

    token_counts = seek_entries["plain"].astype(np.int64) // byte_width
    token_offsets = start_offset + lengths_to_offsets(token_counts)
    selected_frames = np.arange(len(doc_index)) if frames is None else np.array(frames)
    for start, end in split_ranges_by_size(
        token_counts[selected_frames], MAX_BATCH_BYTES
    ):
        batch_frames = selected_frames[start:end]
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    doc_index["doc_id"][batch_frames],
                    mask=doc_index["unnumbered"][batch_frames],
                ),
                "start": token_offsets[batch_frames],
                "n_tokens": token_counts[batch_frames],
                "ids": pa.array(map(read_token_ids, batch_frames), pa.binary()),
            }
        )


def _read_seek_table(source: pa.NativeFile) -> np.ndarray:
    footer_size = struct.calcsize(_FOOTER_FORMAT)
    footer_offset = source.size() - footer_size
    if footer_offset >= 0:
        n_frames, flags, magic = struct.unpack(
            _FOOTER_FORMAT, source.read_at(footer_size, footer_offset)
        )
        table_size = n_frames * _SEEK_ENTRY_DTYPE.itemsize
        if (flags, magic) == (
            _CHECKSUM_FLAG,
            _SEEKABLE_MAGIC,
        ) and table_size <= footer_offset:
            entries = np.frombuffer(
                source.read_at(table_size, footer_offset - table_size),
                _SEEK_ENTRY_DTYPE,
            )
            if (
                int(entries["packed"].sum())
                + struct.calcsize(_SKIPPABLE_HEADER_FORMAT)
                + table_size
                == footer_offset
            ):
                return entries
    raise ValueError("it does not end in a valid seek table")


def _build_skippable_frame(magic: int, payload: bytes) -> bytes:
    return struct.pack(_SKIPPABLE_HEADER_FORMAT, magic, len(payload)) + payload


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF
