"""BPE encoding and decoding, with text shared between documents encoded only once.

Texts are split by content-defined chunking with a 16-byte rolling hash, so a shared passage yields
the same chunks regardless of its position. A chunk that occurs more than once in the corpus is
encoded by one task and joined back to every document that contains it. Chunk boundaries ignore
words, so a window around each boundary is then re-encoded, and expanded until the new and the old
encoding match at both ends.

Windows end at word boundaries. A tokenizer that splits there encodes the two sides independently.
Otherwise the result is still exact: a sequence is the BPE encoding of its text if each adjacent
pair is (Berglund and van der Merwe, 2023), and matching end tokens preserve the pairs at both ends.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowwarden.llm.batches import (
    MAX_BATCH_BYTES,
    cut,
    get_data_and_offsets,
    interleave,
    split_ranges_by_size,
    split_batches,
    splitmix64,
)
from flowwarden.llm.corpus import (
    DOCUMENT_KEY_TYPE,
    select_key_and_text,
    isolate_columns,
    join_document_metadata,
)
from flowwarden.llm.tokens import (
    TOKEN_ID_DTYPE,
    Codec,
    broadcast_tokenizer,
    mark_word_boundaries,
)
from flowwarden.operators.joins import skew_aware_join
from flowwarden.sources.storage import stored

CHUNK_BYTES = 512
_ENCODED_SCHEMA = "doc_id bigint, ids binary, n_chunks bigint, n_shared_chunks bigint"
_WINDOW_BYTES = 16
_GEAR_TABLE = splitmix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)


def encode_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    chunk_bytes: int = CHUNK_BYTES,
    round_trip: bool = False,
) -> DataFrame:
    """Return each row's ``doc_id`` and token ``ids``, identical to tokenizing the whole text.

    No special tokens, truncation or padding are applied. ``n_chunks`` counts the text's chunks of
    about ``chunk_bytes``, and ``n_shared_chunks`` those whose encoding was reused. If the tokenizer
    is not plain byte-level BPE, each text is a single chunk. ``round_trip`` also adds the output of
    `decode_documents`, without needing a second Python worker and tokenizer in every task.

    Null or empty text yields no tokens. Every row is returned, including duplicates and rows with
    a null ``doc_id``. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    if chunk_bytes < 2:
        raise ValueError("chunk_bytes must be at least 2")
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def hash_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            data, offsets = get_data_and_offsets(batch["text"])
            boundaries = find_chunk_boundaries(
                data, offsets, chunk_bytes if tokenizer.byte_level else None
            )
            row_idx = np.searchsorted(offsets, boundaries[:-1], "right") - 1
            digests = map(xxhash.xxh3_128_digest, cut(data, boundaries).to_pylist())
            yield pa.record_batch(
                {
                    "document": batch["document"].take(row_idx),
                    "start": (boundaries[:-1] - offsets[row_idx]).astype(np.int32),
                    "size": np.diff(boundaries).astype(np.int32),
                    "digest": pa.array(digests, pa.binary()),
                }
            )

    def encode_shared_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        codec = tokenizer.codec()
        for batch in _decompress_texts(batches):
            data, offsets = get_data_and_offsets(batch["text"])
            start, size, digest = batch["chunks"].flatten().flatten()
            start = (
                start.to_numpy()
                + offsets[pc.list_parent_indices(batch["chunks"]).to_numpy()]
            )
            ids = codec.encode(
                _extract_byte_ranges(data, start, start + size.to_numpy())
            )
            downcast_ids = _cast_token_ids(ids, TOKEN_ID_DTYPE, codec.narrow_type)
            yield pa.record_batch({"digest": digest, "ids": downcast_ids})

    def assemble_documents(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        codec = tokenizer.codec()
        for batch in _decompress_texts(batches):
            encoded_batch = _assemble(
                codec, batch, chunk_bytes if codec.byte_level else None
            )
            yield (
                _append_decoded_text(codec, encoded_batch)
                if round_trip
                else encoded_batch
            )

    texts = select_key_and_text(docs)
    chunk_schema = f"document {DOCUMENT_KEY_TYPE}, start int, size int, digest binary"
    chunks = stored(texts.mapInArrow(hash_chunks, chunk_schema), "chunks")
    first_occurrences = (
        chunks.groupBy("digest")
        .agg(
            F.min(F.struct("document", "start", "size")).alias("first"),
            F.count("*").alias("uses"),
        )
        .filter("uses > 1")
        .select("first.*", "digest")
    )
    compressed_texts = texts.mapInArrow(
        _compress_texts, f"document {DOCUMENT_KEY_TYPE}, text binary"
    )
    chunks_to_encode = stored(
        _group_chunks_by_document(first_occurrences, "size", "digest"), "chunk-duties"
    )
    encoded_chunks = join_document_metadata(
        compressed_texts, chunks_to_encode, "inner"
    ).mapInArrow(encode_shared_chunks, "digest binary, ids binary")
    reused_chunks = skew_aware_join(
        chunks, stored(encoded_chunks, "shared-chunks"), ["digest"]
    )
    joined_df = join_document_metadata(
        compressed_texts,
        stored(_group_chunks_by_document(reused_chunks, "ids"), "reused-chunks"),
    )
    return joined_df.mapInArrow(
        assemble_documents,
        f"{_ENCODED_SCHEMA}, text string" if round_trip else _ENCODED_SCHEMA,
    )


def decode_documents(
    encoded_df: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Decode ``ids`` into a ``text`` column, including special tokens.

    Null or empty ids decode to an empty string, and invalid UTF-8 to U+FFFD. An existing ``text``
    column is replaced; all other columns are preserved.
    """
    working_df, restore_columns = isolate_columns(encoded_df, "ids")
    tokenizer = broadcast_tokenizer(encoded_df.sparkSession, tokenizer_path)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = tokenizer.codec()
        for batch in split_batches(batches, "ids"):
            yield _append_decoded_text(codec, batch)

    schema = working_df.withColumn("text", F.lit(None).cast("string")).schema
    return restore_columns(working_df.mapInArrow(decode_batches, schema), "text")


def find_chunk_boundaries(
    data: np.ndarray, offsets: np.ndarray, chunk_bytes: int | None
) -> np.ndarray:
    """Return sorted chunk boundaries, which include text boundaries and never split a character."""
    text_boundaries = np.unique(offsets)
    if chunk_bytes is None:
        return text_boundaries
    # Compute the gear hash of every window by repeatedly doubling the window size.
    hashes, window_size = _GEAR_TABLE.take(data), 1
    while window_size < _WINDOW_BYTES:
        hashes[window_size:] += hashes[:-window_size] << window_size
        window_size *= 2
    boundaries = np.flatnonzero(hashes[:-1] < (1 << 32) // chunk_bytes) + 1
    has_full_window = (
        boundaries
        - text_boundaries[np.searchsorted(text_boundaries, boundaries, "right") - 1]
        >= _WINDOW_BYTES
    )
    boundaries = boundaries[has_full_window & (data[boundaries] & 0xC0 != 0x80)]
    boundaries = np.union1d(boundaries, text_boundaries)
    return np.union1d(
        boundaries[np.diff(boundaries, prepend=0) >= chunk_bytes // 8], text_boundaries
    )


def repair_chunk_boundaries(
    codec: Codec,
    data: np.ndarray,
    offsets: np.ndarray,
    inner_boundaries: np.ndarray,
    tokens: np.ndarray,
) -> pa.Array:
    """Return each text's exact ids by re-encoding chunk ``tokens`` around the boundary offsets."""
    token_offsets = codec.token_edges(tokens)
    # Windows start and end at anchors: token boundaries that are also word or text boundaries.
    anchors = np.flatnonzero(mark_word_boundaries(data, offsets)[token_offsets])
    anchor_offsets = token_offsets[anchors]
    text_anchors = np.searchsorted(anchor_offsets, offsets)
    text_idx = np.searchsorted(offsets, inner_boundaries, "right") - 1
    low = np.searchsorted(anchor_offsets, inner_boundaries) - 1
    high = np.searchsorted(anchor_offsets, inner_boundaries, "right")
    step = 1
    while len(low):
        low = np.minimum.accumulate(low[::-1])[::-1]
        high = np.maximum.accumulate(high)
        is_disjoint = np.append(
            True, (low[1:] > high[:-1]) | (text_idx[1:] != text_idx[:-1])
        )
        low = low[is_disjoint]
        high = high[np.roll(is_disjoint, -1)]
        text_idx = text_idx[is_disjoint]
        windows = codec.encode(
            _extract_byte_ranges(data, anchor_offsets[low], anchor_offsets[high])
        )
        new_tokens, window_offsets = get_data_and_offsets(windows)
        new_tokens = new_tokens.view(TOKEN_ID_DTYPE)
        window_offsets = window_offsets // TOKEN_ID_DTYPE.itemsize
        left_differs = new_tokens[window_offsets[:-1]] != tokens[anchors[low]]
        right_differs = new_tokens[window_offsets[1:] - 1] != tokens[anchors[high] - 1]
        next_low = np.maximum(low - step * left_differs, text_anchors[text_idx])
        next_high = np.minimum(high + step * right_differs, text_anchors[text_idx + 1])
        if (next_low == low).all() and (next_high == high).all():
            unchanged_bounds = np.append(0, anchors[high]), np.append(
                anchors[low], len(tokens)
            )
            unchanged = _extract_byte_ranges(
                tokens, *(TOKEN_ID_DTYPE.itemsize * bound for bound in unchanged_bounds)
            )
            is_window = np.arange(len(unchanged) + len(windows)) % 2 == 1
            tokens = get_data_and_offsets(interleave(unchanged, windows, is_window))[
                0
            ].view(TOKEN_ID_DTYPE)
            break
        low, high, step = next_low, next_high, 2 * step
    return codec.split_at(tokens, offsets)


def _assemble(
    codec: Codec, batch: pa.RecordBatch, chunk_bytes: int | None
) -> pa.RecordBatch:
    """Encode the unshared chunks, merge in the shared ones, and repair the chunk boundaries."""
    data, offsets = get_data_and_offsets(batch["text"])
    boundaries = find_chunk_boundaries(data, offsets, chunk_bytes)
    start, downcast_ids = batch["chunks"].flatten().flatten()
    shared_ids = _cast_token_ids(downcast_ids, codec.narrow_type, TOKEN_ID_DTYPE)
    row_idx = pc.list_parent_indices(batch["chunks"]).to_numpy()
    is_shared = np.isin(boundaries[:-1], offsets[row_idx] + start.to_numpy())
    ids, id_offsets = get_data_and_offsets(
        interleave(
            codec.encode(cut(data, boundaries).filter(~is_shared)),
            shared_ids,
            is_shared,
        )
    )
    first_chunk_idx = np.searchsorted(boundaries, offsets)
    inner_boundaries = np.setdiff1d(boundaries, offsets)
    return pa.record_batch(
        {
            "doc_id": batch["document"].field("doc_id"),
            "ids": (
                repair_chunk_boundaries(
                    codec, data, offsets, inner_boundaries, ids.view(TOKEN_ID_DTYPE)
                )
                if len(inner_boundaries)
                else cut(ids, id_offsets[first_chunk_idx])
            ),
            "n_chunks": np.diff(first_chunk_idx),
            "n_shared_chunks": np.bincount(row_idx, minlength=len(batch)),
        }
    )


def _append_decoded_text(codec: Codec, batch: pa.RecordBatch) -> pa.RecordBatch:
    return batch.append_column("text", codec.decode(batch["ids"]))


def _cast_token_ids(
    ids: pa.Array, source_dtype: np.dtype, target_dtype: np.dtype
) -> pa.Array:
    data, offsets = get_data_and_offsets(ids)
    return cut(
        data.view(source_dtype).astype(target_dtype),
        offsets // source_dtype.itemsize * target_dtype.itemsize,
    )


def _extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Return the bytes of each range. Ranges must be ascending and non-overlapping."""
    return cut(data, np.column_stack([starts, ends]).ravel()).take(
        2 * np.arange(len(starts))
    )


def _group_chunks_by_document(chunks: DataFrame, *fields: str) -> DataFrame:
    """Collect each document's ``chunks`` in order, deduplicating those from duplicate rows."""
    sorted_chunks = F.sort_array(F.collect_set(F.struct("start", *fields))).alias(
        "chunks"
    )
    return chunks.groupBy("document").agg(sorted_chunks)


def _compress_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress texts for the shuffle, to two thirds of the size the shuffle codec achieves."""
    compress = zstandard.ZstdCompressor().compress
    for batch in split_batches(batches):
        frames = map(compress, batch["text"].cast(pa.binary()).to_pylist())
        yield batch.drop_columns("text").append_column(
            "text", pa.array(frames, pa.binary())
        )


def _decompress_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    decompress = zstandard.ZstdDecompressor().decompress
    for batch in split_batches(batches):
        frames = batch["text"].to_pylist()
        sizes = np.fromiter(map(zstandard.frame_content_size, frames), np.int64)
        for start, end in split_ranges_by_size(sizes, MAX_BATCH_BYTES):
            texts = pa.array(map(decompress, frames[start:end]), pa.binary())
            yield batch.slice(start, end - start).drop_columns("text").append_column(
                "text", texts
            )
