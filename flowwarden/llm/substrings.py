"""Substring deduplication against earlier documents using relative Lempel-Ziv parsing.

Each document is split into *blocks* that overlap by ``min_words - 1`` words, so every window of
``min_words`` words is fully contained in one block. Each block is greedily factorized against the
indexed blocks of earlier documents (Kuruppu, Puglisi and Zobel, 2010) by exact word comparison.
Factors of at least ``min_words`` words are the duplicate spans.

Most reference blocks have no match with a given block. A distributed inverted index of window
hashes selects, for each block, earlier blocks that together cover all of its duplicate windows,
and parsing skips the rest. The index only generates candidates: it stores no word positions and
never removes text itself.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from flowwarden.llm.batches import (
    cut,
    expand_counts,
    get_data_and_offsets,
    split_batches,
    mark_run_starts,
)
from flowwarden.llm.corpus import (
    select_id_and_text,
    isolate_columns,
    text_or_empty,
    join_document_metadata,
)
from flowwarden.operators.once import with_columns_once
from flowwarden.session import get_shuffle_partitions
from flowwarden.sources.storage import stored

MIN_WORDS = 13
BLOCK_WORDS = 128
# Maximum number of later occurrences of a window that may reference the same block. This prevents
# hot keys: a passage found in a third of the corpus is parsed against many different copies.
FAN_OUT = 256

_TEXT_BYTES_PER_BUCKET = 4 << 20
_INDEXED_BYTES = 4 << 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BLOCK_KEY_COLUMNS = ("doc_id", "variant", "block")
_SOURCE_KEY_COLUMNS = ("source_doc_id", "source_variant", "source_block")
_FACTOR_COLUMNS = (
    "doc_id",
    "variant",
    "start",
    "length",
    "source_doc_id",
    "source_start",
)
# A posting holds one batch's index entries for one bucket. Each entry stores only the block key
# bytes flagged in ``varying``; the constant bytes are stored once in ``template``.
_POSTING_SCHEMA = pa.schema(
    {"bucket": pa.int64()}
    | dict.fromkeys(["windows", "blocks", "template", "varying", "pairs"], pa.binary())
)
_BLOCK_KEY_BYTES = 8 * len(_BLOCK_KEY_COLUMNS)


def find_duplicate_spans(
    docs: DataFrame, min_words: int = MIN_WORDS, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Find spans of at least ``min_words`` words that also occur in an earlier document.

    Returns ``doc_id``, ``start`` and ``length`` (in words), plus ``source_doc_id`` and
    ``source_start``, which locate the same words in a document with a smaller id. Spans may
    overlap, and their union is exactly the words that `remove_duplicate_spans` removes. If a span
    has several sources, the one reported may depend on the input partitioning.
    """
    return _find_factors(docs, _Parser(min_words, block_words))[0].drop("variant")


def remove_duplicate_spans(
    docs: DataFrame, min_words: int = MIN_WORDS, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Remove from ``text`` every span of ``min_words`` words also found under a smaller ``doc_id``.

    Duplicates are detected on the original input. Each word is removed with its trailing
    whitespace, and the remaining text is unchanged. Adds ``n_words`` (the word count before
    removal) and ``n_removed``.

    Null text stays null and has zero words. Duplicates within a document, or between rows with the
    same id, are kept because neither is earlier. Rows with a null id have no ordering, so they are
    neither modified nor used as sources. Other columns are preserved unless their name conflicts
    with an added column. Empty input produces empty output.
    """
    working_df, restore_columns = isolate_columns(docs, "doc_id", "text")
    factors_df, variant = _find_factors(working_df, _Parser(min_words, block_words))
    spans_df = factors_df.groupBy(_document_struct()).agg(
        F.collect_set(F.array("start", "length")).alias("spans")
    )
    with_spans_df = join_document_metadata(
        working_df.withColumn("document", _document_struct(variant)), spans_df
    )
    remove_spans_udf = F.arrow_udf(
        _remove_spans_from_batch, "text string, n_words bigint, n_removed bigint"
    )
    result_df = with_columns_once(
        with_spans_df, {"cut": remove_spans_udf("text", "spans")}
    )
    fields = {name: F.col("cut")[name] for name in ("text", "n_words", "n_removed")}
    return restore_columns(result_df.withColumns(fields), "n_words", "n_removed")


class ReferenceBlock:
    """The words of one block, with a position index for each window of ``min_words`` words."""

    def __init__(self, words: tuple, min_words: int):
        self._words, self._min_words = words, min_words
        self._places = defaultdict(list)
        for position in range(len(words) - min_words + 1):
            self._places[words[position : position + min_words]].append(position)

    def factors(self, words: tuple) -> Iterator[tuple[int, int, int]]:
        """Greedily yield (start, length, reference start) for factors of at least ``min_words``.

        A greedy factor can consume the start of another match and leave a remainder shorter than
        ``min_words``. If no match begins where a factor ends, earlier start positions are
        therefore checked too.
        """
        position, lookback = 0, 0
        while position < len(words):
            for start in range(position, position - lookback - 1, -1):
                if ref_starts := self._places.get(
                    words[start : start + self._min_words]
                ):
                    length, ref_start = self._longest_match(words, start, ref_starts)
                    yield start, length, ref_start
                    position = start + length
                    lookback = self._min_words - 1
                    break
            else:
                position, lookback = position + 1, 0

    def _longest_match(
        self, words: tuple, start: int, ref_starts: list[int]
    ) -> tuple[int, int]:
        best_length, best_ref_start = 0, 0
        for ref_start in ref_starts:
            max_length = min(len(words) - start, len(self._words) - ref_start)
            if max_length <= best_length:
                break
            length = self._min_words
            while (
                length < max_length
                and words[start + length] == self._words[ref_start + length]
            ):
                length += 1
            if length > best_length:
                best_length, best_ref_start = length, ref_start
        return best_length, best_ref_start


def _find_factors(docs: DataFrame, parser: "_Parser") -> tuple[DataFrame, Column]:
    """Return all factors and the ``variant`` expression that distinguishes rows sharing an id."""
    texts_df = select_id_and_text(docs)
    total_bytes, has_duplicate_ids = texts_df.agg(
        F.sum(F.octet_length("text")), F.count("*") != F.count_distinct("doc_id")
    ).first()
    # If ids are unique, a constant works as well as a hash and takes no space in the index.
    variant = (
        F.xxhash64(text_or_empty()) if has_duplicate_ids else F.lit(0).cast("long")
    )
    texts_df = texts_df.where("doc_id IS NOT NULL").withColumn("variant", variant)
    buckets = max(
        math.ceil((total_bytes or 0) / _TEXT_BYTES_PER_BUCKET),
        2 * get_shuffle_partitions(docs.sparkSession),
    )

    pairs_df = (
        texts_df.mapInArrow(
            partial(parser.post_windows, buckets=buckets),
            from_arrow_schema(_POSTING_SCHEMA),
        )
        .groupBy("bucket")
        .applyInArrow(
            _find_candidate_block_pairs,
            _bigint_schema(_BLOCK_KEY_COLUMNS + _SOURCE_KEY_COLUMNS),
        )
        .distinct()
    )
    # Request each reference block too, by pairing it with itself.
    reference_key = [
        F.col(source_col).alias(block_col)
        for block_col, source_col in zip(
            _BLOCK_KEY_COLUMNS, _SOURCE_KEY_COLUMNS, strict=True
        )
    ]
    requests_df = (
        pairs_df.select(
            F.inline(F.array(F.struct(*_BLOCK_KEY_COLUMNS), F.struct(*reference_key))),
            *_SOURCE_KEY_COLUMNS,
        )
        .groupBy(_document_struct())
        .agg(F.collect_set(F.array("block", *_SOURCE_KEY_COLUMNS)).alias("requests"))
    )
    keyed_df = (texts_df.distinct() if has_duplicate_ids else texts_df).withColumn(
        "document", _document_struct()
    )
    factors_df = (
        join_document_metadata(keyed_df, stored(requests_df, "block-requests"), "inner")
        .drop("document")
        .mapInArrow(
            parser.cut_blocks,
            f"{_bigint_schema(_BLOCK_KEY_COLUMNS + _SOURCE_KEY_COLUMNS)}, words binary",
        )
        .repartition(*_SOURCE_KEY_COLUMNS)
        .sortWithinPartitions(*_SOURCE_KEY_COLUMNS, "doc_id")
        .mapInArrow(parser.parse, _bigint_schema(_FACTOR_COLUMNS))
    )
    return stored(factors_df, "factors"), variant


@dataclass(frozen=True)
class _Parser:
    """Indexing and parsing steps that run on the executors."""

    min_words: int
    block_words: int

    def __post_init__(self):
        if min(self.min_words, self.block_words) < 1:
            raise ValueError("min_words and block_words must be positive")

    def post_windows(
        self, batches: Iterator[pa.RecordBatch], buckets: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield the inverted index entries as postings.

        A window found in an earlier document of the same batch is paired map-side instead of being
        indexed. Hot windows are carried over to the next batch, so each is emitted roughly once
        per task.
        """
        hot_windows = np.empty(0, np.uint64)
        hot_blocks = np.empty((len(_BLOCK_KEY_COLUMNS), 0), np.int64)
        for batch in split_batches(batches, size=_INDEXED_BYTES):
            windows, bucket_hashes, blocks = self._windows(batch)
            windows = np.append(windows, hot_windows)
            blocks = np.hstack([blocks, hot_blocks])
            duplicate_idx, source_idx, is_redundant = _match_windows(windows, blocks)
            if len(emit_idx := np.flatnonzero(~is_redundant[: len(bucket_hashes)])):
                yield _build_postings(
                    bucket_hashes[emit_idx] % buckets,
                    windows[emit_idx],
                    blocks[:, emit_idx],
                )
            pairs = _deduplicate_pairs(
                blocks[:, duplicate_idx], blocks[:, source_idx]
            ).T.tobytes()
            row = {"bucket": batch["doc_id"][0].as_py() % buckets, "pairs": pairs}
            yield pa.RecordBatch.from_pylist([row], _POSTING_SCHEMA)
            hot_idx = np.flatnonzero(np.bincount(source_idx) > 1)
            hot_windows = windows[hot_idx]
            hot_blocks = blocks[:, hot_idx]

    def cut_blocks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the words of each requested block, keyed by its reference block."""
        for batch in split_batches(batches):
            keys, texts = [], []
            for row in batch.to_pylist():
                words = row["text"].encode().split()
                for request in row["requests"]:
                    start = request[0] * self.block_words
                    keys.append((row["doc_id"], row["variant"], *request))
                    texts.append(b" ".join(words[start : start + self._block_length]))
            columns = [*np.array(keys, np.int64).T, pa.array(texts, pa.binary())]
            yield pa.record_batch(
                columns, [*_BLOCK_KEY_COLUMNS, *_SOURCE_KEY_COLUMNS, "words"]
            )

    def parse(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Factorize blocks against their reference block, which must directly precede them."""
        reference = None
        for batch in split_batches(batches, "words"):
            factors = []
            for row in batch.to_pylist():
                words = tuple(row["words"].split())
                if row["doc_id"] == row["source_doc_id"]:
                    reference = ReferenceBlock(words, self.min_words)
                    continue
                block_offset, source_offset = (
                    row[name] * self.block_words for name in ("block", "source_block")
                )
                for start, length, ref_start in reference.factors(words):
                    span = (
                        block_offset + start,
                        length,
                        row["source_doc_id"],
                        source_offset + ref_start,
                    )
                    factors.append((row["doc_id"], row["variant"], *span))
            if factors:
                yield pa.record_batch(
                    list(np.array(factors, np.int64).T), list(_FACTOR_COLUMNS)
                )

    @property
    def _block_length(self) -> int:
        return self.block_words + self.min_words - 1

    def _windows(
        self, batch: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the window hashes, bucket hashes and block keys (shape 3 x n) of all windows.

        A separate hash selects the bucket, so window hashes only need to be unique within a
        bucket, and the risk of missing a reference to a collision does not grow with the corpus.
        """
        tokens = pc.ascii_split_whitespace(batch["text"])
        words = tokens.flatten().cast(pa.binary())
        non_empty = pc.binary_length(words).to_numpy() > 0
        word_counts = np.bincount(
            pc.list_parent_indices(tokens).to_numpy()[non_empty], minlength=len(batch)
        )
        encoded = words.dictionary_encode()
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_pylist()), np.uint64
        )
        word_hashes = word_hashes[encoded.indices.to_numpy()[non_empty]]

        windows, bucket_hashes = np.zeros(
            (2, max(0, len(word_hashes) - self.min_words + 1)), np.uint64
        )
        for offset in range(self.min_words):
            windows *= _HASH_MULTIPLIER
            windows += word_hashes[offset : offset + len(windows)]
            bucket_hashes += word_hashes[offset : offset + len(windows)]
        row_idx, start = expand_counts(word_counts)
        valid_idx = np.flatnonzero(start + self.min_words <= word_counts[row_idx])
        doc_id, variant = (
            batch[name].to_numpy()[row_idx[valid_idx]] for name in ("doc_id", "variant")
        )
        blocks = np.stack([doc_id, variant, start[valid_idx] // self.block_words])
        return windows[valid_idx], bucket_hashes[valid_idx] >> 32, blocks


def _build_postings(
    bucket: np.ndarray, windows: np.ndarray, blocks: np.ndarray
) -> pa.RecordBatch:
    """Build one posting per bucket. Vectorized because a large corpus has millions of buckets."""
    order = np.argsort(bucket.astype(np.min_scalar_type(bucket.max())), kind="stable")
    starts = np.flatnonzero(mark_run_starts(bucket[order]))
    offsets = np.append(starts, len(order))
    key_bytes = np.ascontiguousarray(blocks.T).view(np.uint8)
    varying_mask = (
        np.bitwise_or.reduce(blocks ^ blocks[:, :1], axis=1).view(np.uint8) > 0
    )
    columns = [
        bucket[order[starts]].view(np.int64),
        cut(windows[order], windows.itemsize * offsets),
        cut(key_bytes[:, varying_mask][order].ravel(), varying_mask.sum() * offsets),
        *(
            pa.repeat(constant.tobytes(), len(starts))
            for constant in (key_bytes[0], varying_mask)
        ),
        pa.nulls(len(starts), pa.binary()),
    ]
    return pa.record_batch(columns, schema=_POSTING_SCHEMA)


def _find_candidate_block_pairs(postings: pa.Table) -> pa.Table:
    """Pair each block in a bucket with the earlier blocks to parse it against."""
    windows, varying_bytes, template, varying_mask, pairs = (
        get_data_and_offsets(column.combine_chunks())[0]
        for column in postings.columns[1:]
    )
    entry_counts = pc.binary_length(postings["windows"]).drop_null().to_numpy() // 8
    key_bytes = np.repeat(template.reshape(-1, _BLOCK_KEY_BYTES), entry_counts, axis=0)
    key_bytes[
        np.repeat(
            varying_mask.view(bool).reshape(-1, _BLOCK_KEY_BYTES), entry_counts, axis=0
        )
    ] = varying_bytes
    blocks = key_bytes.view(np.int64).T
    duplicate_idx, source_idx, _ = _match_windows(windows.view(np.uint64), blocks)
    new_pairs = _deduplicate_pairs(blocks[:, duplicate_idx], blocks[:, source_idx])
    pairs = np.hstack([new_pairs, pairs.view(np.int64).reshape(-1, len(new_pairs)).T])
    return pa.table(list(pairs), [*_BLOCK_KEY_COLUMNS, *_SOURCE_KEY_COLUMNS])


def _match_windows(
    windows: np.ndarray, blocks: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Match each entry to an entry with the same window hash in an earlier document, if any.

    Returns the indices of the matched entries, the index of a source entry for each, and a mask of
    entries that need not be indexed: the matched entries and duplicates within a block.
    """
    order = np.argsort(windows)
    is_run_start = mark_run_starts(windows[order])
    repeated_idx = order[~(is_run_start & np.roll(is_run_start, -1))]
    repeated_idx = repeated_idx[
        np.lexsort((*blocks[::-1, repeated_idx], windows[repeated_idx]))
    ]
    is_redundant = np.zeros(len(windows), bool)
    is_redundant[repeated_idx] = True
    repeated_idx = repeated_idx[
        mark_run_starts(windows[repeated_idx], *blocks[:, repeated_idx])
    ]

    def get_run_start_indices(*columns: np.ndarray) -> np.ndarray:
        return np.maximum.accumulate(
            np.arange(len(repeated_idx)) * mark_run_starts(*columns)
        )

    run_start = get_run_start_indices(windows[repeated_idx])
    num_earlier = (
        get_run_start_indices(windows[repeated_idx], blocks[0, repeated_idx])
        - run_start
    )
    is_redundant[repeated_idx[num_earlier == 0]] = False
    source_positions = run_start + (num_earlier - 1) // FAN_OUT * FAN_OUT
    return (
        repeated_idx[num_earlier > 0],
        repeated_idx[source_positions[num_earlier > 0]],
        is_redundant,
    )


def _deduplicate_pairs(blocks: np.ndarray, sources: np.ndarray) -> np.ndarray:
    pairs = np.vstack([blocks, sources])
    pairs = pairs[:, np.lexsort(pairs)]
    return pairs[:, mark_run_starts(*pairs)]


def _remove_spans_from_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    batch = pa.record_batch({"text": texts.cast(pa.binary()), "spans": spans})
    result_type = pa.struct(
        {"text": pa.string(), "n_words": pa.int64(), "n_removed": pa.int64()}
    )
    chunks = (
        pa.array(
            [_remove_spans_from_text(**row) for row in sub_batch.to_pylist()],
            result_type,
        )
        for sub_batch in split_batches([batch])
    )
    return pa.concat_arrays([pa.array([], result_type), *chunks])


def _remove_spans_from_text(
    text: bytes | None, spans: list | None
) -> tuple[bytes | None, int, int]:
    if not spans:
        return text, len((text or b"").split()), 0
    data = np.frombuffer(text, np.uint8)
    is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    word_starts = np.flatnonzero(is_word_byte & mark_run_starts(is_word_byte))
    keep_mask = np.ones(len(word_starts), bool)
    for start, length in spans:
        keep_mask[start : start + length] = False
    cleaned_text = data[
        np.repeat([True, *keep_mask], np.diff(word_starts, prepend=0, append=len(data)))
    ].tobytes()
    return (
        cleaned_text if keep_mask[-1] else cleaned_text.rstrip(),
        len(keep_mask),
        len(keep_mask) - int(keep_mask.sum()),
    )


def _document_struct(variant: Column | None = None) -> Column:
    variant = F.col("variant") if variant is None else variant
    doc_id = F.col("doc_id").cast("long")
    return F.struct(doc_id.alias("doc_id"), variant.alias("variant")).alias("document")


def _bigint_schema(names: tuple[str, ...]) -> str:
    return ", ".join(f"{name} bigint" for name in names)
