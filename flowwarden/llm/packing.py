"""Pack documents into training sequences using sum-of-squares bin packing.

The algorithm (Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing", 2006) counts open
sequences by remaining capacity (gap) and places each piece so as to minimize the sum of squared
counts. This keeps many gap sizes available, so most sequences are filled exactly.
Unlike the paper's unbounded stream, a corpus is finite and any gaps left at the end are wasted,
so a new sequence is opened only when a piece does not fit in any open one.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowwarden.llm.batches import (
    cut,
    expand_counts,
    get_data_and_offsets,
    lengths_to_offsets,
    split_batches,
)
from flowwarden.llm.corpus import select_id_and_text, isolate_columns
from flowwarden.llm.tokens import TOKEN_ID_DTYPE, broadcast_tokenizer
from flowwarden.sources.storage import stored

PIECES_PER_PACKING_GROUP = 16_000
_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_PLACEMENT_SCHEMA = "sequence_id bigint, offset bigint"


def split_into_pieces(
    docs: DataFrame, capacity: int, eos_token_id: int, tokenizer_path: str | None = None
) -> DataFrame:
    """Tokenize documents, append ``eos_token_id``, and split those longer than ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset within the document),
    ``length`` and ``ids``. The first piece holds the remainder and all others are full. Null or
    empty text yields only the EOS token. Every row is processed, including duplicates and rows with
    a null ``doc_id``. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        codec = tokenizer.codec()
        for batch in split_batches(batches):
            data, offsets = get_data_and_offsets(
                codec.encode(batch["text"], eos_token_id)
            )
            token_counts = np.diff(offsets) // TOKEN_ID_DTYPE.itemsize
            row_idx, piece_idx = expand_counts(-(-token_counts // capacity))
            remainder = ((token_counts - 1) % capacity + 1)[row_idx]
            length = np.where(piece_idx == 0, remainder, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": remainder + piece_idx * capacity - length,
                    "length": length,
                    "ids": cut(
                        data, lengths_to_offsets(length) * TOKEN_ID_DTYPE.itemsize
                    ),
                }
            )

    return select_id_and_text(docs).mapInArrow(tokenize_and_split, _PIECE_SCHEMA)


def pack_pieces(
    pieces: DataFrame, capacity: int, lot_size: int = PIECES_PER_PACKING_GROUP
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, contiguous from 0.

    Requires ``doc_id``, ``piece`` and a ``length`` between 1 and ``capacity``. Other columns are
    preserved unless an output column replaces them. Pieces are hash-partitioned into groups of
    about ``lot_size``, so every group reflects the corpus's length distribution. Each group is
    streamed through its own task, longest piece first, with only its open sequences in memory.

    Duplicate rows are each placed. The hash includes the input partition id, so duplicates also
    spread across groups. Ties within a group are broken by ``doc_id`` and ``piece``.
    """
    working_df, restore_columns = isolate_columns(pieces, "doc_id", "piece", "length")
    group_hash = F.xxhash64("doc_id", "piece", "length", F.spark_partition_id())
    working_df = stored(working_df.withColumn("lot", group_hash), "pieces")
    num_groups = max(1, math.ceil(working_df.count() / lot_size))
    partitioned_df = (
        working_df.withColumn("lot", F.pmod("lot", F.lit(num_groups)).cast("int"))
        .repartitionById(num_groups, "lot")
        .sortWithinPartitions("lot", F.desc("length"), "doc_id", "piece")
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_group_id = packer = None
        for batch in batches:
            placements = np.empty((2, len(batch)), np.int64)
            rows = zip(
                batch["lot"].to_pylist(), batch["length"].to_pylist(), strict=True
            )
            for row_idx, (group_id, length) in enumerate(rows):
                if group_id != current_group_id:
                    current_group_id = group_id
                    packer = SumOfSquaresPacker(capacity, first_sequence=group_id << 32)
                placements[:, row_idx] = packer.place(length)
            yield batch.append_column("sequence_id", placements[0]).append_column(
                "offset", placements[1]
            )

    schema = StructType(
        partitioned_df.schema.fields + StructType.fromDDL(_PLACEMENT_SCHEMA).fields
    )
    return restore_columns(
        partitioned_df.mapInArrow(pack_partition, schema), "sequence_id", "offset"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
            concatenated_ids.alias("ids"),
        )
    )


class SumOfSquaresPacker:
    """Bin packer for one packing group that indexes open sequences by remaining capacity."""

    def __init__(self, capacity: int, first_sequence: int = 0):
        self._capacity = capacity
        self._next_sequence = first_sequence
        self._counts = np.zeros(capacity, np.int64)
        self._open: list[list[int]] = [[] for _ in range(capacity)]

    def place(self, length: int) -> tuple[int, int]:
        """Place a piece and return its sequence id and offset. Ties go to the smallest gap."""
        if not length or not 0 < length <= self._capacity:
            raise ValueError(
                f"A piece of length {length} fits no sequence of {self._capacity}"
            )
        gap = self._best_gap(length)
        if gap == self._capacity:
            sequence_id = self._next_sequence
            self._next_sequence += 1
        else:
            sequence_id = self._open[gap].pop()
            self._counts[gap] -= 1
        if remaining := gap - length:
            self._open[remaining].append(sequence_id)
            self._counts[remaining] += 1
        return sequence_id, self._capacity - gap

    def _best_gap(self, length: int) -> int:
        source_counts = self._counts[length:]
        target_counts = self._counts[:-length]
        if not source_counts.any():
            return self._capacity
        cost_delta = np.where(
            source_counts > 0, (2 * target_counts + 1) - (2 * source_counts - 1), np.inf
        )
        # An exact fit fills the sequence, and full sequences are excluded from the sum.
        cost_delta[0] -= 1
        return length + int(cost_delta.argmin())
