import random
from collections import Counter, defaultdict

import pytest
from pyspark.errors import PythonException

from flowwarden.llm.packing import (
    SumOfSquaresPacker,
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
)
from tests.builders import table
from tests.compare import assert_same_rows, collect_dicts
from tests.llm.corpora import (
    token_ids_to_bytes,
    documents,
    reference_token_ids,
    make_edge_case_rows,
    with_clashing_columns,
    assert_and_drop_clashing_columns,
)

LENGTHS_SCHEMA = "doc_id bigint, piece int, length bigint"


def compute_expected_pieces(rows: list[tuple], capacity: int) -> list[tuple]:
    pieces = []
    for doc_id, text in rows:
        ids = [*reference_token_ids(text), 2]
        for piece, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(0, end - capacity)
            pieces.append(
                (doc_id, piece, start, end - start, token_ids_to_bytes(ids[start:end]))
            )
    return pieces


def count_valid_sequences(packed: list[dict], capacity: int) -> int:
    """Count the sequences, asserting that each is contiguous and within ``capacity``."""
    sequence_lengths = defaultdict(int)
    for row in sorted(packed, key=lambda row: row["offset"]):
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_each_placement_minimizes_sum_of_squares():
    def sum_of_squares(gaps: dict) -> int:
        return sum(count**2 for gap, count in Counter(gaps.values()).items() if gap)

    rng = random.Random(1)
    packer = SumOfSquaresPacker(20)
    gaps = {}
    for length in rng.choices(range(1, 21), k=300):
        candidates = {
            sequence: gap for sequence, gap in gaps.items() if gap >= length
        } or {-1: 20}
        options = [
            gaps | {sequence: gap - length} for sequence, gap in candidates.items()
        ]
        sequence, offset = packer.place(length)
        assert offset == 20 - gaps.get(sequence, 20)
        gaps[sequence] = 20 - offset - length
        assert gaps[sequence] >= 0 and sum_of_squares(gaps) == min(
            map(sum_of_squares, options)
        )


def test_handles_edge_case_rows_and_clashing_columns(spark):
    pieces = split_into_pieces(
        with_clashing_columns(documents(spark, make_edge_case_rows()), "piece"), 256, 2
    )
    packed = assert_and_drop_clashing_columns(
        pack_pieces(with_clashing_columns(pieces, "offset"), 256)
    )
    assert_same_rows(
        packed.drop("sequence_id", "offset"),
        compute_expected_pieces(make_edge_case_rows(), 256),
    )
    rows = collect_dicts(packed)
    sequences = {
        row["sequence_id"]: row["ids"]
        for row in collect_dicts(assemble_sequences(packed))
    }
    assert len(sequences) == count_valid_sequences(rows, 256)
    assert all(
        sequences[row["sequence_id"]].startswith(row["ids"], 4 * row["offset"])
        for row in rows
    )


def test_splits_only_documents_exceeding_capacity(spark):
    pieces = split_into_pieces(
        documents(spark, [(n, " a" * n) for n in (3, 4, 7)]), 4, 2
    )
    assert_same_rows(
        pieces.select("doc_id", "start", "length"),
        [(3, 0, 4), (4, 0, 1), (4, 1, 4), (7, 0, 4), (7, 4, 4)],
    )


def test_batched_packing_is_within_one_percent_of_lower_bound(spark):
    rng = random.Random(2)
    rows = [(i, 0, min(128, 1 + int(rng.expovariate(1 / 40)))) for i in range(20_000)]
    packed = collect_dicts(
        pack_pieces(table(spark, rows, LENGTHS_SCHEMA), 128, lot_size=4_000)
    )
    assert (
        len(packed) == len(rows)
        and len({row["sequence_id"] >> 32 for row in packed}) == 5
    )
    assert (
        count_valid_sequences(packed, 128) <= 1.01 * sum(row[2] for row in rows) / 128
    )


def test_raises_when_piece_exceeds_capacity(spark):
    with pytest.raises(PythonException, match="fits no sequence"):
        pack_pieces(table(spark, [(1, 0, 9)], LENGTHS_SCHEMA), 8).collect()


def test_empty_input_returns_empty_result(spark):
    assert pack_pieces(split_into_pieces(documents(spark, []), 8, 2), 8).isEmpty()
