import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flowwarden.llm import substrings
from flowwarden.llm.substrings import (
    ReferenceBlock,
    find_duplicate_spans,
    remove_duplicate_spans,
)
from tests.builders import make_arrow_table
from tests.compare import assert_same_rows, collect_tuples
from tests.llm.corpora import (
    SCHEMA,
    documents,
    make_edge_case_rows,
    prose,
    with_clashing_columns,
    assert_and_drop_clashing_columns,
    words,
)


def windows(sequence, length: int) -> list[tuple]:
    return [tuple(sequence[i : i + length]) for i in range(len(sequence) - length + 1)]


def reference_duplicate_positions(rows: list[tuple], length: int) -> list[set[int]]:
    first_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda r: r[0]
    ):
        for window in windows(words(text), length):
            first_doc_ids.setdefault(window, doc_id)
    return [
        {
            start + offset
            for start, window in enumerate(windows(words(text), length))
            if doc_id is not None and first_doc_ids[window] < doc_id
            for offset in range(length)
        }
        for doc_id, text in rows
    ]


def assert_removal_matches_reference(result, rows: list[tuple], length: int) -> None:
    expected = []
    for (doc_id, text), removed_positions in zip(
        rows, reference_duplicate_positions(rows, length), strict=True
    ):
        remaining_words = [
            word for i, word in enumerate(words(text)) if i not in removed_positions
        ]
        expected.append(
            (doc_id, remaining_words, len(words(text)), len(removed_positions))
        )
    assert_same_rows(
        [(row[0], words(row[1]), *row[2:]) for row in collect_tuples(result)], expected
    )


def make_overlapping_documents(count: int) -> list[tuple]:
    """Generate texts from a three-word vocabulary so that matches overlap in every possible way."""
    rng = random.Random(2)
    return [
        (i, " ".join(rng.choices("abc", k=rng.randrange(70)))) for i in range(count)
    ]


@settings(max_examples=400, deadline=None, database=None)
@given(st.text("ab", max_size=30), st.text("ab", max_size=30), st.integers(1, 6))
def test_factors_cover_exactly_the_windows_shared_with_reference(
    reference, text, length
):
    factors = list(ReferenceBlock(tuple(reference), length).factors(tuple(text)))
    assert all(
        text[start : start + n] == reference[ref_start : ref_start + n]
        for start, n, ref_start in factors
    )
    match_starts = (
        i
        for i, window in enumerate(windows(text, length))
        if "".join(window) in reference
    )
    covered = {start + offset for start in match_starts for offset in range(length)}
    assert {start + offset for start, n, _ in factors for offset in range(n)} == covered


def test_finds_match_spanning_greedy_factor_boundary():
    assert list(ReferenceBlock(tuple("abcde-cdefg"), 4).factors(tuple("abcdefg"))) == [
        (0, 5, 0),
        (3, 4, 7),
    ]


@pytest.mark.parametrize(("length", "block"), [(7, 5), (6, 128)])
def test_removes_overlapping_matches_regardless_of_block_size(spark, length, block):
    rows = make_overlapping_documents(60)
    assert_removal_matches_reference(
        remove_duplicate_spans(documents(spark, rows), length, block), rows, length
    )


def test_handles_edge_case_rows_and_clashing_columns(spark):
    docs = with_clashing_columns(documents(spark, make_edge_case_rows()), "N_Words")
    assert_removal_matches_reference(
        assert_and_drop_clashing_columns(remove_duplicate_spans(docs)),
        make_edge_case_rows(),
        13,
    )


def test_preserves_whitespace_nulls_and_matches_below_min_length(spark):
    shared_text = prose(1, 13)
    rows = [
        (1, shared_text),
        (2, f" a\t\tb\n{shared_text}\nc  d\n{shared_text} "),
        (3, f"{prose(1, 12)}\n"),
        (4, None),
    ]
    deduplicated = remove_duplicate_spans(documents(spark, rows)).select(
        "doc_id", "text"
    )
    assert_same_rows(deduplicated, [rows[0], (2, " a\t\tb\nc  d"), *rows[2:]])


def test_each_span_references_matching_words_in_earlier_document(spark):
    rows = make_overlapping_documents(30)
    covered = [set() for _ in rows]
    for doc_id, start, length, source_id, source_start in collect_tuples(
        find_duplicate_spans(documents(spark, rows), 7, 9)
    ):
        assert source_id < doc_id and length >= 7
        assert (
            words(rows[doc_id][1])[start:][:length]
            == words(rows[source_id][1])[source_start:][:length]
        )
        covered[doc_id].update(range(start, start + length))
    assert covered == reference_duplicate_positions(rows, 7)


def test_limits_fan_out_per_reference_for_hot_window():
    doc_ids = np.arange(10_000)
    blocks = np.stack([doc_ids, 0 * doc_ids, 0 * doc_ids])
    later, earlier, _ = substrings._match_windows(
        np.zeros(len(doc_ids), np.uint64), blocks
    )
    assert sorted(later) == list(doc_ids[1:]) and (earlier < later).all()
    assert np.bincount(earlier).max() == substrings.FAN_OUT


def test_hot_passage_is_indexed_once_per_task_and_all_duplicates_are_removed(
    spark, monkeypatch
):
    monkeypatch.setattr(substrings, "_INDEXED_BYTES", 1_000)
    rows = [(i * 2**40, f"{prose(1, 13)} own{i}") for i in range(200)]
    batches = make_arrow_table(
        [(*row, 0) for row in rows], f"{SCHEMA}, variant bigint"
    ).to_batches()
    postings = pa.Table.from_batches(
        substrings._Parser(13, 128).post_windows(batches, buckets=5)
    )
    assert len(b"".join(postings["windows"].drop_null().to_pylist())) == 8 * (
        len(rows) + 1
    )
    assert_removal_matches_reference(
        remove_duplicate_spans(documents(spark, rows)), rows, 13
    )


def test_empty_input_returns_empty_result(spark):
    assert remove_duplicate_spans(documents(spark, [])).isEmpty()
