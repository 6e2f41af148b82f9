import random
from itertools import combinations_with_replacement

import numpy as np
import pytest
import xxhash

from flowwarden.llm import simhash
from tests.builders import table
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    documents,
    find_connected_components,
    min_ids_by_group,
    make_edge_case_rows,
    prose,
    with_clashing_columns,
    assert_and_drop_clashing_columns,
    words,
)


def bitwise_majority_vote(hashes: list[int]) -> int:
    bits = (
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return sum(1 << bit for bit in bits)


def reference_fingerprint(text: str | None) -> int:
    tokens = [word.encode().lower() for word in words(text)]
    shingles = [tokens[i : i + 3] for i in range(max(len(tokens) - 2, bool(tokens)))]
    return bitwise_majority_vote(
        [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    )


def reference_duplicate_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    roots = find_connected_components(
        len(rows), lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    )
    return list(
        zip(
            (row[0] for row in rows),
            fingerprints,
            min_ids_by_group(rows, roots),
            strict=True,
        )
    )


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def test_groups_edge_case_rows_short_texts_and_near_duplicates(spark):
    long_text = prose(9, 2_000)
    rows = [
        *make_edge_case_rows(),
        (20, "One"),
        (21, "oNE \n"),
        (22, "É b"),
        (23, "é B"),
        (None, "alone"),
    ]
    rows += [(30, long_text), (31, f"{long_text} again")]
    result = simhash.find_near_duplicate_groups(
        with_clashing_columns(documents(spark, rows), "fingerprint")
    )
    expected = [
        (doc_id, signed(bits), group_id)
        for doc_id, bits, group_id in reference_duplicate_groups(rows)
    ]
    assert expected[-1][2] == 30
    assert_same_rows(result, expected)


def test_manhattan_distance_is_lower_bound_on_hamming_distance():
    left, right = np.random.default_rng(1).integers(-(2**63), 2**63, (2, 5_000))
    counts = [
        np.bitwise_count(bits[:, None] >> np.arange(0, 64, 2) & 3)
        for bits in (left, right)
    ]
    manhattan = np.abs(counts[0].astype(int) - counts[1]).sum(axis=1)
    assert (manhattan == simhash.manhattan_distance(left, right)).all()
    assert (manhattan <= simhash.hamming_distance(left, right)).all()


@pytest.mark.parametrize("radius", range(5))
@pytest.mark.parametrize("further_blocks", range(4))
def test_any_offset_within_radius_is_at_most_one_step_in_some_grid(
    radius, further_blocks
):
    grids = list(map(set, simhash.build_covering_grids(radius, further_blocks)))
    for steps in combinations_with_replacement(range(0, 64, 2), radius):
        assert any(sum(axis in grid for axis in steps) <= 1 for grid in grids)


def test_grid_selection_bounds_cell_size_as_input_grows():
    assert simhash.select_cheapest_grids(3, 0) == simhash.build_covering_grids(3)
    for num_points in (10**6, 10**8, 10**9, 10**10, 10**11, 10**12):
        min_axes = min(map(len, simhash.select_cheapest_grids(3, num_points)))
        assert num_points * (3 / 8) ** min_axes < 250


@pytest.mark.parametrize(
    ("radius", "tile_rows", "grids"),
    [
        (3, 4_096, None),
        (3, 5, None),
        (1, 4_096, None),
        (6, 4_096, None),
        (3, 4_096, simhash.select_cheapest_grids(3, 10**12)),
    ],
)
def test_grid_join_matches_brute_force(spark, radius, tile_rows, grids):
    rng, fingerprints = random.Random(radius), [0, 2**64 - 1]
    for _ in range(400):
        base = rng.choice(fingerprints) if rng.random() < 0.9 else rng.getrandbits(64)
        flipped_bits = rng.sample(
            range(64), rng.choice([1, radius, radius, radius + 1])
        )
        fingerprints.append(base ^ sum(1 << bit for bit in flipped_bits))
    fingerprints = sorted(set(fingerprints), key=signed)
    roots = find_connected_components(
        len(fingerprints),
        lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius,
    )
    nodes = table(
        spark, [(signed(bits),) for bits in fingerprints], "fingerprint bigint"
    )
    assert_same_rows(
        simhash.cluster_fingerprints(nodes, radius, tile_rows, grids),
        [
            (signed(bits), signed(fingerprints[root]))
            for bits, root in zip(fingerprints, roots, strict=True)
        ],
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = prose(1, 50)
    rows = [(5, text), (3, text.upper()[:1] + text[1:]), (None, text)]
    rows += [(7, "x"), (7, "x"), (9, None), (8, "")]
    deduplicated = simhash.drop_near_duplicates(
        with_clashing_columns(documents(spark, rows))
    )
    assert_same_rows(
        assert_and_drop_clashing_columns(deduplicated), [rows[1], (7, "x"), (8, "")]
    )


def test_empty_input_returns_empty_result(spark):
    assert simhash.find_near_duplicate_groups(documents(spark, [])).isEmpty()
