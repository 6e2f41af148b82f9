import random

import numpy as np

from flowwarden.llm.cells import find_components_in_cells
from tests.builders import table
from tests.compare import assert_same_rows
from tests.llm.corpora import find_connected_components


def test_finds_edges_across_tiles_of_large_cells(spark):
    """Cover a cell dominated by one component, one with few resident rows, and one with none."""
    rng = random.Random(1)
    dense_cell = [
        (0, True, rng.choice([0, 0, 0, rng.randrange(80)])) for _ in range(150)
    ]
    sparse_cell = [(1, rng.random() < 0.2, rng.randrange(120)) for _ in range(150)]
    members = dense_cell + sparse_cell + [(2, False, 0)] * 30

    def is_linked(i: int, j: int) -> bool:
        cells, resident_flags, values = zip(members[i], members[j], strict=True)
        return (
            cells[0] == cells[1]
            and any(resident_flags)
            and abs(values[0] - values[1]) <= 1
        )

    def verify_pairs(rows, left, right):
        values = rows["value"].to_numpy()
        return np.abs(values[left] - values[right]) <= 1

    rows = [(node, *member) for node, member in enumerate(members)]
    schema = "node bigint, cell bigint, resident boolean, value int"
    roots = enumerate(find_connected_components(len(members), is_linked))
    assert_same_rows(
        find_components_in_cells(
            table(spark, rows, schema), verify_pairs, tile_rows=10
        ),
        [(node, root) for node, root in roots if node != root],
    )
