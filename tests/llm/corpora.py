"""Small test corpora. All texts, including the garbled ones, are synthetic."""

import os
import random
import re
from collections.abc import Iterable, Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.builders import table

SCHEMA = "doc_id bigint, text string"
# Column names that the operators use internally, plus some that need quoting in SQL.
CLASHING_COLUMNS = (
    "document _hash _aside_0 _once_0 spans cut dropped key bin lot measures stratum cutoffs shape "
    "rejected variant node root a.b c`d"
).split()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: int, length: int) -> str:
    """Generate ``length`` random words. Different seeds share no long word sequences."""
    rng = random.Random(seed)
    return " ".join(
        (
            rng.choice(["the", "of", "and", "to"])
            if rng.random() < 0.25
            else "".join(rng.choices("abcdefghiklmnoprstuéß", k=rng.randint(3, 8)))
        )
        for _ in range(length)
    )


def make_edge_case_rows() -> list[tuple]:
    """Build rows with edge-case values.

    Covers nulls, empty and very long texts, unusual whitespace, duplicate and extreme ids, and
    duplicate rows.
    """
    shared_text = prose(1, 40)
    return [
        (1, shared_text),
        (2, None),
        (3, ""),
        (4, " \t\n\r\x0b\x0c "),
        (5, f"  {prose(2, 5)}\n\n{shared_text}\t{prose(3, 5)} \n"),
        (6, prose(4, 30)),
        (6, f"{prose(4, 30)} {shared_text}"),
        (7, shared_text),
        (7, shared_text),
        (None, shared_text),
        (None, None),
        (8, "naïve\u00a0İSTANBUL 中文\u2003😀 \x00 it's <|endoftext|>  \u0085 x\x1cy"),
        (9, prose(5, 30_000)),
        (10, "x" * 20_000),
        (-(2**63), prose(6, 20)),
        (2**63 - 1, f"{prose(6, 20)} {prose(5, 300)}"),
    ]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    return table(spark, rows, SCHEMA).repartition(partitions)


def with_clashing_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    return df.select(
        "*", *(F.lit("mine").alias(name) for name in (*CLASHING_COLUMNS, *extra_cols))
    )


def assert_and_drop_clashing_columns(result: DataFrame) -> DataFrame:
    """Assert that an operator passed ``CLASHING_COLUMNS`` through unchanged, then drop them."""
    checks = [f"`{name.replace('`', '``')}` = 'mine'" for name in CLASHING_COLUMNS]
    output_cols = [name for name in result.columns if name not in CLASHING_COLUMNS]
    return result.filter(F.isnull(F.assert_true(F.expr(" AND ".join(checks))))).select(
        *output_cols
    )


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def library_tokenizer(path: str | None = None) -> Tokenizer:
    return Tokenizer.from_file(path or tokenizer_path())


def reference_token_ids(text: str | None, path: str | None = None) -> list[int]:
    return library_tokenizer(path).encode(text or "", add_special_tokens=False).ids


def token_ids_to_bytes(ids: Iterable[int]) -> bytes:
    return b"".join(id_.to_bytes(4, "little") for id_ in ids)


def find_connected_components(num_nodes: int, is_linked) -> list[int]:
    """Return the lowest node index in each node's connected component by checking all pairs."""
    roots = list(range(num_nodes))
    for high in range(num_nodes):
        for low in range(high):
            if roots[low] != roots[high] and is_linked(low, high):
                new_root, old_root = sorted((roots[low], roots[high]))
                roots = [new_root if root == old_root else root for root in roots]
    return roots


def min_ids_by_group(rows: Sequence[tuple], groups: Sequence[int]) -> list[int | None]:
    """Return the minimum non-null id in each row's group, or None if the group has none."""
    members = [
        (row[0], group)
        for row, group in zip(rows, groups, strict=True)
        if row[0] is not None
    ]
    min_ids = {group: doc_id for doc_id, group in sorted(members, reverse=True)}
    return [min_ids.get(group) for group in groups]
