"""Shared helpers for operators on document DataFrames."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
DOCUMENT_KEY_TYPE = "struct<unnumbered: boolean, doc_id: bigint, variant: bigint>"


def text_or_empty(col_name: str = "text") -> Column:
    """Return the text column with nulls replaced by the empty string."""
    return F.coalesce(F.col(col_name), F.lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace, without normalization."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long, and ``text`` with nulls replaced by the empty string."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def document_key() -> Column:
    """Build a sort and join key that identifies documents even with duplicate or null ids.

    Keys sort by ``doc_id``, nulls last, and then by a hash of the text. Rows share a key only if
    both match. The key is never null, so joins on it do not drop rows.
    """
    return F.struct(
        F.col("doc_id").isNull().alias("unnumbered"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("variant"),
    )


def select_key_and_text(docs: DataFrame) -> DataFrame:
    """Select `document_key` as ``document``, and ``text`` with nulls replaced by the empty string."""
    return docs.select(document_key().alias("document"), text_or_empty().alias("text"))


def isolate_columns(
    df: DataFrame, *used_cols: str
) -> tuple[DataFrame, Callable[..., DataFrame]]:
    """Rename all columns except ``used_cols`` to avoid collisions with intermediate columns.

    Also returns ``restore_columns(result_df, *added_cols)``, which selects the original columns
    under their original names, then ``added_cols``. An added column replaces one of the same name.
    """
    original_names = df.columns
    temp_names = [
        name.lower() if name.lower() in used_cols else f"_aside_{i}"
        for i, name in enumerate(original_names)
    ]

    def restore_columns(result_df: DataFrame, *added_cols: str) -> DataFrame:
        name_pairs = zip(temp_names, original_names, strict=True)
        restored_cols = (
            F.col(temp_name).alias(name)
            for temp_name, name in name_pairs
            if name.lower() not in added_cols
        )
        return result_df.select(*restored_cols, *added_cols)

    return df.toDF(*temp_names), restore_columns


def join_document_metadata(
    docs: DataFrame, metadata: DataFrame, how: str = "left"
) -> DataFrame:
    """Join texts to narrow metadata with one row per ``document``, without sorting the texts.

    The join forces its own shuffle, so adaptive query execution can split partitions skewed by a
    heavily duplicated row.
    """
    left, right = (
        df.withColumn("_hash", F.xxhash64("document")) for df in (docs, metadata)
    )
    return left.join(right.hint("shuffle_hash"), ["_hash", "document"], how).drop(
        "_hash"
    )
