"""The train/test split shared by all models."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowwarden.operators.profiling import count_flows
from flowwarden.schema import TARGET

TRAIN_FRACTION = 0.7
SEED = 42


def is_training_row(
    train: float = TRAIN_FRACTION, seed: int = SEED, key: str = "id"
) -> Column:
    """Return whether a row is in the training set, based only on a seeded hash of its key.

    Unlike a random split, this is deterministic across file layouts and task retries, and
    duplicate rows never end up in both sets.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    bucket = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 100
    return bucket < round(train * 100)


def split_name(
    train: float = TRAIN_FRACTION, seed: int = SEED, key: str = "id"
) -> Column:
    """Return a column that labels each row as ``train`` or ``test``."""
    return (
        F.when(is_training_row(train, seed, key), "train")
        .otherwise("test")
        .alias("split_name")
    )


def train_test_split(
    flows: DataFrame,
    train: float = TRAIN_FRACTION,
    seed: int = SEED,
    key: str | None = "id",
) -> tuple[DataFrame, DataFrame]:
    """Split flows by the hash of ``key``, or randomly if it is ``None``, without stratification."""
    if key is None:
        train_df, test_df = flows.randomSplit([train, 1 - train], seed)
        return train_df, test_df
    is_train = is_training_row(train, seed, key)
    return flows.filter(is_train), flows.filter(~is_train)


def split_class_counts(
    flows: DataFrame, split_col: Column | None = None, target: str = TARGET
) -> DataFrame:
    """Compute the size and class distribution of each split in a single scan."""
    split_col = split_name() if split_col is None else split_col.alias("split_name")
    return (
        count_flows(flows, split_col, target)
        .withColumn(
            "split_rows", F.sum("flow_count").over(Window.partitionBy("split_name"))
        )
        .withColumn("share", F.col("flow_count") / F.col("split_rows"))
    )
