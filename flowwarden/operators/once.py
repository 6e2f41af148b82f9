"""Add expensive columns so that they are evaluated only once per row."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Like ``withColumns``, but evaluate each expression once; use for parsing or model scoring.

    Catalyst pushes a filter below a projection by copying the projected expression into each of
    its predicates, and then evaluates it again for the output. It cannot do that with the output
    of a generator, so the columns are passed through a one-row ``inline``. Filters on other
    columns are still pushed down to the scan.
    """
    if not columns:
        return df
    aliases = {name: f"_once_{i}" for i, name in enumerate(columns)}
    values = F.struct(*(columns[name].alias(alias) for name, alias in aliases.items()))
    inlined = df.select("*", F.inline(F.array(values)))
    renamed = inlined.withColumns(
        {name: F.col(alias) for name, alias in aliases.items()}
    )
    return renamed.drop(*aliases.values())
