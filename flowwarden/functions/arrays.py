"""Column expressions over arrays."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def constant_array(values: Sequence, element_type: str) -> Column:
    """Build an array from one JSON literal; ``lit`` would create an expression per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def count_at_most(sorted_array: Column, array_length: int, value: Column) -> Column:
    """Count the elements of ``sorted_array`` that are at most ``value``, using binary search."""
    strides = [1 << bit for bit in reversed(range(max(1, array_length).bit_length()))]

    def advance(count: Column, stride: Column) -> Column:
        can_advance = F.get(sorted_array, count + stride - 1) <= value
        return F.when(can_advance, count + stride).otherwise(count)

    return F.aggregate(F.lit(strides), F.lit(0), advance)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a lambda reads it per element."""
    return F.transform(F.array(value), lambda x: func(x))[0]
