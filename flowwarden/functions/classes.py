"""Column expressions that map raw labels to attack categories and probabilities to predictions."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowwarden.functions.text import lookup
from flowwarden.schema import DEFAULT_TAXONOMY, OTHER, UNKNOWN, Taxonomy


def attack_category(label: Column, taxonomy: Taxonomy = DEFAULT_TAXONOMY) -> Column:
    """Map a raw label to its category by exact match, or to ``OTHER`` if null or unlisted."""
    return F.coalesce(lookup(label, taxonomy), F.lit(OTHER))


def class_index(class_name: Column, labels: Sequence[str]) -> Column:
    """Return the index of a class in ``labels``. Null and unseen names map to ``len(labels)``."""
    index_by_label = {label: index for index, label in enumerate(labels)}
    return F.coalesce(lookup(class_name, index_by_label), F.lit(len(labels)))


def predicted_category(
    index: Column, labels: Sequence[str], strict: bool = False
) -> Column:
    """Map a class index to its name. Null or unknown gives ``UNKNOWN``, or raises if ``strict``."""
    int_index = index.try_cast("int")
    class_name = F.when(int_index == index, F.get(F.lit(list(labels)), int_index))
    if not strict:
        return F.coalesce(class_name, F.lit(UNKNOWN))
    return F.coalesce(
        class_name, F.raise_error(F.format_string("Unknown class index: %s", index))
    )


def confidence(probabilities: Column) -> Column:
    """Return the highest class probability."""
    return F.array_max(probabilities)


def most_probable(probabilities: Column) -> Column:
    """Return the index of the most probable class (argmax), breaking ties by lowest index."""
    return (F.array_position(probabilities, confidence(probabilities)) - 1).cast("int")


def round_confidence(value: Column, digits: int = 2) -> Column:
    """Round a confidence half up based on its decimal representation, so 0.285 gives 0.29."""
    return F.round(value, digits)


def confidence_percent(value: Column) -> Column:
    """Convert a confidence to an integer percentage, rounding half up."""
    return (value.cast("decimal(3, 2)") * 100).cast("int")
