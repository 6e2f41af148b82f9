"""String helpers for file names, protocol names and other text."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowwarden.schema import PROTOCOL_NAMES


def quoted(name: str) -> str:
    """Backtick-quote a column name for SQL, so it may contain spaces, dots or slashes."""
    return "`" + name.replace("`", "``") + "`"


def lookup(key: Column, mapping: Mapping) -> Column:
    """Look up ``key`` in a small constant mapping, returning null if it is missing."""
    if not mapping:
        return F.lit(None)
    map_col = F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))
    return F.try_element_at(map_col, key)


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)


def base_name(path: Column) -> Column:
    """Return the part of a path after its last slash or backslash."""
    return F.substring_index(F.substring_index(path, "/", -1), "\\", -1)


def day_from_path(path: Column) -> Column:
    """Return the file name without its lowercase ``.csv`` suffix, or ``""`` for any other path."""
    file_name = base_name(path)
    return F.when(
        path.endswith(".csv"), F.left(file_name, F.length(file_name) - 4)
    ).otherwise("")


def input_file_path() -> Column:
    """Return the URL-decoded path of the file that a row was read from.

    Spark URL-encodes the path but leaves ``+`` unescaped, which a decoder would read as a space.
    """
    return F.url_decode(
        F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    )


def protocol_name(protocol: Column) -> Column:
    """Map a protocol number to ``ICMP``, ``TCP`` or ``UDP``; cast any other number to a string."""
    return F.coalesce(lookup(protocol, PROTOCOL_NAMES), protocol.cast("string"))
