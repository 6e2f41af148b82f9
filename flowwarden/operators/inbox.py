"""Validate and parse unlabelled flow CSV files from the live inbox, one delivery per input row.

Flow meters differ in header order, padding and column set, and one malformed line must reject the
whole file. Spark's CSV source maps cells by position and validates each line independently, so
the files are parsed here with SQL expressions and cells are mapped by header name.

Flow meters do not quote values, so by default a quote is a literal character. With ``quoting``, a
double-quoted cell may contain commas, line breaks (read as line feeds) and doubled quotes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowwarden.functions.numbers import number_text
from flowwarden.functions.text import quoted
from flowwarden.operators.deliveries import (
    assign_delivery_status,
    when_status,
    is_watched,
)
from flowwarden.operators.messages import (
    encode_flow_json,
    cast_live_fields,
    get_live_keys,
)
from flowwarden.operators.once import with_columns_once
from flowwarden.schema import FEATURES

INBOX_SUFFIX = ".csv"
PUBLISHED = "published"

# From narrowest to widest. A column gets the widest type that any of its cells needs.
_CELL_TYPES = ("int", "bigint", "double", "string")
_INT, _BIGINT, _DOUBLE, _STRING = range(len(_CELL_TYPES))

_QUOTED_CELL_PATTERN = r'"(?:[^"]++|"")*+"(?=[,\n]|\z)'
_CELL_PATTERN = rf"(?:{_QUOTED_CELL_PATTERN}|[^,\n]*+)"
_VALID_CELL_PATTERN = rf'(?:{_QUOTED_CELL_PATTERN}|(?!")[^,\n]*+)'


def _split_cells(line: Column, quoting: bool) -> Column:
    if not quoting:
        return F.split(line, ",")

    def unquote(cell: Column) -> Column:
        unescaped = F.replace(
            F.substring(cell, 2, F.length(cell) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(cell.startswith('"'), unescaped).otherwise(cell)

    raw_cells = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_CELL_PATTERN})"), 1
    )
    return F.transform(raw_cells, unquote)


def _decode_content() -> Column:
    return F.replace(F.col("content").cast("string"), F.lit("\r\n"), F.lit("\n"))


def _parse_headers_and_lines(files: DataFrame, quoting: bool) -> DataFrame:
    """Replace ``content`` with the trimmed ``headers`` and the non-empty data ``lines``."""
    if quoting:
        lines = F.regexp_extract_all(
            _decode_content(), F.lit(f"{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+"), 0
        )
    else:
        lines = F.split(_decode_content(), "\n")
    with_lines = with_columns_once(files, {"lines": F.array_remove(lines, "")})
    headers = F.transform(
        _split_cells(F.get("lines", 0), quoting), lambda header: F.trim(header)
    )
    parsed_cols = {"headers": headers, "lines": F.slice("lines", 2, F.size("lines"))}
    return with_columns_once(with_lines.drop("content"), parsed_cols)


def _explode_lines_to_cells(
    files: DataFrame, keep_cols: Sequence[str], repartition: bool, quoting: bool
) -> DataFrame:
    """Explode ``lines`` into one row per data line, with its 1-based ``line_no`` and ``cells``.

    Lines stay in their file's partition unless ``repartition`` distributes them over all cores.
    """
    lines = files.select(*keep_cols, F.posexplode("lines").alias("place", "line"))
    if repartition:
        lines = lines.repartition(files.sparkSession.sparkContext.defaultParallelism)
    cells = _split_cells(F.col("line"), quoting).alias("cells")
    return lines.select(*keep_cols, F.expr("place + 1L AS line_no"), cells)


def inspect_inbox_files(deliveries: DataFrame, quoting: bool = False) -> DataFrame:
    """Validate deliveries, replacing ``content`` with ``watched``, ``error`` and ``line_count``."""
    if quoting:
        is_misquoted = ~_decode_content().rlike(
            rf"\A{_VALID_CELL_PATTERN}(?:[,\n]{_VALID_CELL_PATTERN})*+\z"
        )
        has_extra_cells = F.exists(
            "lines", lambda line: F.size(_split_cells(line, True)) > F.size("headers")
        )
    else:
        is_misquoted = F.lit(False)
        has_extra_cells = F.expr(
            "exists(lines, l -> substring_index(l, ',', size(headers)) != l)"
        )
    error = (
        F.when(F.col("headers").isNull(), "no header line")
        .when(F.col("misquoted"), "a quoted cell does not end with a quote")
        .when(
            F.size(F.array_distinct("headers")) < F.size("headers"),
            "a header is repeated",
        )
        .when(has_extra_cells, "a line has more cells than the header")
    )
    return _parse_headers_and_lines(
        deliveries.withColumn("misquoted", is_misquoted), quoting
    ).select(
        *deliveries.drop("content").columns,
        is_watched(INBOX_SUFFIX).alias("watched"),
        error.alias("error"),
        F.size("lines").cast("bigint").alias("line_count"),
    )


def build_inbox_ledger(
    inspected: DataFrame, already_ingested: DataFrame | None = None
) -> DataFrame:
    """Mark inspected deliveries as published, failed, duplicate or ignored."""
    ledger = assign_delivery_status(inspected, PUBLISHED, already_ingested)
    return ledger.withColumn("line_count", when_status(PUBLISHED, "line_count"))


def inbox_flows(
    files: DataFrame,
    features: Sequence[str] = FEATURES,
    repartition: bool = False,
    quoting: bool = False,
) -> DataFrame:
    """Parse valid files into one typed flow per data line. Missing columns and cells are null."""
    keys = [key for key in get_live_keys(features) if key != "source_file"]
    # Look up header indices once per file, not once per line.
    indices = F.transform(
        F.lit(keys), lambda key: F.array_position("headers", key).cast("int") - 1
    )
    indexed = _parse_headers_and_lines(files, quoting).withColumn("places", indices)
    lines = _explode_lines_to_cells(
        indexed, ["file_path", "places"], repartition, quoting
    )
    field_exprs = (
        f"get(cells, places[{i}]) AS {quoted(key)}" for i, key in enumerate(keys)
    )
    records = lines.selectExpr(
        "line_no",
        f"struct(file_path AS source_file, {', '.join(field_exprs)}) AS fields",
    )
    flows = cast_live_fields(records, ["line_no"], features)
    return flows.select("source_file", *map(quoted, flows.drop("source_file").columns))


def build_inbox_messages(
    files: DataFrame, repartition: bool = False, quoting: bool = False
) -> DataFrame:
    """Build a JSON ``message`` per data line of valid files, with ``source_file`` and ``line_no``.

    A message has a key for every header in its file. Cells are serialized as their original text,
    so no precision is lost; empty, missing and NaN cells become explicit nulls.
    """

    def nullify_missing(cell: Column) -> Column:
        # Nearly all cells start like a number and skip the more expensive NaN check.
        is_nan = ~cell.between("-", ":") & (F.lower(F.trim(cell)) == "nan")
        return F.when((cell != "") & ~is_nan, cell)

    # Append the file path as the last key, or overwrite an existing source_file column.
    source_file_pos = F.array_position("headers", "source_file")
    key_cols = {
        "keys": F.array_union("headers", F.lit(["source_file"])),
        "origin": F.when(source_file_pos > 0, source_file_pos - 1).otherwise(
            F.size("headers")
        ),
    }
    with_keys = _parse_headers_and_lines(files, quoting).withColumns(key_cols)
    lines = _explode_lines_to_cells(
        with_keys, ["file_path", *key_cols], repartition, quoting
    )
    cleaned = with_columns_once(lines, {"cells": F.transform("cells", nullify_missing)})
    values = F.transform(
        "keys",
        lambda _, i: F.when(i == F.col("origin"), F.col("file_path")).otherwise(
            F.get("cells", i)
        ),
    )
    message = encode_flow_json(F.map_from_arrays("keys", values)).alias("message")
    return cleaned.select(F.col("file_path").alias("source_file"), "line_no", message)


def infer_columns(files: DataFrame, quoting: bool = False) -> DataFrame:
    """Return the file count, value count and narrowest type of each header in valid files."""
    parsed = _parse_headers_and_lines(files, quoting)
    # The outer explode gives a header-only file one empty line, so that it is still counted.
    lines = parsed.select("headers", F.posexplode_outer("lines").alias("place", "line"))
    cells = lines.select(
        (F.zeroifnull("place") == 0).alias("opens_file"),
        F.inline(
            F.arrays_zip(
                F.col("headers").alias("header_name"),
                _split_cells(F.coalesce("line", F.lit("")), quoting).alias("cell"),
            )
        ),
    )
    cell = F.col("cell")
    widest_type = F.coalesce(
        F.max(F.when(cell != "", _infer_cell_type(cell))), F.lit(_STRING)
    )
    return cells.groupBy("header_name").agg(
        F.count_if("opens_file").alias("file_count"),
        F.count_if(cell != "").alias("value_count"),
        F.get(F.lit(list(_CELL_TYPES)), widest_type).alias("inferred_type"),
    )


def _infer_cell_type(cell: Column) -> Column:
    """Return the `_CELL_TYPES` index of the narrowest type that can hold a non-empty cell."""
    integral_type = (
        F.when(cell.try_cast("int").isNotNull(), _INT)
        .when(cell.try_cast("bigint").isNotNull(), _BIGINT)
        .otherwise(_DOUBLE)
    )
    return (
        F.when(cell.rlike(r"\A[+-]?+\d++\z"), integral_type)
        .when(number_text(cell).isNotNull(), _DOUBLE)
        .otherwise(_STRING)
    )
