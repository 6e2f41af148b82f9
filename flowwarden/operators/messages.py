"""Encode, decode and validate flow messages: flat JSON objects keyed by flow file headers.

None of these transformations shuffle, and all of them support streaming DataFrames.
"""

import json
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowwarden.functions.numbers import (
    all_finite,
    feature_array,
    is_finite,
    parse_number_array,
    number_text,
    whole_number,
)
from flowwarden.functions.text import quoted
from flowwarden.functions.times import TIME_FORMAT, parse_time
from flowwarden.operators.cleaning import cast_rate_columns
from flowwarden.operators.once import with_columns_once
from flowwarden.schema import FEATURES, FIVE_TUPLE, get_live_headers

LIVE_IDENTITY_COLUMNS = ("source_file", "flow_id", *FIVE_TUPLE, "ts")
_INTEGER_COLUMNS = ("src_port", "dst_port", "protocol")
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'


def get_live_keys(features: Iterable[str] = FEATURES) -> list[str]:
    """Return the distinct message keys that the identity columns and features can be read from."""
    names = (*LIVE_IDENTITY_COLUMNS, *features)
    return list(dict.fromkeys(key for name in names for key in get_live_headers(name)))


def _with_parsed_object(messages: DataFrame, object_type: str) -> DataFrame:
    """Add ``_object``: the payload parsed as ``object_type``, or null if not a single JSON object.

    Spark's parser ignores anything after the first value. To detect trailing content, the payload
    is wrapped in an array whose second element must be a sentinel derived from the payload's hash.
    """
    text = F.col("payload").cast("string")
    sentinel = F.xxhash64("payload").cast("string")
    wrapped = F.concat(
        F.lit("["), text, F.lit(',{"source_file":"'), sentinel, F.lit('"}]')
    )
    # Besides NaN, Infinity and -Infinity, the parser accepts +Infinity, +INF and -INF; reject those.
    contains_inf = text.contains("INF") | text.contains("+Inf")
    has_invalid_token = contains_inf & F.regexp_replace(
        text, _JSON_STRING_PATTERN, ""
    ).rlike(r"INF|\+Inf")
    parsed = F.when(
        F.is_valid_utf8(text) & ~has_invalid_token,
        F.from_json(wrapped, f"array<{object_type}>", {"allowSingleQuotes": "false"}),
    )
    values = F.col("_values")
    is_single_object = (F.size(values) == 2) & (
        F.get(values, 1)["source_file"] == sentinel
    )
    return (
        with_columns_once(messages, {"_values": parsed})
        .withColumn("_object", F.when(is_single_object, F.get(values, 0)))
        .drop("_values")
    )


def decode_flow_json(messages: DataFrame) -> DataFrame:
    """Add ``data``: each payload parsed as a map of strings, or null if it is malformed."""
    return _with_parsed_object(messages, "map<string, string>").withColumnRenamed(
        "_object", "data"
    )


def project_payload(messages: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``fields``: a struct with each key's string value, or null if the payload is malformed.

    Keys must match exactly; a missing key gives null. Values of other keys are never materialised.
    """
    fields_ddl = ", ".join(
        f"{quoted(key)}: string" for key in dict.fromkeys(["source_file", *keys])
    )
    return _with_parsed_object(messages, f"struct<{fields_ddl}>").withColumnRenamed(
        "_object", "fields"
    )


def _field_text_sql(name: str) -> str:
    """Return SQL for the first non-null, non-empty value among a column's keys in ``fields``."""
    candidates = (f"nullif(fields.{quoted(key)}, '')" for key in get_live_headers(name))
    return f"coalesce({', '.join(candidates)})"


def _parse_json_number(text: Column) -> Column:
    """Parse a number, handling the quotes that the JSON parser adds to bare NaN and Infinity."""
    is_non_finite = text.isin('"NaN"', '"Infinity"', '"-Infinity"')
    return F.coalesce(
        number_text(text),
        F.when(is_non_finite, F.btrim(text, F.lit('"')).cast("double")),
    )


def cast_live_fields(
    df: DataFrame,
    keep_cols: Sequence[str | Column],
    features: Sequence[str] = FEATURES,
    parse_number: Callable[[Column], Column] = number_text,
    protocol_as_feature: bool = False,
) -> DataFrame:
    """Cast the strings in ``fields`` to typed identity and feature columns, after ``keep_cols``.

    Missing, empty and unparseable values become null. ``protocol`` is both an identity column and
    a feature; it is cast to int unless ``protocol_as_feature`` is set, which keeps it as parsed.
    """
    numeric_cols = list(dict.fromkeys([*_INTEGER_COLUMNS, *features]))
    with_texts = df.withColumn(
        "_texts", F.expr(f"array({', '.join(map(_field_text_sql, numeric_cols))})")
    )
    with_numbers = with_columns_once(
        with_texts, {"_numbers": parse_number_array(F.col("_texts"), parse_number)}
    )

    def cast_field(name: str) -> Column:
        if name in numeric_cols:
            number = F.expr(f"_numbers[{numeric_cols.index(name)}]")
            keep_as_double = name not in _INTEGER_COLUMNS or (
                name == "protocol" and protocol_as_feature
            )
            return number if keep_as_double else whole_number(number)
        text = F.expr(_field_text_sql(name))
        return parse_time(text) if name == "ts" else text

    names = dict.fromkeys([*LIVE_IDENTITY_COLUMNS, *features])
    return with_numbers.select(
        *keep_cols, *(cast_field(name).alias(name) for name in names)
    )


def decode_messages(
    messages: DataFrame,
    features: Sequence[str] = FEATURES,
    protocol_as_feature: bool = False,
) -> DataFrame:
    """Add ``readable`` and the typed flow columns. Malformed payloads never fail the job."""
    keep_cols = [
        *map(quoted, messages.columns),
        F.col("fields").isNotNull().alias("readable"),
    ]
    projected = project_payload(messages, get_live_keys(features))
    return cast_live_fields(
        projected, keep_cols, features, _parse_json_number, protocol_as_feature
    )


def validate_messages(messages: DataFrame, features: Sequence[str]) -> DataFrame:
    """Validate messages against a model's features, adding a rejection ``reason`` (null if valid).

    ``reason`` is ``unreadable``, ``missing_feature`` (no key) or ``invalid_value`` (a key whose
    value is not finite). ``missing_features`` and ``invalid_features`` list the failing features.
    """
    is_valid = F.col("readable") & all_finite(features)
    # Only the few invalid messages are parsed again, to distinguish missing keys from bad values.
    keys = F.map_keys(
        F.from_json(F.col("payload").cast("string"), "map<string, string>")
    )
    decoded = decode_messages(messages, features, protocol_as_feature=True)
    with_keys = with_columns_once(
        decoded, {"_keys": F.when(F.col("readable") & ~is_valid, keys)}
    )
    required_features = F.from_json(
        F.lit(
            json.dumps(
                [{"name": name, "keys": get_live_headers(name)} for name in features]
            )
        ),
        "array<struct<name: string, keys: array<string>>>",
    )

    def list_failed_features(key_present: bool) -> Column:
        def name_if_failed(feature: Column, value: Column) -> Column:
            has_key = F.arrays_overlap(feature["keys"], "_keys")
            return F.when(~is_finite(value) & (has_key == key_present), feature["name"])

        names = F.array_join(
            F.zip_with(required_features, feature_array(features), name_if_failed), ","
        )
        return F.when(F.col("_keys").isNotNull(), names).when(F.col("readable"), "")

    reason = (
        F.when(~F.col("readable"), "unreadable")
        .when(F.col("missing_features") != "", "missing_feature")
        .when(F.col("invalid_features") != "", "invalid_value")
    )
    error_cols = {
        "missing_features": list_failed_features(False),
        "invalid_features": list_failed_features(True),
    }
    return with_keys.withColumns(error_cols).select(
        *messages.columns, reason.alias("reason"), *error_cols
    )


def encode_flows(flows: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Serialize each flow as a JSON ``message`` for `decode_messages`, and add its ``null_count``.

    Labels and row ids are excluded. Null and NaN become explicit nulls; infinities are preserved.
    """
    typed_flows = cast_rate_columns(flows)
    float_cols = {
        name for name, dtype in typed_flows.dtypes if dtype in ("double", "float")
    }

    def nan_to_null_sql(name: str) -> str:
        return f"nanvl({quoted(name)}, NULL)" if name in float_cols else quoted(name)

    field_exprs = {
        get_live_headers(name)[0]: nan_to_null_sql(name)
        for name in (*LIVE_IDENTITY_COLUMNS, *features)
    }
    record = F.expr(
        f"struct({', '.join(f'{expr} AS {quoted(key)}' for key, expr in field_exprs.items())})"
    )
    null_count = F.expr(
        " + ".join(f"int({expr} IS NULL)" for expr in field_exprs.values())
    )
    return typed_flows.withColumns(
        {"message": encode_flow_json(record), "null_count": null_count}
    )


def encode_flow_json(record: Column) -> Column:
    """Serialize a struct or map as a JSON object, with explicit nulls and UTC timestamps."""
    options = {
        "ignoreNullFields": "false",
        "timestampFormat": TIME_FORMAT,
        "timeZone": "UTC",
    }
    return F.to_json(record, options)


def with_message_stats(messages: DataFrame) -> DataFrame:
    """Add each payload's ``message`` text, parsed ``data``, ``key_count`` and ``null_count``."""
    values = F.map_values("data")
    return decode_flow_json(messages).withColumns(
        {
            "key_count": F.size(values),
            "null_count": F.size(F.filter(values, F.isnull)),
            "message": F.col("payload").cast("string"),
        }
    )
