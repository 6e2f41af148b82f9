"""Column expressions to parse and validate numeric flow meter output, including Inf and NaN."""

import math
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowwarden.functions.text import quoted

NUMBER_PATTERN = r"(?i)\A *+(?:[+-]?+(?:(?:\d++\.?+\d*+|\.\d++)(?:e[+-]?+\d++)?+|inf(?:inity)?+)|nan) *+\z"


def number_text(text: Column) -> Column:
    """Parse a string as a double, returning null if it is not a number.

    Accepts a decimal or scientific literal, ``nan``, or an optionally signed ``inf`` or
    ``infinity``, ignoring case and surrounding spaces. A plain cast would also accept Java
    literals such as ``5d`` and ``0x1p3``. Those cannot both start and end like a decimal, so
    values that do can skip the regex.
    """
    starts_like_decimal = ((text >= "1") & (text < ":")) | text.startswith("0.")
    ends_with_digit = F.substring(text, -1, 1).between("0", "9")
    can_skip_regex = (text == "0") | (starts_like_decimal & ends_with_digit)
    return F.when(can_skip_regex | text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def parse_number_array(
    strings: Column, parser: Callable[[Column], Column] = number_text
) -> Column:
    """Parse an array of numeric strings as an array of doubles.

    For strings with only digits, signs, decimal points and exponents, a cast matches `number_text`.
    This is checked once per array, and ``parser`` is applied only to arrays that fail the check.
    """
    is_safe_to_cast = F.concat_ws("", strings).rlike(r"\A[-+.0-9eE]*+\z")
    parsed_elements = F.transform(strings, parser)
    return F.when(is_safe_to_cast, strings.try_cast("array<double>")).otherwise(
        parsed_elements
    )


def whole_number(value: Column) -> Column:
    """Cast a double to int if it is integral and fits 32 bits (443.0, but not 80.5), else null."""
    int_value = value.try_cast("int")
    return F.when(int_value == value, int_value)


def is_infinite(value: Column) -> Column:
    """Check whether a double is positive or negative infinity. Null input returns null."""
    return value.isin(math.inf, -math.inf)


def is_finite(value: Column) -> Column:
    """Check that a double is not null, NaN or infinite. Spark sorts NaN above infinity."""
    return value.isNotNull() & (F.abs(value) < math.inf)


def all_finite(columns: Iterable[str]) -> Column:
    """Check that all the given numeric columns are finite. Never returns null."""
    checks = (f"abs(double({quoted(name)})) < double('inf')" for name in columns)
    return F.expr(f"coalesce({' AND '.join(checks) or 'true'}, false)")


def feature_array(columns: Iterable[str]) -> Column:
    """Assemble the given numeric columns into an array of doubles, replacing null with NaN."""
    values = (f"coalesce(double({quoted(name)}), double('nan'))" for name in columns)
    return F.expr(f"array({', '.join(values)})")


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
