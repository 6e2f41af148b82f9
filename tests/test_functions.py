import re
from datetime import UTC, date, datetime
from itertools import product
from math import inf, nan

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from flowwarden.functions import classes, numbers, text, times
from flowwarden.operators.messages import encode_flow_json
from tests.builders import at, table
from tests.compare import assert_same_rows

LABELS = ["BENIGN", "DDOS"]


def assert_column_function_results(
    spark, column_fn, input_type: str, cases: list[tuple]
) -> None:
    df = table(
        spark,
        [(i, value) for i, (value, _) in enumerate(cases)],
        f"i int, x {input_type}",
    )
    expected = [(i, output) for i, (_, output) in enumerate(cases)]
    assert_same_rows(df.select("i", column_fn(F.col("x"))), expected)


def test_number_text_parses_decimal_and_non_finite_literals(spark):
    cases = {
        "0": 0.0,
        "007": 7.0,
        " 240.5 ": 240.5,
        "-.5": -0.5,
        "5.": 5.0,
        "+2.5E3": 2500.0,
    }
    cases |= {"inf": inf, "+Infinity": inf, "-INF": -inf, "1e999": inf, "nAn": nan}
    assert_column_function_results(
        spark, numbers.number_text, "string", list(cases.items())
    )


def test_number_text_returns_null_for_invalid_input(spark):
    inputs = [
        None,
        "",
        " ",
        "x",
        "5d",
        "1.5f",
        "0x1p3",
        "1_000",
        "1,5",
        "-nan",
        "5\n",
        "\t5",
        "1e",
    ]
    assert_column_function_results(
        spark,
        numbers.number_text,
        "string",
        [(value, None) for value in [*inputs, "1 2", "٣"]],
    )


def test_parse_number_array_matches_scalar_parsing(spark):
    inputs = [
        "".join(chars) for n in range(5) for chars in product("1.+-eEd ", repeat=n)
    ]
    number_pattern = re.compile(r" *[+-]?(1+\.?1*|\.1+)([eE][+-]?1+)? *")
    cases = [
        (value, float(value) if number_pattern.fullmatch(value) else None)
        for value in inputs
    ]
    assert_column_function_results(spark, numbers.number_text, "string", cases)
    assert_column_function_results(
        spark, lambda col: numbers.parse_number_array(F.array(col))[0], "string", cases
    )


def test_whole_number_returns_null_unless_value_is_32_bit_integer(spark):
    cases = [(443.0, 443), (-0.0, 0), (2.0**31 - 1, 2**31 - 1)]
    cases += [(value, None) for value in (80.5, 2.0**31, nan, inf, None)]
    assert_column_function_results(spark, numbers.whole_number, "double", cases)


def test_finite_checks_reject_null_nan_and_infinity(spark):
    cases = [
        (-1e308, True),
        (0.0, True),
        (None, False),
        (nan, False),
        (inf, False),
        (-inf, False),
    ]
    assert_column_function_results(spark, numbers.is_finite, "double", cases)
    assert_column_function_results(
        spark, lambda _: numbers.all_finite(["i", "x"]), "double", cases
    )


def test_day_from_path_extracts_stem_of_lowercase_csv_file(spark):
    cases = {
        "/a/monday.csv": "monday",
        "a.b.csv": "a.b",
        "D:\\a\\tue.csv": "tue",
        "a.CSV": "",
    }
    cases |= {"a.csv/b": "", "a/.csv": "", "a%20b.csv": "a%20b", "a.csv\n": ""}
    assert_column_function_results(
        spark, text.day_from_path, "string", list(cases.items())
    )


def test_protocol_name_falls_back_to_protocol_number(spark):
    cases = [(1, "ICMP"), (6, "TCP"), (17, "UDP"), (0, "0"), (47, "47"), (None, None)]
    assert_column_function_results(spark, text.protocol_name, "int", cases)


def test_attack_category_requires_exact_match(spark):
    cases = [
        ("Portscan", "PORTSCAN"),
        ("DoS Hulk", "DOS_FLOODING"),
        ("BENIGN", "BENIGN"),
    ]
    cases += [
        (value, "OTHER") for value in ("PortScan", "BENIGN ", "DoS\xa0Hulk", None)
    ]
    assert_column_function_results(spark, classes.attack_category, "string", cases)


def test_unseen_classes_map_to_one_fallback_index(spark):
    cases = [("BENIGN", 0), ("DDOS", 1), ("ddos", 2), (None, 2)]
    assert_column_function_results(
        spark, lambda name: classes.class_index(name, LABELS), "string", cases
    )


def test_lenient_decoding_maps_invalid_indexes_to_unknown(spark):
    cases = [(0.0, "BENIGN"), (1.0, "DDOS")]
    cases += [(value, "UNKNOWN") for value in (2.0, -1.0, 0.5, nan, None)]
    assert_column_function_results(
        spark, lambda index: classes.predicted_category(index, LABELS), "double", cases
    )


def test_strict_decoding_raises_on_unknown_index(spark):
    category_col = classes.predicted_category(F.col("id"), LABELS, strict=True)
    assert_same_rows(spark.range(2).select(category_col), [("BENIGN",), ("DDOS",)])
    with pytest.raises(PySparkException, match="Unknown class index: 2"):
        spark.range(3).select(category_col).collect()


def test_most_probable_breaks_ties_by_lowest_index(spark):
    cases = [([0.2, 0.4, 0.4], 1), ([0.5, 0.5], 0), (None, None)]
    assert_column_function_results(spark, classes.most_probable, "array<double>", cases)


def test_confidence_uses_decimal_half_up_rounding(spark):
    cases = [
        (0.285, 29),
        (0.145, 15),
        (0.125, 13),
        (0.28499, 28),
        (0.995, 100),
        (0.57, 57),
    ]
    assert_column_function_results(spark, classes.confidence_percent, "double", cases)
    assert_column_function_results(
        spark, classes.round_confidence, "double", [(x, pct / 100) for x, pct in cases]
    )


def test_parse_time_assumes_utc_and_rejects_other_formats(spark):
    cases = [("2025-03-10 00:00:01", at(1)), ("2025-03-10 00:00:01.25", at(1.25))]
    invalid_inputs = [
        "2025-03-10T00:00:01",
        "10/03/2025 00:00",
        "2025-02-30 00:00:00",
        "2025-03-10",
        None,
    ]
    invalid_inputs += [
        "2025-03-10 00:00:01.1234567",
        " 2025-03-10 00:00:01",
        "2025-03-10 24:00:00",
    ]
    assert_column_function_results(
        spark,
        times.parse_time,
        "string",
        cases + [(value, None) for value in invalid_inputs],
    )


def test_timestamp_formatting_and_date_extraction_use_utc(spark):
    dst_gap_ts = datetime(2025, 3, 9, 2, 30, 0, 7, tzinfo=UTC)
    pre_epoch_ts = datetime(1969, 12, 31, 23, 59, 59, 999999, tzinfo=UTC)
    timestamp_strings = ["2025-03-09 02:30:00.000007", "1969-12-31 23:59:59.999999"]
    for column_fn, expected in (
        (
            lambda col: encode_flow_json(F.array(col)),
            [f'["{ts}"]' for ts in timestamp_strings],
        ),
        (times.utc_date, [date(2025, 3, 9), date(1969, 12, 31)]),
        (times.utc_weekday, [7, 3]),
    ):
        cases = list(zip([dst_gap_ts, pre_epoch_ts], expected, strict=True))
        assert_column_function_results(spark, column_fn, "timestamp", cases)
