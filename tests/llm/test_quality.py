import math
import random

import pytest
from pyspark.sql import functions as F

from flowwarden.llm import quality
from tests.builders import table
from tests.compare import assert_same_rows, collect_dicts
from tests.llm.corpora import (
    make_edge_case_rows,
    prose,
    with_clashing_columns,
    assert_and_drop_clashing_columns,
    words,
)

DOCS = "doc_id bigint, text string, lang string"
LABELS = "doc_id bigint, quality int"
CUTOFFS_SCHEMA = "stratum string, cutoffs map<string, double>"


def make_text_with_symbols(seed: int, num_symbols: int) -> str:
    return prose(seed, 50) + "#" * num_symbols


def make_prose_and_code_rows(
    first_id: int, count: int
) -> tuple[list[tuple], list[tuple]]:
    """Generate prose and code documents, with quality labels.

    Symbols indicate low quality in prose but are normal in code, and the distributions overlap.
    """
    rng = random.Random(first_id)
    docs = []
    labels = []
    for doc_id in range(first_id, first_id + count):
        lang = rng.choice(["prose", "code", None])
        is_good = rng.random() < 0.5
        median_symbols = (4 if is_good else 12) * (4 if lang == "code" else 1)
        docs.append(
            (
                doc_id,
                make_text_with_symbols(
                    doc_id, int(rng.lognormvariate(math.log(median_symbols), 0.5))
                ),
                lang,
            )
        )
        labels.append((doc_id, int(is_good)))
    return docs, labels


def test_metrics_and_base_rules_at_boundary_values(spark):
    repeat_template = "a b c d e {} a b c d e"
    cases = {
        None: (0, 0, 0, 0, 0, True),
        " \n \n": (0, 0, 0, 0, 0, True),
        "😀<é>\u00a0&\x0bx\n\n😀<é>\u00a0&\x0bx\nx \nx": (6, 16, 6, 1, 0, True),
        "a b c d e f g h i": (9, 9, 0, 0, 0, True),
        "a b c d e f g h i j": (10, 10, 0, 0, 0, False),
        "a a a a a a b c d e": (10, 10, 0, 0, 6, True),
        repeat_template.format(" ".join(map(str, range(10, 50)))): (
            50,
            90,
            0,
            0,
            10,
            False,
        ),
        repeat_template.format(" ".join(map(str, range(10, 49)))): (
            49,
            88,
            0,
            0,
            10,
            True,
        ),
    }
    docs = table(spark, [(1, text, "en") for text in cases], DOCS)
    result = quality.apply_quality_rules(docs, table(spark, [], CUTOFFS_SCHEMA))
    assert_same_rows(
        result.select("text", *quality.MEASURES[:5], "base_failed", "kept"),
        [(text, *values, not values[-1]) for text, values in cases.items()],
    )


def test_binomial_p_value_is_exact_even_when_terms_underflow(spark):
    cases = [(0, 59), (1, 100), (4, 100), (5, 100), (940, 20_000)]
    p_value = quality.binomial_p_value(F.col("errors"), F.col("trials"), 0.05)
    actual = table(spark, cases, "errors bigint, trials bigint").select("*", p_value)

    def binomial_cdf(errors: int, n: int) -> float:
        return sum(math.comb(n, i) * 19 ** (n - i) for i in range(errors + 1)) / 20**n

    assert_same_rows(actual, [(*case, binomial_cdf(*case)) for case in cases])


def test_false_rejection_rate_is_bounded_per_stratum_on_holdout_data(
    spark, monkeypatch
):
    docs, labels = (
        table(spark, *pair)
        for pair in zip(make_prose_and_code_rows(0, 6_000), (DOCS, LABELS), strict=True)
    )
    cutoffs = quality.calibrate_cutoffs(docs, labels)
    by_stratum = {row["stratum"]: row for row in collect_dicts(cutoffs)}
    assert all(row["p_value"] <= 0.05 / 3 for row in by_stratum.values())
    assert (
        dict(by_stratum["code"]["cutoffs"])["symbols"]
        > 2 * dict(by_stratum[None]["cutoffs"])["symbols"]
    )

    holdout_docs, holdout_labels = make_prose_and_code_rows(10_000, 6_000)
    labelled = table(spark, holdout_docs, DOCS).join(
        table(spark, holdout_labels, LABELS), "doc_id"
    )
    result = quality.apply_quality_rules(labelled, cutoffs)
    rejection_rates = (
        result.groupBy("lang", "quality")
        .agg(F.avg((~F.col("kept")).cast("int")))
        .collect()
    )
    assert len(rejection_rates) == 6
    assert all(
        rate <= 0.05 if is_good else rate >= 0.3 for _, is_good, rate in rejection_rates
    )

    monkeypatch.setattr(quality, "MAX_BROADCAST_ROWS", 0)
    assert_same_rows(quality.calibrate_cutoffs(docs, labels), cutoffs)


def test_returns_no_cutoffs_with_too_few_distinct_good_texts(spark):
    docs = [
        (i, make_text_with_symbols(i % 30, 200 * (i % 2)), "en") for i in range(900)
    ]
    labels = [(i, 1 - i % 2) for i in range(900)] + [(None, 1), (1, None)]
    assert quality.calibrate_cutoffs(
        table(spark, docs, DOCS), table(spark, labels, LABELS)
    ).isEmpty()


def test_cutoff_is_inclusive_and_applies_only_to_its_stratum(spark):
    docs = [
        (1, make_text_with_symbols(1, 5), "en"),
        (2, make_text_with_symbols(2, 6), "en"),
        (3, make_text_with_symbols(3, 99), "de"),
    ]
    result = quality.apply_quality_rules(
        table(spark, docs, DOCS),
        table(spark, [("en", {"symbols": 0.1})], CUTOFFS_SCHEMA),
    )
    assert_same_rows(
        result.select("doc_id", "failed_rules", "kept"),
        [(1, [], True), (2, ["symbols"], False), (3, [], True)],
    )


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_handles_edge_case_rows_and_clashing_columns(spark, rows):
    docs = with_clashing_columns(
        table(spark, [(*row, None) for row in rows], DOCS), "kept", "quality"
    )
    labels = table(spark, [(row[0], i % 2) for i, row in enumerate(rows)], LABELS)
    result = assert_and_drop_clashing_columns(
        quality.apply_quality_rules(docs, quality.calibrate_cutoffs(docs, labels))
    )
    expected = [
        (doc_id, len(words(text)), len(words(text)) >= 10) for doc_id, text in rows
    ]
    assert_same_rows(result.select("doc_id", "n_words", "kept"), expected)
