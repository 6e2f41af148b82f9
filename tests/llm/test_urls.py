"""Tests for URL template learning and classification. All URLs are synthetic."""

from flowwarden.llm.plans import URL_RULES
from flowwarden.llm.urls import (
    TemplateTreeConfig,
    UrlRule,
    classify_urls,
    learn_templates,
)
from tests.builders import table
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    prose,
    with_clashing_columns,
    assert_and_drop_clashing_columns,
)

PAGES_SCHEMA = "url string, good boolean"


def make_labeled_urls(
    pattern: str, good_fraction: float | None, count: int = 40
) -> list[tuple]:
    return [
        (
            pattern.format(
                n=i, slug=prose(i, 4).replace(" ", "-"), id=f"{i**9 + 11**19:x}"
            ),
            None if good_fraction is None else i < good_fraction * count,
        )
        for i in range(count)
    ]


def test_longest_matching_rule_applies_with_edge_case_urls_and_clashing_columns(spark):
    expected_by_url = {
        None: ("", "", None, "allow"),
        "example.net/en/": ("", "", None, "allow"),
        "http://a.net": ("a.net", "", None, "allow"),
        "http://a.net?x=/y": ("a.net", "", None, "allow"),
        "x://NET/": ("net", "/", "net/", "block"),
        "http://planet/": ("planet", "/", None, "allow"),
        "http://a.net:80/": ("a.net:80", "/", None, "allow"),
        "://É.Example.NET/en/A\n#/?": (
            "É.example.net",
            "/en/A\n",
            "example.net/en/",
            "allow",
        ),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "a://example.com/de/b://c": (
            "example.com",
            "/de/b://c",
            "example.com/de/",
            "block",
        ),
        "a://b" + "/c" * 20_000: ("b", "/c" * 20_000, None, "allow"),
    }
    pages_df = with_clashing_columns(
        table(spark, [(url, None) for url in expected_by_url] * 2, PAGES_SCHEMA), "Host"
    )
    templates = learn_templates(pages_df, TemplateTreeConfig(max_depth=2))
    classified_df = assert_and_drop_clashing_columns(
        classify_urls(pages_df, templates, URL_RULES)
    )
    assert_same_rows(
        classified_df.select("url", "host", "path", "rule", "verdict"),
        [(url, *fields) for url, fields in expected_by_url.items()] * 2,
    )


def test_generalises_variable_segments_merges_similar_branches_and_blocks_low_quality_templates(
    spark,
):
    rows = [
        *make_labeled_urls("http://a.test/news/{slug}", 0.9, 200),
        *make_labeled_urls("http://a.test/blog/{slug}", 0.85, 200),
        *make_labeled_urls("http://a.test/tag/{n}", 0.05, 20),
        *make_labeled_urls("http://a.test/tag/{n}?page=2", None),
        *make_labeled_urls("http://b.test/tag/{n}", 1.0),
        *make_labeled_urls("http://c.test/{id}/x/y/z", 0.0),
        ("http://d.test/", False),
    ]
    pages_df = table(spark, rows, PAGES_SCHEMA)
    rule = UrlRule("allow", "a.test", "/tag/7")
    classified_df = classify_urls(
        pages_df, learn_templates(pages_df, TemplateTreeConfig(max_depth=2)), [rule]
    )
    assert_same_rows(
        classified_df.groupBy("host", "template", "verdict").count(),
        [
            ("a.test", "/*/{rare}", "allow", 400),
            ("a.test", "/tag/{n}", "block", 58),
            ("a.test", "/tag/{n}", "allow", 2),
            ("b.test", "/tag/{n}", "allow", 40),
            ("c.test", "/{id}/x/**", "block", 40),
            ("d.test", "/", "allow", 1),
        ],
    )


def test_distinguishes_site_sections_at_any_path_depth(spark):
    prefix, long_prefix = "/a/b/c/d/e/f", "/x" * 300
    rows = [
        *make_labeled_urls(f"http://a.test{prefix}/docs/{{n}}", 1.0, 60),
        *make_labeled_urls(f"http://a.test{prefix}/spam/{{n}}", 0.0),
        *make_labeled_urls(f"http://a.test{prefix}", 1.0),
        *make_labeled_urls(f"http://b.test{long_prefix}/docs/new", 1.0, 60),
        *make_labeled_urls(f"http://b.test{long_prefix}/docs/old", 0.0),
        *make_labeled_urls(f"http://b.test{long_prefix}/spam", 0.0),
        *make_labeled_urls(f"http://b.test{long_prefix}", 1.0),
        *make_labeled_urls(f"http://c.test{prefix}/{{slug}}", None),
    ]
    pages_df = table(spark, rows, PAGES_SCHEMA)
    assert_same_rows(
        classify_urls(pages_df, learn_templates(pages_df))
        .groupBy("host", "template", "verdict")
        .count(),
        [
            ("a.test", f"{prefix}/*/**", "allow", 60),
            ("a.test", f"{prefix}/spam/**", "block", 40),
            ("a.test", prefix, "allow", 40),
            ("b.test", f"{long_prefix}/*/*", "allow", 60),
            ("b.test", f"{long_prefix}/*/old", "block", 40),
            ("b.test", f"{long_prefix}/spam", "block", 40),
            ("b.test", long_prefix, "allow", 40),
            ("c.test", f"{prefix}/**", "allow", 40),
        ],
    )


def test_empty_input_returns_empty_result(spark):
    pages_df = table(spark, [], PAGES_SCHEMA)
    assert classify_urls(pages_df, learn_templates(pages_df)).isEmpty()
