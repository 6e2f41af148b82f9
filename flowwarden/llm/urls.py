"""Filter pages by URL using explicit rules first, then a learned tree of path templates per host.

Each path segment is one level in the host's tree. Numbers and long hexadecimal ids are normalized
to ``{n}`` and ``{id}``, and infrequent segments are grouped as ``{rare}``. Sibling branches whose
proportion of good pages does not differ significantly from that of the sibling with the most labels
are merged with it into ``*``, including their subtrees. Each path resolves to a template, which is
rejected if its labelled pages are mostly bad after hierarchical smoothing (template towards host,
host towards corpus).

The tree is built with joins and aggregations over counts of normalized paths (shapes), so a host's
data never has to fit in one task. Everything runs in Spark SQL.
"""

import string
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowwarden.functions.arrays import constant_array
from flowwarden.llm.corpus import isolate_columns, text_or_empty
from flowwarden.operators.joins import skew_aware_join
from flowwarden.operators.once import with_columns_once
from flowwarden.sources.storage import stored

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_COUNT_COLUMNS = ("pages", "labelled", "good")
_NODE_KEY_COLUMNS = ["host", "template"]


@dataclass(frozen=True)
class UrlRule:
    """Allows or blocks the paths that start with ``path``, on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"A rule can allow or block, not {self.verdict}")


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Parameters for building the template tree and scoring its templates."""

    # A segment used by fewer pages than this at its tree node is treated as a variable.
    min_pages: int = 5
    # Z-score threshold for keeping branches separate; 2.58 is the two-sided 1% significance level.
    min_z_score: float = 2.58
    # Where too few pages or labels remain to distinguish paths, segments below this depth collapse
    # into a single ``**`` wildcard. Elsewhere the tree grows to the full path depth.
    max_depth: int = 6
    # Smoothing weight of the parent level's purity, as a pseudo-count of labels.
    prior_labels: float = 5.0
    min_purity: float = 0.5


def learn_templates(
    pages: DataFrame, config: TemplateTreeConfig = TemplateTreeConfig()
) -> DataFrame:
    """Return the ``template``, smoothed ``purity`` and ``rejected`` flag per ``host`` and ``shape``.

    ``pages`` has a ``url`` and a boolean ``good``, which is null for an unlabelled page. Duplicate
    rows are counted. Without labels, every purity is 0.5.
    """
    parsed_df = _add_url_parts(pages.select("url", "good"))
    shapes = parsed_df.groupBy("host", "shape").agg(
        F.count("*").alias("pages"),
        F.count("good").alias("labelled"),
        F.count_if("good").alias("good"),
    )
    initial_columns = {"template": F.lit(""), "rest": F.col("shape")}
    shapes = stored(shapes, "path-shapes").withColumns(initial_columns)
    max_path_depth, n_labelled, n_good = shapes.agg(
        F.max(F.size("shape")), *_sum_count_columns()[1:]
    ).first()
    for _ in range(min(max_path_depth or 0, config.max_depth)):
        shapes = stored(_extend_templates(shapes, config), "path-shapes")
    if (max_path_depth or 0) > config.max_depth:
        shapes = _grow_template_tree(shapes, config)
    suffix = F.when(F.size("rest") > 0, "/**").when(F.size("shape") == 0, "/")
    shapes = shapes.withColumn("template", F.concat_ws("", "template", suffix))

    def smoothed_purity(prior: Column | float) -> Column:
        weight = config.prior_labels
        return (F.col("good") + weight * prior) / (F.col("labelled") + weight)

    corpus_purity = ((n_good or 0) + 1) / ((n_labelled or 0) + 2)
    hosts = shapes.groupBy("host").agg(*_sum_count_columns())
    hosts = hosts.select("host", smoothed_purity(corpus_purity).alias("prior"))
    templates = skew_aware_join(
        shapes.groupBy(*_NODE_KEY_COLUMNS).agg(*_sum_count_columns()), hosts, ["host"]
    )
    templates = templates.select(
        *_NODE_KEY_COLUMNS, smoothed_purity(F.col("prior")).alias("purity")
    )
    scored_df = skew_aware_join(
        shapes.select(*_NODE_KEY_COLUMNS, "shape"), templates, _NODE_KEY_COLUMNS
    )
    return stored(
        scored_df.withColumn("rejected", F.col("purity") < config.min_purity),
        "templates",
    )


def classify_urls(
    pages: DataFrame, templates: DataFrame, rules: Sequence[UrlRule] = ()
) -> DataFrame:
    """Add each page's ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters
    lowercased; the path continues up to ``?`` or ``#``. Both are empty for a null URL or one without
    ``://``. If several rules match, the longest takes precedence, then the one with the longer host,
    then a blocking one. If no rule matches, a page is blocked if its template is rejected; shapes
    not seen by `learn_templates` are allowed.

    Rows are classified independently. Other columns are preserved unless an added column has the
    same name, and empty input produces empty output.
    """
    working_df, restore_columns = isolate_columns(pages, "url")
    matched_df = skew_aware_join(
        _add_url_parts(working_df), templates, ["host", "shape"], "left"
    )
    matched_df = with_columns_once(matched_df, {"fitting": _matching_rule(rules)})
    template_verdict = F.when(F.col("rejected"), "block").otherwise("allow")
    verdict_columns = {
        "rule": F.concat("fitting.host", "fitting.path"),
        "verdict": F.coalesce("fitting.verdict", template_verdict),
    }
    output_columns = ("host", "path", "rule", "verdict", "template", "purity")
    return restore_columns(matched_df.withColumns(verdict_columns), *output_columns)


def url_path() -> Column:
    """Extract the path from the ``url`` column."""
    return F.regexp_extract(text_or_empty("url"), _HOST_AND_PATH_PATTERN, 2)


def _add_url_parts(pages: DataFrame) -> DataFrame:
    host = F.regexp_extract(text_or_empty("url"), _HOST_AND_PATH_PATTERN, 1)
    normalized_path = F.regexp_replace(
        url_path(), r"\p{XDigit}[\p{XDigit}-]{15,}", "{id}"
    )
    normalized_path = F.regexp_replace(normalized_path, "[0-9]+", "{n}")
    url_parts = {
        "host": F.translate(host, string.ascii_uppercase, string.ascii_lowercase),
        "path": url_path(),
        "shape": F.array_remove(F.split(normalized_path, "/"), ""),
    }
    return with_columns_once(pages, url_parts)


def _grow_template_tree(shapes: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Keep expanding nodes that have enough pages and labels for a significant split."""
    # The squared z-score is at most the number of labels, and 0 if all labels are equal.
    is_splittable = (
        (F.col("pages") > config.min_pages)
        & (F.col("labelled") > config.min_z_score**2)
        & F.col("good").between(1, F.col("labelled") - 1)
        & (F.col("first") != F.col("last"))
    )
    # Consume the common prefix of a node's paths in one iteration, regardless of its length.
    prefix_length = (
        F.array_position(
            F.zip_with("first", "last", lambda a, b: a.eqNullSafe(b)), False
        )
        - 1
    )
    prefix_updates = {
        "template": F.concat_ws("/", "template", F.slice("rest", 1, F.col("shared"))),
        "rest": F.slice("rest", F.col("shared") + 1, F.size("rest")),
    }
    completed_dfs = []
    while not shapes.isEmpty():
        path_bounds = F.min("rest").alias("first"), F.max("rest").alias("last")
        nodes = (
            shapes.filter("size(rest) > 0")
            .groupBy(*_NODE_KEY_COLUMNS)
            .agg(*_sum_count_columns(), *path_bounds)
        )
        nodes = nodes.filter(is_splittable).select(
            *_NODE_KEY_COLUMNS, prefix_length.cast("int").alias("shared")
        )
        joined_df = stored(
            skew_aware_join(shapes, nodes, _NODE_KEY_COLUMNS, "left"), "path-shapes"
        )
        should_expand = F.col("shared").isNotNull() & (F.size("rest") > 0)
        completed_dfs.append(joined_df.filter(~should_expand))
        shapes = joined_df.filter(should_expand).withColumns(prefix_updates)
        shapes = stored(_extend_templates(shapes, config), "path-shapes")
    return reduce(lambda acc, df: acc.unionByName(df), completed_dfs)


def _extend_templates(shapes: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Extend each shape's template by one level, using the branch of the next segment in ``rest``."""
    shapes = shapes.withColumn("segment", F.get("rest", 0))
    children = (
        shapes.filter("segment IS NOT NULL")
        .groupBy(*_NODE_KEY_COLUMNS, "segment")
        .agg(*_sum_count_columns())
    )
    branch_name = F.when(F.col("pages") < config.min_pages, "{rare}").otherwise(
        F.col("segment")
    )
    children = stored(children.withColumn("branch", branch_name), "path-segments")
    branches = children.groupBy(*_NODE_KEY_COLUMNS, "branch").agg(*_sum_count_columns())
    parents = branches.groupBy(*_NODE_KEY_COLUMNS).agg(
        F.max(F.struct("labelled", "good")).alias("main"),
        F.count("*").alias("branches"),
    )
    branches = skew_aware_join(branches, parents, _NODE_KEY_COLUMNS)

    # Two-proportion z-test of each branch against the main one, squared and rearranged to avoid division.
    branch_labelled, branch_good, main_labelled, main_good = (
        F.col(name).cast("double")
        for name in ("labelled", "good", "main.labelled", "main.good")
    )
    pooled_labelled = branch_labelled + main_labelled
    pooled_good = branch_good + main_good
    numerator = (
        branch_good * main_labelled - main_good * branch_labelled
    ) ** 2 * pooled_labelled
    denominator = (
        branch_labelled * main_labelled * pooled_good * (pooled_labelled - pooled_good)
    )
    keep_branch = (numerator > config.min_z_score**2 * denominator) | (
        F.col("branches") == 1
    )
    template_segment = F.when(keep_branch, F.col("branch")).otherwise("*").alias("step")
    segment_mapping = skew_aware_join(
        children,
        branches.select(*_NODE_KEY_COLUMNS, "branch", template_segment),
        [*_NODE_KEY_COLUMNS, "branch"],
    )
    joined_df = skew_aware_join(
        shapes,
        segment_mapping.drop(*_COUNT_COLUMNS),
        [*_NODE_KEY_COLUMNS, "segment"],
        "left",
    )
    template = F.concat_ws("/", "template", "step").alias("template")
    remaining_segments = F.slice("rest", 2, F.size("rest")).alias("rest")
    return joined_df.select(
        "host", "shape", *_COUNT_COLUMNS, template, remaining_segments
    )


def _sum_count_columns() -> list[Column]:
    return [F.sum(name).alias(name) for name in _COUNT_COLUMNS]


def _matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the highest-precedence rule that matches a page, or null if none does."""
    sorted_rules = sorted(
        rules, key=lambda r: (len(r.host + r.path), len(r.host), r.verdict)
    )
    rule_schema = "struct<verdict: string, host: string, path: string>"
    rule_array = constant_array(
        [asdict(rule) for rule in reversed(sorted_rules)], rule_schema
    )

    def matches(rule: Column) -> Column:
        host, domain = (
            F.concat(F.lit("."), name) for name in (F.col("host"), rule["host"])
        )
        return host.endswith(domain) & F.col("path").startswith(rule["path"])

    return F.get(F.filter(rule_array, matches), 0)
