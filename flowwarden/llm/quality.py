"""Quality filters with cutoffs calibrated to bound the false rejection rate.

Each rule has a grid of cutoffs from lenient to strict. In every stratum, a third of the labelled
documents is used to choose each rule's maximum step. The other two thirds form a holdout set on
which all rules are tightened together, as long as an exact binomial test confirms that the share
of good documents rejected is below the limit ("Learn then Test", Angelopoulos et al., 2021).

Fixed-sequence testing needs no multiple-testing correction across steps, and a Bonferroni
correction makes the guarantee hold for all strata simultaneously. Implemented entirely in Spark SQL.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowwarden.functions.arrays import constant_array, bind_once
from flowwarden.llm.corpus import (
    WORD_PATTERN,
    isolate_columns,
    text_or_empty,
    split_words,
)
from flowwarden.operators.joins import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    skew_aware_join,
)
from flowwarden.operators.once import with_columns_once
from flowwarden.sources.storage import stored

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
NUM_CUTOFF_STEPS = 16
MAX_FALSE_REJECTION = 0.05
CONFIDENCE = 0.95
MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)


@dataclass(frozen=True)
class Rule:
    """A rule that rejects a document if the ratio of two `MEASURES` exceeds the cutoff."""

    name: str
    measure: str
    per: str
    lenient: float
    strict: float

    def score(self) -> Column:
        return F.col("measures")[self.measure] / F.greatest(
            F.col("measures")[self.per], F.lit(1)
        )

    def ladder(self) -> Column:
        """Return log-spaced cutoffs for steps 1 to `NUM_CUTOFF_STEPS`. Step 0 disables the rule."""
        ratio = (self.strict / self.lenient) ** (1 / (NUM_CUTOFF_STEPS - 1))
        return constant_array(
            [self.lenient * ratio**step for step in range(NUM_CUTOFF_STEPS)], "double"
        )


RULES = (
    Rule("symbols", "n_symbols", "n_words", 2.0, 0.05),
    Rule("capitals", "n_capitals", "word_chars", 0.9, 0.2),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", 0.9, 0.2),
    Rule("repeats", "n_repeat_words", "n_words", 0.2, 0.05),
    Rule("long_words", "word_chars", "n_words", 40.0, 8.0),
    Rule("short_words", "n_words", "word_chars", 0.9, 0.3),
)


def calibrate_cutoffs(
    docs: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    rules: Sequence[Rule] = RULES,
    max_false_rejection: float = MAX_FALSE_REJECTION,
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """Return ``cutoffs`` by rule name, one row per ``stratum`` where any pass the holdout test.

    With probability ``confidence``, the cutoffs reject at most ``max_false_rejection`` of the good
    documents that pass the base rules in every stratum, assuming the labelled sample is
    representative. ``n_good``, ``n_rejected`` and ``p_value`` report the holdout statistics.

    ``labels`` has ``doc_id`` and ``quality``: 1 for good, 0 for bad and null for unlabelled.
    Identical texts are deduplicated and count as good if any label is 1. Null is a valid stratum.
    """
    if not (0 < max_false_rejection < 1 and 0.5 < confidence < 1):
        raise ValueError(
            "max_false_rejection must lie in (0, 1) and confidence in (0.5, 1)"
        )
    examples = stored(
        _build_calibration_examples(docs, labels, stratum_col, rules),
        "quality-examples",
    )
    proposals = stored(
        _propose_cutoffs(examples.filter("NOT holdout")), "quality-proposals"
    )
    num_strata = proposals.count()

    holdout = skew_aware_join(
        examples.filter("holdout AND good"),
        broadcast_if_small(proposals, num_strata),
        ["stratum"],
    )
    rejection_steps = F.zip_with(
        "levels", "depths", lambda step, max_step: F.when(step <= max_step, step)
    )
    holdout_stats = (
        holdout.withColumn("level", F.array_min(rejection_steps))
        .groupBy("stratum", "depths")
        .agg(
            F.count("*").alias("n_good"),
            _cumulative_sums_by_step(F.lit(1)).alias("rejected"),
        )
    )

    def p_value(num_rejected: Column) -> Column:
        return binomial_p_value(num_rejected, F.col("n_good"), max_false_rejection)

    # Rejection counts never decrease with the step, so the passing steps form a prefix.
    alpha = (1 - confidence) / max(1, num_strata)
    num_passing_steps = F.size(
        F.filter("rejected", lambda num_rejected: p_value(num_rejected) <= alpha)
    )
    validated_df = with_columns_once(holdout_stats, {"step": num_passing_steps}).filter(
        "step > 0"
    )
    cutoffs = F.map_from_arrays(
        F.lit([rule.name for rule in rules]),
        F.zip_with(
            F.array(*(rule.ladder() for rule in rules)),
            "depths",
            lambda grid, max_step: F.get(grid, F.least(max_step, F.col("step")) - 1),
        ),
    )
    num_rejected = F.element_at("rejected", F.col("step"))
    cutoffs_df = validated_df.select(
        F.col("stratum.name").alias("stratum"),
        F.map_filter(cutoffs, lambda _, cutoff: cutoff.isNotNull()).alias("cutoffs"),
        "n_good",
        num_rejected.alias("n_rejected"),
        p_value(num_rejected).alias("p_value"),
    )
    return stored(cutoffs_df, "quality-cutoffs")


def apply_quality_rules(
    docs: DataFrame,
    cutoffs: DataFrame,
    stratum_col: str = "lang",
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Add the `MEASURES`, ``base_failed``, ``failed_rules`` (rule names) and ``kept`` columns.

    A text fails the base rules if it is null, has fewer than 10 words, or has over 20% of its
    words in repeated 5-grams. Strata without calibrated ``cutoffs`` use only the base rules. A
    score equal to its cutoff passes. Rows are evaluated independently, regardless of their ids.
    Other columns are preserved unless an output column replaces them, and empty input returns an
    empty DataFrame.
    """
    working_df, restore_columns = isolate_columns(docs, "text")
    cutoff_lookup = cutoffs.select(_null_safe_stratum_key("stratum"), "cutoffs")
    working_df = working_df.select(
        "*",
        _null_safe_stratum_key(_resolve_working_column(stratum_col, docs, working_df)),
    )
    working_df = skew_aware_join(
        working_df,
        broadcast_if_small(cutoff_lookup, cutoff_lookup.count()),
        ["stratum"],
        "left",
    )
    failures = (
        F.when(rule.score() > F.col("cutoffs")[rule.name], rule.name) for rule in rules
    )
    evaluated_df = (
        _add_quality_measures(working_df)
        .withColumns({name: F.col("measures")[name] for name in MEASURES})
        .withColumn("base_failed", _fails_base_rules())
        .withColumn("failed_rules", F.array_compact(F.array(*failures)))
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
    )
    return restore_columns(
        evaluated_df, *MEASURES, "base_failed", "failed_rules", "kept"
    )


def binomial_p_value(errors: Column, trials: Column, rate: float) -> Column:
    """Return the exact lower-tail binomial p-value at ``rate``; 1 if ``errors`` exceeds the mean."""

    def add_term(acc: Column, k: Column) -> Column:
        log_term = acc["log_term"] + F.log((trials - k + 1) / k * rate / (1 - rate))
        return F.struct(
            log_term.alias("log_term"), (acc["sum"] + F.exp(log_term)).alias("sum")
        )

    log_prob_zero = trials * math.log1p(-rate)
    initial = F.struct(
        log_prob_zero.alias("log_term"), F.exp(log_prob_zero).alias("sum")
    )
    lower_tail = F.aggregate(F.sequence(F.lit(1), errors), initial, add_term)["sum"]
    return (
        F.when(errors == 0, F.exp(log_prob_zero))
        .when(errors <= trials * rate, lower_tail)
        .otherwise(1.0)
    )


def _build_calibration_examples(
    docs: DataFrame, labels: DataFrame, stratum_col: str, rules: Sequence[Rule]
) -> DataFrame:
    """Return labelled texts that pass the base rules, with each rule's first rejecting step."""
    valid_labels = (
        labels.filter("quality IN (0, 1)").select("doc_id", "quality").distinct()
    )
    texts = docs.select("doc_id", "text", _null_safe_stratum_key(stratum_col))
    if labels.count() <= MAX_BROADCAST_ROWS:
        labelled_df = _add_quality_measures(
            texts.join(F.broadcast(valid_labels), "doc_id")
        )
        labelled_df = labelled_df.withColumn("text_hash", F.xxhash64("text"))
    else:
        # Computing metrics for all texts is cheaper than shuffling them to find the labelled ones.
        metrics_df = _add_quality_measures(texts).withColumn(
            "text_hash", F.xxhash64("text")
        )
        labelled_df = skew_aware_join(metrics_df, valid_labels, ["doc_id"])

    def first_rejection_step(rule: Rule) -> Column:
        return 1 + F.size(
            F.filter(rule.ladder(), lambda cutoff: rule.score() <= cutoff)
        )

    return (
        labelled_df.filter(~_fails_base_rules())
        .groupBy(
            "stratum",
            "text_hash",
            F.array(*map(first_rejection_step, rules)).alias("levels"),
        )
        .agg((F.max("quality") == 1).alias("good"))
        .withColumn("holdout", F.pmod("text_hash", F.lit(3)) > 0)
    )


def _propose_cutoffs(examples: DataFrame) -> DataFrame:
    """Per stratum, pick each rule's step (``depths``) to maximize bad minus good documents rejected.

    Ties are broken by taking the median step, which leaves a margin on both sides.
    """
    gains = (
        examples.select(
            "stratum", "good", F.posexplode("levels").alias("rule", "level")
        )
        .groupBy("stratum", "rule")
        .agg(
            _cumulative_sums_by_step(F.when(F.col("good"), -1).otherwise(1)).alias(
                "gains"
            )
        )
    )
    best_steps = F.filter(
        F.sequence(F.lit(1), F.lit(NUM_CUTOFF_STEPS)),
        lambda step: F.element_at("gains", step) == F.array_max("gains"),
    )
    max_step = F.when(
        F.array_max("gains") > 0, best_steps[(F.size(best_steps) / 2).cast("int")]
    ).otherwise(0)
    steps_by_rule = F.sort_array(
        F.collect_list(F.struct("rule", max_step.alias("depth")))
    )
    proposals = gains.groupBy("stratum").agg(steps_by_rule["depth"].alias("depths"))
    return proposals.filter(F.array_max("depths") > 0)


def _cumulative_sums_by_step(value: Column) -> Column:
    """For each step, sum ``value`` over the rows whose ``level`` is at most that step."""
    conditions = (F.col("level") <= step for step in range(1, NUM_CUTOFF_STEPS + 1))
    return F.array(
        *(F.sum(F.when(condition, value).otherwise(0)) for condition in conditions)
    )


def _null_safe_stratum_key(column: str) -> Column:
    """Wrap the stratum in a struct to make it a null-safe join key."""
    return F.struct(F.col(column).cast("string").alias("name")).alias("stratum")


def _resolve_working_column(column: str, docs: DataFrame, working_df: DataFrame) -> str:
    return working_df.columns[docs.columns.index(column)]


def _fails_base_rules() -> Column:
    num_words = F.col("measures.n_words")
    num_repeated = F.col("measures.n_repeat_words")
    return (num_words < MIN_WORDS) | (
        100 * num_repeated > MAX_REPEAT_PERCENT * num_words
    )


def _add_quality_measures(df: DataFrame) -> DataFrame:
    text = text_or_empty()

    def compute_measures(words: Column, lines: Column) -> Column:
        values = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        }
        return F.struct(*(values[name].cast("long").alias(name) for name in MEASURES))

    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    measures = bind_once(
        split_words(text),
        lambda words: bind_once(
            non_blank_lines, lambda lines: compute_measures(words, lines)
        ),
    )
    return with_columns_once(df, {"measures": measures})


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once in the text."""
    starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW)

    def get_ngram(start: Column) -> list[Column]:
        return [F.get(words, start + offset) for offset in range(REPEAT_WINDOW)]

    def build_ngram_struct(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_ngram, next_ngram = (
                F.get(sorted_ngrams, i + offset)["words"] for offset in (-1, 1)
            )
            return (ngram["words"] == prev_ngram) | (ngram["words"] == next_ngram)

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(duplicate_starts: Column) -> Column:
        non_overlapping_lengths = F.transform(
            duplicate_starts,
            lambda start, i: F.least(
                F.get(duplicate_starts, i + 1) - start, F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(
            non_overlapping_lengths, F.lit(0), lambda acc, length: acc + length
        )

    # Distinct hashes imply distinct n-grams, so most texts can skip the string sort.
    distinct_hashes = F.array_distinct(
        F.transform(starts, lambda start: F.xxhash64(*get_ngram(start)))
    )
    sorted_ngrams = F.sort_array(F.transform(starts, build_ngram_struct))
    return (
        F.when(F.size(words) <= REPEAT_WINDOW, 0)
        .when(F.size(distinct_hashes) == F.size(words) - REPEAT_WINDOW + 1, 0)
        .otherwise(
            bind_once(
                bind_once(sorted_ngrams, find_duplicate_starts), count_covered_words
            )
        )
    )
