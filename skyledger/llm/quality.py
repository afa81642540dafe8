"""Quality rules, evaluated as a cascade that short-circuits at the first rule to reject a document.

Rules are ordered by their cost and rejection count on a sample. The order affects the run time and which rule is
reported as the rejection reason, but never whether a document is kept.
"""

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.columns import (
    WORD_PATTERN,
    let,
    or_empty,
    unpack_row,
    pack_row,
    words,
)
from skyledger.runtime import checkpoint

# Cost floor, as a fraction of the time to split the sample into words. Smaller costs are lost in timing noise.
_MIN_COST = 0.05


def _non_blank_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def _count_repeated_trigram_words(tokens: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once. Sorting makes duplicate trigrams adjacent."""
    n_trigrams = F.size(tokens) - 2
    trigram_hashes = F.transform(
        F.sequence(F.lit(0), n_trigrams - 1),
        lambda i: F.xxhash64(*(F.get(tokens, i + k) for k in range(3))),
    )

    def count_covered_words(ordered: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram["hash"] == F.get(ordered, i - 1)["hash"]) | (
                ngram["hash"] == F.get(ordered, i + 1)["hash"]
            )

        positions = F.transform(
            F.filter(ordered, is_duplicate)["at"],
            lambda pos: F.array(pos, pos + 1, pos + 2),
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    def count_repeated_words(hashes: Column) -> Column:
        ordered = F.sort_array(
            F.transform(
                hashes, lambda value, i: F.struct(value.alias("hash"), i.alias("at"))
            )
        )
        return F.when(
            F.size(F.array_distinct(hashes)) < n_trigrams,
            let(ordered, count_covered_words),
        ).otherwise(0)

    return F.when(n_trigrams > 1, let(trigram_hashes, count_repeated_words)).otherwise(
        0
    )


# Measures available to rules, computed from a text and its words. Lines without a word are ignored.
MEASURES: dict[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, tokens: F.size(tokens),
    "word_chars": lambda text, tokens: F.length(F.concat_ws("", tokens)),
    "n_symbols": lambda text, tokens: F.regexp_count(text, F.lit("[#*$%&|<>]")),
    "n_capitals": lambda text, tokens: F.regexp_count(text, F.lit(r"\p{Lu}")),
    "n_letterless_words": lambda text, tokens: F.size(
        F.filter(tokens, lambda word: ~word.rlike(r"\p{L}"))
    ),
    "n_lines": lambda text, tokens: F.size(_non_blank_lines(text)),
    "n_dup_lines": lambda text, tokens: let(
        _non_blank_lines(text),
        lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
    ),
    "n_repeat_words": lambda text, tokens: _count_repeated_trigram_words(tokens),
}


@dataclass(frozen=True)
class Rule:
    """Rejects a text whose ``measure``, divided by the measure ``per`` if set, is below ``low`` or above ``high``."""

    name: str
    measure: str
    per: str | None = None
    low: float = 0.0
    high: float | None = None

    def rejects(self, get_measure: Callable[[str], Column]) -> Column:
        def is_out_of_bounds(pair: Column) -> Column:
            too_low = pair[0] < pair[1] * self.low
            return (
                too_low
                if self.high is None
                else too_low | (pair[0] > pair[1] * self.high)
            )

        return let(
            F.array(
                get_measure(self.measure),
                get_measure(self.per) if self.per else F.lit(1),
            ),
            is_out_of_bounds,
        )


TOO_SHORT = Rule("too_short", "n_words", low=50)
REPETITIVE = Rule("repetitive", "n_repeat_words", "n_words", high=0.5)
RULES = (
    TOO_SHORT,
    REPETITIVE,
    Rule("repeated_lines", "n_dup_lines", "n_lines", high=0.5),
    Rule("odd_word_length", "word_chars", "n_words", low=2, high=12),
    Rule("many_symbols", "n_symbols", "n_words", high=0.1),
    Rule("few_letters", "n_letterless_words", "n_words", high=0.3),
    Rule("shouting", "n_capitals", "word_chars", high=0.5),
)


def order_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    sample_rows: int = 400,
    seed: int = 0,
) -> list[Rule]:
    """Order the rules by rejections per second, as measured on a random sample of about ``sample_rows`` documents.

    A rule's rejection count includes only documents that pass all earlier rules. Ties go to the cheaper rule.
    """
    fraction = min(1.0, sample_rows / max(docs.count(), 1))
    sample = checkpoint(
        docs.select(or_empty("text").alias("text"))
        .sample(fraction, seed)
        .repartition(1)
    )
    results = (
        sample.groupBy(_evaluate_all_rules(rules).alias("verdicts")).count().collect()
    )
    rejections = [
        ({rule for rule, rejects in zip(rules, row.verdicts) if rejects}, row["count"])
        for row in results
    ]

    def time_rules(rule_subset: Sequence[Rule]) -> float:
        writer = (
            sample.select(_evaluate_all_rules(rule_subset))
            .write.format("noop")
            .mode("overwrite")
        )
        start_time = time.perf_counter()
        writer.save()
        return time.perf_counter() - start_time

    baseline_seconds = min(time_rules([]), time_rules([]))
    costs = {
        rule: max(time_rules([rule]) - baseline_seconds, _MIN_COST * baseline_seconds)
        for rule in rules
    }
    return rank_by_rejections_per_cost(costs, rejections)


def rank_by_rejections_per_cost(
    costs: dict[Rule, float], rejections: Sequence[tuple[set[Rule], int]]
) -> list[Rule]:
    """Rank rules greedily by marginal rejections per cost, given the document count for each set of failed rules."""
    ranked: list[Rule] = []

    def priority(rule: Rule) -> tuple[float, float]:
        n_rejected = sum(
            count
            for failed, count in rejections
            if rule in failed and failed.isdisjoint(ranked)
        )
        return n_rejected / costs[rule], -costs[rule]

    while remaining := [rule for rule in costs if rule not in ranked]:
        ranked.append(max(remaining, key=priority))
    return ranked


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule],
    output_measures: Sequence[str] = ("n_words",),
) -> DataFrame:
    """Add the measures in ``output_measures``, ``rejected_by`` (the first rule to reject the document) and ``kept``.

    Other measures are computed lazily, only for documents that reach a rule that needs them. Bounds are inclusive.
    All measures are 0 for null and empty texts. Does not shuffle.
    """
    text = or_empty("text")

    def run_cascade(tokens: Column, precomputed: Column) -> Column:
        def get_measure(name: str) -> Column:
            return (
                precomputed[name]
                if name in output_measures
                else MEASURES[name](text, tokens)
            )

        reason = F.coalesce(
            *(F.when(rule.rejects(get_measure), rule.name) for rule in rules),
            F.lit(None).cast("string"),
        )
        return precomputed.withField("rejected_by", reason)

    def evaluate(tokens: Column) -> Column:
        measures = F.struct(
            *(
                MEASURES[name](text, tokens).cast("long").alias(name)
                for name in output_measures
            )
        )
        return let(measures, lambda precomputed: run_cascade(tokens, precomputed))

    evaluated = docs.select(
        pack_row(), let(words(text), evaluate).alias("verdict")
    ).select("row", "verdict.*")
    return unpack_row(
        evaluated.withColumn("kept", F.col("rejected_by").isNull()),
        *output_measures,
        "rejected_by",
        "kept",
    )


def filter_by_quality(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return the documents that pass all rules, with their columns unchanged."""
    evaluated = apply_rules(
        docs.select(F.struct("*").alias("document"), "text"), order_rules(docs, rules)
    )
    return evaluated.filter("kept").select("document.*")


def _evaluate_all_rules(rules: Sequence[Rule]) -> Column:
    """Evaluate every rule on ``text`` without short-circuiting and return an array of rejection flags."""
    text = F.col("text")

    def evaluate(tokens: Column) -> Column:
        rejection_flags = (
            rule.rejects(lambda name: MEASURES[name](text, tokens)) for rule in rules
        )
        return F.array(*rejection_flags).cast("array<boolean>")

    return let(words(text), evaluate)
