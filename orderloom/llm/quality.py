"""Heuristic quality rules (after Rae et al., 2021), applied as a cascade that stops at the first rejection.

Only built-in Spark functions are used, and no text is shuffled.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.columns import let, null_to_empty, expand_struct, words
from orderloom.runtime.scratch import staged

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
_NGRAM_SIZE = 3
_CLOCK_RESOLUTION = 0.005


class TextStats(NamedTuple):
    """Computes the metrics used by the quality rules from a text and its words."""

    content: Column
    words: Column

    def n_words(self) -> Column:
        return F.size(self.words).cast("long")

    def word_chars(self) -> Column:
        return F.length(F.array_join(self.words, "")).cast("long")

    def matches(self, pattern: str) -> Column:
        return F.regexp_count(self.content, F.lit(pattern)).cast("long")

    def n_symbols(self) -> Column:
        return self.matches("[#*$%&|<>]")

    def lines(self) -> Column:
        """Return the non-blank lines."""
        return F.filter(
            F.split(self.content, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")
        )

    def line_share(self, count_fn: Callable[[Column], Column]) -> Column:
        return let(
            self.lines(), lambda lines: F.try_divide(count_fn(lines), F.size(lines))
        )

    def n_dup_lines(self) -> Column:
        """Count the lines that duplicate an earlier line."""
        return let(self.lines(), _count_duplicates).cast("long")

    def n_repeat_words(self) -> Column:
        """Count the words covered by repeated trigrams, including the first occurrence."""

        def build_ngram(start: Column) -> Column:
            phrase = F.concat_ws(
                " ", *(self.words[start + offset] for offset in range(_NGRAM_SIZE))
            )
            return F.struct(phrase.alias("phrase"), start.alias("start"))

        def count_covered_words(sorted_ngrams: Column) -> Column:
            def is_duplicate(ngram: Column, index: Column) -> Column:
                prev_phrase, next_phrase = (
                    F.get(sorted_ngrams, index + offset)["phrase"] for offset in (-1, 1)
                )
                return (ngram["phrase"] == prev_phrase) | (
                    ngram["phrase"] == next_phrase
                )

            starts = F.filter(sorted_ngrams, is_duplicate)["start"]
            return F.size(
                F.array_distinct(
                    F.flatten(
                        F.transform(
                            starts, lambda i: F.sequence(i, i + _NGRAM_SIZE - 1)
                        )
                    )
                )
            )

        ngrams = F.transform(
            F.sequence(F.lit(0), F.size(self.words) - _NGRAM_SIZE), build_ngram
        )
        return (
            F.when(
                self.n_words() > _NGRAM_SIZE,
                let(F.sort_array(ngrams), count_covered_words),
            )
            .otherwise(0)
            .cast("long")
        )


def _count_duplicates(lines: Column) -> Column:
    return F.size(lines) - F.size(F.array_distinct(lines))


def _make_match_counter(pattern: str) -> Callable[[Column], Column]:
    return lambda lines: F.size(F.filter(lines, lambda line: line.rlike(pattern)))


def _is_repetitive(n_repeat_words: Column, n_words: Column) -> Column:
    return 100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words


class Rule(NamedTuple):
    """A named rejection predicate. A null result does not reject the text."""

    name: str
    rejects: Callable[[TextStats], Column]


BASE_RULES = (
    Rule("too_short", lambda stats: stats.n_words() < MIN_WORDS),
    Rule(
        "repeated_phrases",
        lambda stats: _is_repetitive(stats.n_repeat_words(), stats.n_words()),
    ),
)
STYLE_RULES = (
    Rule(
        "odd_word_length",
        lambda stats: ~F.try_divide(stats.word_chars(), stats.n_words()).between(2, 15),
    ),
    Rule("symbols", lambda stats: stats.n_symbols() > 0.1 * stats.n_words()),
    Rule(
        "shouting", lambda stats: stats.matches(r"\p{Lu}{2,}") > 0.5 * stats.n_words()
    ),
    Rule(
        "few_letters", lambda stats: stats.matches(r"\p{L}\S*") < 0.7 * stats.n_words()
    ),
    Rule("repeated_lines", lambda stats: stats.line_share(_count_duplicates) > 0.5),
    Rule(
        "bullet_lines",
        lambda stats: stats.line_share(_make_match_counter(r"^\s*[-*•‣◦]\s")) > 0.9,
    ),
    Rule(
        "cut_off_lines",
        lambda stats: stats.line_share(_make_match_counter(r"(\.\.\.|…)\s*\z")) > 0.3,
    ),
)
RULES = BASE_RULES + STYLE_RULES


class RuleEstimate(NamedTuple):
    """A rule's runtime in ``seconds`` and its rejection rate, measured on a sample."""

    rule: Rule
    seconds: float
    rejected_share: float


def profile_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = 1000
) -> list[RuleEstimate]:
    """Time each rule on a random sample of about ``sample_rows`` texts, excluding word-splitting overhead."""
    fraction = min(1.0, sample_rows / max(docs.count(), 1))
    with staged(
        docs.select("text").sample(fraction, seed=0).repartition(1)
    ) as sample_df:

        def time_rule(rule: Rule) -> tuple[float, float]:
            rate_df = sample_df.agg(
                F.avg(
                    _evaluate_on_text(lambda stats: _first_failed_rule(stats, [rule]))
                    .isNotNull()
                    .cast("int")
                )
            )
            start = time.perf_counter()
            rejection_rate = rate_df.first()[0] or 0.0
            return time.perf_counter() - start, rejection_rate

        overhead = min(
            time_rule(Rule("idle", lambda stats: stats.n_words() < 0))[0]
            for _ in range(2)
        )
        results = zip(rules, map(time_rule, rules))
        return [
            RuleEstimate(rule, max(elapsed - overhead, _CLOCK_RESOLUTION), rate)
            for rule, (elapsed, rate) in results
        ]


def order_rules(estimates: Sequence[RuleEstimate]) -> list[Rule]:
    """Sort rules by most rejections per second, then lowest cost. Order affects speed but not which rows pass."""
    ranked = sorted(
        estimates,
        key=lambda estimate: (
            -estimate.rejected_share / estimate.seconds,
            estimate.seconds,
        ),
    )
    return [estimate.rule for estimate in ranked]


def apply_rules(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add ``rejected_by``: the name of the first rule that rejects the full ``text``, or null.

    Later rules are skipped for a rejected row. Rows are evaluated independently, and null text is treated as empty.
    """
    return docs.withColumn(
        "rejected_by", _evaluate_on_text(lambda stats: _first_failed_rule(stats, rules))
    )


def quality_report(docs: DataFrame, rules: Sequence[Rule] = STYLE_RULES) -> DataFrame:
    """Add the ``TextStats`` counts, a ``base_failed`` flag for the base rules, and an overall ``kept`` flag.

    ``rules`` only run on rows that pass the base rules. Null or empty text has all-zero counts and fails.
    """

    def build_report(stats: TextStats) -> Column:
        def build_struct(n_repeat_words: Column) -> Column:
            base_failed = (stats.n_words() < MIN_WORDS) | _is_repetitive(
                n_repeat_words, stats.n_words()
            )
            return F.struct(
                stats.n_words().alias("n_words"),
                stats.word_chars().alias("word_chars"),
                stats.n_symbols().alias("n_symbols"),
                stats.n_dup_lines().alias("n_dup_lines"),
                n_repeat_words.alias("n_repeat_words"),
                base_failed.alias("base_failed"),
                (~base_failed & _first_failed_rule(stats, rules).isNull()).alias(
                    "kept"
                ),
            )

        return let(stats.n_repeat_words(), build_struct)

    return expand_struct(docs, _evaluate_on_text(build_report))


def _evaluate_on_text(func: Callable[[TextStats], Column]) -> Column:
    return let(
        null_to_empty(),
        lambda content: let(
            words(content), lambda tokens: func(TextStats(content, tokens))
        ),
    )


def _first_failed_rule(stats: TextStats, rules: Sequence[Rule]) -> Column:
    return F.coalesce(
        *(F.when(rule.rejects(stats), rule.name) for rule in rules),
        F.lit(None).cast("string"),
    )
