from __future__ import annotations

import re

from pyspark.sql import functions as F

from orderloom.llm import quality, queries, sql
from orderloom.llm.quality import Rule, RuleEstimate
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    prose,
    with_extra_columns,
)
from tests.support import assert_same_rows, get_data_dir, executed_plan, run_sql

LINES = [prose(seed, 12) for seed in range(10)]
# Synthetic low-quality texts, each written to violate one rule.
LOW_QUALITY_TEXTS = {
    "too_short": prose(1, 49),
    "repeated_phrases": f"{prose(1, 40)} {prose(1, 40)}",
    "odd_word_length": prose(1).replace(" ", "xxxxxxxxxxxxxxx "),
    "symbols": prose(1).replace(" ", "$$ "),
    "shouting": prose(1).upper(),
    "few_letters": " ".join(map(str, range(100, 200))),
    "repeated_lines": "".join(f"{line}\nmenu\n" for line in LINES[:5]) + "home\n" * 6,
    "bullet_lines": "".join(f"- {line}\n" for line in LINES),
    "cut_off_lines": "...\n".join(LINES),
}


def test_each_rule_rejects_its_violation_and_passes_clean_text(spark):
    clean_texts = [prose(2, 50), prose(3, 400, "east"), "\n".join(LINES)]
    docs = with_extra_columns(
        make_documents(spark, [*LOW_QUALITY_TEXTS.values(), *clean_texts]),
        "rejected_by",
    )
    for rules in (quality.RULES, quality.RULES[::-1]):
        assert collect_by_doc_id(quality.apply_rules(docs, rules), "rejected_by") == [
            *LOW_QUALITY_TEXTS,
            None,
            None,
            None,
        ]


def test_report_metrics_match_manual_counts(spark):
    texts = ["a b c x a b c", "a a a a", "a a a", "é# |\n\n \né# |\né# | \né# |", None]
    report = quality.quality_report(
        with_extra_columns(make_documents(spark, texts), "n_words", "kept")
    )
    counts = report.orderBy("doc_id").select(
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert counts.collect() == [
        (7, 7, 0, 0, 6),
        (4, 4, 0, 0, 4),
        (3, 3, 0, 0, 0),
        (8, 12, 8, 2, 8),
        (0, 0, 0, 0, 0),
    ]
    assert not re.search("Exchange|Python|Arrow", executed_plan(report))


def test_repetition_ratio_of_exactly_half_passes(spark):
    repeated_words = [f"a{i}" for i in range(15)] * 2
    unique_words = [f"b{i}" for i in range(30)]
    docs = make_documents(
        spark,
        [
            " ".join(repeated_words + unique_words),
            " ".join(repeated_words + unique_words[1:]),
        ],
    )
    assert collect_by_doc_id(
        quality.quality_report(docs.union(docs)), "base_failed"
    ) == [False, False, True, True]


def test_rules_short_circuit_on_first_rejection(spark):
    rules = [
        quality.BASE_RULES[0],
        Rule("unreachable", lambda _: F.raise_error("evaluated").isNull()),
    ]
    assert (
        collect_by_doc_id(
            quality.apply_rules(make_documents(spark, ["short", None]), rules),
            "rejected_by",
        )
        == ["too_short"] * 2
    )


def test_rules_are_ordered_by_rejections_per_cost(spark):
    estimates = quality.profile_rules(
        make_documents(spark, ["short"] * 3 + [prose(1)]), quality.BASE_RULES
    )
    assert [estimate.rejected_share for estimate in estimates] == [0.75, 0.0]
    rule_stats = [
        ("idle and slow", 9, 0),
        ("strict but slow", 9, 0.9),
        ("idle", 1, 0),
        ("cheap", 1, 0.2),
    ]
    ordered = quality.order_rules(
        [RuleEstimate(Rule(name, None), *metrics) for name, *metrics in rule_stats]
    )
    assert [rule.name for rule in ordered] == [
        "cheap",
        "strict but slow",
        "idle",
        "idle and slow",
    ]


def test_report_matches_reference_sql(spark, tmp_path):
    texts_by_dir = {
        str(tmp_path / "odd"): [*EDGE_CASE_TEXTS, *LOW_QUALITY_TEXTS.values()],
        str(tmp_path / "empty"): [],
    }
    for data_dir, texts in texts_by_dir.items():
        make_documents(spark, texts).write.parquet(f"{data_dir}/documents.parquet")
    for data_dir in [*texts_by_dir, get_data_dir("sf0.001")]:
        columns, expected = run_sql(sql.QUALITY_VERDICTS, data_dir)
        report = queries.quality_filter_results(spark, data_dir)
        assert report.columns == columns
        assert_same_rows(report, expected)
