"""Test quality metrics against brute force, and check rule ordering and short-circuit evaluation."""

import re

import pytest
from pyspark.sql.functions import assert_true

from forkprint.llm import queries
from forkprint.llm.quality import (
    RULES,
    RuleEstimate,
    order_rules_by_efficiency,
    estimate_rules,
    evaluate_quality,
    filter_by_quality,
)
from tests.llm import brute_force
from tests.llm.corpora import DOCS_SCHEMA, generate_text
from tests.support import get_physical_plan, collect_sorted_rows, table

CLEAN_TEXT = "\n".join(generate_text(("clean", n), 20) + "." for n in range(6))
# Each text is deliberately corrupted to fail exactly one rule.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(1, 49),
    "repeated_phrases": f"{generate_text(2, 30)} {generate_text(2, 30)}",
    "odd_word_length": " ".join(word * 6 for word in generate_text(3, 60).split()),
    "many_symbols": generate_text(4, 60).replace(" ", "# "),
    "few_letters": " ".join(
        f"{word} {n}" for n, word in enumerate(generate_text(5, 60).split())
    ),
    "repeated_lines": "\n".join([generate_text(6, 200), *["menu"] * 5]),
    "cut_off_lines": CLEAN_TEXT.replace(".", "..."),
}


def test_metrics_match_brute_force(spark, odd_docs):
    extra_texts = [
        "a b",
        "a b c",
        "a a a a",
        "a b c x a b c",
        "l\n \nl\n \nl\r\n l",
        "ab c d a bc d",
        "#*$%&|<>@",
    ]
    docs = odd_docs.union(table(spark, DOCS_SCHEMA, enumerate(extra_texts)))
    for row in evaluate_quality(
        docs, measures=queries.REPORTED_MEASURES, order=list(RULES)
    ).collect():
        assert tuple(
            row[name] for name in queries.REPORTED_MEASURES
        ) == brute_force.compute_quality_metrics(row.text)


@pytest.mark.parametrize(
    "order", [list(RULES), list(RULES)[::-1]], ids=["forwards", "backwards"]
)
def test_rules_reject_expected_documents_regardless_of_order(spark, order):
    docs = table(
        spark,
        "flaw string, text string",
        [*LOW_QUALITY_TEXTS.items(), (None, CLEAN_TEXT), ("too_short", None)],
    )
    for row in evaluate_quality(docs, order=order).collect():
        assert (row.rejected_by, row.kept) == (row.flaw, row.flaw is None)


def test_evaluation_short_circuits_after_first_rejection(spark):
    rules = {
        "first": RULES["too_short"],
        "trap": lambda metrics: assert_true(metrics["n_words"] >= 50).isNotNull(),
    }
    docs = table(spark, DOCS_SCHEMA, [(1, "short"), (2, CLEAN_TEXT)]).repartition(2)
    evaluated = evaluate_quality(docs, rules, order=["first", "trap"])
    assert collect_sorted_rows(evaluated.select("doc_id", "kept")) == [
        (1, False),
        (2, True),
    ]


def test_rules_are_ordered_by_rejections_per_second():
    estimates = [
        RuleEstimate("idle", 0, 2),
        RuleEstimate("dear", 0.5, 10),
        RuleEstimate("free", 0, 1),
        RuleEstimate("sharp", 0.1, 1),
    ]
    assert order_rules_by_efficiency(estimates) == ["sharp", "dear", "free", "idle"]


def test_estimates_rejection_rates_from_sample(spark):
    estimates = estimate_rules(
        table(
            spark,
            DOCS_SCHEMA,
            enumerate([LOW_QUALITY_TEXTS["many_symbols"]] * 3 + [CLEAN_TEXT]),
        )
    )
    assert {e.rule: e.rejected_share for e in estimates} == dict.fromkeys(RULES, 0) | {
        "many_symbols": 0.75
    }
    assert order_rules_by_efficiency(estimates)[0] == "many_symbols"


def test_filter_preserves_valid_rows_despite_column_name_collisions(spark, no_docs):
    rows = [
        (1, CLEAN_TEXT, "mine", 3),
        (1, CLEAN_TEXT, "mine", 3),
        (None, CLEAN_TEXT, None, None),
        (2, None, "x", 1),
    ]
    assert (
        collect_sorted_rows(
            filter_by_quality(
                table(spark, f"{DOCS_SCHEMA}, kept string, doc int", rows)
            )
        )
        == rows[:3]
    )
    assert filter_by_quality(no_docs).collect() == []


def test_query_matches_labels_without_python_udfs_or_shuffles(
    spark, small_dir, sample_texts
):
    evaluated = queries.quality_verdicts(spark, small_dir)
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(evaluated))
    labels = dict(
        spark.read.parquet(f"{small_dir}/labels.parquet")
        .select("doc_id", "quality")
        .collect()
    )
    rows = collect_sorted_rows(evaluated)
    assert [row[0] for row in rows] == sorted(sample_texts)
    for doc_id, *metrics, base_failed, passed in rows:
        assert tuple(metrics) == brute_force.compute_quality_metrics(
            sample_texts[doc_id]
        )
        assert base_failed == (metrics[0] < 50 or 100 * metrics[4] > 50 * metrics[0])
        assert passed == (not base_failed and bool(labels.get(doc_id, passed)))
