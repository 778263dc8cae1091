"""Substring matching between two tables, implemented with equi-joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    contains,
    explode,
    get,
    isnotnull,
    least,
    length,
    lit,
    lower,
    sequence,
    struct,
    substr,
    substring,
    when,
)

from forkprint.operators.dedupe import keep_first
from forkprint.operators.small_results import collect_if_small, rows_literal
from forkprint.runtime import repartition_for_compute

MAX_INLINE_RULES = 500

_ANCHOR_LENGTH = 3


def extract_candidate_substrings(
    texts: DataFrame, text_col: str, patterns: DataFrame, pattern_col: str
) -> DataFrame:
    """Extract every substring that could match a pattern, as ``fragment`` and ``position`` columns.

    Wherever a pattern's prefix occurs in a text, a substring of that pattern's length is extracted.
    An equi-join of the result with the patterns then finds all occurrences of non-empty patterns.
    This avoids a cross join, so the cost is linear in both inputs even if they all share a prefix.
    """
    lengths_by_prefix = patterns.groupBy(
        substring(pattern_col, 1, _ANCHOR_LENGTH).alias("_anchor")
    ).agg(collect_set(length(pattern_col)).alias("_lengths"))
    # The planner greatly underestimates the row count after exploding positions. Keeping them on
    # the left side of a left outer join prevents them from being broadcast.
    return (
        repartition_for_compute(texts.filter(length(text_col) > 0), texts.columns)
        .withColumn("position", explode(sequence(lit(1), length(text_col))))
        .withColumn("_width", explode(sequence(lit(1), lit(_ANCHOR_LENGTH))))
        .join(
            lengths_by_prefix,
            substr(text_col, "position", "_width") == col("_anchor"),
            "left",
        )
        .withColumn("_length", explode(coalesce("_lengths", array())))
        .select(
            *texts.columns,
            "position",
            substr(text_col, "position", "_length").alias("fragment"),
        )
    )


def classify(
    df: DataFrame,
    text_col: str,
    rules: DataFrame,
    output_cols: Sequence[str],
    max_inline_rules: int = MAX_INLINE_RULES,
) -> DataFrame:
    """Add the ``output_cols`` of the first rule, by ``rule_no``, whose ``keyword`` occurs in the lower-cased text.

    Small rule sets are inlined as a literal to avoid a shuffle; larger ones are joined.
    """
    normalized = df.withColumn("_text", lower(text_col))
    rules = rules.select("rule_no", "keyword", *output_cols)
    inline_rules = collect_if_small(rules, max_inline_rules)
    if inline_rules is None:
        classified = _join_rules(normalized, rules)
    else:
        matches = F.filter(
            rows_literal(sorted(inline_rules), rules.schema),
            lambda rule: contains("_text", rule.keyword),
        )
        classified = normalized.withColumn("_rule", get(matches, 0))
    return classified.select(*df.columns, *(f"_rule.{name}" for name in output_cols))


def _join_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    first_rule = F.min(struct(*rules.columns))
    matches = (
        extract_candidate_substrings(
            df.select("_text").distinct(), "_text", rules, "keyword"
        )
        .join(
            keep_first(rules, ["keyword"], ["rule_no"]),
            col("fragment") == col("keyword"),
        )
        .groupBy("_text")
        .agg(first_rule.alias("_rule"))
    )
    # An empty keyword matches every non-null text, so it acts as the default rule.
    default_rule = when(
        isnotnull("_text"), rules.filter(col("keyword") == "").agg(first_rule).scalar()
    )
    return df.join(matches, "_text", "left").withColumn(
        "_rule", least("_rule", default_rule)
    )
