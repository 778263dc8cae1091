"""Heuristic quality filters, applied as a cascade that short-circuits at the first rule to reject a document.

Every rule is a native Spark expression. Each rule's cost and rejection rate are estimated on a sample, and the rules
with the most rejections per second run first. The order affects performance, but never which documents are kept.
"""

import time
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    regexp_count,
    right,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from forkprint.llm.frames import (
    WHITE_SPACE,
    wrap_row,
    null_to_empty,
    unwrap_row,
    split_words,
)
from forkprint.runtime import log, materialize, scratch_scope

SAMPLE_SIZE = 500

_NGRAM_SIZE = 3
_POSITION_BITS = 31
_CLOCK_NOISE_SECONDS = 0.005


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` only once no matter how often it is referenced."""
    return transform(array(value), body)[0]


def _filter_duplicate_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. Sorting the items must make equal keys adjacent."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: key(item).isin(
                key(get(sorted_items, i - 1)), key(get(sorted_items, i + 1))
            ),
        )

    return _let(sort_array(items), keep_adjacent_duplicates)


def _count_repeated_ngram_words(text: Column, words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once in the text.

    N-grams are first sorted as integers, with the hash in the high bits and the position in the low bits. Those with
    equal hashes are then compared as strings.
    """

    def ngram_at(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_NGRAM_SIZE)]

    def decode_ngram(code: Column) -> Column:
        start = code.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        return struct(
            concat_ws(" ", *ngram_at(start)).alias("phrase"), start.alias("start")
        )

    starts = sequence(lit(0), size(words) - _NGRAM_SIZE)
    codes = transform(
        starts,
        lambda start: shiftleft(xxhash64(*ngram_at(start)), _POSITION_BITS) + start,
    )
    candidates = _filter_duplicate_keys(
        codes, lambda code: shiftright(code, _POSITION_BITS)
    )
    duplicates = _filter_duplicate_keys(
        transform(candidates, decode_ngram), lambda ngram: ngram["phrase"]
    )
    positions = transform(
        duplicates,
        lambda ngram: array(
            *(ngram["start"] + offset for offset in range(_NGRAM_SIZE))
        ),
    )
    return when(
        size(words) >= _NGRAM_SIZE, size(array_distinct(flatten(positions)))
    ).otherwise(0)


def _split_nonblank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]"))


# Counts available to the rules, each computed from a text and its words.
MEASURES: Mapping[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, words: size(words),
    "word_chars": lambda text, words: length(concat_ws("", words)),
    "n_symbols": lambda text, words: regexp_count(text, lit("[#*$%&|<>]")),
    "n_lines": lambda text, words: size(_split_nonblank_lines(text)),
    "n_dup_lines": lambda text, words: _let(
        _split_nonblank_lines(text),
        lambda lines: size(lines) - size(array_distinct(lines)),
    ),
    "n_cut_lines": lambda text, words: size(
        F.filter(_split_nonblank_lines(text), lambda line: right(line, lit(3)) == "...")
    ),
    "n_letterless_words": lambda text, words: size(
        F.filter(words, lambda word: ~word.rlike(r"\p{L}"))
    ),
    "n_repeat_words": _count_repeated_ngram_words,
}

Rule = Callable[[Mapping[str, Column]], Column]

# Each rule is a predicate over the measures that is true for a rejected document. The base rules apply to any corpus.
BASE_RULES: Mapping[str, Rule] = {
    "too_short": lambda m: m["n_words"] < 50,
    "repeated_phrases": lambda m: 2 * m["n_repeat_words"] > m["n_words"],
}
RULES: Mapping[str, Rule] = {
    **BASE_RULES,
    "odd_word_length": lambda m: F.abs(m["word_chars"] - 7 * m["n_words"])
    > 5 * m["n_words"],
    "many_symbols": lambda m: 10 * m["n_symbols"] > m["n_words"],
    "few_letters": lambda m: 10 * m["n_letterless_words"] > 3 * m["n_words"],
    "repeated_lines": lambda m: 2 * m["n_dup_lines"] > m["n_lines"],
    "cut_off_lines": lambda m: 2 * m["n_cut_lines"] > greatest(m["n_lines"], lit(2)),
}


class RuleEstimate(NamedTuple):
    """A rule's rejection rate and run time, measured on a sample."""

    rule: str
    rejected_share: float
    seconds: float


def evaluate_quality(
    docs: DataFrame,
    rules: Mapping[str, Rule] = RULES,
    measures: Sequence[str] = (),
    order: Sequence[str] | None = None,
) -> DataFrame:
    """Add the requested ``measures`` and the ``kept`` and ``rejected_by`` columns to every row.

    Other measures are computed only for documents that reach a rule that needs them. If ``order`` is omitted, it is
    estimated from a sample. ``rejected_by`` is the first rule to reject the document, so it depends on the order when
    several rules would. Rows are evaluated independently, including duplicates. A null text has no words.
    """
    order = (
        order_rules_by_efficiency(estimate_rules(docs, rules))
        if order is None
        else order
    )
    if sorted(order) != sorted(rules):
        raise ValueError("The order must name every rule once.")

    def evaluate_document(text: Column, words: Column) -> Column:
        measure_cols = _build_measure_columns(text, words)

        def apply_rules(precomputed: Column) -> Column:
            values = measure_cols | {name: precomputed[name] for name in measures}
            # coalesce short-circuits at the first non-null value, so later rules are not evaluated.
            rejected_by = coalesce(
                *(when(rules[name](values), name) for name in order),
                lit(None).cast("string"),
            )
            return precomputed.withField("rejected_by", rejected_by)

        return _let(
            struct(
                *(
                    measure_cols[name].alias(name)
                    for name in dict.fromkeys(["n_words", *measures])
                )
            ),
            apply_rules,
        )

    text = null_to_empty("row.text")
    # A generator stops the optimizer from duplicating the cascade in every filter and column that uses its result.
    evaluated = wrap_row(docs).select(
        "row",
        inline(
            transform(array(split_words(text)), lambda w: evaluate_document(text, w))
        ),
    )
    return unwrap_row(
        evaluated,
        **{name: col(name) for name in measures},
        kept=col("rejected_by").isNull(),
        rejected_by=col("rejected_by"),
    )


def filter_by_quality(docs: DataFrame, rules: Mapping[str, Rule] = RULES) -> DataFrame:
    """Return the rows that pass every rule, unchanged."""
    evaluated = evaluate_quality(docs.select(struct("*").alias("doc"), "text"), rules)
    return evaluated.filter("kept").select("doc.*")


def estimate_rules(
    docs: DataFrame, rules: Mapping[str, Rule] = RULES, sample_size: int = SAMPLE_SIZE
) -> list[RuleEstimate]:
    """Profile each rule on a random sample of about ``sample_size`` documents, excluding word-splitting time."""
    with scratch_scope():
        sampled_texts = docs.select(null_to_empty("text").alias("text")).sample(
            min(1.0, sample_size / max(docs.count(), 1)), seed=0
        )
        sample = materialize(sampled_texts.repartition(1))

        def profile_rule(rule: Rule) -> tuple[float, float]:
            is_rejected = _let(
                split_words("text"),
                lambda words: rule(_build_measure_columns(col("text"), words)),
            )
            results = sample.select(is_rejected)
            start_time = time.perf_counter()
            rejected = [bool(result) for (result,) in results.collect()]
            return (
                sum(rejected) / max(len(rejected), 1),
                time.perf_counter() - start_time,
            )

        overhead = min(profile_rule(lambda m: m["n_words"] < 0)[1] for _ in range(2))
        profiles = {name: profile_rule(rule) for name, rule in rules.items()}
    return [
        RuleEstimate(
            name, rejection_rate, max(seconds - overhead, _CLOCK_NOISE_SECONDS)
        )
        for name, (rejection_rate, seconds) in profiles.items()
    ]


def order_rules_by_efficiency(estimates: Sequence[RuleEstimate]) -> list[str]:
    """Return rule names by descending rejections per second. On ties (e.g. no rejections), cheaper rules go first."""
    ranked = sorted(
        estimates,
        key=lambda estimate: (
            -estimate.rejected_share / estimate.seconds,
            estimate.seconds,
        ),
    )
    log.info("Quality cascade: %s", ranked)
    return [estimate.rule for estimate in ranked]


def _build_measure_columns(text: Column, words: Column) -> dict[str, Column]:
    return {
        name: measure(text, words).cast("long") for name, measure in MEASURES.items()
    }
