"""Tests that compare both name matching strategies with a brute-force reference."""

import random

import pytest

from forkprint.operators.containment import classify
from forkprint.operators.similarity import best_match
from forkprint.warehouse.dimensions import resolve_areas
from tests.support import collect_sorted_rows, table


def score(left: str, right: str) -> float:
    a, b = (" ".join(sorted(name.split())) for name in (left, right))
    lcs_lengths = [0] * (len(b) + 1)
    for char_a in a:
        prev_lengths = lcs_lengths[:]
        for j, char_b in enumerate(b, 1):
            lcs_lengths[j] = (
                prev_lengths[j - 1] + 1
                if char_a == char_b
                else max(prev_lengths[j], lcs_lengths[j - 1])
            )
    return 200 * lcs_lengths[-1] / (len(a) + len(b)) if a and b else 0


def add_typos(rng: random.Random, name: str) -> str:
    chars = list(name)
    for _ in range(rng.randrange(len(name) // 2 + 2)):
        pos = rng.randrange(len(chars) + 1)
        chars[pos : pos + rng.randrange(2)] = rng.choices("abcdé ", k=rng.randrange(2))
    return "".join(chars)


@pytest.mark.parametrize(
    ("min_score", "shipped"),
    [(55, 1000), (80, 1000), (55, 0), (70, 0), (80, 0), (100, 0)],
)
def test_best_match_agrees_with_brute_force(spark, min_score, shipped):
    rng = random.Random(min_score)
    words = [
        "".join(
            rng.choices("abcdefgHé\U0001f35a ", k=rng.choice([1, 2, 3, 5, 9, 14, 70]))
        )
        for _ in range(60)
    ]
    candidates = list(enumerate([*words, *words[:5], "aaaaaaaaaa", " ", None]))
    names = list(
        {add_typos(rng, rng.choice(words)) for _ in range(200)} | {"aaaaaaaa", "", None}
    )
    expected = {}
    for name in names:
        best_score, negated_id = max(
            (score(name or "", candidate or ""), -candidate_id)
            for candidate_id, candidate in candidates
        )
        expected[name] = (
            (-negated_id, best_score) if best_score >= min_score else (None, None)
        )

    names_df = table(spark, "name string", zip(names))
    candidates_df = table(spark, "id int, label string", candidates)
    matches = best_match(
        names_df,
        "name",
        candidates_df,
        "label",
        "id",
        min_score,
        max_shipped_candidates=shipped,
    ).collect()
    assert len(matches) == len(names)
    assert {row.name: (row.id, row.score) for row in matches} == expected


def test_best_match_returns_null_without_similar_candidate(spark):
    names_df = table(spark, "name string", [("Wheat",)])
    for candidates in ([], [("x", "Kelp")]):
        result_df = best_match(
            names_df,
            "name",
            table(spark, "id string, label string", candidates),
            "label",
            "id",
            55,
        )
        assert collect_sorted_rows(result_df) == [("Wheat", None, None)]


@pytest.mark.parametrize("max_inline_rules", [100, 0])
def test_classify_applies_first_rule_with_substring_match(spark, max_inline_rules):
    keywords = [
        *(
            ("pig", "Meat"),
            ("egg", "Eggs"),
            ("rice", "Cereals"),
            ("pea", "Legumes"),
            ("soy", "Legumes"),
        ),
        *(
            ("nut", "Nuts"),
            ("oil", "Oils"),
            ("pepper", "Vegetables"),
            ("pear", "Fruits"),
            ("pepper", "Spices"),
        ),
        *(("x", "Short"), ("", "Default"), ("kelp", "Never")),
    ]
    expected = {
        "Pigeon peas": "Meat",
        "Eggplants": "Eggs",
        "Pears": "Legumes",
        "Soyabean Oil": "Legumes",
        "Rice bran Oil": "Cereals",
        "Coconuts": "Nuts",
        "PEPPER": "Vegetables",
        "Flax": "Short",
        "Kelp": "Default",
        None: None,
    }
    numbered_rules = [(rule_no, *rule) for rule_no, rule in enumerate(keywords)]
    rules = table(
        spark, "rule_no long, keyword string, category string", numbered_rules
    )
    items = table(spark, "item string", zip(expected))
    assert (
        dict(classify(items, "item", rules, ["category"], max_inline_rules).collect())
        == expected
    )


def test_resolve_areas_applies_override_exact_and_partial_matching(spark, odd_sources):
    expected = {
        "Old Albora": ("ALBRA", "override"),
        "World": (None, "override"),
        "albora": ("ALBRA", "exact"),
        " COTE verte": ("COTEV", "exact"),
        "Dumaria": ("SUDUM", "exact"),
        "Dumar": ("NORDM", "partial"),
        "la": ("NOREG", "partial"),
        "Atlantis": (None, None),
        " ": (None, None),
    }
    areas = table(spark, "area string", zip(expected))
    resolved_df = resolve_areas(
        areas, odd_sources["area_overrides"], odd_sources["country_registry"]
    )
    assert {
        row.area: (row.iso3, row.method) for row in resolved_df.collect()
    } == expected
