"""Test trie-based and join-based URL rule matching against a brute-force reference."""

from itertools import product

import pytest

from forkprint.llm import queries
from forkprint.llm.url_filter import MAX_TRIE_BYTES, evaluate_url_rules
from tests.support import (
    SqlDefinitionRunner,
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    table,
)

RULES_SCHEMA = "host string, path string, verdict string"
RULES = [
    ("test", "/", "block"),
    ("b.test", "/en/", "allow"),
    ("B.test", "/en/x", "block"),
    ("test", "/en/xy/long", "allow"),
    ("a.b.test", None, "allow"),
    ("a.b.test", "/en", "allow"),
    ("c.test", "/", "allow"),
    ("c.test", "/", "block"),
    *(("test", f"/de/{n}", "allow") for n in range(12)),
]
PARAMETRIZE_MATCH_STRATEGIES = pytest.mark.parametrize(
    "max_trie_bytes", [MAX_TRIE_BYTES, 0], ids=["trie", "join"]
)


def find_longest_matching_rule(host: str, path: str) -> tuple[str | None, str]:
    rules = [
        (domain.lower(), prefix or "", verdict) for domain, prefix, verdict in RULES
    ]
    matches = [
        rule
        for rule in rules
        if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
    ]
    best = max(
        matches,
        key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2]),
        default=None,
    )
    return (best[0] + best[1], best[2]) if best else (None, "allow")


@PARAMETRIZE_MATCH_STRATEGIES
def test_longest_matching_rule_takes_precedence(spark, max_trie_bytes):
    hosts = [
        "test",
        "b.test",
        "a.b.test",
        "z.a.b.test",
        "ab.test",
        "c.test",
        "test.example",
        "b.test:80",
        "",
        "test.",
    ]
    paths = [
        "",
        "/",
        "/en",
        "/en/",
        "/english",
        "/en/x",
        "/en/xy/longer",
        "/EN/",
        "//en/",
        "/de/1",
        "/de/11x",
        "/de/x",
    ]
    pages_df = table(
        spark,
        "url string",
        [(f"https://{host}{path}?q=/en/",) for host, path in product(hosts, paths)],
    )
    verdicts_df = evaluate_url_rules(
        pages_df, table(spark, RULES_SCHEMA, RULES), max_trie_bytes=max_trie_bytes
    )
    expected = [
        (host, path, *find_longest_matching_rule(host, path))
        for host, path in sorted(product(hosts, paths))
    ]
    assert collect_sorted_rows(verdicts_df.drop("url")) == expected


@PARAMETRIZE_MATCH_STRATEGIES
def test_handles_edge_case_urls_duplicate_rows_and_column_collisions(
    spark, max_trie_bytes
):
    long_path = "/a" * 50_000
    cases = [
        (None, "", "", None),
        ("", "", "", None),
        ("b.test/en/", "", "", None),
        ("HTTP://É.B.TEST/en/#x://c.test/", "É.b.test", "/en/", "b.test/en/"),
        ("x://b.test?/en/", "b.test", "", None),
        ("\n://b.test/a\nb", "b.test", "/a\nb", "test/"),
        (f"x://b.test{long_path}", "b.test", long_path, "test/"),
    ] * 2
    pages_df = table(
        spark,
        "n int, url string, rule int, match int",
        [(n, case[0], 1, 2) for n, case in enumerate(cases)],
    )
    verdicts_df = evaluate_url_rules(
        pages_df, table(spark, RULES_SCHEMA, RULES), "block", max_trie_bytes
    )
    assert collect_sorted_rows(
        verdicts_df.select("n", "url", "host", "path", "rule", "match")
    ) == [(n, *case, 2) for n, case in enumerate(cases)]
    assert verdicts_df.filter("rule IS NULL AND verdict = 'block'").count() == 8


def test_accepts_empty_inputs_and_rejects_invalid_rules(spark):
    pages_df = table(spark, "url string", [("x://a/",)])
    empty_rules_df = table(spark, RULES_SCHEMA, [])
    assert (
        evaluate_url_rules(
            pages_df.limit(0), table(spark, RULES_SCHEMA, RULES)
        ).collect()
        == []
    )
    assert evaluate_url_rules(pages_df, empty_rules_df).first().verdict == "allow"
    for rule in [(None, "/", "block"), ("a", "/", None), ("a", "x", "block")]:
        with pytest.raises(ValueError):
            evaluate_url_rules(pages_df, table(spark, RULES_SCHEMA, [rule]))


def test_query_matches_sql_definition_without_shuffle(spark, medium_dir):
    verdicts_df = queries.url_verdicts(spark, medium_dir)
    assert_same_rows(verdicts_df, SqlDefinitionRunner(medium_dir)["url_verdicts"])
    assert "Exchange" not in get_physical_plan(
        verdicts_df
    ) and "html" not in get_physical_plan(verdicts_df)
