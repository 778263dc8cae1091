"""Test that queries expressible in SQL return the same rows as their SQL definitions."""

from concurrent.futures import ThreadPoolExecutor
from functools import cache
from itertools import product

import pytest

from forkprint import sql_definitions
from forkprint.cli import discover_queries
from tests.support import SqlDefinitionRunner, assert_same_rows, connect_duckdb

QUERIES = discover_queries()
DEFINITIONS = sql_definitions.load(sql_definitions.SQL_DIR)

# Maps queries with a column SQL cannot express (ID, p-value, random draw) to the definition of their other columns.
PARTIAL_DEFINITIONS = {
    "build_dim_country": "resolved_countries",
    "build_dim_product": "matched_products",
    "warehouse_rebuild": "warehouse_contents",
    "gdp_footprint_correlation": "gdp_correlation_coefficients",
    "feature_rank_correlations": "feature_correlation_coefficients",
    "region_difference_tests": "region_test_statistics",
    "animal_share_by_gdp_quartile": "animal_share_statistics",
    "meat_by_urban_quartile": "urban_meat_statistics",
    "holdout_splits": "model_rows",
    "score_per_capita_footprints": "per_capita_scoring_rows",
    "release_footprint_changes": "yearly_release_counts",
}
# Queries that return rows even for empty input, or that eagerly compute a value before building their plan.
EMPTY_INPUT_QUERIES = [
    "source_exploration_summary",
    "source_seam_check",
    "year_coverage",
    "indicator_completeness",
    "country_snapshot_cards",
    "top_meat_consumers",
    "footprint_describe",
    "value_histograms",
    "region_difference_tests",
    "meat_by_urban_quartile",
    "encode_model_features",
    "score_per_capita_footprints",
]
QUERIES_WITH_DEFINITIONS = [
    name for name in QUERIES if name in DEFINITIONS or name in PARTIAL_DEFINITIONS
]
CASES = [
    *product(QUERIES_WITH_DEFINITIONS, ["odd_dir", "small_dir"]),
    *product(EMPTY_INPUT_QUERIES, ["empty_dir"]),
]

get_definition_runner = cache(SqlDefinitionRunner)


@pytest.fixture(scope="module")
def results(spark, request):
    """Run the selected cases concurrently, since each is a sequence of small jobs that leaves most cores idle."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]

    def run_query(name: str, data_dir: str):
        return QUERIES[name](spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


def test_statement_includes_referenced_definitions(odd_dir, odd_sql):
    statement = sql_definitions.statement("diet_vs_baseline", DEFINITIONS)
    assert_same_rows(
        connect_duckdb(odd_dir).sql(statement).to_arrow_table(),
        odd_sql["diet_vs_baseline"],
    )
