"""Test analytics not covered by the SQL definitions: parameters, approximations, PCA and the full study."""

import json

import numpy as np
import pandas as pd
import pytest

from forkprint import cli
from forkprint.analytics import diet
from forkprint.plans.queries import analysis_report
from forkprint.quality import queries as quality
from forkprint.sources.tables import FIXED_SCHEMAS
from forkprint.study import queries as study
from forkprint.study.panel import COMPONENT_FEATURES
from tests import brute_force
from tests.support import collect_sorted_rows, table


def test_menu_footprint_for_daily_beef_portion(spark):
    foods_df = table(spark, FIXED_SCHEMAS["diet_foods"], [("Boeuf", "Meat", 150, 59.6)])
    schema = "menu_id long, portion_size string, foods array<struct<food: string, frequency: string>>"
    menus_df = table(
        spark, schema, [(1, "Normale", [("Boeuf", "2×/jour"), ("Boeuf", "1×/jour")])]
    )
    assert tuple(
        diet.compute_menu_footprints(menus_df, foods_df).first()
    ) == pytest.approx((1, 8.94, 62.58, 3263.1, 100))


def test_snapshot_cards_apply_year_region_and_metric_parameters(
    spark, odd_dir, odd_sql, tmp_path
):
    parameters = ["--set=year=2020", "--set=region=Europe", "--set=metric=co2_total"]
    assert (
        cli.main(
            [
                "query",
                odd_dir,
                "country_snapshot_cards",
                *parameters,
                f"--save={tmp_path}/cards",
            ]
        )
        == 0
    )
    cards_df = spark.read.parquet(f"{tmp_path}/cards").select("area", "metric_value")
    summary_pdf = (
        odd_sql["country_year_summary"]
        .to_pandas()
        .query("year == 2020 and region == 'Europe'")
    )
    assert dict(cards_df.collect()) == pytest.approx(
        dict(zip(summary_pdf["area"], summary_pdf["co2_total"]))
    )


def test_exploration_summary_is_written_as_json(spark, odd_dir, tmp_path):
    summary = (
        quality.source_exploration_summary(spark, odd_dir, str(tmp_path))
        .first()
        .asDict()
    )
    assert json.loads((tmp_path / "exploration_summary.json").read_text()) == summary


@pytest.mark.parametrize("tables", ["odd_dir", "medium_dir"])
def test_approx_coverage_is_close_to_exact_counts(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    balances_pdf = pd.read_parquet(f"{data_dir}/balance_long.parquet").dropna(
        subset="year"
    )
    periods = {
        str(int(year)): period_pdf for year, period_pdf in balances_pdf.groupby("year")
    } | {"all": balances_pdf}
    estimates = {
        period: counts
        for period, *counts in quality.approx_yearly_coverage(spark, data_dir).collect()
    }
    assert estimates.keys() == periods.keys()
    for period, period_pdf in periods.items():
        n_series = len(
            period_pdf[["area", "item", "element"]].dropna().drop_duplicates()
        )
        assert estimates[period][0] == len(period_pdf)
        assert estimates[period][1:] == pytest.approx(
            [*period_pdf[["area", "item"]].nunique(), n_series], rel=0.03
        )


def test_approx_quartile_rank_error_is_within_one_percent(spark, odd_dir, odd_sql):
    groups = (
        odd_sql["footprint_star_view"]
        .to_pandas()
        .query("usable")
        .groupby(["category", "decade"])["co2_total_kg"]
    )
    quartile_rows = study.approx_footprint_quartiles(spark, odd_dir).collect()
    assert len(quartile_rows) == groups.ngroups
    for category, decade, n_obs, min_value, max_value, *estimates in quartile_rows:
        values = groups.get_group((category, decade))
        assert (n_obs, min_value, max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        for probability, estimate in zip((0.25, 0.5, 0.75), estimates):
            assert (
                (values < estimate).mean() - 0.01
                <= probability
                <= (values <= estimate).mean() + 0.01
            )


def test_sample_of_small_table_includes_every_line_id(spark, odd_dir, odd_sources):
    sample_df = quality.balance_row_sample(spark, odd_dir)
    assert collect_sorted_rows(sample_df.select("line_id")) == collect_sorted_rows(
        odd_sources["balance_long"].select("line_id").distinct()
    )


def test_principal_components_match_svd(spark, odd_dir, odd_sql):
    features = (
        odd_sql["analysis_panel"]
        .to_pandas()
        .sort_values(["area", "year"])[list(COMPONENT_FEATURES)]
    )
    z_scores = ((features - features.mean()) / features.std(ddof=0)).to_numpy()
    axes, variance_ratios = brute_force.principal_axes(z_scores)
    loadings = study.principal_component_loadings(spark, odd_dir).collect()
    assert len(loadings) == 10
    for component, feature, *actual in loadings:
        assert actual == pytest.approx(
            [
                axes[component - 1, COMPONENT_FEATURES.index(feature)],
                variance_ratios[component - 1],
            ]
        )
    projected = [
        row[-2:]
        for row in collect_sorted_rows(study.principal_component_scores(spark, odd_dir))
    ]
    assert np.array(projected) == pytest.approx(z_scores @ axes.T)


def test_analysis_report_writes_every_reported_section(
    spark, odd_dir, odd_sql, tmp_path
):
    metrics = {
        tuple(row[:3]): row.value
        for row in analysis_report(spark, odd_dir, str(tmp_path)).collect()
    }
    assert {section for section, _, _ in metrics} == {
        section_dir.name for section_dir in tmp_path.iterdir()
    }
    for expected in odd_sql["region_test_statistics"].to_pylist():
        assert metrics[
            "region_tests", expected["test_name"], "statistic"
        ] == pytest.approx(expected["statistic"])
