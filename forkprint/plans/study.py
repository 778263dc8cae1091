"""Run the full exploratory analysis as a single job."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit
from pyspark.sql.types import NumericType

from forkprint.analytics import rankings
from forkprint.operators.profile import null_profile
from forkprint.runtime import materialize, run_concurrently
from forkprint.sources.tables import replace_table
from forkprint.study import footprints, hypotheses, panel
from forkprint.warehouse.star import Star


def run_study(star: Star, out_dir: str) -> DataFrame:
    """Write each section of the analysis as a table under ``out_dir``, and return all statistics in long format.

    The result has one row per ``section``, ``subject`` (the row key within that section) and ``statistic``.
    """
    star = star.stored()
    country_years = materialize(panel.build_panel(star))
    # Section name -> (key columns, function that computes the section).
    sections = {
        "correlation_matrix": (
            ["column_a", "column_b"],
            lambda: footprints.correlation_matrix(star),
        ),
        "feature_correlations": (
            ["feature"],
            lambda: footprints.feature_correlations(star),
        ),
        "animal_share_by_gdp": (
            ["quartile"],
            lambda: hypotheses.animal_share_by_wealth(star),
        ),
        "meat_by_urbanisation": (
            ["quartile"],
            lambda: hypotheses.meat_by_urbanisation(star),
        ),
        "missing_values": (["column_name"], lambda: null_profile(star.usable())),
        "distributions": (["measure"], lambda: footprints.describe_measures(star)),
        "histograms": (["series", "bin"], lambda: footprints.histograms(star)),
        "categories": (["category"], lambda: rankings.rank_categories(star)),
        "top_countries": (
            ["list_name", "area"],
            lambda: rankings.get_top_emitters(star),
        ),
        "world_by_year": (["year"], lambda: rankings.world_by_year(star)),
        "gdp_correlation": (["method"], lambda: panel.gdp_correlation(country_years)),
        "region_tests": (["test_name"], lambda: panel.region_tests(country_years)),
        "regional_medians": (
            ["region"],
            lambda: panel.regional_quartiles(country_years),
        ),
        "recent_means": (["area"], lambda: panel.recent_means(country_years)),
        "components": (
            ["component", "feature"],
            lambda: panel.component_loadings(country_years),
        ),
    }

    def run_section(
        name: str, keys: Sequence[str], compute: Callable[[], DataFrame]
    ) -> DataFrame:
        return _figures(name, replace_table(compute(), f"{out_dir}/{name}"), keys)

    results = run_concurrently(
        star.spark,
        *(partial(run_section, name, *spec) for name, spec in sections.items()),
    )
    return reduce(DataFrame.union, results)


def _figures(section: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    numeric_cols = [
        field.name
        for field in df.drop(*keys).schema
        if isinstance(field.dataType, NumericType)
    ]
    return df.select(
        lit(section).alias("section"),
        concat_ws(" / ", *keys).alias("subject"),
        *(col(name).cast("double") for name in numeric_cols),
    ).unpivot(["section", "subject"], numeric_cols, "statistic", "value")
