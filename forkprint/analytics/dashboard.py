"""Dashboard country views, served from a stored warehouse. Requests are read-only."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from forkprint.analytics import countries, production
from forkprint.runtime import run_concurrently
from forkprint.warehouse.star import Star
from forkprint.warehouse.store import Warehouse

CARD_METRICS = ("co2_total", *countries.PEER_METRICS)

DEFAULT_COUNTRY_SQL = """
    SELECT iso3, max(last_year) AS year
    FROM (SELECT country_id, count(*) AS n_facts, max(year) AS last_year FROM fait_impact_pays_annee GROUP BY 1)
    JOIN dim_pays USING (country_id)
    WHERE :region IS NULL OR region = :region
    GROUP BY iso3
    ORDER BY sum(n_facts) DESC, iso3
    LIMIT 1
"""


class Request(NamedTuple):
    """User-selected dashboard filters; ``None`` means no filter."""

    iso3: str | None = None
    year: int | None = None


def get_default_request(warehouse: Warehouse, region: str | None = None) -> Request:
    """Return a request for the country with the most facts, optionally within a region, and its latest year."""
    return Request(*warehouse.sql(DEFAULT_COUNTRY_SQL, region=region).first() or ())


def panels(star: Star, request: Request = Request()) -> DataFrame:
    """Union the card, timeline, category and item panels for one request; ``subject`` labels each row's entity.

    The timeline ignores the year filter.
    """
    history = star.narrowed(iso3=request.iso3)
    filtered = history.narrowed(year=request.year)
    regions = history.countries.select("iso3", "region").distinct()
    panel_specs = (
        ("card", countries.build_yearly_summary(filtered), "area", CARD_METRICS),
        (
            "timeline",
            countries.build_country_timelines(history),
            "iso3",
            ("co2_total", "co2_per_capita"),
        ),
        (
            "category",
            production.by_category(filtered).join(regions, "iso3"),
            "category",
            ("quantite_1000t",),
        ),
        (
            "item",
            production.by_item(filtered, production.CODE_YEAR),
            "item",
            ("quantite_1000t", "co2_total_per_kg"),
        ),
    )
    panel_dfs = (
        df.select(
            lit(panel).alias("panel"),
            "iso3",
            "year",
            col(subject).alias("subject"),
            "region",
            *metrics,
        )
        for panel, df, subject, metrics in panel_specs
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), panel_dfs)


def build_panels_for_requests(
    warehouse: Warehouse, requests: Mapping[str, Request]
) -> DataFrame:
    """Union the :func:`panels` of several requests, labeling each row with its request name."""
    star = warehouse.star()
    results = run_concurrently(
        warehouse.spark,
        *(partial(panels, star, request) for request in requests.values()),
    )
    labeled_dfs = (
        df.select(lit(name).alias("request"), "*")
        for name, df in zip(requests, results)
    )
    return reduce(DataFrame.union, labeled_dfs)
