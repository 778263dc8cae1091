"""Pipeline entry points. Each reads a directory of source tables and writes its output to ``out_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forkprint.ml.model_store import ModelStore
from forkprint.plans.enrich import enrich
from forkprint.plans.rebuild import load_dimensions, load_facts, rebuild, release_report
from forkprint.plans.refresh import refresh
from forkprint.plans.study import run_study
from forkprint.runtime import resolve_output_dir
from forkprint.sources.tables import Sources
from forkprint.warehouse.store import FOOTPRINTS, Warehouse, open_star


def source_enrichment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the three enriched CSV exports from the wide-format files and downloads, and return their coverage."""
    return enrich(Sources(spark, data_dir), resolve_output_dir(spark, out_dir))


def warehouse_rebuild(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, steps: str = "all"
) -> DataFrame:
    """Load and validate the warehouse, and list its seven tables. Failed checks are logged."""
    warehouse = Warehouse(spark, resolve_output_dir(spark, out_dir))
    rebuild(Sources(spark, data_dir), warehouse, steps)
    return warehouse.inventory()


def release_footprint_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the latest bulk release to the warehouse, and report the changes to fact rows and CO2 by year."""
    sources = Sources(spark, data_dir)
    warehouse = Warehouse(spark, resolve_output_dir(spark, out_dir))
    if not warehouse.holds(FOOTPRINTS):
        load_dimensions(sources, warehouse)
        load_facts(sources, warehouse)
    return release_report(sources, warehouse)


def yearly_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, tune: bool = False
) -> DataFrame:
    """Enrich the downloads, rebuild the warehouse from them, retrain the models and label every country-year."""
    return refresh(
        Sources(spark, data_dir), resolve_output_dir(spark, out_dir), tune
    ).drop("co2_animal", "population")


def analysis_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the exploratory analysis, write its tables and return all its statistics."""
    return run_study(open_star(spark, data_dir), resolve_output_dir(spark, out_dir))
