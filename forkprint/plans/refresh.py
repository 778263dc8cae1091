"""Yearly refresh pipeline: enrichment, warehouse load and training, each reading the previous step's output."""

from __future__ import annotations

from pyspark.sql import DataFrame

from forkprint.analytics.countries import build_yearly_summary
from forkprint.ml import clusters
from forkprint.ml.model_store import ModelStore
from forkprint.ml.profiles import POINT_KEY, Profiles
from forkprint.plans.enrich import EXPORTS, REQUIRED_TABLES, enrich
from forkprint.plans.rebuild import LOOKUP_TABLES, rebuild
from forkprint.plans.train import train_models
from forkprint.runtime import run_concurrently
from forkprint.sources.lake import RAW_TABLES, copy_sources, load_csv_sources
from forkprint.sources.tables import Sources
from forkprint.warehouse.store import Warehouse


def refresh(sources: Sources, out_dir: str, tune: bool = False) -> DataFrame:
    """Write ``exports``, ``warehouse`` and ``models`` under ``out_dir``.

    Returns the yearly summary with cluster labels. Each step overwrites its output, so the pipeline
    is safe to rerun. Failed warehouse checks are logged and do not block later steps.
    """
    spark = sources.spark
    exports_dir = f"{out_dir}/exports"
    warehouse = Warehouse(spark, f"{out_dir}/warehouse")
    models = ModelStore(spark, f"{out_dir}/models")
    sources.require((*REQUIRED_TABLES, *LOOKUP_TABLES))

    enrich(sources, exports_dir, use_landed_meat=False)
    run_concurrently(
        spark,
        lambda: load_csv_sources(spark, exports_dir, warehouse.raw_folder, EXPORTS),
        lambda: copy_sources(
            sources,
            warehouse.raw_folder,
            [table for table in RAW_TABLES if table not in EXPORTS],
        ),
    )
    rebuild(sources, warehouse, "dwh")
    star = warehouse.star()
    train_models(star, models, tune=tune)

    labels = clusters.members(
        Profiles.of(star).points, clusters.ClusterModel.load(models)
    ).select(*POINT_KEY, "label")
    return build_yearly_summary(star).join(labels, list(POINT_KEY), "left")
