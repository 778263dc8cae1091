"""Command-line interface. Each command handler returns an exit status."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from importlib import import_module
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from forkprint.ml.model_store import ModelStore
from forkprint.plans.append import append_batch
from forkprint.plans.enrich import enrich
from forkprint.plans.rebuild import STEP_GROUPS, apply_release, rebuild
from forkprint.plans.refresh import refresh
from forkprint.plans.study import run_study
from forkprint.plans.train import SECTIONS, train_models
from forkprint.runtime import log
from forkprint.session import build_session
from forkprint.sources.lake import load_csv_sources
from forkprint.sources.tables import Sources
from forkprint.streaming.balances import CountryFootprintFeed, ProductionFeed
from forkprint.streaming.indicators import IndicatorFeed
from forkprint.streaming.menus import DailyDietFeed
from forkprint.warehouse.store import Warehouse
from forkprint.warehouse.validation import (
    ROW_BOUNDS,
    checks_to_dataframe,
    passed,
    validate,
)

QUERY_PACKAGES = (
    "sources",
    "enrichment",
    "warehouse",
    "quality",
    "analytics",
    "study",
    "ml",
    "plans",
)
FEEDS = {
    "production": ProductionFeed,
    "footprints": CountryFootprintFeed,
    "indicators": IndicatorFeed,
    "menus": DailyDietFeed,
}
MAX_DISPLAY_ROWS = 50


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = [
        import_module(f"forkprint.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _parameter(text: str) -> tuple[str, Any]:
    """Parse ``name=value``, decoding the value as JSON and falling back to a plain string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form name=value")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _write_or_show(df: DataFrame, path: str | None = None) -> int:
    if path:
        df.write.parquet(path)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=False)
    return 0


def _enrich(spark: SparkSession, options: argparse.Namespace) -> int:
    """Build the enriched CSV exports from the wide-format files and the downloads."""
    return _write_or_show(enrich(Sources(spark, options.sources), options.csv_folder))


def _load_csv(spark: SparkSession, options: argparse.Namespace) -> int:
    """Load the five CSV sources into the warehouse's raw layer."""
    load_csv_sources(
        spark, options.csv_folder, Warehouse(spark, options.warehouse).raw_folder
    )
    return 0


def _rebuild(spark: SparkSession, options: argparse.Namespace) -> int:
    """Load and validate the warehouse. The exit status is 1 if a check fails."""
    warehouse = Warehouse(spark, options.warehouse)
    bounds = {**ROW_BOUNDS, **dict(options.bounds)}
    if options.validate_only:
        checks = validate(warehouse, bounds)
    else:
        checks = rebuild(
            Sources(spark, options.sources), warehouse, options.steps, bounds
        )
    _write_or_show(checks_to_dataframe(spark, checks))
    return 0 if passed(checks) else 1


def _merge_release(spark: SparkSession, options: argparse.Namespace) -> int:
    """Merge the latest bulk release into the warehouse's facts."""
    changes = apply_release(
        Sources(spark, options.sources), Warehouse(spark, options.warehouse)
    )
    return _write_or_show(
        changes.groupBy("year", "action").count().orderBy("year", "action")
    )


def _append(spark: SparkSession, options: argparse.Namespace) -> int:
    """Append a batch of balance records to the warehouse without modifying existing rows."""
    sources = Sources(
        spark, options.sources, elsewhere={"balance_long": options.delivery}
    )
    appended = append_batch(
        sources["balance_long"], sources, Warehouse(spark, options.warehouse)
    )
    return _write_or_show(appended.groupBy("year").count().orderBy("year"))


def _refresh(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run the yearly refresh: enrich, rebuild the warehouse and train the models."""
    refresh(
        Sources(spark, options.sources), options.folder, tune=not options.skip_tuning
    )
    return 0


def _study(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run the exploratory study on the warehouse and save the result tables."""
    run_study(Warehouse(spark, options.warehouse).star(), options.report_folder)
    return 0


def _train(spark: SparkSession, options: argparse.Namespace) -> int:
    """Train the models on warehouse data and save them."""
    star = Warehouse(spark, options.warehouse).star()
    train_models(
        star,
        ModelStore(spark, options.models),
        options.only,
        tune=not options.skip_tuning,
    )
    return 0


def _follow(spark: SparkSession, options: argparse.Namespace) -> int:
    """Stream files from a landing directory to keep a table up to date."""
    feed = FEEDS[options.feed].from_sources(
        Sources(spark, options.sources), options.feed_folder
    )
    feed.follow(options.landing, options.every, options.max_files).awaitTermination()
    return 0


def _query(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run a named query on the source tables, or on a stored warehouse if it needs only the star schema."""
    return _write_or_show(
        discover_queries()[options.name](spark, options.sources, **dict(options.set)),
        options.save,
    )


def _sql(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run SQL on the warehouse, binding values to :name parameter markers."""
    return _write_or_show(
        Warehouse(spark, options.warehouse).sql(options.statement, **dict(options.set)),
        options.save,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="forkprint", description="Food footprint analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *arguments: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument)
        return subparser

    pair_kwargs = {"type": _parameter, "action": "append", "default": []}
    add_command("enrich", _enrich, "sources", "csv_folder")
    add_command("load-csv", _load_csv, "csv_folder", "warehouse")

    rebuild_cmd = add_command("rebuild", _rebuild, "sources", "warehouse")
    rebuild_cmd.add_argument("--steps", choices=STEP_GROUPS, default="all")
    rebuild_cmd.add_argument(
        "--validate-only", action="store_true", help="run the checks and write nothing"
    )
    rebuild_cmd.add_argument(
        "--bounds",
        metavar="TABLE=[LOW,HIGH]",
        help="the rows expected in a table",
        **pair_kwargs,
    )

    add_command("merge-release", _merge_release, "sources", "warehouse")
    add_command("append", _append, "sources", "delivery", "warehouse")
    add_command("study", _study, "warehouse", "report_folder")

    train_cmd = add_command("train", _train, "warehouse", "models")
    train_cmd.add_argument("--only", choices=SECTIONS)
    for cmd in (train_cmd, add_command("refresh", _refresh, "sources", "folder")):
        cmd.add_argument(
            "--skip-tuning",
            action="store_true",
            help="keep the forest's default settings",
        )

    follow_cmd = add_command("follow", _follow, "sources", "landing", "feed_folder")
    follow_cmd.add_argument("--feed", choices=FEEDS, required=True)
    follow_cmd.add_argument(
        "--every", metavar="INTERVAL", help="keep running, such as '5 minutes'"
    )
    follow_cmd.add_argument("--max-files", type=int, help="files per delivery")

    query_cmd = add_command("query", _query, "sources")
    query_cmd.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="one of %(choices)s",
    )
    for cmd in (query_cmd, add_command("sql", _sql, "warehouse", "statement")):
        cmd.add_argument(
            "--set", metavar="NAME=VALUE", help="a parameter", **pair_kwargs
        )
        cmd.add_argument(
            "--save", metavar="PATH", help="write all rows to a new Parquet folder"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. If an input file is missing, log a one-line error and return exit status 1."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        return options.run(build_session(), options)
    except FileNotFoundError as error:
        log.error("%s", error)
        return 1
