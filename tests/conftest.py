"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from forkprint.session import build_session
from forkprint.sources.tables import Sources
from forkprint.warehouse.star import Star
from tests import odd_tables
from tests.support import SqlDefinitionRunner


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Override Spark configuration for one test and restore it on teardown."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_tasks(settings):
    """Disable AQE partition coalescing so small inputs run across many tasks, as large inputs would."""
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, small_dir) -> str:
    return odd_tables.write(
        tmp_path_factory.mktemp("odd"), Path(small_dir), odd_tables.build_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, small_dir) -> str:
    return odd_tables.write(
        tmp_path_factory.mktemp("empty"),
        Path(small_dir),
        dict.fromkeys(odd_tables.build_tables(), []),
    )


@pytest.fixture(scope="session")
def odd_sources(spark, odd_dir) -> Sources:
    return Sources(spark, odd_dir)


@pytest.fixture(scope="session")
def odd_sql(odd_dir) -> SqlDefinitionRunner:
    return SqlDefinitionRunner(odd_dir)


@pytest.fixture(scope="session", autouse=True)
def one_star_per_folder():
    """Cache star schemas so each directory's dimensions are built once per session instead of once per query."""
    original_from_sources = Star.from_sources
    cache = {}

    def cached_from_sources(sources: Sources, with_indicators: bool = True) -> Star:
        key = (sources.folder, with_indicators)
        if key not in cache:
            cache[key] = original_from_sources(sources, with_indicators)
        return cache[key]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Star, "from_sources", cached_from_sources)
        yield


@pytest.fixture
def small_tasks(monkeypatch):
    """Lower the target rows per task so small inputs are repartitioned as large inputs would be."""
    monkeypatch.setattr("forkprint.operators.dealing.TASK_ROWS", 200)
