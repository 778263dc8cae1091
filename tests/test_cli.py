"""Test the command-line interface."""

import re

import pytest

from forkprint import cli
from forkprint.streaming.menus import DailyDietFeed
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    "arguments",
    [["query", "in", "no_such_query"], ["sql", "in", "SELECT 1", "--set=year"], []],
)
def test_invalid_arguments_exit_with_usage_error(arguments):
    with pytest.raises(SystemExit, match="2"):
        cli.main(arguments)


def test_follow_exits_after_processing_available_files(odd_sources, odd_sql, tmp_path):
    landing_dir = str(tmp_path / "landing")
    feed_dir = str(tmp_path / "feed")
    odd_sources["diet_menus"].repartition(2).write.parquet(landing_dir)
    assert (
        cli.main(
            [
                "follow",
                odd_sources.folder,
                landing_dir,
                feed_dir,
                "--feed=menus",
                "--max-files=1",
            ]
        )
        == 0
    )
    assert_same_rows(
        DailyDietFeed.from_sources(odd_sources, feed_dir).current(),
        odd_sql["daily_menu_figures"],
    )
