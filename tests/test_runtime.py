"""Test scratch storage, concurrent actions and table overwrite protection."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from forkprint.runtime import (
    materialize,
    scratch_scope,
    get_checkpoint_dir,
    run_concurrently,
)
from forkprint.sources.tables import replace_table


def get_stored_file_path(spark) -> Path:
    (file_uri,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    return Path(urlparse(file_uri).path)


def test_materialize_writes_to_checkpoint_dir(spark):
    assert get_stored_file_path(spark).is_relative_to(
        urlparse(get_checkpoint_dir(spark)).path
    )


def test_scratch_scope_deletes_only_its_own_files_including_thread_output(spark):
    unscoped_path = get_stored_file_path(spark)
    with scratch_scope():
        (scoped_path,) = run_concurrently(spark, lambda: get_stored_file_path(spark))
        assert scoped_path.exists()
    assert unscoped_path.exists()
    assert not scoped_path.parent.exists()


def test_concurrent_actions_preserve_result_order_and_inherit_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("forkprint.test", "inherited")
    assert run_concurrently(
        spark, lambda: sc.getLocalProperty("forkprint.test"), lambda: 2
    ) == ["inherited", 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)


def test_replace_table_only_overwrites_tables(spark, tmp_path):
    text_file = tmp_path / "notes.txt"
    text_file.write_text("not a table")
    for path in (text_file, tmp_path):
        with pytest.raises(FileExistsError):
            replace_table(spark.range(1), str(path))
    assert text_file.read_text() == "not a table"

    (tmp_path / "stopped" / "_temporary").mkdir(parents=True)
    assert [
        replace_table(spark.range(size), str(tmp_path / "stopped")).count()
        for size in (3, 2)
    ] == [3, 2]
