"""Read and write single JSON documents, such as metrics and model metadata."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import SparkSession

from forkprint import filesystem


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write ``document`` as a single pretty-printed JSON file."""
    filesystem.write_text(
        spark, path, json.dumps(document, indent=2, ensure_ascii=False)
    )


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse the JSON document at ``path``."""
    return json.loads(filesystem.read_text(spark, path))
