"""Reference SQL definitions of the queries, in DuckDB's dialect.

Each package keeps them in its ``sql`` directory, one file per result. They specify query semantics
without regard for scale, and the tests compare the Spark jobs against them. A file may select from
other definitions by declaring them as dependencies in a ``-- uses: first, second`` line.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from pathlib import Path

SQL_DIR = Path(__file__).parent

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load(*roots: Path) -> dict[str, str]:
    """Load the SQL definitions of the packages under ``roots``, keyed by name."""
    return {
        path.stem: path.read_text("utf-8").strip()
        for root in roots
        for path in root.glob("*/sql/*.sql")
    }


def resolve_dependencies(name: str, definitions: Mapping[str, str]) -> list[str]:
    """Return the transitive dependencies of ``name`` in topological order."""
    match = _USES_PATTERN.search(definitions[name])
    direct_deps = match[1].split(", ") if match else []
    return list(
        dict.fromkeys(
            dep
            for direct in direct_deps
            for dep in (*resolve_dependencies(direct, definitions), direct)
        )
    )


def statement(name: str, definitions: Mapping[str, str]) -> str:
    """Build a self-contained statement for ``name`` over the source tables, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{definitions[cte]}\n)"
        for cte in (*resolve_dependencies(name, definitions), name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
