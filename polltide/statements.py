"""DuckDB reference queries for validating job output against an independent engine.

Each ``sql/<name>.sql`` file is stored next to the job of the same name. It may select from the input tables and
from the queries listed in its ``-- uses:`` line. The queries favour obvious correctness over performance.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def names() -> list[str]:
    """Return the names of all reference queries."""
    return list(_find_sql_files())


def text(name: str) -> str:
    """Return the raw SQL of the named query."""
    return _find_sql_files()[name].read_text(encoding="utf-8")


def resolve_dependencies(name: str) -> list[str]:
    """Return a query's direct and transitive dependencies in topological order."""
    direct_deps = re.findall(
        r"\w+", " ".join(re.findall(r"^-- uses:(.*)$", text(name), re.MULTILINE))
    )
    return list(
        dict.fromkeys(
            resolved
            for dep in direct_deps
            for resolved in [*resolve_dependencies(dep), dep]
        )
    )


def build_standalone_query(name: str) -> str:
    """Build a single query over the input tables, with the named query and its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{text(cte)})"
        for cte in [*resolve_dependencies(name), name]
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
