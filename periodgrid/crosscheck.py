"""Reference SQL for the jobs, used to cross-check their results with a second engine.

Each package keeps DuckDB queries in its ``sql`` folder, named after the job that they reproduce with
its default parameters. They read the input tables as views. A ``{name}`` placeholder expands to the
query in ``name.sql``.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _files() -> dict[str, Path]:
    return {file.stem: file for file in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql(name: str) -> bool:
    return name in _files()


def load_sql(name: str) -> str:
    """Load a query, recursively expanding its placeholders into subqueries."""
    sql = _files()[name].read_text(encoding="utf-8")
    return re.sub(r"\{([a-z_]+)\}", lambda match: f"(\n{load_sql(match[1])})", sql)
