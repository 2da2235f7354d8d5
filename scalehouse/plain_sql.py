"""Reference SQL for the predefined queries, in DuckDB's dialect.

Each statement lives in the ``sql`` directory of its query's package and is written for clarity, not scale.
The tests compare the Spark jobs' output against these statements. A statement reads the input tables as views
with the same names, returns timezone-naive UTC timestamps, and can include another statement with ``{{name}}``.
"""

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def list_statement_names() -> set[str]:
    """Return the names of all statements, including those only used as subqueries."""
    return set(_find_sql_files())


def statement(name: str) -> str:
    """Return the named SQL statement with all includes expanded."""
    template = _find_sql_files()[name].read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{statement(match[1])})", template)
