"""Reference SQL specifications for the queries.

In each package, ``sql/<name>.sql`` defines the expected result of the query of that name in plain
DuckDB SQL, without optimizing for scale. The tests compare the Spark jobs against these statements.
Within a statement, ``$other`` expands to the statement named ``other`` as a subquery.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_INCLUDE = re.compile(r"\$([a-z]\w+)")


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_specification(name: str) -> bool:
    """Return whether the named query has a SQL specification."""
    return name in _find_sql_files()


def load_specification(name: str) -> str:
    """Load a SQL statement with includes expanded. It reads views named after capture tables."""
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    return _INCLUDE.sub(lambda match: f"(\n{load_specification(match[1])})", sql)
