"""Load the DuckDB SQL files that define each query's expected result.

Each file is stored next to its query and named after it. A `{name}` placeholder expands to the
contents of `name.sql`, so statements can share definitions of cleaned tables, uploads and events.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{([a-z_]+)\}")


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_sql(name: str) -> bool:
    """Return whether a SQL file with this name exists. Approximate and model queries have none."""
    return name in _find_sql_files()


def sql(name: str) -> str:
    """Return the SQL with includes expanded. It expects views named after the exported tables."""
    template = _find_sql_files()[name].read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(lambda match: f"\n{sql(match[1])}\n", template).strip()
