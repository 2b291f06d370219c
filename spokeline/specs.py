"""Executable specifications: each query's expected result, defined independently in DuckDB SQL over the same tables.

A query's specification is the file `sql/<query name>.sql` next to its module. `{{name}}` is a placeholder for a
shared subquery from `operators/sql/shared`.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).parent / "operators" / "sql" / "shared"


def expand_subqueries(statement: str) -> str:
    """Recursively replace each `{{name}}` placeholder in `statement` with its shared subquery."""
    return re.sub(
        r"\{\{(\w+)}}",
        lambda match: f"(\n{expand_subqueries((_SHARED_SQL_DIR / f'{match[1]}.sql').read_text())})",
        statement,
    )


def load_sql_spec(query: Callable) -> str | None:
    """Load a query's SQL specification. Return None for estimates and models, which can't be specified in SQL."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return expand_subqueries(path.read_text()) if path.exists() else None
