"""DuckDB reference queries that the tests compare against the plans' results.

Each ``<name>.sql`` is a single query over views named after the raw tables. An ``{{other}}``
placeholder expands to ``other.sql``. Files that are not named after a plan are shared definitions.
"""

from __future__ import annotations

import re
from importlib.resources import files


def has_sql(name: str) -> bool:
    """Return whether the plan ``name`` has a reference query."""
    return files(__name__).joinpath(f"{name}.sql").is_file()


def expand_subqueries(sql: str) -> str:
    """Replace each ``{{name}}`` placeholder with the named query as a subquery."""
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql(match[1])})", sql)


def load_sql(name: str) -> str:
    """Load the query ``name`` and expand its placeholders."""
    return expand_subqueries(
        files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )
