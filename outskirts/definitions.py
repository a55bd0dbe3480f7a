"""Reference SQL queries that define each job's expected output.

Each ``.sql`` file is stored next to the code it describes. The queries target DuckDB and favour clarity
over speed; the tests compare every job against its query. ``${name}`` is a placeholder for the result of
``name.sql``.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_definition(name: str) -> bool:
    """Return whether ``name.sql`` exists."""
    return name in _files()


def expand_references(sql: str) -> str:
    """Replace each ``${name}`` placeholder with its definition as a subquery."""
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{load_sql_definition(match[1])})", sql
    )


def load_sql_definition(name: str) -> str:
    """Load ``name.sql`` and expand its references into a self-contained query."""
    return expand_references(_files()[name].read_text(encoding="utf-8"))
