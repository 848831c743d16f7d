"""DuckDB reference queries for validating job results against a second engine.

Each query is stored in the ``sql`` directory of its job's package. It references input tables by
name, and a ``{{other}}`` placeholder expands to ``other.sql`` as a subquery.
"""

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def load_sql(name: str) -> str:
    """Load the query called ``name``, recursively expanding its includes."""
    path = next(_PACKAGE.glob(f"*/sql/{name}.sql"), None)
    if path is None:
        raise KeyError(f"there is no statement called {name!r}")
    sql = path.read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{load_sql(match[1])})", sql)
