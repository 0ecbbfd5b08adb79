"""Reference DuckDB SQL for each query, used as documentation and to compute expected results in tests.

A query's SQL is stored in ``sql/<query name>.sql`` next to its module. A ``$name`` placeholder expands to
the shared definition in ``functions/definitions/<name>.sql``.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_DEFINITIONS = Path(__file__).parent / "functions" / "definitions"


def exists(query: Callable) -> bool:
    """Return whether the query has reference SQL. Samples, estimates and trained models can't be reproduced in SQL."""
    return _path(query, query.__name__).is_file()


def of(query: Callable, name: str | None = None) -> str:
    """Load the query's SQL, or the sibling file ``name``, ready to run against views named after the input tables."""
    return expand_definitions(_path(query, name or query.__name__).read_text("utf-8"))


def expand_definitions(statement: str) -> str:
    """Recursively replace ``$name`` placeholders with their shared definitions."""
    return re.sub(
        r"\$(\w+)",
        lambda match: expand_definitions(
            (_DEFINITIONS / f"{match[1]}.sql").read_text("utf-8")
        ),
        statement,
    )


def _path(query: Callable, name: str) -> Path:
    return Path(inspect.getfile(query)).parent / "sql" / f"{name}.sql"
