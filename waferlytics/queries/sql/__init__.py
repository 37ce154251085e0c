"""Reference implementations of the queries in DuckDB SQL, written row by row and not for scale.

The tests compare the Spark queries against these statements. Each statement reads the input tables
by name, and a ``${name}`` placeholder expands to the contents of ``name.sql`` in parentheses.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def names() -> set[str]:
    """Return the names of all available SQL statements."""
    return set(_SQL_FILES)


def load_statement(name: str) -> str:
    """Load the named SQL statement with all placeholders expanded."""
    return expand(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand(sql: str) -> str:
    """Recursively replace each ``${name}`` placeholder with its statement in parentheses."""
    return re.sub(r"\$\{(\w+)}", lambda match: f"(\n{load_statement(match[1])})", sql)
