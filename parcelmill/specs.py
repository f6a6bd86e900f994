"""Reference DuckDB SQL that defines each query's result independently of the Spark code.

Each statement is a file in a `sql` directory next to the query's code. It references input
tables by name and may include another statement with a `${name}` placeholder.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_statement(name: str) -> bool:
    return name in _SQL_FILES


def render_statement(name: str) -> str:
    """Return the SQL statement with all `${name}` placeholders expanded recursively."""
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: render_statement(match.group(1)), template
    )
