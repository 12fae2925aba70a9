"""Reference SQL definitions of the queries, in DuckDB's dialect.

Each package has one `sql/<name>.sql` file per result that can be expressed in SQL. The statements
define the expected results regardless of scale, and the tests validate the Spark jobs against them.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    """Return whether a SQL statement with this name exists."""
    return name in _SQL_FILES


def statement(name: str) -> str:
    """Load a SQL statement, expanding each `{{other}}` placeholder to that statement as a subquery."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{statement(match[1])})", sql)
