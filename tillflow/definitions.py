"""Reference SQL definitions of the jobs, written for DuckDB.

Each package stores the queries for its jobs in ``sql/``. They favor clarity over scalability, and
the tests validate the Spark jobs against them. A ``{name}`` placeholder in a query expands to the
query of that name, inlined as a subquery.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_definition(name: str) -> bool:
    return name in _SQL_FILES


def load_sql_definition(name: str) -> str:
    """Return the query with placeholders expanded. It reads views named after the stored tables."""
    return re.sub(
        r"\{(\w+)\}",
        lambda match: f"(\n{load_sql_definition(match[1])})",
        _SQL_FILES[name].read_text(),
    )
