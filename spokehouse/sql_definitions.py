"""Reference SQL definitions of the queries, in the DuckDB dialect.

Each package stores its definitions in a ``sql`` folder. They favor readability over performance,
and the tests validate the Spark results against them. A ``${name}`` placeholder expands to the
definition with that name, as a subquery.
"""

from pathlib import Path
from string import Template

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def load_sql_definition(name: str) -> str:
    """Load ``<name>.sql`` and recursively expand its placeholders into subqueries."""
    template = Template(_SQL_FILES[name].read_text(encoding="utf-8"))
    subqueries = {
        ref: f"(\n{load_sql_definition(ref)})" for ref in template.get_identifiers()
    }
    return template.substitute(subqueries)


def has_sql_definition(name: str) -> bool:
    return name in _SQL_FILES
