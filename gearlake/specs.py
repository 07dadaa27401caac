"""Reference queries in DuckDB SQL that specify each job's expected output.

A job's query is in ``sql/<job>.sql`` next to its module. It reads the input tables by name and may
use ``$name`` to include a fragment from this package's ``sql`` directory. The queries are written
for clarity rather than scale; the tests compare each job's output against its query.
"""

from collections.abc import Callable
from importlib.resources import files
from string import Template


def get_spec_sql(job: Callable) -> str | None:
    """Return the reference query for ``job``, or None if it has no SQL equivalent."""
    sql_file = files(job.__module__) / "sql" / f"{job.__name__}.sql"
    return expand_fragments(sql_file.read_text("utf-8")) if sql_file.is_file() else None


def expand_fragments(query: str) -> str:
    """Recursively replace each ``$name`` in ``query`` with that SQL fragment as a subquery."""
    template = Template(query.strip())
    fragments = {
        name: expand_fragments(
            (files(__package__) / "sql" / f"{name}.sql").read_text("utf-8")
        )
        for name in template.get_identifiers()
    }
    return template.substitute(
        {name: f"(\n{sql}\n)" for name, sql in fragments.items()}
    )
