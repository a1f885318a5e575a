"""Reference queries in plain DuckDB SQL, used to validate the Spark jobs independently.

The queries favour clarity over performance, using row-by-row recursion, pairwise comparisons and brute-force
search over lot counts. In a SQL file, the placeholder ``${name}`` expands to the query in ``name.sql``.
"""

from __future__ import annotations

from importlib.resources import files
from string import Template


def load_sql(name: str) -> str:
    """Load ``<name>.sql`` and recursively expand its placeholders into a self-contained query over the input tables."""
    template = Template(
        files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )
    return template.substitute(
        {
            dependency: f"\n{load_sql(dependency)}"
            for dependency in template.get_identifiers()
        }
    )
