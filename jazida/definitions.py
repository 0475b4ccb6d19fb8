"""Reference definitions of job outputs, written as plain DuckDB SQL over the raw tables.

The queries live in each package's ``sql`` directory, and tests compare job outputs against them.
Within a query, ``$name`` expands to the query of that name as a subquery.
"""

from functools import cache
from pathlib import Path
from string import Template

_SQL_DIR = Path(__file__).parent


@cache
def _find_sql_files(more_folders: tuple[Path, ...]) -> dict[str, Path]:
    folders = (_SQL_DIR, *more_folders)
    return {
        file.stem: file for folder in folders for file in sorted(folder.rglob("*.sql"))
    }


def list_definitions(*more_folders: Path) -> list[str]:
    """List the names of the SQL definitions in the library and under ``more_folders``."""
    return list(_find_sql_files(more_folders))


def render_definition_sql(name: str, *more_folders: Path) -> str:
    """Render a definition's SQL, recursively inlining its references as subqueries."""
    template = Template(_find_sql_files(more_folders)[name].read_text(encoding="utf-8"))
    subqueries = {
        ref: render_definition_sql(ref, *more_folders)
        for ref in template.get_identifiers()
    }
    return template.substitute({ref: f"(\n{sql})" for ref, sql in subqueries.items()})
