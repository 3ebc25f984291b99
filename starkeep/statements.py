"""Load the ``.sql`` files that define the queries' expected results in DuckDB SQL.

These reference queries favor readability over scalability, and the tests compare the Spark plans
against them. Within a file, ``$name`` expands to the statement in ``name.sql`` as a subquery.
"""

from pathlib import Path
from string import Template


def load_duckdb_sql(name: str, *extra_folders: Path) -> str:
    """Load a statement from this package or ``extra_folders`` and expand its subqueries."""
    folders = (Path(__file__).parent, *extra_folders)
    (path,) = (path for folder in folders for path in folder.rglob(f"{name}.sql"))
    template = Template(path.read_text(encoding="utf-8"))
    subqueries = {
        ref: f"(\n{load_duckdb_sql(ref, *extra_folders)})"
        for ref in template.get_identifiers()
    }
    return template.substitute(subqueries)
