"""Reference implementations of the jobs in DuckDB SQL, over views named after the input tables.

The statements build the wide table and sort globally, without the jobs' optimisations. They serve
as a readable specification and as an independent check of the jobs on small datasets.
"""

from __future__ import annotations

from importlib import resources

_USES_DIRECTIVE = "-- uses:"


def names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    file_names = (entry.name for entry in resources.files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in file_names if name.endswith(".sql")
    )


def load_statement(name: str) -> str:
    """Return the named SQL statement with its dependencies resolved."""
    return prepend_dependencies(_read_sql_file(name))


def prepend_dependencies(query: str) -> str:
    """Recursively resolve the ``-- uses:`` dependencies of ``query`` and prepend them as CTEs."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for line in sql.splitlines():
            for name in (
                line.removeprefix(_USES_DIRECTIVE).split()
                if line.startswith(_USES_DIRECTIVE)
                else ()
            ):
                collect_dependencies(_read_sql_file(name))
                ctes.setdefault(name, f"{name} AS (\n{_read_sql_file(name)})")

    collect_dependencies(query)
    with_clause = "WITH " + ",\n".join(ctes.values()) if ctes else ""
    return f"{with_clause}\nSELECT * FROM (\n{query})"


def _read_sql_file(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
