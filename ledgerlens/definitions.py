"""Reference DuckDB queries that define each job's expected output from the input tables.

The queries are stored in the ``sql`` directories next to the jobs. They favour clarity over
performance, and the tests validate every job against its reference query.
"""

from importlib import resources

_SQL_DIRS = ("plans/sql", "streaming/sql")
# A statement declares its dependencies on its first line.
_DEPENDENCY_PREFIX = "-- uses:"


def list_definitions() -> list[str]:
    return sorted(_load_statements())


def build_definition_sql(name: str) -> str:
    """Build a self-contained query with its dependencies inlined as CTEs."""
    statements, ctes = _load_statements(), {}

    def add_cte(cte_name: str) -> None:
        first_line = statements[cte_name].partition("\n")[0]
        if first_line.startswith(_DEPENDENCY_PREFIX):
            for dependency in first_line.removeprefix(_DEPENDENCY_PREFIX).split(","):
                add_cte(dependency.strip())
        ctes.setdefault(cte_name, statements[cte_name])

    add_cte(name)
    cte_sql = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {name}"


def _load_statements() -> dict[str, str]:
    package = resources.files("ledgerlens")
    files = (
        file for sql_dir in _SQL_DIRS for file in package.joinpath(sql_dir).iterdir()
    )
    return {file.name.removesuffix(".sql"): file.read_text("utf-8") for file in files}
