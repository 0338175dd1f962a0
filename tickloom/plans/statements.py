"""Reference DuckDB SQL for the named queries. The tests compare each query's result with its SQL statement's.

`sql/<query>.sql` may start with a `-- uses: a, b` directive. It names shared relations to include
as CTEs, each defined in `sql/shared/<name>.sql`.
"""

from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"

_USES_DIRECTIVE = "-- uses:"


def load_statements(sql_dir: Path = SQL_FOLDER) -> dict[str, str]:
    """Load a directory's SQL statements, keyed by query name, with their shared relations included."""
    return {path.stem: _load(path) for path in sorted(sql_dir.glob("*.sql"))}


def prepend_shared_relations(statement: str) -> str:
    """Prepend the shared relations named in the statement's `-- uses:` directive as CTEs."""
    if not statement.startswith(_USES_DIRECTIVE):
        return statement
    names, _, body = statement.removeprefix(_USES_DIRECTIVE).partition("\n")
    paths = {
        name: SQL_FOLDER / "shared" / f"{name}.sql"
        for name in names.replace(",", " ").split()
    }
    ctes = ",\n".join(f"{name} AS (\n{_load(path)})" for name, path in paths.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{body})\n"


def _load(path: Path) -> str:
    return prepend_shared_relations(path.read_text(encoding="utf-8"))
