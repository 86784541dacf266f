"""Reference DuckDB SQL for cross-checking query results, run against views of the same tables.

`sql/<query>.sql` holds one statement per deterministic query. In a statement, the placeholder
`{name}` expands to the subquery in `sql/shared/<name>.sql`.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def load_statements() -> dict[str, str]:
    """Return the fully expanded SQL statements, keyed by query name."""
    names = sorted(
        entry.name for entry in _SQL_DIR.iterdir() if entry.name.endswith(".sql")
    )
    return {name.removesuffix(".sql"): _expand_sql_template(name) for name in names}


def _expand_sql_template(path: str) -> str:
    def render_subquery(match: re.Match) -> str:
        return f"(\n{_expand_sql_template(f'shared/{match[1]}.sql')}\n) AS {match[1]}"

    statement = _SQL_DIR.joinpath(path).read_text(encoding="utf-8").strip()
    return re.sub(r"\{([a-z_]+)\}", render_subquery, statement)
