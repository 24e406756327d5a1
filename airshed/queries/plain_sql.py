"""The queries said a second time, as plain DuckDB SQL with no regard for scale. Tests compare the two.

Each file in `sql/` holds one statement and may read other files by name, as if they were views. A first line
`-- with <view> as <other>` puts another file in a view's place for that statement alone.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def list_statement_names() -> list[str]:
    return sorted(
        file.name.removesuffix(".sql")
        for file in _SQL_DIR.iterdir()
        if file.name.endswith(".sql")
    )


def load_statement(name: str) -> str:
    """A file's statement, made self-contained: it reads only the input tables."""
    return prepend_view_ctes(_read_sql_file(name))


def prepend_view_ctes(sql: str) -> str:
    """Put the files that a statement reads in front of it, as common table expressions."""
    known = list_statement_names()
    stand_ins = dict(re.findall(r"^-- with (\w+) as (\w+)", sql))
    views: dict[str, str] = {}

    def collect(text: str) -> None:
        for name in re.findall(r"(?:FROM|JOIN) (\w+)", text):
            if name in known and name not in views:
                body = _read_sql_file(stand_ins.get(name, name))
                if body.startswith("-- with"):
                    body = prepend_view_ctes(body)
                else:
                    collect(body)
                views[name] = body

    collect(sql)
    if not views:
        return sql
    return (
        "WITH "
        + ",\n".join(f"{name} AS (\n{body})" for name, body in views.items())
        + f"\nSELECT * FROM (\n{sql})"
    )


def _read_sql_file(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
