"""What the queries return, stated a second time in DuckDB SQL so that the tests can compare the two.

The SQL is written to be plainly right rather than fast. It expects every table as a view of its name.
``{{name}}`` stands for the common table expressions in ``shared/name.sql``.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__name__)


def list_sql_queries() -> list[str]:
    """The names of the queries that have SQL."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in _SQL_DIR.iterdir()
        if entry.name.endswith(".sql")
    )


def load_sql(name: str) -> str:
    """One self-contained statement."""
    text = _SQL_DIR.joinpath(f"{name}.sql").read_text(encoding="utf-8").rstrip()
    return re.sub(
        r"\{\{(\w+)\}\}", lambda placeholder: load_sql(f"shared/{placeholder[1]}"), text
    )
