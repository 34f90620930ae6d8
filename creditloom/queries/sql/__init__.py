"""Independent DuckDB SQL reference implementations of the exact queries, run over table views.

The tests compare each query against the SQL file of the same name. ``${name}`` in a statement
expands to the subquery in ``shared/name.sql``.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__name__)


def names() -> list[str]:
    file_names = (entry.name for entry in _SQL_DIR.iterdir())
    return sorted(
        name.removesuffix(".sql") for name in file_names if name.endswith(".sql")
    )


def statement(name: str) -> str:
    return expand_includes(_SQL_DIR.joinpath(f"{name}.sql").read_text(encoding="utf-8"))


def expand_includes(template: str) -> str:
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{statement(f'shared/{match[1]}')})", template
    )
