"""Independent DuckDB SQL reference implementations of the exact corpus queries over table views."""

from importlib.resources import files

_SQL_DIR = files(__name__)


def names() -> list[str]:
    filenames = (entry.name for entry in _SQL_DIR.iterdir())
    return sorted(
        name.removesuffix(".sql") for name in filenames if name.endswith(".sql")
    )


def statement(name: str) -> str:
    return _SQL_DIR.joinpath(f"{name}.sql").read_text(encoding="utf-8")
