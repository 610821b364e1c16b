"""DuckDB SQL reference implementations of the corpus reports, for cross-checks on small tables."""

from importlib.resources import files


def statement(name: str) -> str:
    """Return the contents of the bundled ``<name>.sql`` file."""
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
