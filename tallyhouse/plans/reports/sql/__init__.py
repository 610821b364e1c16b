"""DuckDB reference queries over the raw tables, used to verify the reports independently.

The queries favor obvious correctness over performance. ``{{name}}`` expands to the contents of
``name.sql`` in parentheses, and ``{{name: a; b}}`` also fills its ``$1`` and ``$2`` placeholders.
"""

import re
from importlib.resources import files

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)(?::(.*?))?\}\}", re.DOTALL)


def expand_includes(sql: str) -> str:
    """Recursively expand the ``{{name}}`` includes in a SQL statement."""

    def render_include(match: re.Match[str]) -> str:
        arguments = match[2].split(";") if match[2] else []
        return f"({statement(match[1], *arguments)})"

    return _INCLUDE_PATTERN.sub(render_include, sql)


def statement(name: str, *arguments: str) -> str:
    """Load ``name.sql``, substitute its positional arguments and expand its includes."""
    sql = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    for position, argument in enumerate(arguments, start=1):
        sql = sql.replace(f"${position}", argument.strip())
    return expand_includes(sql)
