"""DuckDB SQL reference queries used to cross-check job results.

Each package stores its queries in its ``sql`` directory. They read snapshot tables by name,
assume the UTC time zone, and reference each other with ``${name}`` placeholders.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _statement_files() -> dict[str, Path]:
    return {file.stem: file for file in Path(__file__).parent.glob("*/sql/*.sql")}


def statement_names() -> list[str]:
    return sorted(_statement_files())


def expand(statement: str) -> str:
    """Recursively inline each ``${name}`` reference as a subquery."""
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{expected_sql(match[1])})", statement
    )


def expected_sql(name: str) -> str:
    return expand(_statement_files()[name].read_text("utf-8"))
