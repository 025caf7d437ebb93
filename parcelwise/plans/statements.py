"""Reference implementations of the jobs, written in DuckDB SQL over the source tables.

The files in ``sql/`` are written for clarity rather than scale, and share no logic with the jobs, so that the
tests can compare the two. In a file, ``@name`` expands to the statement in ``name.sql`` as a subquery.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def has_statement(name: str) -> bool:
    """Return whether the job has a reference SQL statement. Model fits, random samples and approximations do not."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def load_statement(name: str) -> str:
    """Load the named SQL statement, recursively inlining ``@name`` references as subqueries."""
    sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"@(\w+)", lambda match: f"(\n{load_statement(match[1])})", sql)
