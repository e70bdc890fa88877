"""Reference DuckDB SQL queries used to verify job output."""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def load_statement(name: str) -> str:
    """Load ``<name>.sql``, inlining ``other.sql`` as a subquery for each ``{{other}}``."""
    template = _find_sql_files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])})", template
    )


def get_job_statement(job: Callable) -> str | None:
    """Return a job's reference SQL for its default arguments, or None if it has no fixed result."""
    return load_statement(job.__name__) if job.__name__ in _find_sql_files() else None
