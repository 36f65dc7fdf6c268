"""Reference SQL definitions of job results.

Each job with an exact result has a ``.sql`` file of the same name next to its code. The queries
target DuckDB and favor clarity over scalability, so they serve both as documentation and as an
independent check of the Spark plans. A query can reference another by name; those in ``sources``
exist only to be referenced.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_sql_definition(name: str) -> bool:
    """Return whether the named job has a reference SQL definition."""
    return name in _find_sql_files()


def load_sql_definition(name: str) -> str:
    """Return the named job's query over the stored tables, with dependencies inlined as CTEs."""
    query = _find_sql_files()[name].read_text(encoding="utf-8")
    deps = sorted(
        set(re.findall(r"\b(?:FROM|JOIN) (\w+)", query)) & set(_find_sql_files())
    )
    if not deps:
        return query
    ctes = ",\n".join(f"{dep} AS (\n{load_sql_definition(dep)})" for dep in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{query})\n"
