"""Reference SQL statements for the jobs, stored in ``sql/`` directories next to the job modules.

The two ``*_view`` statements are Spark SQL and define the marts as views. The rest use the
DuckDB dialect, and the tests compare each job with its statement. ``${name}`` in a file is a
placeholder for the relation defined by ``name.sql``.
"""

import re
from functools import cache
from importlib.resources import files


def statement_names() -> set[str]:
    """Return the names of all SQL statements."""
    return set(_texts())


def render_statement(name: str, **relations: str) -> str:
    """Render a statement, replacing each placeholder with its table in ``relations`` or a subquery."""

    def resolve_placeholder(match: re.Match) -> str:
        return (
            relations.get(match[1]) or f"(\n{render_statement(match[1], **relations)})"
        )

    return re.sub(r"\$\{(\w+)\}", resolve_placeholder, _texts()[name])


@cache
def _texts() -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in ("matchlake.plans", "matchlake.streaming")
        for file in (files(package) / "sql").iterdir()
    }
