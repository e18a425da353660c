"""Reference SQL definitions of job results, in the DuckDB dialect.

A ``.sql`` file next to a job defines its expected output, written for clarity rather than scale.
Tests compare the job against it, and analysts can run it on an extract to reproduce a figure.
Input tables must be registered as views with the same names.

In a template, ``{{name}}`` expands to a parameter value or includes another file as a subquery.
``{{name key=value}}`` also sets a parameter for the included file, or overrides a file with a relation.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_DEFAULT_PARAMETERS = {
    "cutoff": "2024-07-28",
    "history_start": "2024-01-01",
    "plan_start": "2024-07-01",
    "received_by": "9999-12-31",
    "calendar": "federal",
    "grain": "company+cust_id",
    "gap": "14",
    "ratio": "0",
    "lead": "4",
    "extra_rungs": "0",
    "pull_near_cutoff": "false",
    **{
        table: table for table in ("invoice_ledger", "revenue_plan", "customer_mapping")
    },
}
_PLACEHOLDER = re.compile(r"\{\{([^{}]+)\}\}")


def render_definition(name: str, **parameters: str) -> str:
    """Render the named SQL template as a single self-contained statement."""
    context = _DEFAULT_PARAMETERS | parameters

    def expand_placeholder(match: re.Match[str]) -> str:
        key, *overrides = match[1].split()
        if key in context:
            return context[key]
        return f"(\n{render_definition(key, **context | dict(pair.split('=') for pair in overrides))})"

    return _PLACEHOLDER.sub(
        expand_placeholder, _find_sql_files()[name].read_text(encoding="utf-8")
    )


def is_defined(name: str) -> bool:
    """Check whether a SQL file with the given name exists."""
    return name in _find_sql_files()


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
