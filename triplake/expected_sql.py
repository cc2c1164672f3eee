"""What each query must return, stated a second time as plain SQL for DuckDB. Tests compare the two.

The statements lie in the ``sql`` folder of the package that holds the query, and read the tables of
a dataset by name. ``{{name}}`` stands for the statement of that name as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent


def expected_sql(name: str, *other_roots: Path) -> str:
    """One self-contained SELECT. ``other_roots`` are further folders of packages with statements."""
    found = [
        path
        for root in (_PACKAGE, *other_roots)
        for path in root.glob(f"*/sql/{name}.sql")
    ]
    if len(found) != 1:
        raise LookupError(f"Expected one statement named {name}, found {len(found)}.")
    statement = found[0].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda inner: f"(\n{expected_sql(inner[1], *other_roots)})",
        statement,
    )


def has_expected_sql(name: str) -> bool:
    return any(_PACKAGE.glob(f"*/sql/{name}.sql"))
