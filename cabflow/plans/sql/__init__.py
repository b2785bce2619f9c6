"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``NAME.sql`` file computes the result of the job of the same name
from the input tables registered as views under their table names.  Files
starting with ``_`` are shared common-table-expression fragments; a query
pulls one in with a line ``@@fragment_name@@`` (without the underscore).
The test suite runs these statements in DuckDB and compares them with the
Spark jobs.
"""

from __future__ import annotations

import re
from importlib import resources

_MARKER = re.compile(r"@@([a-z_]+)@@")


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def load(name: str) -> str:
    """The statement of ``NAME.sql`` with its fragments expanded."""
    text = _read(name)
    for _ in range(10):
        expanded = _MARKER.sub(lambda m: _read("_" + m.group(1)).strip(), text)
        if expanded == text:
            break
        text = expanded
    return text


def available() -> list[str]:
    """Names of all reference statements."""
    names = []
    for entry in resources.files(__package__).iterdir():
        n = entry.name
        if n.endswith(".sql") and not n.startswith("_"):
            names.append(n[:-4])
    return sorted(names)
