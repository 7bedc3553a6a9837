"""Reference SQL (DuckDB dialect) that states what some jobs return.

Each ``<job>.sql`` computes the same rows as the job of that name from the
input tables registered as views under their table names. The test suite
runs both and compares them; the SQL is a cross-check, not an execution path.
"""

from __future__ import annotations

from importlib import resources


def load_all() -> dict[str, str]:
    """Map of job name to its reference SQL."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return dict(sorted(out.items()))
