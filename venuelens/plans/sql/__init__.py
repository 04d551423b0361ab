"""Reference SQL of the queries whose result plain SQL can state.

Each ``<query>.sql`` file beside this module computes the same result as the
Spark query of that name, over the input tables registered as views under
their table names (DuckDB dialect).  Tests run both and compare.
"""

from __future__ import annotations

from importlib import resources


def reference_queries() -> dict[str, str]:
    folder = resources.files(__name__)
    return {item.name[:-4]: item.read_text(encoding="utf-8")
            for item in sorted(folder.iterdir(), key=lambda p: p.name)
            if item.name.endswith(".sql")}
