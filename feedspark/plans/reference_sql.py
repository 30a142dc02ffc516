"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``sql/<query>.sql`` file computes a query's result directly from the
source tables, registered as views under their table names. Tests run them
to check the Spark jobs against an independent formulation.
"""

from __future__ import annotations

import os

_SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def reference_sql() -> dict[str, str]:
    """Query name -> reference SQL text."""
    out = {}
    for name in sorted(os.listdir(_SQL_DIR)):
        if name.endswith(".sql"):
            with open(os.path.join(_SQL_DIR, name), encoding="utf-8") as f:
                out[name[:-4]] = f.read()
    return out
