"""DuckDB SQL that states what a query returns, used to test the Spark jobs.

Each ``<query>.sql`` file beside the plan modules computes one query over
the tables registered as views under their own names.  ``@name@`` stands
for the SQL of file ``name.sql`` as a subquery; files starting with ``_``
are shared building blocks, not queries.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
_INCLUDE = re.compile(r"@([A-Za-z0-9_]+)@")


def _raw(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def expand(name: str) -> str:
    """The SQL of ``name.sql`` with every ``@other@`` replaced by that file's SQL."""
    sql = _raw(name)
    return _INCLUDE.sub(lambda m: expand(m.group(1)), sql)


def oracle_queries() -> dict[str, str]:
    """Query name to DuckDB SQL, for every query with a SQL statement of its result."""
    return {p.stem: expand(p.stem) for p in sorted(_HERE.glob("*.sql")) if not p.stem.startswith("_")}
