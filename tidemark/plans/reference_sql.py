"""Reference SQL for the jobs whose result plain SQL states exactly.

Each ``<job name>.sql`` file beside the job modules computes the same table as the job of
that name, written for DuckDB over the input tables registered as views under their own
names. The tests run both and compare the results.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def reference_sql() -> dict[str, str]:
    """Job name -> DuckDB SQL text, for every ``.sql`` file in this package."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
