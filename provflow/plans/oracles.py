"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``<job>.sql`` file beside the plan modules computes, from the stored
tables registered as views under their names, the rows its job must return.
Tests compare the jobs with them.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def oracle(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def all_oracles() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
