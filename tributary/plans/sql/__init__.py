"""Reference SQL (DuckDB dialect) stating what each job returns.

Each file answers one job's question directly over the raw tables, with
window functions where the job uses a running order.  Tests run the Spark
job and the SQL side by side and compare the rows.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
