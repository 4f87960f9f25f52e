"""Reference SQL for some batch jobs, as an independent statement of what
they return. Each file is named for its job and reads the topic tables as
views of the same names (DuckDB dialect)."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
