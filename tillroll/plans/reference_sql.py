"""Reference SQL for the named queries, for DuckDB over the input tables.

Each ``sql/<query>.sql`` file states in plain SQL what its query returns,
with the input tables available as views named after them.  The tests run
each file and compare it with the Spark result.  Shared steps (the cleaning
rules, the star's keys) live in ``sql/_*.sql`` fragments and are spliced in
where a file says ``{{name}}``.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _fragment(name: str) -> str:
    return (SQL_DIR / f"_{name}.sql").read_text()


def render(text: str) -> str:
    """Splice ``{{fragment}}`` references, recursively."""
    while True:
        new = re.sub(r"\{\{(\w+)\}\}", lambda m: _fragment(m.group(1)).strip(), text)
        if new == text:
            return new
        text = new


def load(name: str) -> str:
    return render((SQL_DIR / f"{name}.sql").read_text())


def all_queries() -> dict[str, str]:
    return {p.stem: load(p.stem) for p in sorted(SQL_DIR.glob("*.sql")) if not p.stem.startswith("_")}
