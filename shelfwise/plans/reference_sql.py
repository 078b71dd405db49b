"""Reference SQL (DuckDB dialect) stating what some jobs return, over the input
tables registered as views under their names.  The SQL files lie in shelfwise/sql/
and are named after the job whose result they state."""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """{job name: SQL text} for every .sql file shipped with the package."""
    out = {}
    for f in resources.files("shelfwise").joinpath("sql").iterdir():
        if f.name.endswith(".sql"):
            out[f.name[: -len(".sql")]] = f.read_text(encoding="utf-8")
    return out
