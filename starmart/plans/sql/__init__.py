"""Reference SQL for the reports, as DuckDB queries over the six raw extracts.

``star.sql`` derives the silver tables and the star as CTEs; each other file
is one report's final query over them, named after the report. They state
independently what each report returns and serve as its test oracle.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def report_names() -> list[str]:
    """Names of the reports that have reference SQL."""
    names = [p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")]
    return sorted(n for n in names if n != "star")


def reference_sql(name: str) -> str:
    """Complete DuckDB query for one report: the star CTEs followed by the report's query."""
    body = _read(name).strip()
    lines = [ln for ln in body.splitlines() if not ln.startswith("--")]
    body = "\n".join(lines).strip()
    return "WITH\n" + _read("star").strip() + "\n" + body


def star_sql(select: str) -> str:
    """A DuckDB query over the star CTEs, e.g. ``star_sql("SELECT * FROM dim_products")``."""
    return "WITH\n" + _read("star").strip() + "\n" + select


def all_reference_sql() -> dict[str, str]:
    return {name: reference_sql(name) for name in report_names()}
