"""Reference SQL (DuckDB dialect) that states what a query returns.

Each ``sql/<name>.sql`` file reads the tables as views named ``game_listings``,
``listing_csv_records`` and ``listing_rescrapes`` and returns the same rows as
the query of that name, in its stated order. The test suite runs both and
compares them.
"""

from __future__ import annotations

from importlib import resources


def reference_sql_names() -> list[str]:
    folder = resources.files("duoscore.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    return resources.files("duoscore.plans").joinpath("sql", f"{name}.sql").read_text()
