"""DuckDB SQL stating what the SQL-expressible reports return.

Each ``<query>.sql`` file runs over the raw tables registered as views under
their own names; tests compare the Spark jobs with these statements.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Query name → DuckDB SQL, one entry per ``.sql`` file in this folder."""
    folder = resources.files(__name__)
    return {p.name[:-4]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")}
