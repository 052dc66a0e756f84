"""Plain SQL statements of what queries return, for independent checking.

Many queries ship a ``<query name>.sql`` file beside their operator module,
written for DuckDB over views named after the raw tables (shoppers, products,
shop_orders, order_items and the shared star-schema tables).  The files state
what a query returns in plain SQL, and the test suite compares each Spark
result with them.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def query_sql_files() -> dict[str, Path]:
    """Query name -> path of its SQL statement file."""
    return {p.stem: p for p in sorted(_ROOT.rglob("*.sql"))}


def query_sql(name: str) -> str | None:
    """The SQL statement of a query, or None when it has none."""
    path = query_sql_files().get(name)
    return path.read_text() if path else None
