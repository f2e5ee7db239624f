"""Plain SQL statements of what some reports return, kept beside the code
as an executable specification: each ``<name>.sql`` file in this package
is a query over the landed sources (registered as views under their
names), written for DuckDB. Shared definitions of the built tables live in
``built_tables.sql`` and are prepended as common table expressions."""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent
SHARED = "built_tables.sql"


def reference_sql() -> dict[str, str]:
    """Query name -> complete SQL text."""
    shared = (HERE / SHARED).read_text().strip().rstrip(",")
    out = {}
    for path in sorted(HERE.glob("*.sql")):
        if path.name == SHARED:
            continue
        body = path.read_text().strip().rstrip(";")
        if body[:5].upper() == "WITH ":
            out[path.stem] = f"WITH {shared},\n{body[5:]}"
        else:
            out[path.stem] = f"WITH {shared}\n{body}"
    return out
