"""DuckDB restatements of the jobs, used to check them on small tables.

Each `<query>.sql` either continues the WITH list of `_warehouse_layers.sql` (it starts with a
comma or a SELECT) or stands alone (it starts with its own WITH). `reference_sql` returns one
statement over views named after the raw tables.
"""

from __future__ import annotations

from importlib import resources

LAYERS = "_warehouse_layers.sql"


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql") and not p.name.startswith("_"))


def with_layers(body: str) -> str:
    """A query body as one statement: the warehouse layers first, unless it brings its own WITH."""
    stripped = "\n".join(line for line in body.splitlines() if not line.lstrip().startswith("--")).lstrip()
    if stripped.upper().startswith("WITH"):
        return body
    return _read(LAYERS) + "\n" + body


def reference_sql(query: str) -> str:
    """Full DuckDB statement computing `query` from the raw tables."""
    return with_layers(_read(f"{query}.sql"))
