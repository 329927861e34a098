"""Reference SQL (DuckDB dialect) stating what each exactly-defined job returns.

The ``sql`` folder holds one file per job plus shared blocks (decoded serves,
decoded laps, windowed serves, latest revisions, archived serves, ingested
laps). ``reference_sql(name)`` prefixes a job's file with the blocks it uses,
so the text runs over the stored tables registered as views under their names.
Tests compare each Spark job with its reference on small tables.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"

# Shared blocks in dependency order, with the blocks each one reads.
BLOCKS = {
    "serve_events": [],
    "hashed_vectors": [],
    "lap_events": [],
    "windowed_serves": ["serve_events"],
    "archived_serves": ["serve_events"],
    "ingested_laps": ["lap_events"],
    "latest_revisions": [],
}


def _text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text().strip().rstrip(";")


def _uses(text: str, block: str) -> bool:
    return re.search(rf"\b{block}\b", text) is not None


def reference_names() -> list[str]:
    """Jobs that have a reference query."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in BLOCKS)


def reference_sql(name: str) -> str:
    body = _text(name)
    # Blocks that read a job's own CTEs are inlined where the job's text names them.
    if "{hashed_vectors}" in body:
        body = body.replace("{hashed_vectors}", _text("hashed_vectors"))
    needed: set[str] = set()
    pending = [b for b in BLOCKS if _uses(body, b) and b != "hashed_vectors"]
    while pending:
        block = pending.pop()
        if block not in needed:
            needed.add(block)
            pending.extend(BLOCKS[block])
    ctes = [f"{b} AS (\n{_text(b)}\n)" for b in BLOCKS if b in needed]
    if not ctes:
        return body
    if body.upper().startswith("WITH "):
        return "WITH " + ",\n".join(ctes) + ",\n" + body[5:]
    return "WITH " + ",\n".join(ctes) + "\n" + body
