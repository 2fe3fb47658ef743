"""Reference SQL for DuckDB, used by the tests to check jobs against an independent engine.

Each `<name>.sql` file in this folder states one result over views named after the exports
(animes, profiles, reviews, review_feed, events). A file whose first statement starts with
SELECT or a comma continues the common silver prefix in `silver_tables.sql`.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent
PREFIX_FILE = "silver_tables"


def _body(name: str) -> str:
    return (HERE / f"{name}.sql").read_text()


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def reference_sql(name: str) -> str:
    """The complete DuckDB statement for `name`."""
    body = _strip_comments(_body(name)).strip()
    if body[:1] == "," or body[:6].upper() == "SELECT":
        return _strip_comments(_body(PREFIX_FILE)).rstrip() + "\n" + body
    return body


def available() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql") if p.stem != PREFIX_FILE)
