"""Reference SQL of the queries whose result plain SQL can state, for checking.

Each query's statement is a ``.sql`` file in ``sql/`` named after the query. It
follows the shared common table expressions of ``sql/model.sql`` (validated
feed, default staging, dimensions, fact and daily series over the raw tables
``outreach_feed``, ``agent_accounts``, ``campaigns`` and ``segment_changes``):
a body is either a final ``SELECT`` or starts with ``, name AS (...)`` to add
its own expressions first.
"""

from __future__ import annotations

from pathlib import Path

_SQL = Path(__file__).parent / "sql"


def model_ctes() -> str:
    return (_SQL / "model.sql").read_text()


def reference_sql(name: str) -> str:
    """Full statement for one query: the shared CTEs followed by the query's body."""
    body = (_SQL / f"{name}.sql").read_text()
    ctes = "\n".join(line for line in model_ctes().splitlines() if not line.startswith("--"))
    return "WITH " + ctes.strip() + "\n" + body


def all_reference_sql() -> dict[str, str]:
    out = {}
    for path in sorted(_SQL.glob("*.sql")):
        if path.stem == "model":
            continue
        out[path.stem] = reference_sql(path.stem)
    return out
