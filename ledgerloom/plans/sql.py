"""Reference statements (DuckDB dialect) that state what several jobs return.

Each ``<name>.sql`` file beside the job modules computes one result from the
raw tables registered as views under their own names.  They document the jobs
and serve as independent checks of them.  Statements that build on the
enriched facts refer to a ``facts`` relation, which ``reference_sql`` binds to
``accounting_facts.sql``.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def sql_file(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def reference_sql(name: str) -> str:
    """The complete statement of ``name``, with the facts relation bound when used."""
    text = sql_file(name)
    if "-- uses: facts" in text:
        facts = sql_file("accounting_facts")
        body = text.split("-- uses: facts", 1)[1]
        return _bind_facts(facts, body)
    return text


def _bind_facts(facts: str, body: str) -> str:
    stripped = body.strip()
    if stripped.upper().startswith("WITH "):
        return f"WITH facts AS (\n{facts}\n),\n{stripped[5:]}"
    return f"WITH facts AS (\n{facts}\n)\n{stripped}"


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
