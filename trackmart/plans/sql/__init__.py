"""Reference SQL, in DuckDB's dialect, stating what several queries return.

Each ``<query>.sql`` file holds the final SELECT of one query.  Its first line
``-- needs: a b`` names the shared building blocks it reads: ``historic``,
``live``, ``history`` and ``tracks``, each a chain of common table
expressions in ``_<block>.sql`` over the raw input tables.  :func:`statement`
assembles one self-contained statement.  The SQL restates the contracts of
the Spark jobs independently and is used to test them.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
# Building blocks and the blocks each one reads.
_BLOCKS = {
    "historic": (),
    "live_items": (),
    "live": ("live_items",),
    "history": ("live_items",),
    "tracks": ("historic", "live"),
}


def _read(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def _needs(text: str) -> list[str]:
    first = text.splitlines()[0] if text else ""
    if first.startswith("-- needs:"):
        return first.split(":", 1)[1].split()
    return []


def _order(blocks: list[str]) -> list[str]:
    out: list[str] = []

    def visit(b: str) -> None:
        for dep in _BLOCKS[b]:
            visit(dep)
        if b not in out:
            out.append(b)

    for b in blocks:
        visit(b)
    return out


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.startswith("_"))


def statement(query: str) -> str:
    """One self-contained DuckDB statement for a query."""
    body = _read(query)
    blocks = _order(_needs(body))
    if not blocks:
        return body
    ctes = ",\n".join(_read(f"_{b}").strip().rstrip(",") for b in blocks)
    return f"WITH {ctes}\n{body}"
