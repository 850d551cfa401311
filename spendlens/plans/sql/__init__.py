"""Reference SQL (DuckDB dialect) stating what each query returns.

Each ``NAME.sql`` file holds the SELECT of one relation over the raw tables
(registered as views under their own names) and earlier relations. A first
line ``-- needs: a, b`` names the relations it reads; ``reference_sql``
inlines them as common table expressions, so every query's SQL is
self-contained. The tests run these statements in DuckDB and compare them with
the Spark jobs row for row.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def _fragment(name: str) -> tuple[list[str], str]:
    text = (HERE / f"{name}.sql").read_text()
    first, _, rest = text.partition("\n")
    if first.startswith("-- needs:"):
        needs = [n.strip() for n in first[len("-- needs:"):].split(",") if n.strip()]
        return needs, rest.strip().rstrip(";")
    return [], text.strip().rstrip(";")


def available() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql"))


def reference_sql(name: str) -> str:
    """A self-contained DuckDB statement for one relation."""
    order: list[str] = []

    def visit(n: str) -> None:
        if n in order:
            return
        for dep in _fragment(n)[0]:
            visit(dep)
        order.append(n)

    visit(name)
    ctes = [f"{n} AS (\n{_fragment(n)[1]}\n)" for n in order]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
