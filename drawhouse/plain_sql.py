"""Reference implementations of the queries in DuckDB SQL, used to test the Spark jobs.

Each package keeps its statements in `sql/<name>.sql`. They are deliberately naive, comparing all
pairs where that is the definition, and are meant for small data only. A statement can select from
another by name. `$name` inlines another statement as a subquery, so that an enclosing WITH clause
can override the input tables it reads.
"""

import re
from functools import cache
from pathlib import Path
from string import Template

_RELATION_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in sorted(files)}


def list_statement_names() -> list[str]:
    return list(_load_statements())


def statement(name: str) -> str:
    """Return runnable SQL for the named statement, with its dependencies included as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _load_statements()[cte_name]
        for relation in _RELATION_PATTERN.findall(sql):
            if relation in _load_statements() and relation not in ctes:
                add_cte(relation)
        template = Template(sql)
        subqueries = {
            identifier: f"({statement(identifier)})"
            for identifier in template.get_identifiers()
        }
        ctes[cte_name] = f"{cte_name} AS (\n{template.safe_substitute(subqueries)})"

    add_cte(name)
    return f"WITH {', '.join(ctes.values())}\nSELECT * FROM {name}"
