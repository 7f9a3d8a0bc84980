"""Plain DuckDB SQL that states what a job returns, for checking it on a sample of the tables.

Every `.sql` file in this package defines the relation it is named after, and lies beside the code
that computes the same thing. A file may select from the input tables and from other such files.
"""

import re
from functools import cache
from pathlib import Path

_RELATION = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def definitions() -> dict[str, str]:
    """The text of every `.sql` file, by the name of the relation that it defines."""
    files = sorted(Path(__file__).parent.rglob("*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def build_relation_sql(name: str) -> str:
    """One statement for the relation `name` that needs nothing but the input tables."""
    return build_standalone_sql(f"SELECT * FROM {name}")


def build_standalone_sql(query: str) -> str:
    """A query on some of the relations, as one statement that needs only the input tables."""
    clauses = "".join(
        f"{used} AS (\n{definitions()[used]}),\n"
        for used in _resolve_dependencies(query)
    )
    return f"WITH {clauses}result AS (\n{query})\nSELECT * FROM result"


def _resolve_dependencies(query: str) -> list[str]:
    """The relations that a query selects from, each preceded by all that it builds on."""
    used = [name for name in _RELATION.findall(query) if name in definitions()]
    ordered = [
        needed
        for name in used
        for needed in (*_resolve_dependencies(definitions()[name]), name)
    ]
    return list(dict.fromkeys(ordered))
