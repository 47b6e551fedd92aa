"""Reference SQL implementations of the jobs.

The ``sql`` folder next to each job contains a file named after it, written for DuckDB over the raw tables and not
optimized for scale. The tests compare each job with its statement. Statements can depend on each other in two ways:

* A line ``-- uses: a, b`` makes the statements ``a`` and ``b`` available as CTEs. An entry ``a as t``
  substitutes ``a`` for the raw table ``t`` in everything that follows it.
* ``{{a as t, b}}`` expands to a subquery that selects from ``b``, using the same dependency list syntax.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_SUBQUERY_PATTERN = re.compile(r"\{\{(.+?)\}\}")


@cache
def statements() -> dict[str, str]:
    """Return the SQL text of every statement, keyed by name."""
    paths = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def _resolve_dependencies(statement: str) -> dict[str, str]:
    """Map each of a statement's transitive dependencies to its query, in topological order."""
    ctes = {}
    for entry in ", ".join(_USES_PATTERN.findall(statement)).split(", "):
        name, _, alias = entry.partition(" as ")
        if name in statements():
            ctes |= _resolve_dependencies(statements()[name]) | {
                name: statements()[name]
            }
        if alias:
            ctes[alias] = f"SELECT * FROM {name}"
    return ctes


def with_dependencies(statement: str) -> str:
    """Make a statement self-contained by prepending its dependencies as CTEs and expanding subquery placeholders."""

    def expand_subquery(match: re.Match) -> str:
        return (
            "("
            + with_dependencies(
                f"-- uses: {match[1]}\nSELECT * FROM {match[1].split()[-1]}"
            )
            + ")"
        )

    ctes = ", ".join(
        f"{name} AS (\n{query})"
        for name, query in _resolve_dependencies(statement).items()
    )
    return _SUBQUERY_PATTERN.sub(
        expand_subquery,
        f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement,
    )


def get_job_sql(name: str) -> str:
    """Return the self-contained reference SQL for a job."""
    return with_dependencies(statements()[name])
