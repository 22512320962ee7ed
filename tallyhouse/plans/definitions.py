"""Reference SQL definitions of the jobs, in the DuckDB dialect.

Each job's statement is stored in ``sql/`` next to its code. It is written for clarity rather than speed, and the
tests compare the job's output against it. A statement can depend on others by declaring them on its first line,
e.g. ``-- uses: booked_lines, day_rates``.
"""

from collections.abc import Iterator
from functools import cache
from pathlib import Path

USES_DIRECTIVE = "-- uses:"


def sql_definition(name: str) -> str:
    """Return the statement ``name`` as a self-contained query over the source tables."""
    return inline_dependencies(_load_statements()[name])


def inline_dependencies(statement: str) -> str:
    """Prepend the direct and transitive dependencies of ``statement`` as common table expressions."""
    dependency_names = dict.fromkeys(_dependencies(statement))
    if not dependency_names:
        return statement
    ctes = ",\n".join(
        f"{name} AS (\n{_load_statements()[name]})" for name in dependency_names
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})"


def has_definition(name: str) -> bool:
    """Return whether a SQL definition exists for ``name``."""
    return name in _load_statements()


def _dependencies(statement: str) -> Iterator[str]:
    first_line = statement.partition("\n")[0]
    if first_line.startswith(USES_DIRECTIVE):
        for name in first_line.removeprefix(USES_DIRECTIVE).replace(",", " ").split():
            yield from _dependencies(_load_statements()[name])
            yield name


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }
