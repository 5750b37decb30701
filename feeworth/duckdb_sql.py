"""DuckDB reference queries used to validate the results of the Spark analyses and jobs.

Each query is stored in the `sql` directory next to the code, is named after its function, and favours
clarity over speed. A first line such as `-- uses: prices, feed_panel as panel` adds other statements
as CTEs. The first definition of a name takes precedence, so a statement can override its dependencies' inputs.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

USES_DIRECTIVE = "-- uses:"


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def has_statement(name: str) -> bool:
    """Return whether a reference query exists. Fitted models, estimates and other non-SQL results have none."""
    return name in _load_sql_files()


def build_query(name: str) -> str:
    """Build the named statement as a single query over the input tables, with its dependencies as CTEs."""
    return _build_cte_query(name, outer={})


def _build_cte_query(name: str, outer: dict[str, str]) -> str:
    scope = dict(outer)
    _add_to_scope(scope, name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql}\n)"
        for cte_name, sql in scope.items()
        if cte_name not in outer
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


def _add_to_scope(scope: dict[str, str], name: str) -> None:
    first_line = _load_sql_files()[name].splitlines()[0]
    for dependency in (
        first_line.removeprefix(USES_DIRECTIVE).split(",")
        if first_line.startswith(USES_DIRECTIVE)
        else []
    ):
        source, _, alias = dependency.strip().partition(" as ")
        if alias and alias not in scope:
            scope[alias] = _build_cte_query(source, scope)
        elif not alias and source not in scope:
            _add_to_scope(scope, source)
    scope[name] = _load_sql_files()[name]
