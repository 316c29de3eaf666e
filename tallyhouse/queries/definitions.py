"""DuckDB SQL reference implementations of the queries, used to verify the Spark jobs.

Each file in `sql` is a single SELECT over the input tables, the single-row `terms` table, and the
dependencies declared on its first line. The SQL assumes the UTC time zone and is deliberately naive:
for example, it computes rewards for every position in every interval, whereas the jobs use indexes.
"""

from __future__ import annotations

from functools import cache
from importlib.resources import files

from tallyhouse.terms import Terms

_USES_PREFIX = "-- uses:"
_TERMS_SQL = """SELECT TIMESTAMPTZ '{cutoff}' AS cutoff,
       {total_reward}::DOUBLE AS total_reward,
       {user_reward}::DOUBLE AS user_reward,
       {collectible_reward}::DOUBLE AS collectible_reward,
       {price_floor_coins} AS price_floor_coins
"""


def build_definition_sql(name: str, terms: Terms | None = None) -> str:
    """Build a complete SQL statement for the named definition."""
    return with_definitions(f"SELECT * FROM {name}", name, terms=terms)


def with_definitions(select_sql: str, *names: str, terms: Terms | None = None) -> str:
    """Prepend the named definitions and their transitive dependencies to `select_sql` as CTEs."""
    ctes = {"terms": _TERMS_SQL.format(**(terms or Terms()).as_json())}

    def add_cte(name: str) -> None:
        if name not in ctes:
            sql = _read_sql(name)
            if sql.startswith(_USES_PREFIX):
                for dependency in (
                    sql.splitlines()[0].removeprefix(_USES_PREFIX).split()
                ):
                    add_cte(dependency)
            ctes[name] = sql

    for name in names:
        add_cte(name)
    return (
        "WITH\n"
        + ",\n".join(f"{name} AS MATERIALIZED (\n{sql})" for name, sql in ctes.items())
        + f"\n{select_sql}"
    )


@cache
def _read_sql(name: str) -> str:
    return (files(__package__) / "sql" / f"{name}.sql").read_text()
