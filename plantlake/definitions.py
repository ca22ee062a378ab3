"""Reference implementations of the named queries in plain DuckDB SQL.

Each package keeps these statements in its ``sql`` folder, one file per result. They are written for
readability and to validate the Spark jobs, not to scale. A statement references input tables and
other statements by name. ``<name>_at_cutoff`` is a result as of the cutoff.
"""

import re
from functools import cache
from pathlib import Path

_AT_CUTOFF = "_at_cutoff"


def names() -> set[str]:
    """Return the names of the results that have a SQL definition."""
    return set(_load_sql_files())


def build_statement(name: str, clock: str = "run_clock") -> str:
    """Build a result's SQL statement over the input tables, including its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name.endswith(_AT_CUTOFF):
            ctes[cte_name] = build_statement(
                cte_name.removesuffix(_AT_CUTOFF), clock="cutoff_clock"
            )
        elif cte_name in _load_sql_files() and cte_name not in ctes:
            sql = _load_sql_files()[clock if cte_name == "run_clock" else cte_name]
            for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
                add_cte(dependency)
            ctes[cte_name] = sql

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}\n"


@cache
def _load_sql_files() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}
