"""DuckDB reference SQL for the queries, stored in the `sql` folder next to their code.

Each statement expresses its result as directly as possible, without regard for scale, and the tests validate
the Spark queries against it. A file can read another file's result by using that file's name as a table. A
`-- with a = b` directive makes all of the file's dependencies read `b` in place of `a`.
"""

import re
from functools import cache
from pathlib import Path


@cache
def definitions() -> dict[str, str]:
    return {
        file.stem: file.read_text().strip()
        for file in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def build_statement(name: str) -> str:
    """Build a single statement over the input tables from the named file, with its dependencies as CTEs."""
    aliases = _parse_cte_aliases(name)
    ctes: dict[str, str] = {}

    def collect_ctes(sql: str) -> str:
        for table in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if table in ctes or table not in definitions():
                continue
            if table in aliases:
                ctes[table] = collect_ctes(f"SELECT * FROM {aliases[table]}")
            else:
                ctes[table] = (
                    build_statement(table)
                    if _parse_cte_aliases(table)
                    else collect_ctes(definitions()[table])
                )
        return sql

    query = collect_ctes(definitions()[name])
    cte_sql = ",\n".join(
        f"{table} AS MATERIALIZED (\n{sql}\n)" for table, sql in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM (\n{query}\n)" if ctes else query


def _parse_cte_aliases(name: str) -> dict[str, str]:
    return dict(
        re.findall(r"^-- with (\w+) = (\w+)$", definitions()[name], re.MULTILINE)
    )
