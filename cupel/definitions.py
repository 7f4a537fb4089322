"""Reference SQL implementations of the named queries, run in DuckDB against the raw tables.

Each ``sql/<name>.sql`` file next to a package's queries defines an expected result, favoring
clarity over scalability. Tests compare the Spark output against these definitions. A file
declares its dependencies on other definitions in a ``-- uses:`` line.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def list_definitions() -> list[str]:
    """Return the names of all definitions, including shared CTEs."""
    return sorted(_SQL_FILES)


def get_definition_sql(name: str) -> str:
    """Return a self-contained query for a definition, with its dependencies inlined as CTEs."""
    sql_by_name = {}
    dependencies = {}
    pending = [name]
    while pending:
        cte = pending.pop()
        if cte not in sql_by_name:
            sql_by_name[cte] = _SQL_FILES[cte].read_text(encoding="utf-8")
            uses_match = re.search(r"^-- uses: (.*)$", sql_by_name[cte], re.MULTILINE)
            dependencies[cte] = uses_match[1].split(", ") if uses_match else []
            pending += dependencies[cte]
    ctes = (
        f"{cte} AS (\n{sql_by_name[cte]})"
        for cte in TopologicalSorter(dependencies).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
