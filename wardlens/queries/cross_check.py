"""DuckDB SQL reference implementations of the queries, used to validate Spark's results.

Files in ``sql/`` read the input tables by name. A file may also read other files' results by name
if it declares them as dependencies on a line starting with ``-- uses:``. A ``{name}`` placeholder
inlines that file's SQL, which lets several queries apply the same logic to different rows.
"""

import re
from graphlib import TopologicalSorter
from importlib.resources import files

_SQL_FOLDER = files(__package__) / "sql"


def has_sql(name: str) -> bool:
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def cross_check_sql(name: str) -> str:
    """Build a self-contained SQL statement for a query, with its dependencies as CTEs."""
    dependencies, pending = {}, [name]
    while pending:
        cte_name = pending.pop()
        declarations = re.findall(r"^-- uses: (.+)$", _text(cte_name), re.MULTILINE)
        dependencies[cte_name] = [
            dep for line in declarations for dep in line.split(", ")
        ]
        pending += [dep for dep in dependencies[cte_name] if dep not in dependencies]
    ctes = (
        f"{cte_name} AS (\n{_text(cte_name)})"
        for cte_name in TopologicalSorter(dependencies).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def _text(name: str) -> str:
    template = (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{([a-z_]+)\}", lambda match: _text(match[1]), template)
