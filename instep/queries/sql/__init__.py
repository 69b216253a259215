"""Independent DuckDB SQL reference implementations that the tests compare the queries against.

The statements favour readability over speed. Each file holds one SELECT over the input tables, and
a ``-- uses: a, b`` line makes other files available as CTEs of the same name. The form
``a over b`` provides ``a_over_b``: the result of ``a`` with ``b`` in place of ``stored_copies``.
"""

import re
from importlib.resources import files


def names() -> list[str]:
    """Return the sorted names of the available SQL queries."""
    filenames = (entry.name for entry in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in filenames if name.endswith(".sql")
    )


def _build_cte_query(ctes: dict[str, str], name: str) -> str:
    definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql}\n)" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


def _collect_ctes(name: str) -> dict[str, str]:
    """Return the SQL of a query and its transitive dependencies by name, dependencies first."""
    name, _, library = name.partition(" over ")
    if library:
        nested_ctes = {"stored_copies": f"SELECT * FROM {library}"} | _collect_ctes(
            name
        )
        return _collect_ctes(library) | {
            f"{name}_over_{library}": _build_cte_query(nested_ctes, name)
        }
    sql = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8").strip()
    ctes = {}
    for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in line.split(", "):
            ctes |= _collect_ctes(dependency)
    return ctes | {name: sql}


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement for the named query."""
    return _build_cte_query(_collect_ctes(name), name)
