"""Independent reference implementations of the queries in DuckDB SQL.

``sql/<name>.sql`` contains one SELECT over the input tables. It may depend on other statements, listed
in a ``-- uses:`` line. The placeholder ``{name given a, b}`` expands to the statement ``name``, with
its dependencies ``a`` and ``b`` overridden by the definitions in the enclosing statement.
"""

import re
from collections.abc import Collection
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_NESTED_REFERENCE_PATTERN = re.compile(r"\{(?P<name>\w+) given (?P<given>[\w, ]+)\}")


def has_statement(name: str) -> bool:
    return (_SQL_DIR / f"{name}.sql").is_file()


def build_statement(name: str, overrides: Collection[str] = ()) -> str:
    """Build the SQL for statement ``name``, with its dependencies as common table expressions."""
    cte_clauses = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})"
        for cte_name, sql in _resolve_ctes(name, overrides).items()
    )
    return f"WITH {cte_clauses}\nSELECT * FROM {name}"


def _resolve_ctes(name: str, overrides: Collection[str]) -> dict[str, str]:
    sql = (_SQL_DIR / f"{name}.sql").read_text()
    uses_match = re.search(r"^-- uses: (.+)$", sql, re.MULTILINE)
    ctes = {}
    for dependency in uses_match[1].split(", ") if uses_match else ():
        if dependency not in overrides:
            ctes |= _resolve_ctes(dependency, overrides)
    ctes[name] = _NESTED_REFERENCE_PATTERN.sub(
        lambda match: f"({build_statement(match['name'], match['given'].split(', '))})",
        sql,
    )
    return ctes
