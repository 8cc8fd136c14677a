"""Reference implementations of the jobs in DuckDB SQL, over views named after the input tables.

The queries prioritize clarity over performance, and the tests compare each job with its query.
A first-line header ``-- uses: a, b(c)`` includes files from ``shared/`` as the CTEs ``a`` and
``b_c``; in the latter, ``$source`` is replaced with ``c``.
"""

import re
from importlib.resources import files

from jobtide.schemas import INPUT_TABLES

USES_HEADER_PATTERN = re.compile(r"(?:-- uses: (.*)\n)?")
DEPENDENCY_PATTERN = re.compile(r"(\w+)(?:\((\w+)\))?")


def names() -> list[str]:
    """Return the sorted names of the jobs that have a reference query."""
    filenames = (entry.name for entry in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in filenames if name.endswith(".sql")
    )


def build_statement(name: str) -> str:
    """Build the complete SQL statement for a job with its default parameters."""
    ctes: dict[str, str] = {}

    def load_sql(path: str) -> str:
        sql = files(__name__).joinpath(f"{path}.sql").read_text(encoding="utf-8")
        header = USES_HEADER_PATTERN.match(sql)
        for dependency, source in DEPENDENCY_PATTERN.findall(header[1] or ""):
            register_cte(dependency, source)
        return sql[header.end() :]

    def register_cte(dependency: str, source: str = "") -> None:
        if source and source not in INPUT_TABLES:
            register_cte(source)
        sql = load_sql(f"shared/{dependency}").replace("$source", source)
        ctes.setdefault(f"{dependency}_{source}" if source else dependency, sql)

    body = load_sql(name)
    if not ctes:
        return body
    definitions = ",\n".join(f"{alias} AS (\n{sql})" for alias, sql in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM (\n{body})"
