"""Independent DuckDB reference queries that define each job's expected result with default arguments.

`<job>.sql` reads the tables and feeds as views of the same names, and favours readability over performance.
`{{name}}` expands to the query in another file in this directory. The profiling queries derive their rows from
cell values, so they omit empty tables, which the jobs include.
"""

import re
from importlib.resources import files


def list_sql_jobs() -> list[str]:
    """Return the names of the jobs that have a reference query."""
    file_names = (entry.name for entry in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in file_names if name.endswith(".sql")
    )


def get_expected_sql(name: str) -> str:
    """Return the reference query for the job `name`, with all placeholders expanded."""
    template = (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{([\w/]+)\}\}", lambda match: f"(\n{get_expected_sql(match[1])})", template
    )
