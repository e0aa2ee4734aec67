"""Jobs over named tables: each takes a session and the folder holding the
tables (``<folder>/<table>.parquet``) and returns a DataFrame.

``reference_sql(name)`` returns the DuckDB statement that states what a job
returns, for the jobs whose result SQL can express; the tests compare the two.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The DuckDB SQL kept beside the jobs as ``<name>.sql``."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of the jobs that have a DuckDB statement of their result."""
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
