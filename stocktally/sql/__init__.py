"""SQL (DuckDB dialect) stating what some jobs return.

Each ``.sql`` file beside this module is named after the job it checks and
reads the input tables as views of the same names.  Tests run the file in
DuckDB over the Parquet tables and compare with the Spark job.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text()
    return out
