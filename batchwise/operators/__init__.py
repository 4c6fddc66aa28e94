"""DataFrame-to-DataFrame operators, one module per workload.

Some queries also ship a reference statement in DuckDB's SQL dialect, in a
``.sql`` file beside the module and named after the query. The statements read
the raw tables as views under their own names and state, independently of the
DataFrame code, what the query returns with its default parameters; the tests
compare both.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference statement ``<name>.sql`` stored beside the operators."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def has_reference_sql(name: str) -> bool:
    return resources.files(__package__).joinpath(f"{name}.sql").is_file()
