"""SQL statements of query results over the stored tables as views of the same names.

Each file states in plain SQL what one job returns, independently of how the job computes
it; the test suite runs them in an embedded SQL engine and compares.
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
