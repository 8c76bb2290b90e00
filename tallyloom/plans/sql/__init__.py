"""Reference SQL (DuckDB dialect) stating what several queries return.

Each file is named for what it computes and reads the tables as views named
after them; the test suite runs it and compares with the Spark query.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The text of ``<name>.sql``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
