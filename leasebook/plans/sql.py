"""Reference SQL kept beside the plans, as independent statements of their results."""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The DuckDB statement ``<name>.sql`` stored in this package."""
    return resources.files("leasebook.plans").joinpath(f"{name}.sql").read_text()
