"""DuckDB statements that state what a query returns, used to test the
Spark jobs.  Each file reads the input tables as views under their own
names (``app_events``, ``song_records`` ...)."""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """The text of ``<name>.sql``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )
