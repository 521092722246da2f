"""Reference SQL kept beside the code it checks.

Each ``.sql`` file states, in plain SQL over the raw tables registered as
views under their own names, what one job returns. Tests run it in DuckDB
and compare with the Spark job.
"""

from __future__ import annotations

from importlib import resources


def load(package: str, name: str) -> str:
    """Text of ``<package>/sql/<name>.sql``."""
    return (resources.files(package) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def available(package: str) -> list[str]:
    """Names of the reference SQL files of ``package``."""
    folder = resources.files(package) / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
