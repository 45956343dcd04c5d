"""End-to-end jobs. Each ``<name>.sql`` file beside these modules is an independent reference answer
(DuckDB SQL over the raw tables) for the job of the same name, used by the tests."""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
