"""Reference SQL for queries whose result SQL can state, one ``.sql`` file per query in ``sql/``.

The SQL runs over the delivered tables registered as views under their table names, and is
used to check the Spark jobs on small data.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files("rivergrid.plans.sql").iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files("rivergrid.plans.sql").joinpath(f"{name}.sql").read_text()
