"""Reference SQL shipped beside the queries.

Each ``sql/<name>.sql`` file states, in plain SQL over tables named
``sessions``, ``leads``, ``ya_ads`` and ``vk_ads``, what the query of that
name returns. It is written join-first with plain window functions, so it
checks the rank-before-join and parallel-ranking plans independently.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files("touchpoint.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    folder = resources.files("touchpoint.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
