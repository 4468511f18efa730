"""DuckDB statements that state what some jobs return, used to test them.

Each ``sql/<name>.sql`` file computes the result of the job of that name
over the tables registered as views under their own names.  ``{{name}}`` in a
file stands for the statement of that name.
"""

from __future__ import annotations

import re
from importlib import resources


def sql_text(name: str) -> str:
    text = resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()
    return re.sub(r"\{\{(\w+)\}\}", lambda m: sql_text(m[1]), text)


def available() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
