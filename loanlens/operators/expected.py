"""DuckDB SQL stating what each query returns, kept beside the operators.

Each ``sql/<name>.sql`` file is one SELECT over views named ``borrowers``,
``loans``, ``user_details``, ``add_requests`` and ``update_requests``. The
statements are written independently of the Spark code (row-level joins,
brute-force ``EXISTS`` for the ordered rules) and serve as its test oracle.
Money sums use the same exact decimals as the operators, so both engines give
bit-equal DOUBLE results.
"""

from __future__ import annotations

import re
from importlib import resources


def expected_sql(name: str) -> str:
    """The SQL text stored as ``sql/<name>.sql``; ``{other}`` in it stands for the statement of that name."""
    text = resources.files("loanlens.operators").joinpath("sql", f"{name}.sql").read_text()
    return re.sub(r"\{(\w+)\}", lambda m: f"(\n{expected_sql(m[1])}\n)", text)


def available() -> list[str]:
    """Names of all stored statements."""
    folder = resources.files("loanlens.operators").joinpath("sql")
    return sorted(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql"))
