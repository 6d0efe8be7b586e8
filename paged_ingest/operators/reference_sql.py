"""Reference SQL (DuckDB dialect) stating what a query returns.

Each ``sql/<name>.sql`` file computes the named result over the landed tables
registered as views under their own names. A file may use another one as a
subquery by writing ``@other_name@``; :func:`load` expands those references.
These statements serve as an independent second implementation in tests.
"""

from __future__ import annotations

import os
import re

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")
_REF = re.compile(r"@([a-z_]+)@")


def load(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as f:
        text = f.read()
    return _REF.sub(lambda m: "\n" + load(m.group(1)) + "\n", text)


def available() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))
