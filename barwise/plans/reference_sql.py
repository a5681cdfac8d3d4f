"""Reference SQL, in the DuckDB dialect, stating what some jobs return.

Each ``sql/<job>.sql`` file is a plain query over the source tables (as
views named after them). The files serve as executable specifications: the
tests run them on small data and compare the jobs' results with them.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def statements() -> dict[str, str]:
    """Job name to its reference query."""
    out = {}
    for name in sorted(os.listdir(SQL_DIR)):
        if name.endswith(".sql"):
            with open(os.path.join(SQL_DIR, name)) as f:
                out[name[:-4]] = f.read()
    return out
