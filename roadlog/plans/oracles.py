"""SQL twins (DuckDB dialect) for queries whose result plain SQL can
state, kept beside the queries as ``sql/<name>.sql`` files. The SQL reads the
tables as views named after them (``feed_lines``, ``api_pages``,
``quality_rules``)."""

from __future__ import annotations

import os

_DIR = os.path.join(os.path.dirname(__file__), "sql")


def oracle_queries() -> dict[str, str]:
    out = {}
    for f in sorted(os.listdir(_DIR)):
        if f.endswith(".sql"):
            with open(os.path.join(_DIR, f), encoding="utf-8") as fh:
                out[f[:-4]] = fh.read()
    return out
