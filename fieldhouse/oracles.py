"""DuckDB reference SQL for queries whose result SQL can state exactly.

Each ``.sql`` file sits beside the code of the query it checks, named after
the query, and reads the landed tables as views of the same names.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIRS = (Path(__file__).parent / "plans", Path(__file__).parent / "streaming")


def all_sql() -> dict[str, str]:
    out: dict[str, str] = {}
    for folder in SQL_DIRS:
        for path in sorted(folder.glob("*.sql")):
            out[path.stem] = path.read_text()
    return out
