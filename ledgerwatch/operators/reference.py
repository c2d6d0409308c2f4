"""DuckDB reference SQL for the operators, used to cross-check results.

Each `<name>.sql` beside the operators states what one query returns, over the
input tables registered as views under their own names. The shared load
(`loaded_transactions.sql`) defines `classified_lines`, `canonical_lines` and
`t`; `reference_sql(name)` prefixes it to the query's SQL. There, `{name}` stands
for the rows of another query.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).resolve().parent


def _read(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != "loaded_transactions")


def reference_sql(name: str) -> str:
    """Complete DuckDB statement for query `name`."""
    query = re.sub(r"\{(\w+)\}", lambda other: f"(\n{_read(other[1])})", _read(name).strip())
    return "WITH " + _read("loaded_transactions").strip() + "\n" + query + "\n"
