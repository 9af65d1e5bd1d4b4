"""Reference SQL queries for validating job results with DuckDB.

Each `.sql` file is stored next to the code it describes. A `{name}` placeholder expands to the
query in `name.sql`.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_equivalent_sql(name: str) -> bool:
    return name in _SQL_FILES


def load_equivalent_sql(name: str) -> str:
    """Load a DuckDB query over the input tables, recursively inlining referenced queries."""
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{([a-z_]+)\}", lambda match: f"(\n{load_equivalent_sql(match[1])})", template
    )
