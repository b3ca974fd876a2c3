"""Reference implementations of the queries in DuckDB SQL, used by tests to verify results.

Each statement is named after its query, stored in the ``sql`` directory next to the query's module,
and reads the dataset's tables as views. ``${name}`` includes ``plans/sql/shared/name.sql``.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED = Path(__file__).parent / "plans" / "sql" / "shared"


def get_sql_path(query: Callable) -> Path:
    return Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"


def load_query_sql(query: Callable) -> str:
    """Load the reference SQL that returns the same rows as ``query``."""
    return _expand_includes(get_sql_path(query))


def _expand_includes(path: Path) -> str:
    sql = path.read_text().strip()
    return re.sub(
        r"\$\{(\w+)\}", lambda match: _expand_includes(_SHARED / f"{match[1]}.sql"), sql
    )
