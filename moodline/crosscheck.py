"""Independent DuckDB SQL reference implementations for cross-checking job results.

Each job with an exact result has a `.sql` file of the same name next to its code, and the tests
compare their outputs. The queries use the CTEs in `operators/shared_relations.sql`.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).parent
_SHARED_CTES_PATH = _PACKAGE / "operators" / "shared_relations.sql"


def find_sql_files() -> dict[str, Path]:
    """Return the paths of the reference `.sql` files, keyed by job name."""
    paths = sorted(_PACKAGE.glob("*/*.sql"))
    return {path.stem: path for path in paths if path != _SHARED_CTES_PATH}


def load_duckdb_sql(path: Path) -> str:
    """Load a query and prepend the shared CTEs. The query expects each input table as a view."""
    return prepend_shared_ctes(path.read_text(encoding="utf-8"))


def prepend_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs to a SELECT that references them."""
    return f"{_SHARED_CTES_PATH.read_text(encoding='utf-8')}\nSELECT * FROM (\n{query})"
