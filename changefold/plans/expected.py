"""Reference implementations of the jobs in plain DuckDB SQL.

Each ``.sql`` file is stored next to its job and named after it. The queries favour readability over
performance. They run against views of the source tables to validate the jobs on small datasets.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).parent


def load_expected_sql() -> dict[str, str]:
    """Load a self-contained reference query for each job whose result can be expressed exactly in SQL."""
    return {
        path.stem: with_shared_ctes(path.read_text("utf-8"))
        for path in sorted(_SQL_DIR.glob("*/*.sql"))
    }


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs, such as ``envelopes`` and ``signed_rows``, to a query."""
    return f"{(_SQL_DIR / 'feed_definitions.sql').read_text('utf-8')}SELECT * FROM (\n{query})"
