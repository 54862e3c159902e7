"""SQL expression helpers shared by operators and jobs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

MILLIS_PER_HOUR = 3_600_000
MILLIS_PER_DAY = 24 * MILLIS_PER_HOUR


def listed(expressions: Iterable[str]) -> str:
    """Join the expressions into a comma-separated list."""
    return ", ".join(expressions)


def any_of(conditions: Sequence[str]) -> str:
    """Combine the conditions with OR, using a balanced tree so that long lists do not overflow the planner's stack."""
    if len(conditions) < 2:
        return f"({conditions[0]})" if conditions else "false"
    mid = len(conditions) // 2
    return f"({any_of(conditions[:mid])} OR {any_of(conditions[mid:])})"


def quoted(text: str) -> str:
    """Escape and quote the text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def identifier(name: str) -> str:
    """Escape and quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def unique_name(name: str, existing_names: Iterable[str]) -> str:
    """Prefix ``name`` with underscores until it differs from all of the lowercased ``existing_names``."""
    lowercase_names = {existing.lower() for existing in existing_names}
    while name in lowercase_names:
        name = f"_{name}"
    return name


def floor_div(value: str, divisor: int) -> str:
    """Build a floor division expression that is exact for every BIGINT."""
    return f"({value} DIV {divisor} - IF({value} % {divisor} < 0, 1, 0))"


def utc_day(timestamp: str) -> str:
    """Build an expression for the UTC date of a timestamp, regardless of the session time zone."""
    return f"date_from_unix_date(CAST({floor_div(f'unix_millis({timestamp})', MILLIS_PER_DAY)} AS INT))"


def utc_midnight(day: date) -> str:
    """Build a timestamp literal for midnight UTC on ``day``. Filters using it are pushed down to the Parquet scan."""
    return f"TIMESTAMP_LTZ '{day} 00:00:00Z'"


LOG_DATE = f"{utc_day('logged_at')} AS log_date"
