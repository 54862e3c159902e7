"""SQL expressions that serialize change events as JSON messages, message keys and console lines."""

from __future__ import annotations

from collections.abc import Sequence

from changefold.entity import Entity
from changefold.functions.columns import listed, quoted


def envelope_json(entity: Entity) -> str:
    """Serialize the ``before``, ``after`` and ``op`` columns as canonical JSON.

    The output is compact, in schema order and has explicit nulls, so equal events serialize to identical bytes.
    """

    def build_image(side: str) -> str:
        struct_args = listed(
            f"'{field.member}', {side}.{field.column}" for field in entity.fields
        )
        return f"CASE WHEN {side} IS NOT NULL THEN named_struct({struct_args}) END"

    envelope = f"named_struct('before', {build_image('before')}, 'after', {build_image('after')}, 'op', op)"
    return f"to_json({envelope}, map('ignoreNullFields', 'false'))"


def key_json(entity: Entity, image: str) -> str:
    """The message key of a row image, such as ``{"clientId":7}``; null for a table without a key."""
    struct_args = [
        f"'{field.member}', {image}.{field.column}"
        for field in entity.fields
        if field.column in entity.key
    ]
    return (
        f"to_json(named_struct({listed(struct_args)}))"
        if struct_args
        else "CAST(NULL AS STRING)"
    )


def format_labelled_row(label: str, columns: Sequence[str]) -> str:
    """Format a row as a single line, such as ``Payments> +I[5, 120, 1704067200000]``.

    Backslashes and line breaks are escaped so that a value cannot start a new line.
    """
    values = listed(f"coalesce(CAST({column} AS STRING), 'null')" for column in columns)
    escaped = rf"replace(replace(replace(concat_ws(', ', {values}), '\\', '\\\\'), '\n', '\\n'), '\r', '\\r')"
    return f"concat({quoted(f'{label}> ')}, row_kind, '[', {escaped}, ']')"
