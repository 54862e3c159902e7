"""Strict decoding of topic records into typed change envelopes.

An envelope is a JSON object with a string ``op`` and the row images ``before`` and ``after``, each of
which may be null or absent. Decoding is a narrow transformation, so it works for both batch and streaming.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import count

from pyspark.sql import DataFrame

from changefold.entity import Entity, Field
from changefold.functions.arrays import let
from changefold.functions.json_values import (
    is_present,
    parse_json_strict,
    cast_variant,
    try_decode_utf8,
)

IMAGE_COLUMNS = ("before", "after")

# JSON values that need neither unescaping nor a range check. Strings are captured with their opening
# quote to distinguish an empty string from null. The character class excludes U+FFFD, the replacement for
# invalid UTF-8, and lists the allowed ranges because Java matches a negated class much more slowly.
_FAST_PATH_VALUE_PATTERNS = {
    "string": r'("[ !#-\[\]-\x{D7FF}]*)"',
    "int": r"(0|-?[1-9][0-9]{0,8})",
    "bigint": r"(0|-?[1-9][0-9]{0,17})",
    "double": r"(-?[1-9][0-9]{0,14}(?:\.[0-9]{1,17})?|0(?:\.[0-9]{1,17})?)",
    "boolean": r"(true|false)",
}
# The value of an ignored member. Strings cannot contain a closing brace, so the next one ends the enclosing object.
_UNDECLARED_SCALAR = (
    r'(?>"(?:[ !#-\[\]-|~-\x{D7FF}]+|\\["\\/bfnrt])*+"'
    r"|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?|true|false|null)"
)
# The duplicate key check is quadratic in the member count, so larger objects fall back to the general parser.
_MAX_UNDECLARED_MEMBERS = 24
_SPACE = r"[ \t\n\r]*"
_SEPARATOR = r"\u0001"


def decode(records: DataFrame, entity: Entity) -> DataFrame:
    """Add ``reason``, ``op``, ``before`` and ``after`` to records with a binary ``msg_value``.

    ``reason`` is null for a valid envelope. Otherwise it is the first match among ``tombstone``,
    ``bad_json``, ``not_object``, ``bad_op`` and ``bad_image``, and the other added columns are null.

    Most producers write the declared members in schema order, alongside metadata such as ``source`` and
    ``ts_ms``. A single-regex fast path parses these records at a fraction of the cost of the general parser,
    which handles all the others.
    """
    passthrough_cols = [f"`{name}`" for name in records.columns]
    fallback_text = (
        f"CASE WHEN _cells[0] = '' THEN {try_decode_utf8('msg_value')} END AS _text"
    )
    parsed = (
        records.selectExpr("*", f"{_extract_fast_path_cells(entity)} AS _cells")
        .selectExpr(
            *passthrough_cols,
            f"{_envelope_from_cells(entity)} AS _plain",
            fallback_text,
        )
        .selectExpr(
            *passthrough_cols,
            f"coalesce(_plain, {_envelope_from_variant(entity, parse_json_strict('_text'))}) AS _parsed",
        )
    )
    return _unpack(parsed, passthrough_cols)


def decode_variants(records: DataFrame, entity: Entity, variant_col: str) -> DataFrame:
    """Like ``decode``, for values already parsed into ``variant_col``."""
    passthrough_cols = [f"`{name}`" for name in records.columns if name != variant_col]
    return _unpack(
        records.selectExpr(
            *passthrough_cols,
            f"{_envelope_from_variant(entity, variant_col)} AS _parsed",
        ),
        passthrough_cols,
    )


def _unpack(parsed: DataFrame, passthrough_cols: list[str]) -> DataFrame:
    field_exprs = [
        f"CASE WHEN _parsed.reason IS NULL THEN _parsed.{name} END"
        for name in ("op", *IMAGE_COLUMNS)
    ]
    # The generator blocks predicate pushdown, which would otherwise repeat the parsing for each filter.
    return parsed.selectExpr(
        *passthrough_cols,
        f"inline(array({_envelope_struct('_parsed.reason', *field_exprs)}))",
    )


def _extract_fast_path_cells(entity: Entity) -> str:
    """Build SQL extracting the op and both images' fields as an array of strings, all empty if the regex fails."""
    text = "CAST(msg_value AS STRING)"

    def build_extract_expr(whitespace: str) -> str:
        pattern = _build_fast_path_pattern(entity, whitespace)
        groups = enumerate(re.findall(r"\(\?<([a-z]+)", pattern), 1)
        *field_refs, op_ref = (
            f"${group_no}" for group_no, name in groups if name == "cell"
        )
        return rf"regexp_replace({text}, r'\A(?:{pattern}\z|(?s:.*))', '{_SEPARATOR.join([op_ref, *field_refs])}')"

    # Allowing whitespace between all tokens slows matching by half, so only do it if the prefix contains a space.
    prefix_has_space = "contains(CAST(substr(msg_value, 1, 24) AS STRING), ' ')"
    return f"split(IF({prefix_has_space}, {build_extract_expr(_SPACE)}, {build_extract_expr('')}), '{_SEPARATOR}')"


def _build_fast_path_pattern(entity: Entity, whitespace: str) -> str:
    """Build a regex for an envelope in schema order. Groups named ``cell...`` capture the fields and then the op."""
    group_ids = count()

    def member_pattern(name: str, value: str) -> str:
        return f'{whitespace}"{name}"{whitespace}:{whitespace}{value}{whitespace}'

    def capture(pattern: str) -> str:
        return pattern.replace("(", f"(?<cell{next(group_ids)}>", 1)

    def value_pattern(field: Field) -> str:
        return (
            capture(_FAST_PATH_VALUE_PATTERNS[field.type])
            if field.required
            else f"(?:null|{capture(_FAST_PATH_VALUE_PATTERNS[field.type])})"
        )

    def image_pattern() -> str:
        declared = ",".join(
            member_pattern(field.member, value_pattern(field))
            for field in entity.fields
        )
        undeclared = _undeclared_member_pattern(
            [field.member for field in entity.fields], whitespace, group_ids, flat=True
        )
        return rf"(?:null|\{{{declared}{_repeat_pattern(f',{undeclared}')}\}})"

    def metadata_pattern() -> str:
        return _undeclared_member_pattern(
            [*IMAGE_COLUMNS, "op"], whitespace, group_ids, flat=False
        )

    images = ",".join(
        member_pattern(image_col, image_pattern()) for image_col in IMAGE_COLUMNS
    )
    op = member_pattern("op", capture('"([a-z])"'))
    leading = _repeat_pattern(f"{metadata_pattern()},")
    middle = _repeat_pattern(f"{metadata_pattern()},")
    trailing = _repeat_pattern(f",{metadata_pattern()}")
    return rf"{whitespace}\{{{leading}{images},{middle}{op}{trailing}\}}{_SPACE}"


def _undeclared_member_pattern(
    declared: Iterable[str], whitespace: str, group_ids: Iterator[int], *, flat: bool
) -> str:
    """Build a regex for an undeclared member whose key is not duplicated later.

    If ``flat`` is set, the value must be a scalar. Otherwise it may also be a flat object.
    """
    group_name = f"name{next(group_ids)}"
    undeclared = f'(?!(?:{"|".join(declared)})")'
    up_to_comma, end = (
        (r"[\--|\t-+~-\x{D7FF}]*", r"\}") if flat else (r"[\--\x{D7FF}\t-+]*", r"\z")
    )
    no_duplicate_key = (
        rf'(?={up_to_comma}(?:,(?!{whitespace}"\k<{group_name}>"){up_to_comma})*+{end})'
    )
    value = _UNDECLARED_SCALAR
    if not flat:
        nested_member = (
            _undeclared_member_pattern([], whitespace, group_ids, flat=True)
            + rf"(?:,(?!{whitespace}\}})|(?=\}}))"
        )
        value = rf"(?:{value}|\{{{_repeat_pattern(nested_member)}{whitespace}\}})"
    return f'{whitespace}"{undeclared}(?<{group_name}>\\w+)"{whitespace}:{whitespace}{value}{whitespace}{no_duplicate_key}'


def _repeat_pattern(pattern: str) -> str:
    return f"(?:{pattern}){{0,{_MAX_UNDECLARED_MEMBERS}}}+"


def _envelope_from_cells(entity: Entity) -> str:
    """Build SQL converting ``_cells`` to a typed envelope, or null if the cells are empty."""

    def value_expr(field: Field, cell: str) -> str:
        typed = (
            f"substr({cell}, 2)"
            if field.type == "string"
            else f"CAST({cell} AS {field.type})"
        )
        return typed if field.required else f"IF({cell} = '', NULL, {typed})"

    def image_expr(first_cell: int) -> str:
        cells = {
            field: f"_cells[{index}]"
            for index, field in enumerate(entity.fields, first_cell)
        }
        has_image = next(
            f"{cell} != ''" for field, cell in cells.items() if field.required
        )
        fields = ", ".join(
            f"'{field.column}', {value_expr(field, cell)}"
            for field, cell in cells.items()
        )
        return f"IF({has_image}, named_struct({fields}), NULL)"

    envelope = _envelope_struct(
        "CAST(NULL AS STRING)",
        "_cells[0]",
        image_expr(1),
        image_expr(1 + len(entity.fields)),
    )
    return f"IF(_cells[0] != '', {envelope}, NULL)"


def _envelope_from_variant(entity: Entity, variant_expr: str) -> str:
    """Build SQL converting a variant to a typed envelope, with ``reason`` set if it is invalid."""

    def image_expr(image_col: str) -> str:
        fields = ", ".join(
            f"'{field.column}', {cast_variant(f'_members.{image_col}.{field.member}', field.type)}"
            for field in entity.fields
        )
        return f"CASE WHEN _members.{image_col} IS NOT NULL THEN named_struct({fields}) END"

    def is_invalid_image(image_col: str) -> str:
        invalid_field_checks = [
            f"_images.{image_col}.{field.column} IS NULL"
            + (
                ""
                if field.required
                else f" AND {is_present(f'_members.{image_col}.{field.member}')}"
            )
            for field in entity.fields
        ]
        has_value = f"try_variant_get(_document, '$.{image_col}', 'string') IS NOT NULL"
        return f"IF(_members.{image_col} IS NULL, {has_value}, {' OR '.join(invalid_field_checks)})"

    members = ", ".join(f"{field.member}: variant" for field in entity.fields)
    schema = f"struct<op: variant, before: struct<{members}>, after: struct<{members}>>"
    reason = f"""
        CASE WHEN msg_value IS NULL THEN 'tombstone'
             WHEN _document IS NULL THEN 'bad_json'
             WHEN _members IS NULL THEN 'not_object'
             WHEN schema_of_variant(_members.op) IS DISTINCT FROM 'STRING' THEN 'bad_op'
             WHEN {is_invalid_image("before")} OR {is_invalid_image("after")} THEN 'bad_image' END"""
    body = _envelope_struct(
        reason, "CAST(_members.op AS STRING)", "_images.before", "_images.after"
    )
    body = let(
        "_images",
        f"named_struct('before', {image_expr('before')}, 'after', {image_expr('after')})",
        body,
    )
    body = let("_members", f"TRY_CAST(_document AS {schema})", body)
    return let("_document", variant_expr, body)


def _envelope_struct(reason: str, op: str, before: str, after: str) -> str:
    return f"named_struct('reason', {reason}, 'op', {op}, 'before', {before}, 'after', {after})"
