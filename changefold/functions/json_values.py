"""SQL expressions for strict JSON parsing.

``from_json`` accepts single quotes, duplicate keys and numbers in place of strings. ``try_parse_json``
ignores trailing content, loses precision on some numbers, and rejects very deep nesting, very long
numbers and very long keys. These builders work around those limitations. Their expressions never
fail a task: invalid input returns null.
"""

from __future__ import annotations

from changefold.functions.arrays import let, prefix_sums

# Losslessly tokenizes any text into JSON strings (keys include their colon), numeric tokens, brackets
# and the text between them.
_TOKEN = (
    r'(?s)"(?:[^"\\]++|\\.)*+"?(?:[ \t\n\r]*+:)?|-?[0-9][0-9.eE+-]*+|[^"0-9\[\]{}-]++|.'
)
_NUMBER = r"\A-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?\z"
_NAME = r'\A"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"\s*+:\z'
_EXPONENT = r"[eE](?<=[0-9].)[-+]?[0-9]++\s*+[,\]}]"
# These are all well within the parser's limits. Input shorter than _MAX_SAFE_PARSE_BYTES cannot hit a parser limit.
_MAX_SAFE_PARSE_BYTES = 900
_MAX_NESTING_DEPTH = 200
_MAX_NUMBER_LENGTH = 500
_MAX_NAME_LENGTH = 20_000


def try_decode_utf8(binary: str) -> str:
    """Decode the bytes as UTF-8, returning null if they are invalid."""
    return f"try_validate_utf8(CAST({binary} AS STRING))"


def parse_json_strict(text: str) -> str:
    """The text as a variant, or null unless it is exactly one JSON value without repeated names.

    The text is parsed as the first element of an array whose second is the text's own hash. Anything
    trailing the value either breaks the array or displaces the hash.
    """
    # The parser stores a number as an inexact double if it has an exponent or 38 digits, which for a BIGINT
    # requires 20 zeros after the decimal point.
    is_inexact = f"{text} RLIKE r'{_EXPONENT}' OR contains({text}, '.{'0' * 20}')"
    is_oversized = rf"""
        octet_length({text}) > {_MAX_SAFE_PARSE_BYTES} AND (
            octet_length({text}) > {_MAX_NAME_LENGTH} OR {text} RLIKE '[0-9]{{{_MAX_NUMBER_LENGTH // 3}}}'
            OR regexp_count({text}, r'[\[{{]') > {_MAX_NESTING_DEPTH})"""
    sentinel = f"',' || xxhash64({text})"
    tokens = f"transform(regexp_extract_all({text}, r'{_TOKEN}', 0), _token -> {_normalize_token('_token')})"
    elements = f"IF({is_inexact} OR {is_oversized}, {_flatten_deep_values(tokens, sentinel)}, {text} || {sentinel})"
    parsed_array = f"try_parse_json(concat('[', {elements}, ']'))"
    sentinel_matches = f"try_variant_get(_framed, '$[1]', 'bigint') = xxhash64({text})"
    return let(
        "_framed",
        parsed_array,
        f"IF({sentinel_matches}, try_variant_get(_framed, '$[0]'), NULL)",
    )


def json_type(variant: str) -> str:
    """Return the JSON type of a variant: object, array, string, number, boolean or null."""
    return f"""
        map('OBJ', 'object', 'ARR', 'array', 'STR', 'string', 'BOO', 'boolean', 'VOI', 'null',
            'BIG', 'number', 'DEC', 'number', 'DOU', 'number')[left(schema_of_variant({variant}), 3)]"""


def is_present(variant: str) -> str:
    """Check whether a field exists and is not JSON null."""
    return f"({variant} IS NOT NULL AND NOT is_variant_null({variant}))"


def cast_variant(variant: str, sql_type: str) -> str:
    """Cast a variant from ``parse_json_strict`` to ``sql_type``, returning null if it is incompatible.

    Integer types accept whole numbers and digit strings within the type's range. Other types accept
    only the matching JSON type.
    """
    if sql_type in ("int", "bigint"):
        return rf"TRY_CAST(regexp_extract(CAST({variant} AS STRING), r'\A-?[0-9]+\z', 0) AS {sql_type})"
    if sql_type == "double":
        return f"IF({json_type(variant)} = 'number', CAST({variant} AS DOUBLE), NULL)"
    return f"IF(schema_of_variant({variant}) = '{sql_type.upper()}', CAST({variant} AS {sql_type}), NULL)"


def _normalize_token(token: str) -> str:
    """Rewrite a token into an equivalent form that the parser accepts.

    A whole number such as ``7e2`` is expanded to plain digits; it is whole if rounding drops no significant digit.
    Any other oversized number becomes the nearest double, and an oversized key is replaced by its SHA-256 digest.
    """
    significant_digits = f"btrim(regexp_replace({token}, '[eE].*|[-.]', ''), '0')"
    rounded = f"CAST(TRY_CAST({token} AS DECIMAL(38, 0)) AS STRING)"
    as_double = f"CAST({token} AS DOUBLE)"
    normalized_number = f"""
        CASE WHEN {significant_digits} = '' THEN '0'
             WHEN abs({as_double}) >= 1D AND btrim({rounded}, '-0') = {significant_digits} THEN {rounded}
             WHEN length({token}) <= {_MAX_NUMBER_LENGTH} THEN {token}
             ELSE replace(format_string('%.17e', {as_double}), 'Infinity', '1e999') END"""
    digest = f"""IF(length(_name) > {_MAX_NAME_LENGTH}, concat('"', sha2(_name, 256), '":'), {token})"""
    normalized_key = let(
        "_name", f"get_json_object('[' || btrim({token}, ':') || ']', '$[0]')", digest
    )
    return f"""
        CASE WHEN {token} RLIKE r'{_NUMBER}' THEN {normalized_number}
             WHEN octet_length({token}) > {_MAX_NAME_LENGTH} AND {token} RLIKE r'{_NAME}' THEN {normalized_key}
             ELSE {token} END"""


def _flatten_deep_values(tokens: str, sentinel: str) -> str:
    """Join the tokens and append ``sentinel``, moving values that are nested too deeply to after the sentinel.

    Each moved value leaves an empty array as a placeholder, so the parser still validates the whole input.
    """
    depth_deltas = "transform(_tokens, _token -> INT(_token IN ('[', '{')) - INT(_token IN (']', '}')))"

    def build_part(level: str, text: str, position: str = "_at") -> str:
        return f"named_struct('level', {level}, 'place', {position}, 'text', {text})"

    placeholder = build_part("_level - 1", "'[]'")
    moved_start = build_part("_level", "',' || _token")
    opens_level = (
        f"_level > 0 AND _steps[_at] = 1 AND _depths[_at] % {_MAX_NESTING_DEPTH} = 0"
    )
    level = (
        f"greatest(_depths[_at] - least(_steps[_at], 0), 0) DIV {_MAX_NESTING_DEPTH}"
    )
    unchanged = build_part("_level", "_token")
    parts = let(
        "_level",
        level,
        f"IF({opens_level}, array({placeholder}, {moved_start}), array({unchanged}))",
    )
    trailer = f"array({build_part('0L', sentinel, 'size(_tokens)')})"
    text = f"array_join(sort_array(flatten(transform(_tokens, (_token, _at) -> {parts})) || {trailer}).text, '')"
    return let(
        "_tokens",
        tokens,
        let("_steps", depth_deltas, let("_depths", prefix_sums("_steps"), text)),
    )
