"""Strict JSON parsing using Spark's variant type.

``from_json`` is too permissive for validation: it ignores unknown and duplicate keys and coerces
values of any type to strings. ``try_parse_json`` preserves types and rejects duplicate keys; the
expressions here cover its remaining gaps.
"""

import uuid

from reelindex.functions import literals
from reelindex.functions.arrays import let

# JSON number and string grammar from RFC 8259.
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'

# Appended to the input before parsing. It is random so that no input can spoof it.
_END_SENTINEL = uuid.uuid4().hex


def replace_lone_surrogates(text: str) -> str:
    """Replace escaped unpaired surrogates, which UTF-8 cannot encode, with U+FFFD.

    Otherwise, two keys that differ only in such surrogates pass Spark's parser and fail the job later.
    """
    surrogate = r"\\u[dD][89a-fA-F]\p{XDigit}{2}"
    surrogate_pair = r"\\u[dD][89abAB]\p{XDigit}{2}\\u[dD][c-fC-F]\p{XDigit}{2}"
    pattern = literals.string(
        rf"\G((?:[^\\]++|{surrogate_pair}|(?!{surrogate})\\.)*+){surrogate}"
    )
    replacement = literals.string("$1\N{REPLACEMENT CHARACTER}")
    may_have_surrogates = " OR ".join(
        f"contains(json, {literals.string(s)})" for s in (r"\ud", r"\uD")
    )
    return let(
        "json",
        text,
        f"if({may_have_surrogates}, regexp_replace(json, {pattern}, {replacement}), json)",
    )


def try_parse_strict_json(text: str) -> str:
    """Parse text as a variant, returning null unless the JVM parser reads exactly one JSON value.

    Spark's parser stops after the first value and ignores trailing content. The text is therefore
    parsed as the first element of an array whose second element must be the end sentinel.
    """
    sanitized = replace_lone_surrogates(text)
    parsed = f"""try_parse_json(concat('[', {sanitized}, ',"{_END_SENTINEL}"]'))"""
    is_single_value = f"try_variant_get(parsed, '$[1]', 'string') = '{_END_SENTINEL}'"
    return let(
        "parsed",
        parsed,
        f"if({is_single_value}, try_variant_get(parsed, '$[0]'), NULL)",
    )


def quote_numbers(text: str) -> str:
    """Quote each number in JSON text so that ``1.50`` is not parsed as ``1.5``.

    Invalid JSON stays invalid: a number in key position is left unquoted.
    """
    pattern = rf'\G((?:[^"0-9-]++|{_STRING_PATTERN})*+)({_NUMBER_PATTERN})(?!\s*:)'
    replacement = literals.string('$1"$2"')
    return f"regexp_replace({text}, {literals.string(pattern)}, {replacement})"


def is_json_number(text: str) -> str:
    """Check whether a string is exactly one JSON number."""
    pattern = literals.string(rf"\A{_NUMBER_PATTERN}\z")
    return f"({text} RLIKE {pattern})"


def json_type(value: str) -> str:
    """Return the JSON type name of a variant."""
    return f"""CASE substring_index(schema_of_variant({value}), '<', 1)
        WHEN 'VOID' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'STRING' THEN 'string'
        WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END"""


def string_or_null(value: str) -> str:
    """Return a variant's string value, or null if it holds anything else."""
    return f"if(schema_of_variant({value}) = 'STRING', cast({value} AS string), NULL)"


def integer_or_null(value: str) -> str:
    """Return a variant's 32-bit integer value, or null if it holds anything else."""
    return f"if(schema_of_variant({value}) = 'BIGINT', try_cast({value} AS int), NULL)"
