"""JSON parsing, and the single source of truth for whether a string is well-formed JSON.

The JVM parser handles nearly all input, but rejects duplicate keys and valid JSON with very long
numbers, keys or strings, or very deep nesting. Only rejected input falls back to a Python parser
without these limits.
"""

import json
import re
import sys

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import VariantType
from pyspark.sql.variant_utils import VariantBuilder

from reelindex.functions.strict_json import (
    try_parse_strict_json,
    replace_lone_surrogates,
)
from reelindex.operators.frames import with_computed_columns

# No job reads values nested deeper than this, so they only need to be validated.
_MAX_PARSE_DEPTH = 32
# Spark's size limit for one variant, which exceeds a search service's request size limit.
_MAX_VARIANT_BYTES = 128 * 1024 * 1024
_STRINGS_AND_BRACKETS = re.compile(r'("(?:[^"\\]++|\\.)*+"?|[][{}])', re.DOTALL)


class _LargeVariantBuilder(VariantBuilder):
    """Writes four-byte offsets. PySpark's builder uses at most three, limiting values to 16 MB."""

    def _get_integer_size(self, value: int) -> int:
        return 4


def _require_unique_keys(pairs: list[tuple]) -> dict:
    if len(fields := dict(pairs)) < len(pairs):
        raise ValueError("repeated key")
    return fields


def _parse_number(text: str) -> int | float:
    """Parse a number to fit a variant. Reject NaN and Infinity, which Python's parser allows."""
    if not text[-1].isdigit():
        raise ValueError(f"{text} is no JSON number")
    is_short_integer = len(text) <= 18 and text.lstrip("-").isdigit()
    max_float = sys.float_info.max
    return (
        int(text) if is_short_integer else max(-max_float, min(float(text), max_float))
    )


def _parse_without_limits(text: str, decoder: json.JSONDecoder) -> dict | None:
    """Parse text into variant value and metadata. Overly deep values are validated, then emptied."""
    tokens, bracket_stack = [], []
    try:
        for token in _STRINGS_AND_BRACKETS.split(text):
            tokens.append(token)
            if token in ("[", "{"):
                bracket_stack.append(len(tokens) - 1)
            elif token in ("]", "}") and bracket_stack:
                start = bracket_stack.pop()
                if len(bracket_stack) >= _MAX_PARSE_DEPTH:
                    decoder.decode("".join(tokens[start:]))
                    tokens[start:] = ["[]"]
        if bracket_stack:
            return None
        normalised_json = json.dumps(decoder.decode("".join(tokens)))
        value, metadata = _LargeVariantBuilder(_MAX_VARIANT_BYTES).build(
            normalised_json
        )
    except ValueError:
        return None
    return {"value": value, "metadata": metadata}


def with_parsed_json(
    df: DataFrame,
    output_col: str,
    text: str,
    data_type: str,
    repeated_keys: bool = False,
) -> DataFrame:
    """Parse ``text`` into ``output_col``, or null unless it is one JSON value of ``data_type``.

    Duplicate object keys also give null, unless ``repeated_keys`` is set to keep the last value.
    """

    @F.arrow_udf(VariantType())
    def parse_json_fallback(texts: pa.Array) -> pa.Array:
        hooks = dict.fromkeys(
            ("parse_int", "parse_float", "parse_constant"), _parse_number
        )
        pairs_hook = dict if repeated_keys else _require_unique_keys
        decoder = json.JSONDecoder(object_pairs_hook=pairs_hook, **hooks)
        parsed = [
            _parse_without_limits(t, decoder) if t else None for t in texts.to_pylist()
        ]
        return pa.array(parsed, to_arrow_type(VariantType()))

    rejected_text = F.expr(f"if(_first IS NULL, {replace_lone_surrogates(text)}, NULL)")
    jvm_parsed = with_computed_columns(df, _first=try_parse_strict_json(text))
    with_fallback = jvm_parsed.withColumn("_second", parse_json_fallback(rejected_text))
    cast_expr = f"try_variant_get(coalesce(_first, _second), '$', '{data_type}')"
    return with_computed_columns(with_fallback, **{output_col: cast_expr}).drop(
        "_first", "_second"
    )
