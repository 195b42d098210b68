"""Validate raw JSON documents against the declared schema and coerce them to its types.

Messages have ``message_id``, ``sent_at`` and the JSON text ``body``. Bodies are never shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelindex.functions import literals
from reelindex.functions.arrays import labels_where
from reelindex.functions.documents import is_finite
from reelindex.functions.strict_json import json_type, quote_numbers, is_json_number
from reelindex.model import (
    DOCUMENT_FIELDS,
    DOCUMENT_TYPES,
    PEOPLE_FIELDS,
    PEOPLE_TYPE,
    PERSON_FIELDS,
)
from reelindex.operators.frames import with_computed_columns
from reelindex.operators.parsing import with_parsed_json

# Last-write-wins ordering. A null timestamp sorts first, and the message id breaks ties.
MESSAGE_ORDER = "struct(sent_at, message_id)"

_JSON_OBJECT_TYPE = "map<string,variant>"


def _elements(field: str) -> str:
    """Return SQL for an array field's non-null elements, wrapping a single value in an array."""
    value = f"fields['{field}']"
    as_array = f"coalesce(try_cast({value} AS array<variant>), array({value}))"
    non_null = f"filter({as_array}, element -> NOT is_variant_null(element))"
    if field in PEOPLE_FIELDS:
        non_null = f"transform({non_null}, element -> try_cast(element AS {_JSON_OBJECT_TYPE}))"
    return f"if({value} IS NULL OR is_variant_null({value}), NULL, {non_null})"


def _parse_messages(
    messages: DataFrame, body: str, array_fields: tuple[str, ...]
) -> DataFrame:
    """Add ``fields`` (null for a malformed body) and ``NAME_elements`` for each array field."""
    parsed = with_parsed_json(messages, "fields", body, _JSON_OBJECT_TYPE)
    return parsed.selectExpr(
        "*", *(f"{_elements(f)} AS {f}_elements" for f in array_fields)
    )


def _undeclared_entries_expr() -> str:
    """Return SQL for a ``(path, value)`` array of undeclared top-level and person keys."""

    def undeclared(fields: str, declared: tuple[str, ...], prefix: str) -> str:
        predicate = f"(key, value) -> key NOT IN ({literals.string_list(declared)})"
        entry = f"named_struct('path', '{prefix}' || entry.key, 'value', entry.value)"
        entries = f"transform(map_entries(map_filter({fields}, {predicate})), entry -> {entry})"
        return f"coalesce({entries}, array())"

    person_entries = (
        f"flatten(transform(coalesce({field}_elements, array()),"
        f" person -> {undeclared('person', PERSON_FIELDS, f'{field}.')}))"
        for field in PEOPLE_FIELDS
    )
    return f"concat({undeclared('fields', DOCUMENT_FIELDS, '')}, {', '.join(person_entries)})"


def _unknown_fields_expr() -> str:
    return f"sort_array(array_distinct({_undeclared_entries_expr()}.path))"


_VERDICT_EXPR = """CASE WHEN fields IS NULL THEN 'malformed'
    WHEN size(unknown_fields) > 0 THEN 'undeclared' ELSE 'accepted' END"""


def _is_text_expr(value: str) -> str:
    """Return a SQL check for text. Numbers are already quoted, so only arrays and objects fail."""
    return (
        f"coalesce(schema_of_variant({value}) IN ('STRING', 'BOOLEAN', 'VOID'), true)"
    )


def _coercion_exprs(field: str) -> tuple[str, str]:
    """Return SQL to check that a field is coercible to its declared type, and SQL to coerce it."""
    value = f"fields['{field}']"
    elements = f"{field}_elements"
    text = f"cast({value} AS string)"
    is_valid_float = (
        f"{is_json_number(text)} AND {is_finite(f'try_cast({text} AS float)')}"
    )
    person_exprs = {name: f"person['{name}']" for name in PERSON_FIELDS}
    is_person = " AND ".join(
        ["person IS NOT NULL", *map(_is_text_expr, person_exprs.values())]
    )
    person = ", ".join(
        f"'{name}', cast({expr} AS string)" for name, expr in person_exprs.items()
    )
    return {
        "string": (_is_text_expr(value), text),
        "double": (is_valid_float, f"try_cast({text} AS double)"),
        "array<string>": (
            f"forall({elements}, element -> {_is_text_expr('element')})",
            f"transform({elements}, element -> cast(element AS string))",
        ),
        PEOPLE_TYPE: (
            f"forall({elements}, person -> {is_person})",
            f"transform({elements}, person -> named_struct({person}))",
        ),
    }[DOCUMENT_TYPES[field]]


def validate(messages: DataFrame) -> DataFrame:
    """Add ``verdict`` (malformed, undeclared or accepted) and the sorted ``unknown_fields``."""
    parsed = _parse_messages(messages, "body", PEOPLE_FIELDS)
    validated = with_computed_columns(parsed, unknown_fields=_unknown_fields_expr())
    return validated.selectExpr(
        *messages.columns, f"{_VERDICT_EXPR} AS verdict", "unknown_fields"
    )


def conform(messages: DataFrame) -> DataFrame:
    """Add the `validate` columns, the coerced document fields and the sorted ``bad_fields``.

    A field that cannot be coerced is null. The rating must fit the index's 32-bit float, but is
    returned as a double to preserve precision in stored documents.
    """
    array_fields = tuple(
        name for name, dtype in DOCUMENT_TYPES.items() if dtype.startswith("array")
    )
    coercions = {field: _coercion_exprs(field) for field in DOCUMENT_FIELDS}
    validated = with_computed_columns(
        _parse_messages(messages, quote_numbers("body"), array_fields),
        unknown_fields=_unknown_fields_expr(),
        bad_fields=labels_where(
            {f: f"NOT ({coercions[f][0]})" for f in sorted(coercions)}
        ),
    )
    values = (
        f"if(array_contains(bad_fields, '{field}'), NULL, {value}) AS {field}"
        for field, (_, value) in coercions.items()
    )
    return validated.selectExpr(
        *messages.columns,
        f"{_VERDICT_EXPR} AS verdict",
        "unknown_fields",
        *values,
        "bad_fields",
    )


def with_rejection_reason(messages: DataFrame) -> DataFrame:
    """Apply `conform` and add a ``reason`` for each message that cannot be loaded.

    Only rejected messages keep their body, which halves the intermediate storage.
    """
    reason = """CASE WHEN verdict != 'accepted' THEN verdict
        WHEN size(bad_fields) > 0 THEN 'bad_type'
        WHEN id IS NULL OR id = '' THEN 'no_id' END"""
    validated = conform(messages).selectExpr(
        "* EXCEPT (verdict)", f"{reason} AS reason"
    )
    return validated.withColumn("body", F.expr("if(reason IS NULL, NULL, body)"))


def get_valid_documents(validated: DataFrame) -> DataFrame:
    """Return the documents that passed validation, with ``message_id`` and ``sent_at``."""
    return validated.filter("reason IS NULL").selectExpr(
        *DOCUMENT_FIELDS, "message_id", "sent_at"
    )


def get_rejected_messages(validated: DataFrame) -> DataFrame:
    """Return the messages that failed validation, with their raw body and error details."""
    return validated.filter("reason IS NOT NULL").selectExpr(
        "message_id", "sent_at", "body", "reason", "unknown_fields", "bad_fields"
    )


def get_latest_per_document(versions: DataFrame, count: str = "count(*)") -> DataFrame:
    """Return each id's latest row by `MESSAGE_ORDER`, with the ``count`` aggregate as ``accepted``.

    Uses an aggregate instead of a window so that hot keys are reduced before the shuffle.
    """
    columns = ", ".join(column for column in versions.columns if column != "accepted")
    latest = versions.groupBy("id").agg(
        F.expr(f"max_by(struct({columns}), {MESSAGE_ORDER}) AS latest"),
        F.expr(f"{count} AS accepted"),
    )
    return latest.selectExpr("latest.*", "accepted")


def profile_undeclared_fields(messages: DataFrame) -> DataFrame:
    """Return message counts, first and last send times, and JSON types per undeclared path."""
    typed_entry = (
        f"named_struct('path', entry.path, 'type', {json_type('entry.value')})"
    )
    undeclared = with_computed_columns(
        _parse_messages(messages, "body", PEOPLE_FIELDS),
        found=f"sort_array(transform({_undeclared_entries_expr()}, entry -> {typed_entry}))",
    )
    # A path repeats for each person that has it, so count the message only on its first entry.
    occurrences = undeclared.selectExpr(
        "sent_at",
        """inline(transform(found, (entry, i) -> named_struct(
            'path', entry.path,
            'type', entry.type,
            'is_first', NOT entry.path <=> get(found, i - 1).path,
            'is_alone', found[0].path = element_at(found, -1).path)))""",
    )
    return occurrences.groupBy("path").agg(
        F.expr("count_if(is_first) AS messages"),
        F.expr("count_if(is_first AND is_alone) AS sole_cause"),
        F.expr("min(sent_at) AS first_sent"),
        F.expr("max(sent_at) AS last_sent"),
        F.expr("sort_array(collect_set(type)) AS json_types"),
    )
