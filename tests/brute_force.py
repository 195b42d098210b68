"""Naive Python reference implementations of rules that SQL cannot express exactly."""

import json
import re

import numpy as np
import regex

from reelindex.model import DOCUMENT_FIELDS, PEOPLE_FIELDS


class Number(str):
    """A JSON number, preserved as its original text."""


def parse_object(body: str | None) -> dict | None:
    def reject_duplicate_keys(pairs):
        if len(dict(pairs)) != len(pairs):
            raise ValueError("repeated key")
        return dict(pairs)

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(
            body or "",
            object_pairs_hook=reject_duplicate_keys,
            parse_int=Number,
            parse_float=Number,
            parse_constant=reject_constant,
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _as_list(value) -> list:
    return [
        item
        for item in (value if isinstance(value, list) else [value])
        if item is not None
    ]


def undeclared(fields: dict) -> list[tuple[str, object]]:
    unknown_fields = [
        (key, value) for key, value in fields.items() if key not in DOCUMENT_FIELDS
    ]
    for people_field in PEOPLE_FIELDS:
        for person in _as_list(fields.get(people_field)):
            if isinstance(person, dict):
                extra_keys = set(person) - {"id", "full_name"}
                unknown_fields += [
                    (f"{people_field}.{key}", person[key]) for key in extra_keys
                ]
    return unknown_fields


def _as_string(value) -> str | None:
    if isinstance(value, (list, dict)):
        raise TypeError(value)
    if isinstance(value, bool):
        return json.dumps(value)
    return None if value is None else str(value)


def _normalize_person(value) -> dict:
    if not isinstance(value, dict):
        raise TypeError(value)
    return {
        "id": _as_string(value.get("id")),
        "full_name": _as_string(value.get("full_name")),
    }


def _coerce(field: str, value):
    if value is None or field in ("id", "title", "description"):
        return _as_string(value)
    if field != "rating":
        return [
            (_normalize_person if field in PEOPLE_FIELDS else _as_string)(item)
            for item in _as_list(value)
        ]
    is_number = re.fullmatch(r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?", value, re.ASCII)
    if not is_number or abs(float(value)) > float(np.finfo(np.float32).max):
        raise TypeError(value)
    return float(value)


def conform(fields: dict) -> tuple[dict, list[str]]:
    document, invalid_fields = {}, []
    for field in DOCUMENT_FIELDS:
        try:
            document[field] = _coerce(field, fields.get(field))
        except TypeError:
            document[field] = None
            invalid_fields.append(field)
    return document, sorted(invalid_fields)


def group_valid_messages_by_id(messages: list[dict]) -> dict[str, list[dict]]:
    """Group valid messages by document id, oldest first, each with its conformed ``document``."""
    by_id = {}
    for message in sorted(
        messages, key=lambda m: (str(m["sent_at"] or ""), m["message_id"])
    ):
        fields = parse_object(message["body"])
        if fields is not None and not undeclared(fields):
            document, invalid_fields = conform(fields)
            if document["id"] and not invalid_fields:
                by_id.setdefault(document["id"], []).append(
                    {**message, "document": document}
                )
    return by_id


def is_one_edit_apart(left: str, right: str) -> bool:
    while left and right and left[0] == right[0]:
        left, right = left[1:], right[1:]
    transposed = left[1:2] + left[:1] + left[2:]
    return left != right and (
        left[1:] in (right, right[1:]) or right[1:] == left or transposed == right
    )


_WORD_BREAK_CLASSES = (
    "CR LF Newline Extend ZWJ Regional_Indicator Format Katakana Hebrew_Letter ALetter "
    "Single_Quote Double_Quote MidNumLet MidLetter MidNum Numeric ExtendNumLet WSegSpace Other"
).split()


def _is_break_prohibited(left: list[str], right: list[str]) -> bool:
    """Apply rules WB5 to WB16 to the word break classes around a position, listed nearest first."""
    (a, before), (b, after) = (left + [None])[:2], (right + [None])[:2]
    letters = {"ALetter", "Hebrew_Letter"}
    quotes = {"MidNumLet", "Single_Quote"}
    infix_rules = [
        (letters, quotes | {"MidLetter"}),
        ({"Hebrew_Letter"}, {"Double_Quote"}),
        ({"Numeric"}, quotes | {"MidNum"}),
    ]
    indicator_count = next(
        (n for n, wb_class in enumerate(left) if wb_class != "Regional_Indicator"),
        len(left),
    )
    return (
        {a, b} <= letters | {"Numeric", "ExtendNumLet"}
        or {a, b} <= {"Katakana", "ExtendNumLet"}
        or any({a, after} <= outer and b in middle for outer, middle in infix_rules)
        or any({before, b} <= outer and a in middle for outer, middle in infix_rules)
        or (a, b) == ("Hebrew_Letter", "Single_Quote")
        or (b == "Regional_Indicator" and indicator_count % 2 == 1)
    )


def split_on_word_boundaries(text: str) -> list[str]:
    """Split text by applying the word boundary rules of Unicode Standard Annex 29 at each position."""
    classes = [
        next(c for c in _WORD_BREAK_CLASSES if regex.match(rf"\p{{WB={c}}}", char))
        for char in text
    ]
    ignored = {"Extend", "Format", "ZWJ"}
    segments = [text[:1]]
    for index in range(1, len(text)):
        pair = (classes[index - 1], classes[index])
        if set(pair) & {"CR", "LF", "Newline"}:
            no_break = pair == ("CR", "LF")
        else:
            no_break = (
                (
                    pair[0] == "ZWJ"
                    and regex.match(r"\p{Extended_Pictographic}", text[index])
                )
                or pair == ("WSegSpace", "WSegSpace")
                or pair[1] in ignored
                or _is_break_prohibited(
                    [
                        wb_class
                        for wb_class in classes[index - 1 :: -1]
                        if wb_class not in ignored
                    ]
                    or ["Other"],
                    [
                        wb_class
                        for wb_class in classes[index:]
                        if wb_class not in ignored
                    ],
                )
            )
        segments[-1:] = (
            [segments[-1] + text[index]] if no_break else [segments[-1], text[index]]
        )
    return segments
