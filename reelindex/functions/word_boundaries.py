"""Word segmentation using the default boundary rules of Unicode Standard Annex 29.

Java's regular expressions lack the Word_Break property and lag behind Unicode, so the character
classes are expanded into code point ranges taken from the ``regex`` package.
"""

import sys
from functools import cache

import regex

from reelindex.functions import literals

MAX_TOKEN_LENGTH = 255


def _regex_range(first: int, last: int) -> str:
    return "-".join(
        chr(bound) if 0x80 < bound < 0xD800 else rf"\x{{{bound:X}}}"
        for bound in (first, last)
    )


def _nested_char_class(spans: list[tuple[int, int]]) -> str:
    """Build a character class as a binary tree of ranges, since Java scans a flat one linearly."""
    if len(spans) <= 8:
        return f"[{''.join(_regex_range(start, end - 1) for start, end in spans)}]"
    halves = spans[: len(spans) // 2], spans[len(spans) // 2 :]
    branches = (
        f"[{_regex_range(half[0][0], half[-1][1] - 1)}&&{_nested_char_class(half)}]"
        for half in halves
    )
    return f"[{''.join(branches)}]"


@cache
def _build_patterns() -> tuple[str, str]:
    """Return a pattern capturing a word segment in group 1, and one matching a letter or digit.

    The first pattern skips most segments that are a single space or punctuation mark.
    """
    all_chars = "".join(map(chr, range(sys.maxunicode + 1)))

    def property_class(*properties: str) -> str:
        pattern = "[" + "".join(rf"\p{{{name}}}" for name in properties) + "]+"
        return _nested_char_class(
            [match.span() for match in regex.finditer(pattern, all_chars)]
        )

    def wb_class(*classes: str) -> str:
        return property_class(*(f"WB={name}" for name in classes))

    # Rule WB4: these attach to the preceding character and are otherwise ignored.
    extenders = ("Extend", "Format", "ZWJ")
    ignored = wb_class(*extenders)

    def no_break_rule(*parts: str, followed_by: str) -> str:
        return "".join(f"{part}{ignored}*+" for part in parts) + f"(?={followed_by})"

    letters = ("ALetter", "Hebrew_Letter")
    letter = wb_class(*letters)
    hebrew = wb_class("Hebrew_Letter")
    digit = wb_class("Numeric")
    alphanumeric = wb_class(*letters, "Numeric")
    regional_indicator = wb_class("Regional_Indicator")
    any_char = f"(?:{regional_indicator}{ignored}*+{regional_indicator}|.)"

    # Each alternative consumes characters after which the rules allow no break.
    no_break_rules = (
        no_break_rule(
            f"{alphanumeric}+",
            followed_by=wb_class(*letters, "Numeric", "ExtendNumLet"),
        ),
        no_break_rule(
            letter,
            wb_class("MidLetter", "MidNumLet", "Single_Quote"),
            followed_by=letter,
        ),
        no_break_rule(hebrew, wb_class("Double_Quote"), followed_by=hebrew),
        no_break_rule(hebrew, followed_by=wb_class("Single_Quote")),
        no_break_rule(
            digit, wb_class("MidNum", "MidNumLet", "Single_Quote"), followed_by=digit
        ),
        no_break_rule(
            wb_class("Katakana"), followed_by=wb_class("Katakana", "ExtendNumLet")
        ),
        no_break_rule(
            wb_class("ExtendNumLet"),
            followed_by=wb_class(*letters, "Numeric", "Katakana", "ExtendNumLet"),
        ),
        f"{wb_class('WSegSpace')}(?={wb_class('WSegSpace')})",
        no_break_rule(
            any_char,
            followed_by=f"(?<={wb_class('ZWJ')}){property_class('Extended_Pictographic')}",
        ),
    )
    segment = f"(?:{'|'.join(no_break_rules)})*+{any_char}{ignored}*+"

    # Fast path: most text is words and separators that no rule can extend, so try the rules last.
    mid_punctuation = wb_class("MidLetter", "MidNum", "MidNumLet", "Double_Quote")
    continuation = wb_class(*extenders, "ExtendNumLet", "Single_Quote")
    plain_word = (
        f"{alphanumeric}++(?!{continuation}|{mid_punctuation}{ignored}*+{alphanumeric})"
    )
    separator = rf"[[ \p{{Punct}}]&&[^_]](?!{wb_class(*extenders, 'WSegSpace')}|\z)"
    line_end = rf"\r\n|{wb_class('CR', 'LF', 'Newline')}"
    return f"(?s)(?:{separator})*+({plain_word}|{line_end}|{segment})", property_class(
        "L", "N"
    )


def split_on_word_boundaries(text: str) -> str:
    """Return the segments containing a letter or digit, splitting any over ``MAX_TOKEN_LENGTH``."""
    segment_pattern, letter_or_digit = map(literals.string, _build_patterns())
    segments = f"regexp_extract_all({text}, {segment_pattern}, 1)"
    # Inside a lambda, RLIKE would decode the long pattern again for every segment.
    words = f"filter({segments}, piece -> regexp_instr(piece, {letter_or_digit}) > 0)"
    chunks = f"regexp_extract_all(word, '(?s).{{1,{MAX_TOKEN_LENGTH}}}', 0)"
    is_short = f"octet_length(word) <= {MAX_TOKEN_LENGTH}"
    return f"flatten(transform({words}, word -> if({is_short}, array(word), {chunks})))"
