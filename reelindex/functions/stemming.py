"""English and Russian stemmers as Spark expressions.

English follows M. F. Porter, "An algorithm for suffix stripping" (1980), with its three customary
amendments. Russian follows the published Snowball algorithm.

Both operate on the reversed word. A suffix then becomes a prefix, which an anchored regex matches
or rejects immediately, and a condition on the preceding stem becomes a simple lookahead.
"""

from collections.abc import Iterable, Mapping

from reelindex.functions import literals
from reelindex.functions.arrays import let

# Porter suffixes and their replacements, for steps 2, 3 and 4 of the paper.
_STEP_2 = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "bli": "ble",
    "alli": "al",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
    "logi": "log",
}
_STEP_3 = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
_STEP_4 = (
    "al ance ence er ic able ible ant ement ment ent ou ism ate iti ous ive ize".split()
)

# Snowball's Russian suffixes by class. The AFTER_A classes match only after а or я.
_GERUND_AFTER_A = "в вши вшись".split()
_GERUND = "ив ивши ившись ыв ывши ывшись".split()
_ADJECTIVE = (
    "ее ие ые ое ими ыми ей ий ый ой ем им ым ом его ого ему ому их ых ую юю ая яя ою ею"
).split()
_PARTICIPLE_AFTER_A = "ем нн вш ющ щ".split()
_PARTICIPLE = "ивш ывш ующ".split()
_REFLEXIVE = "ся сь".split()
_VERB_AFTER_A = "ла на ете йте ли й л ем н ло но ет ют ны ть ешь нно".split()
_VERB = (
    "ила ыла ена ейте уйте ите или ыли ей уй ил ыл им ым ен ило ыло ено ят ует уют ит ыт ены "
    "ить ыть ишь ую ю"
).split()
_NOUN = (
    "а ев ов ие ье е иями ями ами еи ии и ией ей ой ий й иям ям ием ем ам ом о у ах иях ях ы ь "
    "ию ью ю ия ья я"
).split()
_SUPERLATIVE = "ейш ейше".split()
_DERIVATIONAL = "ост ость".split()

# A y that acts as a consonant is marked as Y during stemming.
_ENGLISH_VOWELS = "aeiouy"
_RUSSIAN_VOWELS = "аеиоуыэюя"


def _reversed_suffix_pattern(suffixes: Iterable[str]) -> str:
    """Build a pattern matching any of the reversed suffixes, longest first."""
    return (
        "(?:"
        + "|".join(suffix[::-1] for suffix in sorted(suffixes, key=len, reverse=True))
        + ")"
    )


def _has_vowel(vowels: str) -> str:
    return f"(?=[^{vowels}]*+[{vowels}])"


def _measure_above(count: int, vowels: str) -> str:
    """Build a lookahead for a stem with more than ``count`` vowel-consonant sequences."""
    return "(?=" + f"[{vowels}]*+[^{vowels}]++[{vowels}]" * (count + 1) + ")"


def _replace_prefix(reversed_word: str, pattern: str, replacement: str = "") -> str:
    anchored = literals.string(f"^(?:{pattern})")
    return (
        f"regexp_replace({reversed_word}, {anchored}, {literals.string(replacement)})"
    )


def _replace_longest_suffix(
    reversed_word: str, rules: Mapping[str, str], condition: str
) -> str:
    """Apply the rule with the longest matching suffix, if its stem meets the condition."""
    pattern = literals.string(f"^(?>{_reversed_suffix_pattern(rules)}){condition}")
    map_entries = literals.string_list(
        text[::-1] for rule in rules.items() for text in rule
    )
    replacement = f"map({map_entries})[regexp_extract(word, {pattern}, 0)]"
    rewritten = f"regexp_replace(word, {pattern}, {replacement})"
    return let("word", reversed_word, f"if(word RLIKE {pattern}, {rewritten}, word)")


def english_stem(token: str) -> str:
    """Return the Porter stem of a lowercase token. Pass a column or a lambda variable."""
    vowel = f"[{_ENGLISH_VOWELS}]"
    consonant = f"[^{_ENGLISH_VOWELS}]"
    has_vowel = _has_vowel(_ENGLISH_VOWELS)
    measure_gt_0, measure_gt_1 = (
        _measure_above(count, _ENGLISH_VOWELS) for count in (0, 1)
    )
    short_syllable = f"[^{_ENGLISH_VOWELS}wxY]{vowel}{consonant}"

    word = f"if(contains({token}, 'y'), regexp_replace({token}, '(^|{vowel})y', '$1Y'), {token})"
    word = f"reverse({word})"

    # Step 1a: strip es from -sses and -ies, and strip any other single final s.
    word = _replace_prefix(word, "se(?=ss|i)|s(?!s)")

    # Step 1b: -eed becomes -ee. Strip -ed or -ing, then restore the e or undouble the consonant.
    inflection = f"(?!dee){_reversed_suffix_pattern(['ed', 'ing'])}{has_vowel}"
    needs_final_e = f"{_reversed_suffix_pattern(['at', 'bl', 'iz'])}|(?!{measure_gt_1}){short_syllable}"
    double_consonant = rf"([^{_ENGLISH_VOWELS}lsz])(?=\1)|Y(?=y)"
    word = _replace_prefix(word, f"{inflection}(?={needs_final_e})", "e")
    word = _replace_prefix(
        word, f"d(?=ee{measure_gt_0})|{inflection}(?:{double_consonant})?"
    )

    # Step 1c: a final y becomes i.
    word = _replace_prefix(word, f"[yY]{has_vowel}", "i")

    # Steps 2 to 4: derivational suffixes.
    word = _replace_longest_suffix(word, _STEP_2, measure_gt_0)
    word = _replace_longest_suffix(word, _STEP_3, measure_gt_0)
    word = _replace_prefix(
        word,
        f"(?>{_reversed_suffix_pattern(_STEP_4)}|{_reversed_suffix_pattern(['ion'])}(?=[st])){measure_gt_1}",
    )

    # Step 5: strip a final e, then reduce a final ll to l.
    final_e = f"e(?:{measure_gt_1}|{measure_gt_0}(?!{short_syllable}))"
    word = _replace_prefix(word, f"(?=[el])(?:{final_e})?(?:l(?=l){measure_gt_1})?")

    ends_in_latin = f"right({token}, 1) BETWEEN 'a' AND 'z'"
    stem = f"replace(reverse({word}), 'Y', 'y')"
    return f"if(length({token}) > 2 AND {ends_in_latin}, {stem}, {token})"


def russian_stem(token: str) -> str:
    """Return the Snowball stem of a lowercase token. Pass a column or a lambda variable.

    Every step only removes letters, so the four steps are four optional parts of one pattern.
    """
    after_first_vowel = _has_vowel(_RUSSIAN_VOWELS)

    def suffix_pattern(suffixes: list[str], after_a: list[str] | None = None) -> str:
        conditional = (
            f"|{_reversed_suffix_pattern(after_a)}(?=[ая]{after_first_vowel})"
            if after_a
            else ""
        )
        return (
            f"(?:{_reversed_suffix_pattern(suffixes)}{after_first_vowel}{conditional})"
        )

    adjectival = f"{suffix_pattern(_ADJECTIVE)}{suffix_pattern(_PARTICIPLE, _PARTICIPLE_AFTER_A)}?"
    inflection = f"(?:{adjectival}|{suffix_pattern(_VERB, _VERB_AFTER_A)}|{suffix_pattern(_NOUN)})"
    double_n = f"(?:н(?=н{after_first_vowel}))"
    steps = (
        f"(?:{suffix_pattern(_GERUND, _GERUND_AFTER_A)}|{suffix_pattern(_REFLEXIVE)}?{inflection}?)",
        f"{suffix_pattern(['и'])}?",
        f"(?:{_reversed_suffix_pattern(_DERIVATIONAL)}{_measure_above(1, _RUSSIAN_VOWELS)})?",
        f"(?:{suffix_pattern(_SUPERLATIVE)}{double_n}?|{double_n}|{suffix_pattern(['ь'])})?",
    )
    stem = _replace_prefix(f"reverse(replace({token}, 'ё', 'е'))", "".join(steps))
    is_ascii = f"octet_length({token}) = length({token})"
    return f"if({is_ascii}, {token}, reverse({stem}))"
