"""Tokenization and the analyzer that converts tokens to index terms."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from reelindex.functions import literals
from reelindex.functions.stemming import english_stem, russian_stem

# A word: letters, digits and underscores with their combining marks, joined by inner apostrophes.
TOKEN_PATTERN = r"[\p{L}\p{N}_][\p{L}\p{M}\p{N}_]*+(?:['’]\p{L}++)*+"

LANGUAGES = ("english", "russian")

# Analyzer steps, in the order declared by the index.
DEFAULT_STEPS = (
    "english_stop",
    "english_stem",
    "possessive",
    "russian_stop",
    "russian_stem",
)


def raw_tokens(text: str) -> str:
    """Tokenize text into an array of words, preserving case."""
    return f"regexp_extract_all({text}, {literals.string(TOKEN_PATTERN)}, 0)"


def without_possessive(token: str) -> str:
    """Strip one trailing ``'s``, with either a straight or a curly apostrophe."""
    suffixes = literals.string_list(["'s", "’s"])
    return f"if(right({token}, 2) IN ({suffixes}), left({token}, length({token}) - 2), {token})"


def match_key(text: str) -> str:
    """Normalize the case and spacing of a name or title for duplicate detection."""
    return f"trim(regexp_replace(lower({text}), ' {{2,}}', ' '))"


@dataclass(frozen=True)
class Analyzer:
    """An ordered chain of token filters, with stop word lists by language."""

    stop_words: Mapping[str, Sequence[str]]
    steps: Sequence[str] = DEFAULT_STEPS

    def __post_init__(self) -> None:
        if unknown := sorted(set(self.steps) - set(DEFAULT_STEPS)):
            raise ValueError(
                f"unknown analyzer steps {unknown}; choose from {DEFAULT_STEPS}"
            )

    def is_stop_word(self, token: str, languages: Sequence[str] = LANGUAGES) -> str:
        """Check whether the token is a stop word in any of the given languages."""
        words = [
            word for language in languages for word in self.stop_words.get(language, ())
        ]
        return f"({token} IN ({literals.string_list(words)}))" if words else "false"

    def terms(self, tokens: str) -> str:
        """Analyze an array of lowercase tokens. Dropped tokens become null to preserve positions."""
        for step in self.steps:
            tokens = f"transform({tokens}, token -> {self._step(step)('token')})"
        return tokens

    def term(self, token: str) -> str:
        """Analyze one lowercase token, returning null if it is dropped."""
        return f"{self.terms(f'array({token})')}[0]"

    def _step(self, name: str) -> Callable[[str], str]:
        def make_stop_filter(language: str) -> Callable[[str], str]:
            return (
                lambda token: f"if({self.is_stop_word(token, [language])}, NULL, {token})"
            )

        return {
            "english_stop": make_stop_filter("english"),
            "english_stem": english_stem,
            "possessive": without_possessive,
            "russian_stop": make_stop_filter("russian"),
            "russian_stem": russian_stem,
        }[name]
