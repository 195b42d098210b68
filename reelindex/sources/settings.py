"""Readers for the two small configuration tables, which are inlined as literals in query plans."""

from pyspark.sql import DataFrame

from reelindex.functions import literals
from reelindex.functions.text import LANGUAGES, Analyzer
from reelindex.model import TRACKED_TABLES, Watermarks

MAX_STOP_WORDS = 100_000


def read_sync_marks(sync_marks_df: DataFrame) -> Watermarks:
    """Read the tracked tables' watermarks from a ``(source, mark)`` table with unique sources."""
    tracked_df = sync_marks_df.filter(
        f"source IN ({literals.string_list(TRACKED_TABLES)}) AND mark IS NOT NULL"
    )
    return {row.source: row.mark for row in tracked_df.collect()}


def read_analyzer(stop_words_df: DataFrame) -> Analyzer:
    """Build the declared analyzer with the stop words from a ``(lang, word)`` table."""
    rows = stop_words_df.filter(f"lang IN ({literals.string_list(LANGUAGES)})").take(
        MAX_STOP_WORDS + 1
    )
    if len(rows) > MAX_STOP_WORDS:
        raise ValueError(
            f"more than {MAX_STOP_WORDS} stop words; is this the right table?"
        )
    return Analyzer(
        {
            lang: sorted({row.word for row in rows if row.lang == lang})
            for lang in LANGUAGES
        }
    )
