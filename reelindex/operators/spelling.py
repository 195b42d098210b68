"""Generate did-you-mean suggestions without pairwise word comparisons.

Each word produces a few join keys, chosen so that a rare and a common word share exactly one key
if they are at edit distance 1, and none otherwise. Common words are aggregated to one row per key
before the join, so the join cannot fan out.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelindex.functions.arrays import lower_each
from reelindex.functions.text import raw_tokens
from reelindex.operators.skew import skew_join
from reelindex.workspace import materialize

# Substrings of a token relative to the 1-based character position i.
_PREFIX = "left(token, i - 1)"
_CURRENT_CHAR = "substr(token, i, 1)"
_NEXT_CHAR = "substr(token, i + 1, 1)"
_SUFFIX = "substr(token, i + 2)"

# Skip equal adjacent characters: deleting either gives the same key, and transposing is a no-op.
_DELETED = (
    f"if({_CURRENT_CHAR} = {_NEXT_CHAR}, NULL, {_PREFIX} || substr(token, i + 1))"
)
_TRANSPOSED = f"if({_NEXT_CHAR} IN ('', {_CURRENT_CHAR}), NULL, {_PREFIX} || {_NEXT_CHAR} || {_CURRENT_CHAR} || {_SUFFIX})"
_MASKED = f"{_PREFIX} || '?' || substr(token, i + 1)"
_ORIGINAL_TOKEN = "if(i = 1, token, NULL)"

# A '+' prefix marks keys where the common word is the longer one. Tokens never contain '+' or '?'.
_RARE_KEYS = (_MASKED, _DELETED, _TRANSPOSED, f"'+' || {_ORIGINAL_TOKEN}")
_COMMON_KEYS = (_MASKED, _ORIGINAL_TOKEN, f"'+' || {_DELETED}")


def _generate_edit_keys(words_df: DataFrame, key_exprs: tuple[str, ...]) -> DataFrame:
    return (
        words_df.selectExpr("token", "docs", "explode(sequence(1, length)) AS i")
        .selectExpr("token", "docs", f"explode(array({', '.join(key_exprs)})) AS key")
        .filter("key IS NOT NULL")
        .withColumn("key", F.expr("if(octet_length(key) > 64, sha2(key, 256), key)"))
    )


def suggest_corrections(
    documents: DataFrame,
    min_length: int = 4,
    max_rare_docs: int = 1,
    min_common_docs: int = 3,
) -> DataFrame:
    """Suggest the most frequent word at edit distance 1 for each rare title or description word."""
    if max_rare_docs >= min_common_docs:
        raise ValueError("a word must not be able to count as both rare and common")
    tokens = lower_each(raw_tokens("concat_ws(' ', title, description)"))
    words_df = materialize(
        documents.selectExpr(f"explode(array_distinct({tokens})) AS token")
        .filter(f"length(token) >= {min_length}")
        .groupBy("token")
        .agg(F.expr("count(*) AS docs"), F.expr("length(token) AS length"))
    )
    rare_df = words_df.filter(f"docs <= {max_rare_docs}")
    common_df = words_df.filter(f"docs >= {min_common_docs}")

    # Total key size is quadratic in word length. This drops unusually long tokens unless the
    # other side has a word whose length differs by at most one.
    def filter_by_similar_length(df: DataFrame, other_df: DataFrame) -> DataFrame:
        lengths_df = other_df.selectExpr(
            "explode(sequence(length - 1, length + 1)) AS length"
        ).distinct()
        return skew_join(df, lengths_df, "length", "left_semi")

    best_per_key_df = (
        _generate_edit_keys(filter_by_similar_length(common_df, rare_df), _COMMON_KEYS)
        .groupBy("key")
        .agg(
            F.expr("min(struct(-docs AS rank, token)) AS best"),
            F.expr("count(*) AS candidates"),
        )
    )
    return (
        _generate_edit_keys(filter_by_similar_length(rare_df, common_df), _RARE_KEYS)
        .join(best_per_key_df, "key")
        .groupBy("token")
        .agg(
            F.expr("min(best).token AS suggestion"),
            F.expr("-min(best).rank AS suggestion_docs"),
            F.expr("sum(candidates) AS candidates"),
        )
    )
