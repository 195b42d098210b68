"""Run batches of search queries against postings.

Queries are passed as a parameter and broadcast as a small literal table. Their terms also filter
the postings, and that predicate is pushed down to the scan when the index is read from storage.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelindex.functions import literals
from reelindex.functions.arrays import let, lower_each
from reelindex.functions.documents import is_finite
from reelindex.functions.text import Analyzer, raw_tokens
from reelindex.model import PEOPLE_FIELDS
from reelindex.operators.skew import top_n_per_group

RANKED_FIELDS = ("title", "description", "actors_names")
PROSE_FIELDS = ("title", "description")
PERSON_NAME_FIELDS = tuple(f"{field}.full_name" for field in PEOPLE_FIELDS)

# Standard BM25 parameters: term frequency saturation (k1) and length normalization (b).
BM25_K1 = 1.2
BM25_B = 0.75


@dataclass(frozen=True)
class Searches:
    """Analyzed search queries: each query's terms by position, with None for a removed token."""

    spark: SparkSession
    by_text: dict[str, list[str | None]]

    @classmethod
    def analyze(
        cls, spark: SparkSession, texts: Sequence[str], analyzer: Analyzer
    ) -> "Searches":
        """Analyze the query texts the same way as the indexed documents."""
        if isinstance(texts, str) or not texts:
            raise ValueError("expected a list of at least one search text")
        values = ", ".join(f"({literals.string(text)})" for text in texts)
        terms = analyzer.terms(lower_each(raw_tokens("text")))
        rows = spark.sql(
            f"SELECT text, {terms} FROM VALUES {values} AS searches (text)"
        ).collect()
        return cls(spark, dict(rows))

    @property
    def terms(self) -> list[str]:
        return sorted(
            {t for terms in self.by_text.values() for t in terms if t is not None}
        )

    def relevant(self, postings: DataFrame, fields: Sequence[str]) -> DataFrame:
        """Filter postings to the query terms and the given fields."""
        return postings.filter(
            F.col("term").isin(self.terms) & F.col("field").isin(*fields)
        )

    def match(self, postings: DataFrame, fields: Sequence[str]) -> DataFrame:
        """Join the `relevant` postings to each query that contains their term.

        Adds ``search_text``, the term's ``offsets`` relative to the query's first term, and
        ``term_count``, the number of distinct terms in the query.
        """
        rows = []
        for text, terms in self.by_text.items():
            term_positions = [
                (pos, term) for pos, term in enumerate(terms) if term is not None
            ]
            distinct_terms = sorted({term for _, term in term_positions})
            for term in distinct_terms:
                offsets = ", ".join(
                    str(pos - term_positions[0][0])
                    for pos, t in term_positions
                    if t == term
                )
                text_and_term = literals.string_list([text, term])
                rows.append(
                    f"struct({text_and_term}, array({offsets}), {len(distinct_terms)})"
                )
        schema = "array<struct<search_text:string,term:string,offsets:array<int>,term_count:int>>"
        query_terms_df = self.spark.sql(
            f"SELECT inline(cast(array({', '.join(rows)}) AS {schema}))"
        )
        return self.relevant(postings, fields).join(F.broadcast(query_terms_df), "term")


def rank_by_bm25(
    postings: DataFrame,
    lengths: DataFrame,
    searches: Searches,
    top_n: int = 10,
    fields: Sequence[str] = RANKED_FIELDS,
) -> DataFrame:
    """Return each query's top documents by BM25 score. ``lengths`` has ``(id, field, length)``."""
    lengths = lengths.filter(
        f"length > 0 AND field IN ({literals.string_list(fields)})"
    )
    # Both aggregates are small enough to broadcast: one row per field, or per field and query term.
    field_stats_df = lengths.groupBy("field").agg(
        F.expr("count(*) AS docs"), F.expr("avg(length) AS mean_length")
    )
    doc_freq_df = searches.relevant(postings, fields).groupBy("field", "term").count()
    idf = "ln(1 + (docs - count + 0.5D) / (count + 0.5D))"
    length_norm = f"{BM25_K1}D * (1 - {BM25_B}D + {BM25_B}D * length / mean_length)"
    scores_df = (
        searches.match(postings, fields)
        .join(lengths.select("id", "field", "length"), ["id", "field"])
        .join(F.broadcast(field_stats_df), "field")
        .join(F.broadcast(doc_freq_df), ["field", "term"])
        .groupBy("search_text", "id")
        .agg(F.expr(f"sum({idf} * freq / (freq + {length_norm})) AS score"))
    )
    top_hits_df = top_n_per_group(
        scores_df, ["search_text"], ["round(score, 9) DESC", "id"], top_n, "hit_no"
    )
    return top_hits_df.select("search_text", "hit_no", "id", "score")


def _match_all_terms(matched_df: DataFrame, arrays_expr: str) -> DataFrame:
    """Return fields that contain every query term, with the intersection of their arrays.

    ``arrays_expr`` must evaluate to an array of arrays for each matched posting.
    """
    return (
        matched_df.groupBy("search_text", "id", "field", "term_count")
        .agg(F.expr(f"collect_list({arrays_expr}) AS lists"))
        .filter("size(lists) = term_count")
        .selectExpr("search_text", "id", "field", "flatten(lists) AS lists")
        .selectExpr(
            "* EXCEPT (lists)",
            "reduce(lists, lists[0], (common, list) -> array_intersect(common, list)) AS common",
        )
    )


def match_phrases(
    postings: DataFrame, searches: Searches, fields: Sequence[str] = PROSE_FIELDS
) -> DataFrame:
    """Return single-valued fields that contain a query's terms at the same relative positions."""
    start_positions = (
        "transform(offsets, offset -> transform(places, place -> place.pos - offset))"
    )
    return (
        _match_all_terms(searches.match(postings, fields), start_positions)
        .filter("size(common) > 0")
        .selectExpr(
            "* EXCEPT (common)",
            "bigint(size(common)) AS matches",
            "array_min(common) AS first_pos",
        )
    )


def match_person_names(
    postings: DataFrame, documents: DataFrame, searches: Searches
) -> DataFrame:
    """Find people arrays containing all query terms, and the people whose name matches them all."""
    matches_df = _match_all_terms(
        searches.match(postings, PERSON_NAME_FIELDS), "array(places.value_no)"
    )
    when_clauses = " ".join(
        f"WHEN '{field}' THEN {field}.id" for field in PEOPLE_FIELDS
    )
    person_ids = let(
        "listed", f"CASE path {when_clauses} END", "transform(common, i -> listed[i])"
    )
    return (
        matches_df.withColumn("path", F.expr("substring_index(field, '.', 1)"))
        .join(documents.select("id", *PEOPLE_FIELDS), "id")
        .selectExpr(
            "search_text",
            "id",
            "path",
            "bigint(size(common)) AS matching_people",
            f"sort_array(array_distinct(array_compact({person_ids}))) AS person_ids",
        )
    )


def _explode_genres(documents: DataFrame, *columns: str) -> DataFrame:
    genres_df = documents.selectExpr(
        *columns, "explode(array_distinct(genres)) AS genre"
    )
    return genres_df.filter("genre IS NOT NULL")


def compute_genre_facets(
    postings: DataFrame, documents: DataFrame, searches: Searches
) -> DataFrame:
    """Aggregate hit counts and ratings by genre for documents that match all of a query's terms."""
    hits_df = (
        searches.match(postings, PROSE_FIELDS)
        .groupBy("search_text", "id", "term_count")
        .agg(F.expr("size(collect_set(term)) AS found"))
        .filter("found = term_count")
        .join(documents.select("id", "genres", "rating"), "id")
    )
    return (
        _explode_genres(
            hits_df, "search_text", f"if({is_finite('rating')}, rating, NULL) AS rating"
        )
        .groupBy("search_text", "genre")
        .agg(
            F.expr("count(*) AS hits"),
            F.expr("count(rating) AS rated_hits"),
            F.expr("avg(rating) AS mean_rating"),
            F.expr("max(rating) AS top_rating"),
        )
    )


def get_top_rated_by_genre(documents: DataFrame, top_n: int = 50) -> DataFrame:
    """Return the top-rated documents for each genre's landing page."""
    rated_df = _explode_genres(
        documents.filter(is_finite("rating")), "id", "title", "rating"
    )
    order_by = ["rating DESC", "title ASC NULLS LAST", "id"]
    top_rated_df = top_n_per_group(rated_df, ["genre"], order_by, top_n, "position")
    return top_rated_df.select("genre", "position", "id", "title", "rating")
