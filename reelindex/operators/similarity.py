"""More-like-this links between documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelindex.functions.arrays import let, transform_runs
from reelindex.functions.text import Analyzer
from reelindex.operators.analysis import select_text_fields
from reelindex.operators.neighbours import NeighbourSearch, assign_prefix_buckets
from reelindex.operators.postings import analyze_fields
from reelindex.operators.skew import skew_join, top_n_per_group
from reelindex.workspace import materialize

# Allows a cosine similarity exactly at the threshold to pass despite floating-point error.
_TOLERANCE = 1e-12


def extract_description_terms(documents: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Return ``(id, terms)`` with each description's terms in order. The array may be empty."""
    analyzed_df = analyze_fields(documents, analyzer, select_text_fields("description"))
    return analyzed_df.selectExpr("id", "occurrences.term AS terms")


def _compute_tfidf_vectors(texts_df: DataFrame) -> DataFrame:
    """Compute each document's TF-IDF ``norm``, shared-term ``entries`` and their ``family`` hash.

    A term unique to one document contributes to its norm but not to any dot product. Duplicate
    texts, and texts that differ only in such terms, therefore belong to the same family.
    """
    term_freq = (
        "named_struct('feature', xxhash64(sorted[first]), 'freq', last - first + 1)"
    )
    term_freqs = let("sorted", "sort_array(terms)", transform_runs("sorted", term_freq))
    term_freq_df = texts_df.selectExpr("id", f"inline({term_freqs})")
    doc_freq_df = term_freq_df.groupBy("feature").agg(F.expr("count(*) AS docs"))
    shared_entries = (
        "collect_list(struct(docs, feature, freq, weight)) FILTER (WHERE docs > 1)"
    )
    return (
        skew_join(term_freq_df, doc_freq_df, "feature")
        .selectExpr("*", f"freq * ln(1 + {texts_df.count()} / docs) AS weight")
        .groupBy("id")
        .agg(
            F.expr("sqrt(sum(weight * weight)) AS norm"),
            F.expr(f"sort_array({shared_entries}) AS entries"),
        )
        .filter("size(entries) > 0")
        .selectExpr(
            "*", "md5(to_json(struct(entries.feature, entries.freq))) AS family"
        )
    )


def find_similar_documents(
    documents: DataFrame, analyzer: Analyzer, top_n: int = 5, threshold: float = 0.5
) -> DataFrame:
    """Find up to ``top_n`` neighbours per document by cosine similarity of their descriptions.

    Returns exact results as ``(id, other_id, similarity)``. The search uses one representative per
    family (see `_compute_tfidf_vectors`). A family's members with the smallest norms are always
    the most similar to any document, so ``top_n + 1`` candidates per family are sufficient.
    """
    texts_df = materialize(
        extract_description_terms(documents, analyzer).filter("size(terms) > 0")
    )
    vectors_df = materialize(_compute_tfidf_vectors(texts_df))
    top_members_df = materialize(
        top_n_per_group(vectors_df, ["family"], ["norm", "id"], top_n + 1).selectExpr(
            "*", "min(norm) OVER (PARTITION BY family) AS leader_norm"
        )
    )
    representatives_df = top_members_df.filter("rank = 1").selectExpr(
        "family AS node",
        "entries.feature AS features",
        "transform(entries, entry -> entry.weight / norm) AS weights",
    )
    search = NeighbourSearch(top_n, threshold - _TOLERANCE)
    neighbour_pairs_df = search.run(
        representatives_df, assign_prefix_buckets(representatives_df, search.threshold)
    ).drop("rank")
    self_pairs_df = representatives_df.selectExpr(
        "node",
        "node",
        "aggregate(weights, 0D, (total, weight) -> total + weight * weight)",
    )

    # Each member's vector equals its representative's, scaled by the ratio of their norms.
    candidate = "struct(-dot * leader_norm / norm AS rank, id AS other_id)"
    candidates_df = (
        neighbour_pairs_df.union(self_pairs_df)
        .join(top_members_df.withColumnRenamed("family", "other"), "other")
        .groupBy(F.expr("node AS family"))
        .agg(
            F.expr(
                f"slice(sort_array(collect_list({candidate})), 1, {top_n + 1}) AS offers"
            ),
            F.expr("max(if(node = other, leader_norm, NULL)) AS leader_norm"),
        )
    )
    top_candidates = f"slice(filter(offers, offer -> offer.other_id != id), 1, {top_n})"
    cosine = f"least(greatest(-rank * scale, {threshold}D), 1D)"
    return (
        skew_join(vectors_df.select("id", "family", "norm"), candidates_df, "family")
        .selectExpr("id", "leader_norm / norm AS scale", f"inline({top_candidates})")
        .filter(f"-rank * scale >= {threshold - _TOLERANCE}D")
        .selectExpr("id", "other_id", f"{cosine} AS similarity")
    )
