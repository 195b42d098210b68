"""Queries that apply each corpus operator to a full table. Each takes ``(spark, data_dir)``."""

from pyspark.sql import DataFrame, SparkSession

from reelindex.llm.decontamination import find_contamination
from reelindex.llm.html_extraction import (
    extract_main_text,
    fit_extractor,
    auto_label_pages,
)
from reelindex.llm.language_id import fit_language_model, identify_languages
from reelindex.llm.license_scan import scan_licenses
from reelindex.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from reelindex.llm.mixing import assign_round_robin_weights, plan_mix
from reelindex.llm.secret_scan import (
    RULES,
    TAGGER_KIND,
    fit_tagger_to_corpus,
    scan_secrets,
)
from reelindex.llm.simhash import find_near_duplicate_groups
from reelindex.llm.toxicity import fit_toxicity, score_toxicity
from reelindex.llm.vector_search import nearest_neighbours

# Hold out 25% of the documents from training for model evaluation.
HOLDOUT_PREDICATE = "(crc32(string(doc_id)) % 4 <=> 2)"

LINE_DEDUP_PARAMS = {"min_documents": 10, "keep_first": False}
NEAR_DEDUP_PARAMS = {"shingle_words": 3, "max_distance": 2}
CONTAMINATION_PARAMS = {"window_words": 10}
MIX_PARAMS = {"budget": 1.5, "max_epochs": 2}
SOURCE_WEIGHTS = (3, 1, 2)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<table>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines shared by ten or more documents; return counts and a digest of the kept text."""
    docs = read(spark, data_dir, "documents")
    return apply_bitmaps(
        docs, build_keep_bitmaps(docs, **LINE_DEDUP_PARAMS)
    ).selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(coalesce(text, ''), 256) AS kept_sha256"
    )


LINE_DEDUP_SQL = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), lines AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split)
), judged AS (
    SELECT *, key != '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS is_dropped
    FROM lines
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (is_dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT is_dropped), ''))
        AS kept_sha256
FROM judged GROUP BY doc_id
"""


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, with counts and a digest of rule-based matches."""
    docs = read(spark, data_dir, "documents")
    format_spans = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')".format
    rule_matches_sql = f"filter(secrets, s -> s.kind != '{TAGGER_KIND}')"
    return scan_secrets(docs, fit_tagger_to_corpus(docs)).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(secrets, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in RULES
        ),
        f"sha2({format_spans(rule_matches_sql)}, 256) AS base_sha256",
        f"{format_spans('secrets')} AS spans",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the holdout set from training."""
    docs = read(spark, data_dir, "documents")
    predictions_df = identify_languages(
        docs, fit_language_model(docs.filter(f"NOT {HOLDOUT_PREDICATE}"))
    )
    return predictions_df.selectExpr(
        "doc_id", f"{HOLDOUT_PREDICATE} AS held_out", "lang_pred", "score"
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, excluding holdout labels from training."""
    docs, labels = (read(spark, data_dir, table) for table in ("documents", "labels"))
    return score_toxicity(
        docs, fit_toxicity(docs, labels.filter(f"NOT {HOLDOUT_PREDICATE}"))
    ).selectExpr(
        "doc_id",
        f"{HOLDOUT_PREDICATE} AS held_out",
        "score",
        "int(score >= 0.3D) AS predicted",
    )


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text, training on pages whose markup identifies the article."""
    pages = read(spark, data_dir, "pages")
    extracted_df = extract_main_text(pages, fit_extractor(auto_label_pages(pages)))
    return extracted_df.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's top-ranked licence match, if any, and all detected licences."""
    return scan_licenses(read(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "inline_outer(slice(licenses, 1, 1))",
        "bigint(size(licenses)) AS n_statements",
        "array_join(sort_array(array_distinct(licenses.license)), ',') AS licenses",
    )


def vector_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every twentieth embedding."""
    embeddings = read(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter("vec_id % 20 = 0"), count=20
    ).neighbours


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count for a mix 1.5 times the corpus size."""
    docs = read(spark, data_dir, "documents")
    plan = plan_mix(
        docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS), **MIX_PARAMS
    )
    return plan.selectExpr("*", "explode(sequence(1, rows))").selectExpr(
        "doc.doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the first id in its near-duplicate group."""
    return find_near_duplicate_groups(
        read(spark, data_dir, "documents"), **NEAR_DEDUP_PARAMS
    ).selectExpr(
        "doc.doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in benchmark 10-gram overlaps and summarize the matched items."""
    docs, benchmark = (
        read(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark, **CONTAMINATION_PARAMS).selectExpr(
        "doc.doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(cast(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "size(hit_words) > 0 AS contaminated",
    )
