"""Capacity estimates using single-pass aggregations and mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelindex.functions.text import Analyzer, raw_tokens
from reelindex.model import (
    DOCUMENT_TYPES,
    PEOPLE_FIELDS,
    PERSON_FIELDS,
    RECORD_KEY,
    TOKENIZED_FIELDS,
    Catalogue,
)
from reelindex.operators.analysis import tokens
from reelindex.operators.changes import map_records_to_films
from reelindex.operators.feed import filter_timestamped_events
from reelindex.operators.frames import union_all

# HyperLogLog sketches with 2^14 registers have an average relative error below 1%.
SKETCH_PRECISION = 14

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 20_000


def estimate_weekly_rebuilds(
    feed: DataFrame, catalogue: Catalogue, window_days: int = 7
) -> DataFrame:
    """Count change events per edit date and estimate affected films per day and trailing window.

    Each changed record's films are sketched once. Daily and window estimates are unions of those
    sketches, so a genre that is updated daily is not expanded to its films for every day.
    """
    event_counts = (
        filter_timestamped_events(feed)
        .selectExpr(*RECORD_KEY, "change_id", "date(updated_at) AS edit_date")
        .groupBy(*RECORD_KEY, "edit_date")
        .agg(F.expr("count(DISTINCT change_id) AS notices"))
    )
    changed_records = filter_timestamped_events(feed).select(*RECORD_KEY).distinct()
    sketches = (
        map_records_to_films(catalogue, changed_records)
        .groupBy(*RECORD_KEY)
        .agg(F.expr(f"hll_sketch_agg(xxhash64(film_id), {SKETCH_PRECISION}) AS films"))
    )
    daily_stats = (
        event_counts.join(sketches, RECORD_KEY, "left")
        .groupBy("edit_date")
        .agg(
            F.expr("sum(notices) AS notices"),
            F.expr("hll_union_agg(films, true) AS films"),
        )
        .selectExpr(
            "* EXCEPT (films)",
            "if(hll_sketch_estimate(films) > 0, films, NULL) AS films",
        )
    )
    return (
        daily_stats.selectExpr("*", f"explode(sequence(0, {window_days - 1})) AS age")
        .groupBy(F.expr("date_add(edit_date, age) AS edit_date"))
        .agg(
            F.expr("max(if(age = 0, notices, NULL)) AS notices"),
            F.expr(
                "coalesce(max(if(age = 0, hll_sketch_estimate(films), NULL)), 0) AS day_films"
            ),
            F.expr("hll_sketch_estimate(hll_union_agg(films, true)) AS week_films"),
        )
        .filter("notices IS NOT NULL")
    )


def estimate_vocabulary_sizes(documents: DataFrame) -> DataFrame:
    """Count tokens and documents and estimate distinct tokens per field, plus an ``all`` total."""
    tokens_expr = raw_tokens("coalesce(text, '')")
    field_structs = ", ".join(
        f"named_struct('field', '{name}', 'words', flatten(transform({expr}, text -> {tokens_expr})))"
        for name, expr in TOKENIZED_FIELDS.items()
    )
    field_stats = (
        documents.selectExpr(
            f"posexplode(filter(array({field_structs}), f -> size(f.words) > 0)) AS (field_no, entry)"
        )
        .selectExpr(
            "field_no", "entry.field", "posexplode(entry.words) AS (word_no, word)"
        )
        .groupBy("field")
        .agg(
            F.expr("count(*) AS occurrences"),
            F.expr("count_if(word_no = 0) AS docs"),
            F.expr("count_if(word_no = 0 AND field_no = 0) AS docs_starting_here"),
            F.expr(
                f"hll_sketch_agg(xxhash64(lower(word)), {SKETCH_PRECISION}) AS words"
            ),
        )
    )
    with_total = field_stats.selectExpr(
        "stack(2, field, docs, 'all', docs_starting_here) AS (field, docs)",
        "occurrences",
        "words",
    )
    empty_total = documents.sparkSession.sql(
        "SELECT 'all' AS field, 0L AS docs, 0L AS occurrences"
    )
    return (
        union_all([with_total, empty_total])
        .groupBy("field")
        .agg(
            F.expr("sum(occurrences) AS occurrences"),
            F.expr("sum(docs) AS docs"),
            F.expr(
                "hll_sketch_estimate(hll_union_agg(words, true)) AS distinct_tokens"
            ),
        )
    )


def estimate_size_quantiles(
    documents: DataFrame, permilles: Sequence[int] = (500, 900, 990, 999, 1000)
) -> DataFrame:
    """Estimate quantiles of ``text_bytes`` and ``people`` per document. Permille 1000 is exact."""
    people_expr = (
        "concat(" + ", ".join(f"coalesce({f}, array())" for f in PEOPLE_FIELDS) + ")"
    )
    string_fields = [
        f for f, dtype in DOCUMENT_TYPES.items() if dtype in ("string", "array<string>")
    ]
    string_fields += [
        f"{field}.{subfield}" for field in PEOPLE_FIELDS for subfield in PERSON_FIELDS
    ]
    text_bytes_expr = f"octet_length(concat_ws('', {', '.join(string_fields)}))"
    measures = documents.selectExpr(
        f"stack(2, 'text_bytes', bigint({text_bytes_expr}),"
        f" 'people', bigint(size(array_compact({people_expr})))) AS (measure, value)"
    )
    fractions = ", ".join(f"{permille} / 1000" for permille in permilles)
    return (
        measures.groupBy("measure")
        .agg(
            F.expr("count(*) AS docs"),
            F.expr("max(value) AS largest"),
            F.expr(
                f"percentile_approx(value, array({fractions}), {QUANTILE_ACCURACY}) AS found"
            ),
        )
        .selectExpr(
            "*", f"posexplode(array({', '.join(map(str, permilles))})) AS (i, permille)"
        )
        .selectExpr(
            "measure",
            "permille",
            "docs",
            "if(permille = 1000, largest, found[i]) AS estimate",
        )
    )


def find_frequent_tokens(
    documents: DataFrame, analyzer: Analyzer, min_share: float = 0.0015
) -> DataFrame:
    """Find tokens that account for at least ``min_share`` of the occurrences in their text field.

    Map-side aggregation makes exact counts as cheap as a sketch.
    """
    counts = (
        tokens(documents).groupBy("field", "token").agg(F.expr("count(*) AS estimate"))
    )
    field_totals = counts.groupBy("field").agg(F.expr("sum(estimate) AS field_tokens"))
    return (
        counts.join(F.broadcast(field_totals), "field")
        .filter(f"estimate >= {min_share} * field_tokens")
        .selectExpr(
            "field",
            "token",
            "field_tokens",
            "estimate",
            f"{analyzer.is_stop_word('token')} AS is_stop_word",
        )
    )
