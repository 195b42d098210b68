"""Build the inverted index for a document table.

Each posting belongs to a single document, so postings are aggregated within each row. Building
them requires no shuffle, and frequent terms cannot cause data skew.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelindex.functions import literals
from reelindex.functions.arrays import let, lower_each, transform_runs
from reelindex.functions.text import Analyzer, raw_tokens
from reelindex.model import KEYWORD_FIELDS, PEOPLE_FIELDS, TEXT_FIELDS, TOKENIZED_FIELDS
from reelindex.operators.analysis import Fields, unpivot_fields
from reelindex.operators.frames import get_task_count, with_computed_columns

# Target number of new postings per task when diffing against the previous version.
_POSTINGS_PER_TASK = 500_000


def analyze_fields(
    documents: DataFrame, analyzer: Analyzer, fields: Fields = TOKENIZED_FIELDS
) -> DataFrame:
    """Return one row per document and field, with ordered ``(term, value_no, pos)`` occurrences.

    They are stored in the ``occurrences`` column. The ``id`` field is tokenized but not analyzed.
    """
    terms = let(
        "words",
        lower_each(raw_tokens("coalesce(text, '')")),
        f"if(field = 'id', words, {analyzer.terms('words')})",
    )
    occurrence = "named_struct('term', term, 'value_no', value_no, 'pos', pos)"
    per_value = f"transform({terms}, (term, pos) -> {occurrence})"
    flattened = (
        f"flatten(transform(coalesce(texts, array()), (text, value_no) -> {per_value}))"
    )
    non_null = f"filter({flattened}, occurrence -> occurrence.term IS NOT NULL)"
    return with_computed_columns(
        unpivot_fields(documents, fields), occurrences=non_null
    ).drop("texts")


def filter_terms(analyzed_df: DataFrame, terms: Collection[str]) -> DataFrame:
    """Filter `analyze_fields` occurrences to ``terms``. ``length`` is the unfiltered count."""
    predicate = (
        f"occurrence.term IN ({literals.string_list(terms)})" if terms else "false"
    )
    return analyzed_df.selectExpr(
        "id",
        "field",
        "size(occurrences) AS length",
        f"filter(occurrences, occurrence -> {predicate}) AS occurrences",
    )


def build_postings(analyzed_df: DataFrame, with_totals: bool = False) -> DataFrame:
    """Convert `analyze_fields` output to ``(field, term, id, freq, places)`` postings.

    ``with_totals`` adds a totals row for each document field that has postings. Its ``term`` and
    ``places`` are null, and its ``freq`` is the sum of the field's term frequencies.
    """
    position = "named_struct('value_no', sorted[i].value_no, 'pos', sorted[i].pos)"
    posting = (
        "named_struct('term', sorted[first].term, 'freq', bigint(last - first + 1),"
        f" 'places', transform(sequence(first, last), i -> {position}))"
    )
    postings = let(
        "sorted", "sort_array(occurrences)", transform_runs("sorted.term", posting)
    )
    if with_totals:
        total = "named_struct('term', NULL, 'freq', bigint(size(occurrences)), 'places', NULL)"
        postings = (
            f"if(size(occurrences) > 0, concat({postings}, array({total})), NULL)"
        )
    return analyzed_df.selectExpr("id", "field", f"inline({postings})").select(
        "field", "term", "id", "freq", "places"
    )


def build_positional_postings(
    documents: DataFrame, analyzer: Analyzer, with_totals: bool = False
) -> DataFrame:
    """Build full-text postings for all tokenized fields. See `build_postings` for the schema."""
    return build_postings(analyze_fields(documents, analyzer), with_totals)


def keywords(fields: Fields = KEYWORD_FIELDS) -> str:
    """Return a SQL expression for a document's distinct, non-null ``(field, value)`` keywords."""
    per_field = (
        f"transform(array_distinct(coalesce({values}, array())),"
        f" value -> named_struct('field', '{name}', 'value', value))"
        for name, values in fields.items()
    )
    return (
        f"filter(concat({', '.join(per_field)}), keyword -> keyword.value IS NOT NULL)"
    )


def build_keyword_postings(
    documents: DataFrame, fields: Fields = KEYWORD_FIELDS
) -> DataFrame:
    """Build ``(field, value, id)`` postings for keyword fields, which are indexed verbatim."""
    return documents.selectExpr(f"inline({keywords(fields)})", "id")


def explode_people(documents: DataFrame) -> DataFrame:
    """Explode the people arrays to one row per person, keeping each id paired with its name."""
    stack_args = ", ".join(f"'{field}', {field}" for field in PEOPLE_FIELDS)
    return (
        documents.selectExpr(
            "id", f"stack({len(PEOPLE_FIELDS)}, {stack_args}) AS (path, people)"
        )
        .selectExpr("id", "path", "posexplode(people) AS (value_no, person)")
        .filter("person IS NOT NULL")
        .selectExpr(
            "id", "path", "value_no", "person.id AS person_id", "person.full_name"
        )
    )


def build_term_dictionary(postings: DataFrame) -> DataFrame:
    """Aggregate document and occurrence counts for each term in each text field."""
    return (
        postings.filter("field != 'id'")
        .groupBy("field", "term")
        .agg(
            F.expr("count(*) AS doc_count"),
            F.expr("sum(freq) AS total_freq"),
            F.expr("max(freq) AS max_freq"),
        )
    )


def field_lengths(postings: DataFrame) -> DataFrame:
    """Count the term occurrences in each non-empty field, as ``(id, field, length)``.

    Passing only the totals rows from `build_postings` gives the same result from far fewer rows.
    """
    return postings.groupBy("id", "field").agg(F.expr("sum(freq) AS length"))


def diff_term_frequencies(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return postings whose frequency differs between two versions, treating missing ones as 0.

    Rows are repartitioned before aggregation. Postings are unique within a version, so map-side
    aggregation would only consume memory and spill.
    """
    num_partitions = get_task_count(
        new_df.sparkSession, new_df.count(), _POSTINGS_PER_TASK
    )
    key_cols = ("field", "term", "id")
    combined_df = old_df.selectExpr(
        *key_cols, "freq AS old_freq", "0L AS new_freq"
    ).union(new_df.selectExpr(*key_cols, "0L AS old_freq", "freq AS new_freq"))
    sums = (F.expr(f"sum({c}) AS {c}") for c in ("old_freq", "new_freq"))
    return (
        combined_df.repartition(num_partitions, "id")
        .groupBy(*key_cols)
        .agg(*sums)
        .filter("old_freq != new_freq")
    )


def compute_field_statistics(documents: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Compute size and length statistics for each text field in a single pass."""
    terms_df = analyze_fields(documents, analyzer, TEXT_FIELDS).selectExpr(
        "field",
        "size(occurrences) AS length",
        "posexplode_outer(array_distinct(occurrences.term)) AS (term_no, term)",
    )
    # Count each document once, on its first term. Empty documents fall under the null term.
    term_stats_df = terms_df.groupBy("field", "term").agg(
        F.expr("count(*) AS docs_with_term"),
        F.expr("count_if(term_no = 0) AS docs"),
        F.expr("sum(if(term_no = 0, length, 0)) AS total_freq"),
        F.expr("max(length) AS max_length"),
    )
    field_defaults_df = documents.sparkSession.sql(
        f"SELECT explode(array({literals.string_list(TEXT_FIELDS)})), NULL, 0L, 0L, 0L, 0L"
    )
    return (
        term_stats_df.union(field_defaults_df)
        .groupBy("field")
        .agg(
            F.expr("sum(docs) AS docs"),
            F.expr("sum(if(term IS NULL, docs_with_term, 0)) AS empty_docs"),
            F.expr("count(term) AS distinct_terms"),
            F.expr("sum(if(term IS NULL, 0, docs_with_term)) AS postings"),
            F.expr("sum(total_freq) AS total_freq"),
            F.expr("try_divide(sum(total_freq), sum(docs)) AS mean_length"),
            F.expr("max(max_length) AS max_length"),
        )
    )
