"""Build an offline search index and update postings incrementally."""

from collections.abc import Mapping
from math import ceil

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reelindex.files import Folder
from reelindex.functions.text import Analyzer
from reelindex.model import KEYWORD_FIELDS, TOKENIZED_FIELDS
from reelindex.operators.analysis import (
    Fields,
    find_changed_terms,
    find_documents_with_tokens,
    vocabulary,
)
from reelindex.operators.frames import get_task_count
from reelindex.operators.postings import (
    build_keyword_postings,
    field_lengths,
    diff_term_frequencies,
    build_positional_postings,
    build_term_dictionary,
)
from reelindex.sinks.journal import PublishedFolder
from reelindex.sinks.table import KeyedTable
from reelindex.workspace import materialize, stored

# Target text size per sort task. Postings need about twenty times as much memory as their text.
_CHARACTERS_PER_TASK = 6_000_000

# Field totals are sorted along with the postings, so each is budgeted as one extra long token.
_CHARACTERS_PER_TOTAL = 10

_MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


class SearchIndex:
    """Documents, their postings and a term dictionary, published together as one build.

    The parts are ``documents``, ``text_postings``, ``keyword_postings``, ``terms`` and
    ``field_lengths``, which is aggregated from the intermediate ``field_totals`` folder. Postings
    are sorted within each file, so a search reads only the pages that may contain its terms.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.builds = PublishedFolder(spark, path)

    def build(self, documents: DataFrame, analyzer: Analyzer) -> None:
        """Write all parts, deriving each from the written documents to keep them consistent."""
        with self.builds.replace() as folder:

            def write_part(part: str, df: DataFrame) -> DataFrame:
                df.write.parquet(f"{folder}/{part}")
                return self.spark.read.schema(df.schema).parquet(f"{folder}/{part}")

            sizes = Observation()
            keyword_size = _character_count_agg(KEYWORD_FIELDS).alias("keywords")
            stored_docs = write_part(
                "documents", documents.observe(sizes, keyword_size, *_text_size_aggs())
            )
            keywords = build_keyword_postings(
                _repartition_by_text_size(stored_docs, sizes.get["keywords"])
            )
            write_part("keyword_postings", keywords.sortWithinPartitions("value"))
            postings_and_totals = build_sorted_postings(
                stored_docs, analyzer, sizes.get, with_totals=True
            )
            postings, totals = _write_postings_and_totals(postings_and_totals, folder)
            write_part("terms", build_term_dictionary(postings))
            # Only duplicate ids have totals to sum, so map-side aggregation would waste memory.
            write_part(
                "field_lengths",
                field_lengths(_repartition_by_text_size(totals, sizes.get["text"])),
            )

    def read(self, *parts: str) -> list[DataFrame]:
        """Read the given parts of the current build."""
        folder = self.builds.current()
        return [self.spark.read.parquet(f"{folder}/{part}") for part in parts]


def _character_count_agg(fields: Fields) -> Column:
    """Return an aggregate for the total character count of the given fields."""
    return F.expr(
        f"coalesce(sum(length(concat_ws(' ', {', '.join(fields.values())}))), 0)"
    )


def _text_size_aggs() -> list[Column]:
    return [
        F.expr("count(*) AS documents"),
        _character_count_agg(TOKENIZED_FIELDS).alias("text"),
    ]


def _repartition_by_text_size(
    df: DataFrame, num_chars: int, num_totals: int = 0
) -> DataFrame:
    """Repartition by id, scaling the partition count with the text and totals to bound task size.

    File splits do not bound it: the postings from one compressed split can take gigabytes.
    """
    num_tasks = get_task_count(df.sparkSession, num_chars, _CHARACTERS_PER_TASK)
    # Only a field with postings has a total, so totals at most double the row count.
    growth_factor = min(2, 1 + num_totals * _CHARACTERS_PER_TOTAL / max(num_chars, 1))
    return df.repartition(ceil(num_tasks * growth_factor), "id")


def build_sorted_postings(
    documents: DataFrame,
    analyzer: Analyzer,
    sizes: Mapping[str, int] | None = None,
    with_totals: bool = False,
) -> DataFrame:
    """Build text postings in storage order: sorted by term within each partition.

    The documents are scanned twice unless ``sizes`` supplies the results of `_text_size_aggs`.
    """
    sizes = sizes or documents.select(*_text_size_aggs()).first().asDict()
    num_totals = sizes["documents"] * len(TOKENIZED_FIELDS) if with_totals else 0
    repartitioned = _repartition_by_text_size(documents, sizes["text"], num_totals)
    return build_positional_postings(
        repartitioned, analyzer, with_totals
    ).sortWithinPartitions("term")


def _write_postings_and_totals(df: DataFrame, path: str) -> list[DataFrame]:
    """Write postings and field totals to separate folders in one pass, and read both back."""
    spark = df.sparkSession
    parts = ("text_postings", "field_totals")
    labelled = df.withColumn(
        "part", F.when(F.isnotnull("term"), parts[0]).otherwise(parts[1])
    )
    # A task that hits the open-writer limit re-sorts by partition column, losing the term order.
    previous_limit = spark.conf.get(_MAX_FILE_WRITERS_KEY)
    spark.conf.set(_MAX_FILE_WRITERS_KEY, len(parts) + 1)
    try:
        labelled.write.partitionBy("part").parquet(path, mode="append")
    finally:
        spark.conf.set(_MAX_FILE_WRITERS_KEY, previous_limit)
    folder = Folder(spark, path)
    for part in parts:
        if folder.exists(f"part={part}"):
            folder.rename(f"part={part}", part)
        else:
            df.limit(0).write.parquet(f"{path}/{part}")
    return [spark.read.schema(df.schema).parquet(f"{path}/{part}") for part in parts]


def update_postings(
    postings: KeyedTable, documents: DataFrame, analyzer: Analyzer
) -> DataFrame:
    """Replace all postings for the given documents, and return those whose frequency changed."""
    documents = stored(documents)
    ids = documents.select("id")
    old_postings = postings.lookup(ids)
    version = postings.upsert(build_sorted_postings(documents, analyzer), replacing=ids)
    return diff_term_frequencies(old_postings, postings.read(since=version))


def plan_reanalysis(
    documents: DataFrame,
    old_analyzer: Analyzer,
    new_analyzer: Analyzer,
    reindex_ids: KeyedTable,
) -> DataFrame:
    """Write the ids of the documents that a new analyzer would index differently.

    Returns the affected tokens with their old and new terms, and document and occurrence counts.
    """
    changed_terms = stored(
        find_changed_terms(vocabulary(documents), old_analyzer, new_analyzer)
    )
    affected_docs = materialize(find_documents_with_tokens(documents, changed_terms))
    reindex_ids.overwrite(affected_docs.select("id").distinct())
    doc_counts = affected_docs.groupBy("token").agg(F.expr("count(*) AS docs"))
    impact = changed_terms.join(doc_counts, "token")
    return impact.select("token", "old_term", "new_term", "docs", "occurrences")
