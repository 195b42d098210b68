"""Tests for the datasets written by the indexing jobs."""

from collections import Counter
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from reelindex.operators.documents import build_film_documents
from reelindex.operators.postings import (
    field_lengths,
    build_positional_postings,
    build_term_dictionary,
)
from reelindex.plans.search_index import (
    SearchIndex,
    plan_reanalysis,
    build_sorted_postings,
    update_postings,
)
from reelindex.sources.parquet import ParquetTables
from reelindex.sources.settings import read_analyzer
from tests.compare import assert_same_rows, collect_sorted_ids
from tests.costs import shuffled


@pytest.fixture(scope="module")
def analyzer(catalogue):
    return read_analyzer(catalogue["stop_words"])


def test_index_parts_reflect_last_successful_build(
    spark, catalogue, analyzer, tmp_path
):
    index = SearchIndex(spark, tmp_path)
    documents = build_film_documents(catalogue)
    index.build(documents.filter("id IN ('f1', 'f2')"), analyzer)
    with pytest.raises(Exception, match="title"):
        index.build(documents.drop("title"), analyzer)

    parts = index.read(
        "documents", "text_postings", "keyword_postings", "field_lengths"
    )
    assert [sorted(set(collect_sorted_ids(part))) for part in parts] == [
        ["f1", "f2"]
    ] * 4


def test_build_reads_postings_once_and_writes_them_sorted(
    spark, make_tables, analyzer, tmp_path
):
    num_docs = 200
    text = " ".join(f"word{i}" for i in range(16))
    folder = make_tables(
        movies=[{"id": f"f{n}", "description": text} for n in range(num_docs)]
    )
    index = SearchIndex(spark, tmp_path)
    with shuffled(spark) as metrics:
        index.build(ParquetTables(spark, folder)["movies"], analyzer)
    # Each document is read once to copy it and once per postings type. It has 17 postings in 2 fields.
    assert metrics.rows_read == num_docs * (3 + 17 + 2)

    (postings,) = index.read("text_postings")
    for file in postings.inputFiles():
        terms = pq.read_table(file)["term"].to_pylist()
        assert terms == sorted(terms)


def test_index_is_consistent_with_null_ids_duplicate_ids_and_empty_fields(
    spark, make_tables, analyzer, tmp_path
):
    movies = [
        *[
            {
                "id": "twice",
                "title": "Dogs and the dog",
                "actors_names": [None, "Ann Lee"],
            }
        ]
        * 2,
        {"id": None, "title": "Cats"},
        {"id": None, "title": "Mice", "description": ""},
        {"id": "-", "title": "The", "actors": [None], "writers": []},
    ]
    documents = ParquetTables(spark, make_tables(movies=movies))["movies"]
    index = SearchIndex(spark, tmp_path)
    index.build(documents, analyzer)

    postings, terms, lengths = index.read("text_postings", "terms", "field_lengths")
    assert_same_rows(postings, build_positional_postings(documents, analyzer))
    assert_same_rows(terms, build_term_dictionary(postings))
    assert_same_rows(lengths, field_lengths(postings))
    assert {("twice", "title", 4), (None, "title", 2)} <= set(lengths.collect())


def test_empty_catalogue_builds_empty_index(spark, make_tables, analyzer, tmp_path):
    index = SearchIndex(spark, tmp_path)
    index.build(build_film_documents(ParquetTables(spark, make_tables())), analyzer)
    parts = index.read(
        "documents", "text_postings", "keyword_postings", "terms", "field_lengths"
    )
    assert all(part.isEmpty() for part in parts)


def test_incremental_postings_update_matches_full_rebuild(catalogue, analyzer, target):
    old_docs = build_film_documents(catalogue)
    new_docs = old_docs.replace("The Running Dogs", "Dogs Sleeping", "title")
    target.overwrite(build_positional_postings(old_docs, analyzer))
    changes = update_postings(target, new_docs.filter("id = 'f1'"), analyzer)

    assert_same_rows(target.read(), build_positional_postings(new_docs, analyzer))
    assert sorted(changes.drop("field", "id").collect()) == [
        ("run", 1, 0),
        ("sleep", 0, 1),
    ]


def test_reanalysis_lists_only_documents_with_changed_terms(
    catalogue, analyzer, target
):
    possessive_first = replace(analyzer, steps=["possessive", *analyzer.steps])
    impact = plan_reanalysis(
        build_film_documents(catalogue), analyzer, possessive_first, target
    )
    assert impact.collect() == [("director's", "director'", "director", 1, 1)]
    assert collect_sorted_ids(target.read()) == ["f1"]


def test_sort_partition_size_stays_bounded_as_input_grows(
    spark, make_tables, analyzer, monkeypatch
):
    monkeypatch.setattr(
        "reelindex.plans.search_index._CHARACTERS_PER_TASK", 5000, raising=False
    )
    text = " ".join(f"word{i}" for i in range(16))
    for num_docs in (300, 1200):
        folder = make_tables(
            movies=[{"id": f"f{n}", "description": text} for n in range(num_docs)]
        )
        postings = build_sorted_postings(
            ParquetTables(spark, folder)["movies"], analyzer
        )
        partition_sizes = Counter(postings.selectExpr("spark_partition_id()").collect())
        assert (
            partition_sizes.total() == 17 * num_docs
            and max(partition_sizes.values()) < 1300
        )


def test_totals_do_not_increase_max_partition_size(spark, make_tables, analyzer):
    text = " ".join(f"word{i}" for i in range(16))
    folder = make_tables(
        movies=[{"id": f"f{n}", "description": text} for n in range(300)]
    )

    def get_max_partition_size(with_totals: bool) -> int:
        df = build_sorted_postings(
            ParquetTables(spark, folder)["movies"], analyzer, None, with_totals
        )
        return max(Counter(df.selectExpr("spark_partition_id()").collect()).values())

    assert get_max_partition_size(with_totals=True) <= get_max_partition_size(
        with_totals=False
    )
