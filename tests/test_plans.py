"""Tests for the physical plan properties that the jobs rely on at scale."""

import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from reelindex.model import TABLE_SCHEMAS
from reelindex.operators.documents import build_film_documents, build_pending_documents
from reelindex.operators.ordering import SLICE_COLUMN, SlicedWindow
from reelindex.operators.postings import (
    build_keyword_postings,
    build_positional_postings,
)
from reelindex.operators.responses import explode_response_items
from reelindex.operators.skew import skew_join
from reelindex.operators.validation import with_rejection_reason, get_valid_documents
from reelindex.plans.sync import ScanOptions, find_pending
from reelindex.queries.changes import scan_changes
from reelindex.queries.documents import changed_documents
from reelindex.queries.search import top_rated_by_genre
from reelindex.queries.text import load_analyzer, tokenize_word_boundaries
from reelindex.sources.parquet import ParquetTables
from tests.compare import assert_same_rows, get_query_plan
from tests.settings import LARGE_DATA_SETTINGS, SKEW_SETTINGS


@pytest.fixture
def skewed(spark, configure):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    configure(LARGE_DATA_SETTINGS)
    return spark.range(0, 30_000, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 500) AS key", "pmod(hash(id), 100) AS value"
    )


def test_change_scan_pushes_down_watermarks_and_prunes_columns(spark, sample_dir):
    plan = get_query_plan(scan_changes(spark, sample_dir))
    assert plan.count("GreaterThanOrEqual(updated_at") == 3
    assert plan.count("ReadSchema: struct<id:string,updated_at:timestamp_ntz>") == 3


def test_document_build_avoids_python_udfs_and_cross_joins(spark, sample_dir):
    plan = get_query_plan(changed_documents(spark, sample_dir))
    assert not any(
        operator in plan for operator in ("Python", "Cartesian", "NestedLoop")
    )


def test_small_sync_filters_large_tables_before_shuffle(spark, sample_dir, configure):
    tables = ParquetTables(spark, sample_dir)
    configure({"spark.sql.autoBroadcastJoinThreshold": tables.size("person") // 4})
    pending = find_pending(
        tables, {"filmwork": datetime(2024, 6, 28)}, ScanOptions(["filmwork"])
    )
    assert get_query_plan(pending.documents).count("BroadcastHashJoin LeftSemi") == 3
    assert "SortMergeJoin LeftSemi" not in get_query_plan(pending.documents)
    assert not pending.ids.isEmpty()
    assert_same_rows(
        pending.documents, build_film_documents(tables).join(pending.ids, "id")
    )


def test_small_change_set_uses_broadcast_semi_joins(spark, sample_dir, configure):
    tables = ParquetTables(spark, sample_dir)
    configure({"spark.sql.autoBroadcastJoinThreshold": tables.size("person") // 4})
    watermarks = {
        "filmwork": datetime(2024, 6, 28),
        "person": datetime.max,
        "genre": datetime.max,
    }
    plan = get_query_plan(build_pending_documents(tables, watermarks))
    assert (
        plan.count("BroadcastHashJoin LeftSemi") == 3
        and "SortMergeJoin LeftSemi" not in plan
    )


def test_word_boundary_tokenizer_avoids_python_udfs(spark, sample_dir):
    assert "Python" not in get_query_plan(tokenize_word_boundaries(spark, sample_dir))


def test_word_boundary_tokenizer_avoids_per_segment_rlike(spark, sample_dir):
    assert "RLIKE" not in get_query_plan(tokenize_word_boundaries(spark, sample_dir))


def test_postings_avoid_shuffle_and_tokenize_once(spark, catalogue):
    movies = catalogue["movies"]
    analyzer = load_analyzer(spark, catalogue.folder)
    plan = get_query_plan(
        build_positional_postings(movies, analyzer).filter("freq > 1")
    )
    assert "Exchange" not in plan + get_query_plan(build_keyword_postings(movies))
    assert "Python" not in plan and plan.count("regexp_extract_all(") == 1


def test_filters_do_not_reparse_json(catalogue):
    assert (
        get_query_plan(
            get_valid_documents(with_rejection_reason(catalogue["incoming_docs"]))
        ).count("parseJson")
        == 1
    )
    failed_df = explode_response_items(catalogue["bulk_responses"]).filter("failed")
    assert get_query_plan(failed_df).count("parseJson") == 1


def test_top_n_applies_partial_limit_before_shuffle(spark, sample_dir):
    assert "row_number(), 50, Partial" in get_query_plan(
        top_rated_by_genre(spark, sample_dir)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_join_splits_hot_key_between_aggregations(skewed, configure, how):
    configure(SKEW_SETTINGS)
    counts_df = skewed.groupBy("key").count()
    totals_df = (
        skew_join(skewed, counts_df, "key", how)
        .groupBy("key")
        .agg(F.expr("sum(hash(*)) AS sum"))
    )
    rows = [row.asDict() for row in totals_df.collect()]
    assert "skew=true" in get_query_plan(totals_df)
    baseline_df = skewed.join(counts_df, "key", how).selectExpr(
        "id", "key", "* EXCEPT (id, key)"
    )
    assert_same_rows(
        rows, baseline_df.groupBy("key").agg(F.expr("sum(hash(*)) AS sum"))
    )


def test_document_build_uses_skew_join_for_hot_person_id(skewed, configure, catalogue):
    configure(SKEW_SETTINGS)
    tables = {name: catalogue[name] for name in TABLE_SCHEMAS}
    tables["persons_filmworks"] = skewed.selectExpr(
        "'f' || id AS filmwork_id", "'p' || (key + 1) AS person_id", "'c1' AS role_id"
    )
    documents = build_film_documents(tables)
    documents.collect()
    assert re.search(
        r"skew=true\).*\nLeft keys \[1\]: \[person_id", get_query_plan(documents)
    )


def test_sliced_window_matches_standard_window_and_splits_hot_key(skewed):
    window = SlicedWindow(keys=["key"], order=["id"])
    sliced_df = window.slice(skewed)
    assert sliced_df.filter("key = 0").select(SLICE_COLUMN).distinct().count() > 1

    cumulative_df = window.before(
        sliced_df, total=("sum", "value"), highest=("max", "value")
    )
    frame = "OVER (PARTITION BY key ORDER BY id {} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    assert_same_rows(
        window.after(cumulative_df, lowest=("min", "value")).drop(SLICE_COLUMN),
        skewed.selectExpr(
            "*",
            f"coalesce(sum(value) {frame.format('ASC')}, 0) AS total",
            f"max(value) {frame.format('ASC')} AS highest",
            f"min(value) {frame.format('DESC')} AS lowest",
        ),
    )
