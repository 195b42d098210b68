"""Test that syncs shuffle only the required rows, even when there are too many keys to broadcast."""

import pytest

from reelindex.model import TABLE_SCHEMAS
from reelindex.operators.changes import get_changed_keys
from reelindex.operators.documents import build_affected_documents, build_film_documents
from reelindex.operators.selection import can_broadcast
from reelindex.sinks.replica import Replica
from reelindex.sources.parquet import ParquetTables
from reelindex.workspace import stored
from tests.compare import assert_same_rows, collect_rows
from tests.costs import shuffled
from tests.settings import LARGE_DATA_SETTINGS

NUM_FILMS = 5000


@pytest.fixture
def tables(spark, make_tables):
    """Return a catalogue with eight actors per film and no actors shared between films."""
    folder = make_tables(
        filmwork=[(f"f{n}", f"Film {n}", None, None, None) for n in range(NUM_FILMS)],
        person=[(f"p{n}", f"Person {n}", None) for n in range(8 * NUM_FILMS)],
        career=[("c", "actor")],
        persons_filmworks=[(f"f{n // 8}", f"p{n}", "c") for n in range(8 * NUM_FILMS)],
    )
    return ParquetTables(spark, folder)


def test_change_event_batch_avoids_full_table_shuffle(spark, tables, configure):
    expected = collect_rows(
        build_film_documents(tables).filter("int(substr(id, 2)) < 50")
    )
    configure(LARGE_DATA_SETTINGS)
    changes = stored(
        spark.range(50).selectExpr("'person' AS source", "'p' || (8 * id) AS id")
    )
    with shuffled(spark) as metrics:
        assert_same_rows(build_affected_documents(tables, changes), expected)
    assert metrics.rows < NUM_FILMS


def test_few_films_with_many_credits_avoid_full_person_table_shuffle(
    spark, tables, configure
):
    expected = collect_rows(
        build_film_documents(tables).filter("int(substr(id, 2)) < 500")
    )
    ids = stored(spark.range(0, 500, 1, 1).selectExpr("'f' || id AS id"))
    configure({"spark.sql.autoBroadcastJoinThreshold": "4k"})
    with shuffled(spark) as metrics:
        assert_same_rows(build_film_documents(tables, ids), expected)
    # Per credit: one filter bitmap word, one person row, one link row and at most one film row.
    assert metrics.rows < 4 * 8 * 500


def test_build_scans_credits_once_when_films_reference_most_people(
    spark, tables, configure
):
    expected = collect_rows(
        build_film_documents(tables).filter("int(substr(id, 2)) < 4000")
    )
    ids = stored(spark.range(4000).selectExpr("'f' || id AS id"))
    configure(LARGE_DATA_SETTINGS)
    with shuffled(spark) as metrics:
        assert_same_rows(build_film_documents(tables, ids), expected)
    # One scan each of credits and people; films and IDs together add fewer rows than either scan.
    assert metrics.rows_read < 3 * 8 * NUM_FILMS


@pytest.fixture
def replica(spark, tables, tmp_path):
    catalogue_replica = Replica(spark, tmp_path / "replica")
    catalogue_replica.start_from(tables)
    return catalogue_replica


@pytest.fixture
def edits(spark):
    """Return edits that update the titles of a fifth of the films and insert one genre."""
    rows = [
        {"source": "filmwork", "id": f"f{n}", "title": f"Cut {n}"}
        for n in range(0, NUM_FILMS, 5)
    ]
    rows.append({"source": "genre", "id": "g", "name": "Drama"})
    return stored(spark.createDataFrame(rows, TABLE_SCHEMAS["catalogue_edits"]))


@pytest.mark.parametrize("threshold", ["-1", "2k"], ids=["many ids", "few ids"])
def test_rebuild_from_updated_replica_scans_films_once(
    spark, replica, edits, configure, threshold
):
    replica.apply(edits)
    expected = collect_rows(
        build_film_documents(replica).filter("int(substr(id, 2)) < 50")
    )
    ids = stored(spark.range(0, 50, 1, 1).selectExpr("'f' || id AS id"))
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    documents = build_film_documents(replica, ids)
    assert_same_rows(documents, expected)
    with shuffled(spark) as metrics:
        assert (
            sum(
                row.title.startswith("Cut")
                for row in documents.select("title").collect()
            )
            == 10
        )
    assert metrics.rows_read < 2 * NUM_FILMS and metrics.rows < 500


def test_broadcast_eligibility_is_evaluated_per_source_table(replica, edits, configure):
    changes = replica.apply(edits)
    assert_same_rows(changes, edits.select("source", "id"))
    configure({"spark.sql.autoBroadcastJoinThreshold": "2k"})
    assert can_broadcast(get_changed_keys(changes, "genre"))
    assert not can_broadcast(get_changed_keys(changes, "filmwork"))


def test_lookup_shuffles_few_unmatched_rows(spark, target, configure):
    target.overwrite(
        spark.range(20_000).selectExpr("string(id div 10) AS id", "id AS term")
    )
    configure(LARGE_DATA_SETTINGS)
    with shuffled(spark) as metrics:
        matched_rows = target.lookup(
            spark.range(100).selectExpr("string(id) AS id")
        ).collect()
    assert sorted(row.term for row in matched_rows) == list(range(1000))
    assert metrics.rows < 2000


def test_read_after_upserts_does_not_shuffle_unchanged_or_superseded_rows(
    spark, target, configure
):
    text_expr = "array_join(transform(sequence(1, 16), n -> sha2(id || '/' || n, 256)), '') AS text"
    for version, num_rows in enumerate([4000, 2100, 2000]):
        key_expr = "string(nullif(id, 0)) AS id"
        target.upsert(
            spark.range(num_rows).selectExpr(
                key_expr, f"{version} AS edition", text_expr
            )
        )
    expected = collect_rows(target.read())
    configure(LARGE_DATA_SETTINGS)
    with shuffled(spark) as metrics:
        assert_same_rows(target.read(), expected)
    assert len(expected) == 4002 and metrics.size < 500 * 1024
