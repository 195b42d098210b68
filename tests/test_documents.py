"""Test the document build on a catalogue small enough to verify by hand."""

import json

import pytest
from pyspark.sql.types import StructType

from reelindex.model import DOCUMENT_SCHEMA, NAME_FIELDS
from reelindex.queries.documents import build_documents, build_documents_actor_names
from reelindex.queries.fields import document_json
from tests.compare import assert_same_rows, collect_rows, read_table_rows

ANN, OTHER_ANN = (
    {"id": person_id, "full_name": "ann lee"} for person_id in ("p1", "p3")
)
IVAN = {"id": "p2", "full_name": "иван петров"}


@pytest.fixture(scope="module")
def documents(spark, catalogue):
    return {
        row["id"]: row for row in collect_rows(build_documents(spark, catalogue.folder))
    }


def test_documents_match_declared_schema(spark, catalogue):
    expected_schema = StructType.fromDDL(DOCUMENT_SCHEMA).simpleString()
    assert (
        build_documents(spark, catalogue.folder).schema.simpleString()
        == expected_schema
    )


def test_links_are_deduplicated_by_id_not_name(documents):
    assert documents["f1"] == {
        "id": "f1",
        "title": "The Running Dogs",
        "description": "The director's cut",
        "rating": 8.6,
        "genres": ["drama", "drama"],
        "actors_names": ["ann lee", "ann lee"],
        "writers_names": ["иван петров"],
        "directors_names": ["ann lee"],
        "actors": [ANN, OTHER_ANN],
        "writers": [IVAN],
        "directors": [ANN],
    }


def test_zero_rating_and_unmapped_roles_produce_nulls(documents):
    non_null_fields = {
        field for field, value in documents["f2"].items() if value is not None
    }
    assert non_null_fields == {"id", "title", "genres"}


def test_film_without_links_still_has_a_document(documents):
    non_null_fields = {
        field: value for field, value in documents["f3"].items() if value is not None
    }
    assert non_null_fields == {"id": "f3", "title": "No Links", "description": ""}


def test_keeps_people_with_null_names_and_drops_orphan_credits(documents):
    film = documents["f5"]
    assert film["actors"] == [{"id": "p4", "full_name": None}]
    assert film["actors_names"] is None and film["directors"] is None


def test_links_to_missing_film_produce_no_document(documents):
    assert sorted(documents) == ["f1", "f2", "f3", "f4", "f5", "f6"]


def test_json_contains_all_fields_in_order(spark, sample_dir):
    parsed = [
        json.loads(row.source_line)
        for row in document_json(spark, sample_dir).collect()
    ]
    assert_same_rows(parsed, read_table_rows(sample_dir, "movies"))


def test_actor_names_variant_populates_all_name_fields_from_actors(spark, catalogue):
    rows = collect_rows(build_documents_actor_names(spark, catalogue.folder))
    legacy_docs = {row["id"]: row for row in rows}
    assert [legacy_docs["f1"][field] for field in NAME_FIELDS] == [
        ["ann lee", "ann lee"]
    ] * 3
    assert legacy_docs["f4"]["writers_names"] is None and legacy_docs["f4"][
        "writers"
    ] == [IVAN]
