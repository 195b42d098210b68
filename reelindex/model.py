"""Schemas for the catalogue, the search document and the sync logs."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import datetime
from typing import Protocol, runtime_checkable

from pyspark.sql import DataFrame

# Each role (``career.name``) populates a people array (``actors``) and a name array
# (``actors_names``).
ROLES = ("actor", "writer", "director")
PEOPLE_FIELDS = tuple(f"{role}s" for role in ROLES)
NAME_FIELDS = tuple(f"{field}_names" for field in PEOPLE_FIELDS)

PERSON_FIELDS = ("id", "full_name")
PEOPLE_TYPE = "array<struct<id:string,full_name:string>>"

# Document fields and their data types, in output order.
DOCUMENT_TYPES = {
    "id": "string",
    "title": "string",
    "description": "string",
    "rating": "double",
    "genres": "array<string>",
    **dict.fromkeys(NAME_FIELDS, "array<string>"),
    **dict.fromkeys(PEOPLE_FIELDS, PEOPLE_TYPE),
}
DOCUMENT_FIELDS = tuple(DOCUMENT_TYPES)
DOCUMENT_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in DOCUMENT_TYPES.items())

# Indexed fields, each mapped to a SQL expression that returns its values as an array of strings.
TEXT_FIELDS = {
    "title": "array(title)",
    "description": "array(description)",
    **{field: field for field in NAME_FIELDS},
    **{f"{field}.full_name": f"{field}.full_name" for field in PEOPLE_FIELDS},
}
TOKENIZED_FIELDS = {"id": "array(id)", **TEXT_FIELDS}
FILTER_FIELDS = {
    "genres": "genres",
    **{f"{field}.id": f"{field}.id" for field in PEOPLE_FIELDS},
}
KEYWORD_FIELDS = {"title.raw": "array(title)", **FILTER_FIELDS}

TABLE_SCHEMAS = {
    "filmwork": (
        "id string, title string, description string, rating decimal(3,1), updated_at timestamp_ntz"
    ),
    "person": "id string, full_name string, updated_at timestamp_ntz",
    "genre": "id string, name string, updated_at timestamp_ntz",
    "career": "id string, name string",
    "persons_filmworks": "filmwork_id string, person_id string, role_id string",
    "genres_filmworks": "filmwork_id string, genre_id string",
    "sync_marks": "source string, mark timestamp_ntz",
    "change_feed": (
        "change_id bigint, source string, id string, "
        "updated_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "movies": DOCUMENT_SCHEMA,
    "incoming_docs": "message_id bigint, sent_at timestamp_ntz, body string",
    "bulk_responses": "response_id bigint, received_at timestamp_ntz, http_status int, body string",
    "catalogue_edits": (
        "edit_id bigint, committed_at timestamp_ntz, source string, id string, title string, "
        "description string, rating decimal(3,1), full_name string, name string, "
        "updated_at timestamp_ntz"
    ),
    "stop_words": "lang string, word string",
}

# Default target search index and number of rows per batch or request.
DEFAULT_INDEX_NAME = "movies"
DEFAULT_BATCH_SIZE = 100

# Initial watermark for a table that has never been synced.
BACKFILL_WATERMARK = datetime(1700, 1, 1)

# The last processed ``updated_at`` per tracked table. Tables without a watermark have no entry.
Watermarks = Mapping[str, datetime]


@dataclass(frozen=True)
class LinkTable:
    """A many-to-many table that links ``filmwork_id`` to the rows of a child table."""

    table: str
    child_key: str


ROOT_TABLE = "filmwork"
LINK_TABLES = {
    "person": LinkTable("persons_filmworks", "person_id"),
    "genre": LinkTable("genres_filmworks", "genre_id"),
}
TRACKED_TABLES = (ROOT_TABLE, *LINK_TABLES)

# Composite key that identifies a row across the tracked tables.
RECORD_KEY = ["source", "id"]


class Catalogue(Protocol):
    """Table lookup by name, backed by a directory, a database or a plain dict of DataFrames."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


@runtime_checkable
class IndexedCatalogue(Catalogue, Protocol):
    """A catalogue, such as a database, where looking up a few keys is cheaper than a full scan."""

    def narrowed(self, name: str, keys: DataFrame) -> DataFrame:
        """Return a superset of the table's rows that match the single-column ``keys``."""


@runtime_checkable
class VersionedCatalogue(Catalogue, Protocol):
    """A catalogue that retains old row versions and deduplicates more cheaply for given keys."""

    def candidates(self, name: str, keys: DataFrame) -> DataFrame:
        """Return a superset of the table's current rows that match the single-column ``keys``."""


def validate_tracked_tables(sources: Iterable[str]) -> tuple[str, ...]:
    """Return the distinct table names. Raise ValueError if there are none or any is untracked."""
    names = tuple(dict.fromkeys(sources))
    if not names or not set(names) <= set(TRACKED_TABLES):
        raise ValueError(
            f"expected some of the tracked tables {TRACKED_TABLES}, got {names}"
        )
    return names
