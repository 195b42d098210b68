"""Denormalize six relational tables into one nested document per film.

Each link table is aggregated to one row per film before it is joined to the films. Joining
everything first would multiply a film's genres by its credits and repeat its description on
every row.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelindex.functions import literals
from reelindex.functions.arrays import lower_each, null_if_empty
from reelindex.functions.documents import (
    known_rating,
    lower_names,
    extract_names,
    person_struct,
)
from reelindex.functions.packed_ids import pack_id, unpacked
from reelindex.model import (
    LINK_TABLES,
    NAME_FIELDS,
    PEOPLE_FIELDS,
    ROLES,
    ROOT_TABLE,
    TRACKED_TABLES,
    Catalogue,
    IndexedCatalogue,
    Watermarks,
)
from reelindex.operators.changes import get_affected_ids, changed_rows, is_changed
from reelindex.operators.frames import with_computed_columns
from reelindex.operators.selection import (
    candidate_rows,
    estimate_size_bytes,
    can_broadcast,
    rows_with_keys,
)
from reelindex.operators.skew import skew_join
from reelindex.workspace import stored

FILM_COLUMNS = ("title", "description", "rating")

# Rough size of a film's cast and crew. Affects only the query plan, not the results.
_PEOPLE_PER_FILM = 10


def filter_catalogue(
    catalogue: Catalogue, ids: DataFrame, stray_links: bool = False
) -> Catalogue:
    """Filter the catalogue to the films with the given ids and all their links.

    Spark does not push a filter on the films into the aggregated side of an outer join, so the
    link tables are filtered here too. The person table is also pre-filtered if it would otherwise
    be shuffled in full to join with a small fraction of the credits.

    Callers that join the links to the films anyway can set ``stray_links`` to allow links of other
    films in the result. For large id sets, this avoids a shuffle of each link table.
    """
    can_broadcast_ids = can_broadcast(ids)
    select_links = (
        candidate_rows if stray_links and not can_broadcast_ids else rows_with_keys
    )
    tables = {name: catalogue[name] for name in (*LINK_TABLES, "career")}
    if can_broadcast_ids:
        tables[ROOT_TABLE] = rows_with_keys(catalogue, ROOT_TABLE, ids)
    else:
        # A plain join leaves the films partitioned by id, so later joins avoid reshuffling them.
        tables[ROOT_TABLE] = candidate_rows(catalogue, ROOT_TABLE, ids).join(
            ids.distinct(), "id"
        )
    for link in LINK_TABLES.values():
        tables[link.table] = select_links(
            catalogue, link.table, ids.toDF("filmwork_id")
        )
    # Large credit sets are rescanned rather than materialized. Avoid the extra scan on a database.
    can_rescan = not isinstance(catalogue, IndexedCatalogue)
    should_prefilter = can_broadcast_ids or (
        can_rescan and not _likely_covers_most_people(ids, tables["person"])
    )
    if should_prefilter and not can_broadcast(tables["person"]):
        if can_broadcast_ids:
            tables["persons_filmworks"] = stored(tables["persons_filmworks"])
        person_ids = tables["persons_filmworks"].selectExpr("person_id AS id")
        filter_people = rows_with_keys if can_broadcast(person_ids) else candidate_rows
        tables["person"] = filter_people(catalogue, "person", person_ids)
    return tables


def _likely_covers_most_people(ids: DataFrame, people: DataFrame) -> bool:
    """Estimate from the byte size of the ids whether these films credit over half of all people.

    If so, building a filter on the person table would process more rows than the filter could drop.
    """
    return (
        _PEOPLE_PER_FILM * estimate_size_bytes(ids)
        > estimate_size_bytes(people.select("id")) / 2
    )


def _select_genres(catalogue: Catalogue) -> DataFrame:
    return catalogue["genre"].selectExpr("id AS genre_id", "name AS genre")


def _select_roles(catalogue: Catalogue) -> DataFrame:
    return catalogue["career"].selectExpr("id AS role_id", "name AS role")


def _select_people(catalogue: Catalogue) -> DataFrame:
    return catalogue["person"].selectExpr("id AS person_id", "full_name")


def join_genre_names(catalogue: Catalogue) -> DataFrame:
    """Return ``(filmwork_id, genre_id, genre)`` for every link to an existing genre."""
    links = catalogue["genres_filmworks"].join(_select_genres(catalogue), "genre_id")
    return links.select("filmwork_id", "genre_id", "genre")


def get_role_links(catalogue: Catalogue) -> DataFrame:
    """Return ``(filmwork_id, person_id, role)`` for links whose role is in `ROLES`."""
    roles = _select_roles(catalogue).filter(f"role IN ({literals.string_list(ROLES)})")
    links = catalogue["persons_filmworks"].join(roles, "role_id")
    return links.select("filmwork_id", "person_id", "role")


def get_named_credits(catalogue: Catalogue) -> DataFrame:
    """Return the `get_role_links` rows whose person exists, adding ``full_name``.

    A single placeholder person can account for a large share of all credits. Nothing before or
    after this join groups by person, so adaptive query execution can split that skewed key.
    """
    return get_role_links(catalogue).join(_select_people(catalogue), "person_id")


def join_films_with_genres(catalogue: Catalogue) -> DataFrame:
    """Return one row per film and genre link. Films without genres get one row with nulls."""
    genres = join_genre_names(catalogue).withColumnRenamed("filmwork_id", "id")
    return _skew_safe_left_join(catalogue, genres)


def join_films_with_credits(catalogue: Catalogue) -> DataFrame:
    """Return one row per film and credit. Films without credits get one row with nulls."""
    credits = (
        catalogue["persons_filmworks"]
        .join(_select_people(catalogue), "person_id")
        .join(_select_roles(catalogue), "role_id", "left")
        .selectExpr("filmwork_id AS id", "person_id", "full_name", "role")
    )
    return _skew_safe_left_join(catalogue, credits)


def _skew_safe_left_join(catalogue: Catalogue, child_rows: DataFrame) -> DataFrame:
    """Left join films to ``child_rows`` via inner and anti joins, so Spark can split skewed keys."""
    films = catalogue[ROOT_TABLE].select("id", *FILM_COLUMNS)
    unmatched_films = films.join(child_rows.select("id").distinct(), "id", "left_anti")
    return skew_join(films, child_rows, "id").unionByName(
        unmatched_films, allowMissingColumns=True
    )


def _people_by_role(decode_id: Callable[[str], str] = str) -> list[Column]:
    credits = "collect_set(struct(person_id, full_name))"
    to_person = (
        f"credit -> {person_struct(decode_id('credit.person_id'), 'credit.full_name')}"
    )
    agg_exprs = {
        field: f"sort_array(transform({credits} FILTER (WHERE role = '{role}'), {to_person}))"
        for role, field in zip(ROLES, PEOPLE_FIELDS)
    }
    return [
        F.expr(f"{null_if_empty(expr)} AS {field}") for field, expr in agg_exprs.items()
    ]


def _with_packed_ids(df: DataFrame, *id_cols: str) -> DataFrame:
    packed = with_computed_columns(
        df, **{f"packed_{name}": pack_id(name) for name in id_cols}
    )
    return packed.drop(*id_cols).withColumnsRenamed(
        {f"packed_{name}": name for name in id_cols}
    )


def collect_genres_per_film(catalogue: Catalogue) -> DataFrame:
    """Return ``(id, genres)`` with the sorted, distinct genre names for each film id."""
    genres = join_genre_names(catalogue).filter(
        "filmwork_id IS NOT NULL AND genre IS NOT NULL"
    )
    return genres.groupBy(F.expr("filmwork_id AS id")).agg(
        F.expr("sort_array(collect_set(genre)) AS genres")
    )


def collect_people_per_film(catalogue: Catalogue) -> DataFrame:
    """Return ``(id, actors, writers, directors)`` with each film's distinct people, sorted by id.

    If the person table is too large to broadcast, every credit is shuffled twice, so string ids
    are encoded with `pack_id` to reduce shuffle size.
    """
    tables = {
        name: catalogue[name] for name in ("persons_filmworks", "person", "career")
    }
    links = tables["persons_filmworks"]
    people = tables["person"]
    decode_id = str
    id_dtypes = (
        links.select("filmwork_id", "person_id").dtypes + people.select("id").dtypes
    )
    if all(dtype == "string" for _, dtype in id_dtypes) and not can_broadcast(
        _select_people(tables)
    ):
        tables["persons_filmworks"] = _with_packed_ids(
            links, "filmwork_id", "person_id"
        )
        tables["person"], decode_id = _with_packed_ids(people, "id"), unpacked
    credits = get_named_credits(tables).filter("filmwork_id IS NOT NULL")
    return credits.groupBy(F.expr(f"{decode_id('filmwork_id')} AS id")).agg(
        *_people_by_role(decode_id)
    )


def nest_credits(flat_credits: DataFrame) -> DataFrame:
    """Aggregate rows in the `join_films_with_credits` schema (e.g. an export) to one per film."""
    film_aggs = (F.expr(f"any_value({column}) AS {column}") for column in FILM_COLUMNS)
    return flat_credits.groupBy("id").agg(*film_aggs, *_people_by_role())


def denormalize_films(catalogue: Catalogue) -> DataFrame:
    """Return one row per film with its genres and people, leaving source values unchanged."""
    return (
        catalogue[ROOT_TABLE]
        .select("id", *FILM_COLUMNS)
        .join(collect_genres_per_film(catalogue), "id", "left")
        .join(collect_people_per_film(catalogue), "id", "left")
    )


def to_documents(films: DataFrame, names_from_actors: bool = False) -> DataFrame:
    """Convert the output of `denormalize_films` into search documents.

    Arrays are lowercased after deduplication, so ``Drama`` and ``drama`` remain two entries.
    ``names_from_actors`` populates all three name arrays from the actors, to match older indexes.
    """
    normalized = films.selectExpr(
        "id",
        "title",
        "description",
        f"{known_rating('rating')} AS rating",
        f"{lower_each('genres')} AS genres",
        *(
            f"{lower_names(people_field)} AS {people_field}"
            for people_field in PEOPLE_FIELDS
        ),
    )
    name_exprs = (
        f"{extract_names('actors' if names_from_actors else people_field)} AS {name_field}"
        for people_field, name_field in zip(PEOPLE_FIELDS, NAME_FIELDS)
    )
    return normalized.selectExpr(
        "id", *FILM_COLUMNS, "genres", *name_exprs, *PEOPLE_FIELDS
    )


def build_film_documents(
    catalogue: Catalogue, ids: DataFrame | None = None
) -> DataFrame:
    """Build documents for all films, or only for the given ids. Unknown ids are ignored."""
    tables = (
        catalogue if ids is None else filter_catalogue(catalogue, ids, stray_links=True)
    )
    return to_documents(denormalize_films(tables))


def build_backfill_documents(catalogue: Catalogue, changes: DataFrame) -> DataFrame:
    """Build the documents affected by the ``changes`` of a backfill (a run without watermarks).

    Nearly every film is affected, so this builds all documents and then drops the few unaffected
    ones. Mapping every change to its films would add two more shuffles of each link table.
    """
    unchanged_ids = stored(
        catalogue[ROOT_TABLE].filter(f"({is_changed(None)}) IS NOT TRUE").select("id")
    )
    affected_ids = get_affected_ids(
        filter_catalogue(catalogue, unchanged_ids), changes, list(LINK_TABLES)
    )
    unaffected_ids = unchanged_ids.join(affected_ids, "id", "left_anti")
    return build_film_documents(catalogue).join(unaffected_ids, "id", "left_anti")


def build_affected_documents(
    catalogue: Catalogue, changes: DataFrame, sources: Sequence[str] = TRACKED_TABLES
) -> DataFrame:
    """Build the documents affected by a materialized change set.

    The affected ids are materialized too, so Spark knows their size before shuffling a large table.
    """
    return build_film_documents(
        catalogue, stored(get_affected_ids(catalogue, changes, sources))
    )


def build_pending_documents(catalogue: Catalogue, watermarks: Watermarks) -> DataFrame:
    """Build the documents that a sync from the given watermarks would write."""
    return build_affected_documents(
        catalogue, stored(changed_rows(catalogue, watermarks))
    )
