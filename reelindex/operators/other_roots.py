"""Search documents whose root entity is a person or a genre."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelindex.functions.arrays import labels_where
from reelindex.functions.documents import known_rating
from reelindex.model import ROLES, ROOT_TABLE, Catalogue
from reelindex.operators.changes import get_changed_keys
from reelindex.operators.documents import get_role_links
from reelindex.operators.skew import skew_join, top_n_per_group
from reelindex.workspace import materialize


def build_person_documents(
    catalogue: Catalogue, ids: DataFrame | None = None, max_known_for: int = 10
) -> DataFrame:
    """Build documents for all people, or only those in ``ids``, passing its extra columns through.

    Each person's films are limited to the top ``max_known_for`` on the map side, before any list
    is collected.
    """
    people = catalogue["person"].selectExpr("id", "lower(full_name) AS full_name")
    links = (
        get_role_links(catalogue)
        .withColumnRenamed("person_id", "id")
        .filter("id IS NOT NULL")
    )
    if ids is not None:
        people = people.join(ids, "id")
        links = skew_join(links, ids.select("id"), "id", "left_semi")

    films = catalogue[ROOT_TABLE].selectExpr(
        "id AS filmwork_id", "title", f"{known_rating('rating')} AS rating"
    )
    role_flags = links.groupBy("id", "filmwork_id").agg(
        *(F.expr(f"bool_or(role = '{role}') AS {role}") for role in ROLES)
    )
    credits = materialize(role_flags.join(films, "filmwork_id"))

    roles = labels_where({role: f"bool_or({role})" for role in sorted(ROLES)})
    person_stats = credits.groupBy("id").agg(
        F.expr(f"{roles} AS roles"), F.expr("count(*) AS films")
    )
    order = ["rating DESC NULLS LAST", "filmwork_id"]
    ranked_film = "struct(rank, struct(filmwork_id AS id, title) AS film)"
    top_films = (
        top_n_per_group(credits, ["id"], order, max_known_for)
        .groupBy("id")
        .agg(F.expr(f"sort_array(collect_list({ranked_film})).film AS known_for"))
    )
    return (
        people.join(person_stats, "id", "left")
        .join(top_films, "id", "left")
        .selectExpr(
            "id",
            "full_name",
            "roles",
            "coalesce(films, 0) AS film_count",
            "known_for",
            *people.columns[2:],
        )
    )


def find_affected_people(catalogue: Catalogue, changes: DataFrame) -> DataFrame:
    """Return ``(id, by_person, by_film)`` for people whose record or credited films changed."""
    changed_people = get_changed_keys(changes, "person").selectExpr(
        "id", "true AS is_own"
    )
    credited_people = (
        catalogue["persons_filmworks"]
        .join(
            get_changed_keys(changes, ROOT_TABLE, "filmwork_id"),
            "filmwork_id",
            "left_semi",
        )
        .selectExpr("person_id AS id", "false AS is_own")
    )
    return (
        changed_people.union(credited_people)
        .filter("id IS NOT NULL")
        .groupBy("id")
        .agg(
            F.expr("bool_or(is_own) AS by_person"),
            F.expr("bool_or(NOT is_own) AS by_film"),
        )
    )


def build_genre_documents(catalogue: Catalogue) -> DataFrame:
    """Build one document per genre. Films and people are only counted, never collected."""
    films = catalogue[ROOT_TABLE].selectExpr(
        "id AS filmwork_id", "nullif(rating, 0) AS rating"
    )
    genre_films = (
        catalogue["genres_filmworks"].dropna().distinct().join(films, "filmwork_id")
    )
    film_counts = genre_films.groupBy(F.expr("genre_id AS id")).agg(
        F.expr("count(*) AS film_count"),
        F.expr("count(rating) AS rated_count"),
        F.expr("try_divide(double(sum(rating)), count(rating)) AS mean_rating"),
    )
    people = catalogue["person"].selectExpr("id AS person_id")
    credits = catalogue["persons_filmworks"].join(people, "person_id", "left_semi")
    person_counts = (
        skew_join(credits, genre_films, "filmwork_id")
        .groupBy(F.expr("genre_id AS id"))
        .agg(F.expr("count(DISTINCT person_id) AS person_count"))
    )
    return (
        catalogue["genre"]
        .selectExpr("id", "lower(name) AS name")
        .join(film_counts, "id", "left")
        .join(person_counts, "id", "left")
        .fillna(0, ["film_count", "rated_count", "person_count"])
    )
