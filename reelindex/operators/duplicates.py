"""Detect likely duplicate people and films."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelindex.functions.text import match_key
from reelindex.model import ROOT_TABLE, Catalogue
from reelindex.operators.documents import get_named_credits
from reelindex.operators.graph import connected_components, build_star_edges
from reelindex.operators.skew import skew_join
from reelindex.workspace import materialize


def find_same_name_people_per_film(
    catalogue: Catalogue, block_size: int = 256
) -> DataFrame:
    """Find pairs of people with the same name who are credited in the same film.

    The self-join is keyed on film and name, so it never generates pairs of people who share a name
    but no film. Large same-name groups within a film are salted into blocks of about
    ``block_size`` rows.
    """
    join_keys = ["filmwork_id", "name_key"]
    name_key = f"{match_key('full_name')} AS name_key"
    names = (
        catalogue["person"]
        .selectExpr("id AS person_id", name_key)
        .filter("name_key != ''")
    )
    duplicate_names = names.groupBy("name_key").count().filter("count > 1")
    same_name_people = skew_join(names, duplicate_names, "name_key", "left_semi")
    links = (
        catalogue["persons_filmworks"].filter("filmwork_id IS NOT NULL").drop("role_id")
    )
    credits = materialize(skew_join(links, same_name_people, "person_id").distinct())
    duplicate_groups = (
        credits.groupBy(*join_keys)
        .count()
        .filter("count > 1")
        .join(catalogue[ROOT_TABLE].selectExpr("id AS filmwork_id"), "filmwork_id")
        .selectExpr(*join_keys, f"int(ceil(count / {block_size})) AS blocks")
    )
    candidates = materialize(skew_join(credits, duplicate_groups, join_keys))
    salted = candidates.selectExpr("*", "pmod(hash(person_id), blocks) AS block")
    replicated = candidates.selectExpr(
        *join_keys, "person_id AS other_id", "explode(sequence(0, blocks - 1)) AS block"
    )
    return (
        salted.join(replicated, [*join_keys, "block"])
        .filter("person_id < other_id")
        .groupBy("person_id", "other_id", "name_key")
        .agg(F.expr("count(*) AS shared_films"))
    )


def find_duplicate_films(catalogue: Catalogue) -> DataFrame:
    """Find groups of films linked transitively by a matching title and a shared director.

    Each film is returned with its group's size and ``keep_id``, the group's most recently updated
    film.
    """
    titles = catalogue[ROOT_TABLE].selectExpr(
        "id AS filmwork_id", f"{match_key('title')} AS title_key"
    )
    director_credits = materialize(
        get_named_credits(catalogue)
        .filter("role = 'director'")
        .join(titles.filter("title_key != ''"), "filmwork_id")
        .select("filmwork_id", "title_key", "person_id")
    )
    labels = connected_components(
        build_star_edges(director_credits, "filmwork_id", ["title_key", "person_id"])
    )
    update_times = catalogue[ROOT_TABLE].select("id", "updated_at")
    members = materialize(
        labels.withColumnRenamed("node", "id").join(update_times, "id")
    )
    age_expr = "TIMESTAMP_NTZ '1970-01-01' - updated_at"
    groups = members.groupBy("label").agg(
        F.expr(f"min(struct(updated_at IS NULL, {age_expr}, id)).id AS keep_id"),
        F.expr("count(*) AS group_size"),
    )
    return skew_join(members, groups, "label").select("id", "keep_id", "group_size")
