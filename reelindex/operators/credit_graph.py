"""Analyze the bipartite graph of films and people, with credits as edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelindex.model import ROOT_TABLE, Catalogue
from reelindex.operators.frames import union_all
from reelindex.operators.graph import connected_components, page_rank
from reelindex.operators.skew import skew_join
from reelindex.workspace import stored


def get_valid_credits(catalogue: Catalogue) -> DataFrame:
    """Return ``(filmwork_id, person_id)`` links whose film and person exist, keeping duplicates."""
    return (
        catalogue["persons_filmworks"]
        .join(
            catalogue["person"].selectExpr("id AS person_id"), "person_id", "left_semi"
        )
        .join(
            catalogue[ROOT_TABLE].selectExpr("id AS filmwork_id"),
            "filmwork_id",
            "left_semi",
        )
        .select("filmwork_id", "person_id")
    )


def find_film_components(catalogue: Catalogue) -> DataFrame:
    """Return each film's connected component, with the component's film and person counts."""
    credits = get_valid_credits(catalogue)
    # Prefix node ids so that a film and a person with the same id do not collide.
    edges = credits.selectExpr("'f' || filmwork_id AS a", "'p' || person_id AS b")
    nodes = connected_components(edges).selectExpr(
        "label", "if(startswith(node, 'f'), substr(node, 2), NULL) AS id"
    )
    components = nodes.groupBy("label").agg(
        F.expr("min(id) AS group_id"),
        F.expr("count(id) AS group_films"),
        F.expr("count_if(id IS NULL) AS group_people"),
    )
    film_components = skew_join(nodes.filter("id IS NOT NULL"), components, "label")
    films = catalogue[ROOT_TABLE].join(film_components, "id", "left")
    return films.selectExpr(
        "id",
        "coalesce(group_id, id) AS group_id",
        "coalesce(group_films, 1) AS group_films",
        "coalesce(group_people, 0) AS group_people",
    )


def compute_credit_pagerank(
    catalogue: Catalogue, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank for every film and person.

    Nodes are assigned numeric ids first to keep rows small during the iterations.
    """
    records = union_all(
        catalogue[source].selectExpr(f"'{source}' AS source", "id")
        for source in (ROOT_TABLE, "person")
    )
    nodes = stored(records.selectExpr("*", "monotonically_increasing_id() AS node"))
    films = nodes.filter(f"source = '{ROOT_TABLE}'").selectExpr(
        "id AS filmwork_id", "node AS a"
    )
    people = nodes.filter("source = 'person'").selectExpr(
        "id AS person_id", "node AS b"
    )
    edges = (
        catalogue["persons_filmworks"]
        .join(films, "filmwork_id")
        .join(people, "person_id")
    )
    scores = page_rank(stored(edges.select("a", "b").distinct()), iterations, damping)
    return nodes.join(scores, "node", "left").selectExpr(
        "source",
        "id",
        "coalesce(degree, 0) AS degree",
        f"coalesce(score, double(1 - {damping})) AS score",
    )
