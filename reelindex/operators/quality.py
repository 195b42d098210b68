"""Data quality checks for catalogue issues that the document build would silently ignore."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelindex.functions import literals
from reelindex.functions.arrays import labels_where
from reelindex.model import LINK_TABLES, ROLES, ROOT_TABLE, Catalogue
from reelindex.operators.changes import is_changed
from reelindex.operators.frames import union_all


def _find_invalid_links(catalogue: Catalogue, child_table: str) -> DataFrame:
    link = LINK_TABLES[child_table]
    links_df = catalogue[link.table].withColumnRenamed(link.child_key, "child_id")
    foreign_keys = {
        "film": ("filmwork_id", ROOT_TABLE),
        "child": ("child_id", child_table),
    }
    if "role_id" in links_df.columns:
        foreign_keys["role"] = ("role_id", "career")

    df = links_df.groupBy(*links_df.columns).agg(F.expr("count(*) AS copies"))
    checks = {}
    for name, (key, table) in foreign_keys.items():
        referenced_df = catalogue[table].selectExpr(
            f"id AS {key}", f"true AS {name}_exists"
        )
        df = df.join(referenced_df, key, "left")
        checks[f"null_{name}"] = f"{key} IS NULL"
        checks[f"unknown_{name}"] = f"{key} IS NOT NULL AND {name}_exists IS NULL"
    checks["repeated"] = "copies > 1"
    return df.filter(" OR ".join(checks.values())).selectExpr(
        f"'{link.table}' AS link_table",
        *links_df.columns,
        "copies",
        f"{labels_where(checks)} AS faults",
    )


def faulty_links(catalogue: Catalogue) -> DataFrame:
    """Return distinct links with null keys, orphaned keys or duplicates, labelled in ``faults``."""
    return union_all(
        _find_invalid_links(catalogue, child_table) for child_table in LINK_TABLES
    )


def find_incomplete_films(catalogue: Catalogue) -> DataFrame:
    """Return films whose document would be incomplete, or that no backfill would pick up.

    Links are aggregated into a few flags per film, without building any documents.
    """
    roles = literals.string_list(ROLES)
    scanned_expr = f"{is_changed(None)} AS scanned"
    genres_df = catalogue["genre"].selectExpr(
        "id AS genre_id", "name IS NOT NULL AS named", scanned_expr
    )
    people_df = catalogue["person"].selectExpr(
        "id AS person_id", "full_name IS NULL AS nameless", scanned_expr
    )
    careers_df = catalogue["career"].selectExpr(
        "id AS role_id",
        f"name IN ({roles}) AS listed",
        f"trim(lower(name)) IN ({roles}) AS alike",
    )
    film_id = F.expr("filmwork_id AS id")
    genre_flags_df = (
        catalogue["genres_filmworks"]
        .join(genres_df, "genre_id")
        .groupBy(film_id)
        .agg(
            F.expr("bool_or(named) AS has_genre"),
            F.expr("bool_or(scanned) AS genre_scanned"),
        )
    )
    credit_flags_df = (
        catalogue["persons_filmworks"]
        .join(careers_df, "role_id", "left")
        .join(people_df, "person_id", "left")
        .groupBy(film_id)
        .agg(
            F.expr("bool_or(listed AND nameless IS NOT NULL) AS has_people"),
            F.expr("bool_or(listed AND nameless) AS has_nameless"),
            F.expr("bool_or(alike AND NOT listed) AS has_near_miss"),
            F.expr("bool_or(scanned) AS person_scanned"),
        )
    )
    checks = {
        "no_title": "untitled",
        "no_genre": "has_genre IS NOT TRUE",
        "no_people": "has_people IS NOT TRUE",
        "nameless_person": "has_nameless",
        "near_miss_role": "has_near_miss",
        "unreachable": "(scanned OR genre_scanned OR person_scanned) IS NOT TRUE",
    }
    return (
        catalogue[ROOT_TABLE]
        .selectExpr("id", "coalesce(title, '') = '' AS untitled", scanned_expr)
        .join(genre_flags_df, "id", "left")
        .join(credit_flags_df, "id", "left")
        .filter(" OR ".join(checks.values()))
        .selectExpr("id", f"{labels_where(checks)} AS gaps")
    )
