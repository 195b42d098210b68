"""Measure fan-out: the number of document rebuilds that a set of changes triggers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelindex.model import (
    DEFAULT_BATCH_SIZE,
    LINK_TABLES,
    RECORD_KEY,
    ROOT_TABLE,
    Catalogue,
)
from reelindex.operators.changes import with_batch_number, map_records_to_films
from reelindex.operators.frames import union_all
from reelindex.operators.skew import skew_join
from reelindex.workspace import materialize

HOURLY_KEY = ["source", "hour_start"]


def compute_fanout_per_change(catalogue: Catalogue, changes: DataFrame) -> DataFrame:
    """Count the films each changed person or genre affects, and those no other change affects."""
    records = changes.select(*RECORD_KEY)
    affected_films = materialize(map_records_to_films(catalogue, records).distinct())
    single_cause_films = (
        affected_films.groupBy("film_id")
        .agg(
            F.expr("count(*) AS causes"),
            *(F.expr(f"any_value({c}) AS {c}") for c in RECORD_KEY),
        )
        .filter("causes = 1")
    )
    count_inputs = [
        records,
        affected_films.selectExpr(*RECORD_KEY, "true AS reached"),
        single_cause_films.selectExpr(*RECORD_KEY, "true AS alone"),
    ]
    return (
        union_all(count_inputs)
        .groupBy(*RECORD_KEY)
        .agg(F.expr("count(reached) AS films"), F.expr("count(alone) AS sole_films"))
        .filter(f"source != '{ROOT_TABLE}'")
    )


def count_sends_per_film(
    catalogue: Catalogue, changes: DataFrame, batch_size: int = DEFAULT_BATCH_SIZE
) -> DataFrame:
    """Count how often each film would be sent if every batch of changes were loaded separately."""
    batches = with_batch_number(changes, batch_size).select(*RECORD_KEY, "batch_no")
    sends = map_records_to_films(catalogue, batches).select(
        "film_id", "source", "batch_no"
    )
    return (
        sends.distinct()
        .groupBy(F.expr("film_id AS id"))
        .agg(
            F.expr(f"count_if(source = '{ROOT_TABLE}') AS film_sends"),
            *(
                F.expr(f"count_if(source = '{child}') AS {child}_sends")
                for child in LINK_TABLES
            ),
            F.expr("count(*) AS sends"),
        )
    )


def count_films_per_record(links: DataFrame) -> DataFrame:
    """Return ``(source, id, reach)`` film counts from deduplicated `map_records_to_films` rows."""
    return links.groupBy(*RECORD_KEY).agg(F.expr("count(*) AS reach"))


def hourly_rebuilds(edit_counts: DataFrame, links: DataFrame) -> DataFrame:
    """Count edits, rebuilds and distinct films per source and hour.

    ``edit_counts`` has ``(source, hour_start, id, edits, reach)``, and ``links`` is the
    deduplicated output of `map_records_to_films`. A record linked to a third of all films may be
    edited every hour, and expanding it to its films each time would be quadratic. Each hour's
    highest fan-out record therefore contributes only its count, and the other records' films are
    anti-joined against its links.
    """
    links = skew_join(
        links, edit_counts.select(*RECORD_KEY).distinct(), RECORD_KEY, "left_semi"
    )
    hourly_stats = edit_counts.groupBy(*HOURLY_KEY).agg(
        F.expr("sum(edits) AS edits"),
        F.expr("sum(edits * reach) AS rebuilds"),
        F.expr("max(struct(reach, id)) AS widest"),
    )
    other_records = skew_join(
        edit_counts, hourly_stats.select(*HOURLY_KEY, "widest"), HOURLY_KEY
    ).filter("id != widest.id")
    other_films = other_records.join(links, RECORD_KEY).selectExpr(
        *HOURLY_KEY, "widest.id AS id", "film_id"
    )
    extra_film_counts = (
        other_films.join(links, [*RECORD_KEY, "film_id"], "left_anti")
        .groupBy(*HOURLY_KEY)
        .agg(F.expr("count(DISTINCT film_id) AS further"))
    )
    return hourly_stats.join(extra_film_counts, HOURLY_KEY, "left").selectExpr(
        *HOURLY_KEY, "edits", "rebuilds", "widest.reach + coalesce(further, 0) AS films"
    )
