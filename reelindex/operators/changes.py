"""Detect changed rows and map them to the films whose documents they affect.

A change set is a DataFrame with ``source`` (a tracked table) and ``id`` (a row of that table).
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelindex.functions import literals
from reelindex.functions.times import mark_text
from reelindex.model import (
    BACKFILL_WATERMARK,
    DEFAULT_BATCH_SIZE,
    LINK_TABLES,
    RECORD_KEY,
    ROOT_TABLE,
    TRACKED_TABLES,
    Catalogue,
    Watermarks,
    validate_tracked_tables,
)
from reelindex.operators.frames import union_all
from reelindex.operators.ordering import SlicedWindow
from reelindex.operators.selection import rows_with_keys
from reelindex.operators.skew import skew_join


def is_changed(watermark: datetime | None) -> str:
    """Build a predicate for rows changed since a watermark, using a literal to allow pushdown.

    The bound is inclusive because another row with the same timestamp may have been committed
    after the watermark was saved.
    """
    return f"updated_at >= {literals.timestamp(watermark or BACKFILL_WATERMARK)}"


def changed_rows(
    catalogue: Catalogue,
    marks: Watermarks,
    sources: Sequence[str] = TRACKED_TABLES,
    before: datetime | None = None,
) -> DataFrame:
    """Return ``(source, id, updated_at)`` for rows changed since their table's watermark."""
    changes = union_all(
        catalogue[source]
        .filter(is_changed(marks.get(source)))
        .selectExpr(f"'{source}' AS source", "id", "updated_at")
        for source in validate_tracked_tables(sources)
    )
    return (
        changes.filter(f"updated_at < {literals.timestamp(before)}")
        if before
        else changes
    )


def get_changed_keys(changes: DataFrame, source: str, alias: str = "id") -> DataFrame:
    """Return one table's ids from a change set, in a column named ``alias``."""
    return changes.filter(f"source = '{source}'").selectExpr(f"id AS {alias}")


def get_affected_ids_for_source(
    catalogue: Catalogue, changes: DataFrame, source: str
) -> DataFrame:
    """Return the film ids affected by one table's changes.

    The result may contain duplicates and ids of films that do not exist.
    """
    if source == ROOT_TABLE:
        return get_changed_keys(changes, ROOT_TABLE).filter("id IS NOT NULL")
    link = LINK_TABLES[source]
    links = rows_with_keys(
        catalogue, link.table, get_changed_keys(changes, source, link.child_key)
    )
    return links.selectExpr("filmwork_id AS id").filter("id IS NOT NULL")


def get_affected_ids(
    catalogue: Catalogue, changes: DataFrame, sources: Sequence[str] = TRACKED_TABLES
) -> DataFrame:
    """Return the affected film ids, deduplicated so that each film is rebuilt once."""
    return union_all(
        get_affected_ids_for_source(catalogue, changes, source) for source in sources
    ).distinct()


def get_affected_reasons(catalogue: Catalogue, changes: DataFrame) -> DataFrame:
    """For each affected film id, flag which tables affected it and whether the film exists."""
    reasons = union_all(
        get_affected_ids_for_source(catalogue, changes, source).selectExpr(
            "id", f"'{source}' AS source"
        )
        for source in TRACKED_TABLES
    )
    flags = reasons.groupBy("id").agg(
        F.expr(f"bool_or(source = '{ROOT_TABLE}') AS by_film"),
        *(
            F.expr(f"bool_or(source = '{child}') AS by_{child}")
            for child in LINK_TABLES
        ),
    )
    films = catalogue[ROOT_TABLE].selectExpr("id", "true AS in_catalogue")
    return flags.join(films, "id", "left").fillna({"in_catalogue": False})


def map_records_to_films(
    catalogue: Catalogue, records: DataFrame | None = None
) -> DataFrame:
    """Map each record to the existing films that depend on it, as ``(source, id, film_id)``.

    A film maps to itself. Duplicate links are kept, and the child row need not exist. If given,
    ``records`` must be distinct; the result is limited to them and includes their extra columns.
    """

    def filter_to_records(df: DataFrame) -> DataFrame:
        return df if records is None else skew_join(df, records, RECORD_KEY)

    films = catalogue[ROOT_TABLE].selectExpr("id AS film_id")
    links = union_all(
        catalogue[link.table].selectExpr(
            f"'{source}' AS source", f"{link.child_key} AS id", "filmwork_id AS film_id"
        )
        for source, link in LINK_TABLES.items()
    )
    child_links = skew_join(
        filter_to_records(links.filter("id IS NOT NULL")), films, "film_id"
    )
    self_links = films.selectExpr(
        f"'{ROOT_TABLE}' AS source", "film_id AS id", "film_id"
    )
    return filter_to_records(self_links).unionByName(child_links)


def with_position(changes: DataFrame) -> DataFrame:
    """Add ``position``, the 1-based row number of each change within its table, oldest first."""
    window = SlicedWindow(keys=["source"], order=["updated_at", "id"])
    running_counts = window.before(window.slice(changes), earlier=("sum", "1"))
    return running_counts.selectExpr(*changes.columns, "earlier + 1 AS position")


def with_batch_number(
    changes: DataFrame, batch_size: int = DEFAULT_BATCH_SIZE
) -> DataFrame:
    """Add ``position`` and ``batch_no`` to split each table's changes into consecutive batches."""
    if batch_size < 1:
        raise ValueError("batch_size must be at least 1")
    return with_position(changes).selectExpr(
        "*", f"(position - 1) div {batch_size} AS batch_no"
    )


def summarize_batches(
    changes: DataFrame, batch_size: int = DEFAULT_BATCH_SIZE
) -> DataFrame:
    """Return each batch's row count, first and last ids, and the watermark to save after it.

    ``resent`` counts the rows that a restart from that watermark would send again.
    """
    batched_changes = with_batch_number(changes, batch_size)
    batches = batched_changes.groupBy("source", "batch_no").agg(
        F.expr("count(*) AS row_count"),
        F.expr("min_by(id, position) AS first_id"),
        F.expr("max_by(id, position) AS last_id"),
        F.expr("max(updated_at) AS mark"),
        F.expr("max(position) AS last_position"),
    )
    first_positions = batched_changes.groupBy(
        "source", F.expr("updated_at AS mark")
    ).agg(F.expr("min(position) AS first_at_mark"))
    return skew_join(batches, first_positions, ["source", "mark"]).selectExpr(
        "* EXCEPT (last_position, first_at_mark)",
        "last_position - first_at_mark + 1 AS resent",
    )


def compute_next_watermarks(changes: DataFrame, marks: Watermarks) -> DataFrame:
    """Return each tracked table's old watermark and the one to save after these changes.

    A watermark never decreases, and stays the same if the table has no changes.
    """
    values_sql = ", ".join(
        f"('{source}', {literals.timestamp(marks[source]) if source in marks else 'NULL'})"
        for source in TRACKED_TABLES
    )
    old_watermarks = changes.sparkSession.sql(
        "SELECT source, cast(mark AS timestamp_ntz) AS old_mark"
        f" FROM VALUES {values_sql} AS saved (source, mark)"
    )
    return (
        union_all([changes, old_watermarks])
        .groupBy("source")
        .agg(
            F.expr("max(old_mark) AS old_mark"),
            F.expr("count(updated_at) AS changed_rows"),
            F.expr("greatest(max(updated_at), max(old_mark)) AS new_mark"),
        )
        .selectExpr("*", f"{mark_text('new_mark')} AS mark_text")
    )
