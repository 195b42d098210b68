"""Incremental sync: detect changed rows, upsert the affected documents and advance the watermarks.

Watermarks are always saved last. If a run fails before then, the next run repeats its work,
which is safe because upserting documents by id is idempotent.
"""

import logging
import time
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from reelindex.model import (
    BACKFILL_WATERMARK,
    DOCUMENT_FIELDS,
    DOCUMENT_SCHEMA,
    ROOT_TABLE,
    TRACKED_TABLES,
    Catalogue,
    Watermarks,
    validate_tracked_tables,
)
from reelindex.operators.changes import (
    get_affected_ids,
    changed_rows,
    compute_next_watermarks,
)
from reelindex.operators.compare import reconcile
from reelindex.operators.documents import build_backfill_documents, build_film_documents
from reelindex.operators.other_roots import find_affected_people, build_person_documents
from reelindex.retry import DEFAULT_RETRY, RetryPolicy
from reelindex.sinks.marks import WatermarkStore
from reelindex.sinks.table import KeyedTable
from reelindex.workspace import materialize, scratch_scope, stored

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ScanOptions:
    """Options that control which changes a run reads.

    ``before`` defers later changes to a future run. ``overlap`` is a lookback window before the
    watermarks, to catch rows that a slow transaction committed after newer ones.
    """

    sources: Sequence[str] = TRACKED_TABLES
    before: datetime | None = None
    overlap: timedelta = timedelta(0)

    def __post_init__(self) -> None:
        validate_tracked_tables(self.sources)
        if self.overlap < timedelta(0):
            raise ValueError("a negative overlap would skip edits")


ALL_EDITS = ScanOptions()


@dataclass(frozen=True)
class PendingSync:
    """A run's affected film ids, their documents, and the watermarks to save afterwards."""

    ids: DataFrame
    documents: DataFrame
    marks: Watermarks


def get_next_watermarks(changes: DataFrame, marks: Watermarks) -> Watermarks:
    """Return the watermarks to save once these changes are written."""
    per_table = compute_next_watermarks(changes, marks).collect()
    logger.info("changed rows: %s", {row.source: row.changed_rows for row in per_table})
    return {row.source: row.new_mark for row in per_table if row.new_mark is not None}


def take_changes(
    catalogue: Catalogue, marks: Watermarks, scan: ScanOptions
) -> tuple[DataFrame, Watermarks]:
    """Snapshot the change set, and compute the next watermarks from that snapshot.

    A live source can return different rows on each read. Watermarks computed from a second read
    could advance past rows that the run never processed.
    """
    start_times = {
        source: max(watermark - scan.overlap, min(watermark, BACKFILL_WATERMARK))
        for source, watermark in marks.items()
    }
    changes = stored(changed_rows(catalogue, start_times, scan.sources, scan.before))
    return changes, get_next_watermarks(changes, marks)


def find_pending(
    catalogue: Catalogue, marks: Watermarks, scan: ScanOptions = ALL_EDITS
) -> PendingSync:
    """Plan a run. Ids are materialized so the film table and both link tables see the same set."""
    changes, new_watermarks = take_changes(catalogue, marks, scan)
    ids = stored(get_affected_ids(catalogue, changes, scan.sources))
    return PendingSync(ids, build_film_documents(catalogue, ids), new_watermarks)


def run_sync(
    catalogue: Catalogue,
    target: KeyedTable,
    state: WatermarkStore,
    scan: ScanOptions = ALL_EDITS,
) -> int:
    """Rebuild and upsert the affected documents, and return the resulting target version."""
    target.create(DOCUMENT_SCHEMA)
    pending = find_pending(catalogue, state.load(), scan)
    version = target.upsert(pending.documents)
    state.save(pending.marks)
    return version


def rebuild(catalogue: Catalogue, target: KeyedTable, state: WatermarkStore) -> int:
    """Drop the target and backfill it.

    The watermarks are reset first, so a regular sync can complete an interrupted backfill.
    """
    state.save({})
    target.drop()
    target.create(DOCUMENT_SCHEMA)
    changes, watermarks = take_changes(catalogue, {}, ALL_EDITS)
    version = target.upsert(build_backfill_documents(catalogue, changes))
    state.save(watermarks)
    return version


def poll(
    catalogue: Catalogue,
    target: KeyedTable,
    state: WatermarkStore,
    pause: timedelta,
    scan: ScanOptions = ALL_EDITS,
    retry: RetryPolicy = DEFAULT_RETRY,
) -> Iterator[int]:
    """Sync for as long as the caller iterates, yielding each version. Failed runs are retried."""

    def run_once() -> int:
        with scratch_scope(target.spark):
            return run_sync(catalogue, target, state, scan)

    while True:
        version, _ = retry.call(run_once)
        yield version
        time.sleep(pause.total_seconds())


def run_minimal_sync(
    catalogue: Catalogue,
    target: KeyedTable,
    updates: KeyedTable,
    state: WatermarkStore,
    scan: ScanOptions = ALL_EDITS,
) -> DataFrame:
    """Run a sync that writes only the documents that differ from the stored ones.

    They are upserted into ``updates`` first and from there into the target, so no update is lost
    on a rerun. Returns ``(id, action)`` for every affected film: insert, replace or skip.
    """
    target.create(DOCUMENT_SCHEMA)
    pending = find_pending(catalogue, state.load(), scan)
    current = target.lookup(pending.ids)
    actions = materialize(
        reconcile(pending.documents, current).filter("action != 'delete'")
    )
    version = updates.upsert(
        actions.filter("action != 'keep'").selectExpr(*DOCUMENT_FIELDS)
    )
    target.upsert(updates.read(since=version))
    state.save(pending.marks)
    return actions.selectExpr("id", "if(action = 'keep', 'skip', action) AS action")


def run_people_sync(
    catalogue: Catalogue, updates: KeyedTable, state: WatermarkStore
) -> int:
    """Rebuild the affected person documents. ``state`` must not be shared with the film sync."""
    changes, watermarks = take_changes(
        catalogue, state.load(), ScanOptions(sources=("person", ROOT_TABLE))
    )
    people = stored(find_affected_people(catalogue, changes))
    version = updates.upsert(build_person_documents(catalogue, people))
    state.save(watermarks)
    return version
