"""Deliver documents to a search service and handle rejected items."""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame

from reelindex.functions.times import in_time_range
from reelindex.model import DEFAULT_INDEX_NAME, ROOT_TABLE, Catalogue, Watermarks
from reelindex.operators.documents import (
    build_affected_documents,
    build_film_documents,
    build_pending_documents,
)
from reelindex.operators.responses import (
    find_unresolved_failures,
    find_response_errors,
    explode_response_items,
)
from reelindex.plans.sync import (
    ALL_EDITS,
    ScanOptions,
    get_next_watermarks,
    take_changes,
)
from reelindex.sinks.bulk import BulkExport, BulkLoader
from reelindex.sinks.marks import WatermarkStore
from reelindex.sinks.table import KeyedTable
from reelindex.sources.jdbc import is_outage
from reelindex.workspace import materialize, stored

_REJECT_COLUMNS = (
    "response_id",
    "item_no",
    "received_at",
    "id",
    "status",
    "error_type",
    "reason",
)


def _select_rejected_items(items: DataFrame) -> DataFrame:
    return items.filter("failed").selectExpr(*_REJECT_COLUMNS)


def export_changes(
    catalogue: Catalogue,
    watermarks: Watermarks,
    export: BulkExport,
    index_name: str = DEFAULT_INDEX_NAME,
) -> str:
    """Write the documents affected since the watermarks as bulk files, and return their folder."""
    return export.write(build_pending_documents(catalogue, watermarks), index_name)


def load_changes(
    catalogue: Catalogue,
    loader: BulkLoader,
    answers: KeyedTable,
    rejects: KeyedTable,
    state: WatermarkStore,
    scan: ScanOptions = ALL_EDITS,
    slice_starts: Sequence[datetime] = (),
    on_sent: Callable[[int, DataFrame], None] = lambda slice_no, results: None,
) -> DataFrame:
    """Send the affected documents and return the service's result for each.

    ``slice_starts`` splits a backlog into slices by edit time. Slices are sent in order and the
    watermarks advance after each, so an interrupted load resumes at its current slice. Before they
    advance, the slice's responses and rejected items are stored, and ``on_sent`` is called with
    its number and results. Source outages are retried with the same policy as service outages.
    The result is read from the responses stored in ``answers``.
    """

    def send(slice_changes: DataFrame) -> int:
        return answers.append(
            loader.send(
                build_affected_documents(catalogue, slice_changes, scan.sources)
            )
        )

    watermarks = state.load()
    first_version = answers.version() + 1
    snapshot_changes = partial(take_changes, catalogue, watermarks, scan)
    (changes, final_watermarks), _ = loader.retry.call(snapshot_changes, is_outage)
    for slice_no, (start, end) in enumerate(
        pairwise([None, *sorted(slice_starts), None]), start=1
    ):
        slice_changes = changes.filter(in_time_range("updated_at", start, end))
        version, _ = loader.retry.call(partial(send, slice_changes), is_outage)
        results = explode_response_items(answers.read(since=version))
        rejects.append(_select_rejected_items(results))
        on_sent(slice_no, results)
        watermarks = (
            get_next_watermarks(slice_changes, watermarks) if end else final_watermarks
        )
        state.save(watermarks)
    return (
        explode_response_items(answers.read(since=first_version))
        if slice_starts
        else results
    )


def write_response_errors(
    responses: DataFrame, rejects: KeyedTable, quarantine: KeyedTable
) -> None:
    """Write failed items to ``rejects`` and unparseable responses to ``quarantine``."""
    errors = materialize(find_response_errors(responses))
    rejects.overwrite(_select_rejected_items(errors))
    quarantine.overwrite(errors.filter("NOT failed").selectExpr(*responses.columns))


def export_retries(
    catalogue: Catalogue,
    responses: DataFrame,
    export: BulkExport,
    review: KeyedTable,
    index_name: str = DEFAULT_INDEX_NAME,
) -> DataFrame:
    """Export current documents for transient failures, and write permanent ones to ``review``.

    Returns all documents whose latest load failed, each with its action.
    """
    failures = stored(find_unresolved_failures(responses, catalogue[ROOT_TABLE]))
    export.write(
        build_film_documents(
            catalogue, failures.filter("action = 'resend'").select("id")
        ),
        index_name,
    )
    review.overwrite(failures.filter("action = 'review'").drop("action"))
    return failures
