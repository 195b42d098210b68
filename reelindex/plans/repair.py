"""Repair stored documents independently of the sync watermarks."""

from datetime import datetime

from pyspark.sql import DataFrame

from reelindex.model import DOCUMENT_FIELDS, DOCUMENT_SCHEMA, Catalogue
from reelindex.operators.changes import is_changed
from reelindex.operators.compare import reconcile
from reelindex.operators.documents import build_film_documents
from reelindex.operators.renames import patch_renamed_people
from reelindex.sinks.table import KeyedTable
from reelindex.workspace import stored


def repair(
    catalogue: Catalogue, target: KeyedTable, tombstones: KeyedTable
) -> DataFrame:
    """Reconcile the target with the catalogue, and return ``(id, action)`` for every id.

    This catches changes that timestamps miss: deleted rows, edited links and renamed roles. Only
    the documents that differ are written, in the same commit as the deletes. Deleted ids are
    written to ``tombstones`` first, because a rerun after that commit would no longer find them.
    """
    target.create(DOCUMENT_SCHEMA)
    content = (
        f"if(action = 'keep', NULL, {f}) AS {f}" for f in DOCUMENT_FIELDS if f != "id"
    )
    actions = stored(
        reconcile(build_film_documents(catalogue), target.read()).selectExpr(
            "id", *content, "action"
        )
    )
    tombstones.upsert(actions.filter("action = 'delete'").select("id"))
    target.upsert(
        actions.filter("action IN ('insert', 'replace')").drop("action"),
        replacing=actions.filter("action != 'keep'"),
    )
    return actions.select("id", "action")


def apply_renames(
    person: DataFrame, watermark: datetime | None, target: KeyedTable
) -> int:
    """Update the target's documents with the names of people edited since ``watermark``."""
    return target.upsert(
        patch_renamed_people(target.read(), person.filter(is_changed(watermark)))
    )
