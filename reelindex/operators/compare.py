"""Compare newly built documents with the stored ones."""

from pyspark.sql import DataFrame

from reelindex.functions.documents import DOCUMENT_STRUCT, differing_fields
from reelindex.model import DOCUMENT_FIELDS


def reconcile(built: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each id in either input with the ``action`` that makes ``stored`` match ``built``.

    The action is insert, delete, replace or keep. Document columns come from ``built``, and
    ``stale_fields`` lists the fields that differ in a replaced document.
    """
    joined = built.selectExpr("id", f"{DOCUMENT_STRUCT} AS built").join(
        stored.selectExpr("id", f"{DOCUMENT_STRUCT} AS stored"), "id", "full"
    )
    return joined.selectExpr(
        "id",
        *(f"built.{field}" for field in DOCUMENT_FIELDS if field != "id"),
        """CASE WHEN stored IS NULL THEN 'insert' WHEN built IS NULL THEN 'delete'
            WHEN built = stored THEN 'keep' ELSE 'replace' END AS action""",
        f"if(built != stored, {differing_fields('built', 'stored')}, array()) AS stale_fields",
    )


def detect_drift(
    built: DataFrame, stored: DataFrame, pending_ids: DataFrame
) -> DataFrame:
    """Find missing, orphaned and stale documents, and flag those fixed by rebuilding ``pending_ids``."""
    return (
        reconcile(built, stored)
        .filter("action != 'keep'")
        .join(pending_ids.selectExpr("id", "true AS pending"), "id", "left")
        .selectExpr(
            "id",
            """CASE action WHEN 'insert' THEN 'missing' WHEN 'delete' THEN 'orphan'
                ELSE 'stale' END AS drift""",
            "stale_fields",
            "pending IS NOT NULL AND action != 'delete' AS next_sync_repairs",
        )
    )
