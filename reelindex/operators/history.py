"""Document version history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelindex.functions.documents import differing_fields, document_json
from reelindex.model import DOCUMENT_FIELDS
from reelindex.operators.ordering import SlicedWindow
from reelindex.workspace import materialize


def _field_digests_expr() -> str:
    """Build a struct of per-field SHA-256 digests. Adding zero normalises a -0.0 rating to 0.0."""
    field_exprs = {field: field for field in DOCUMENT_FIELDS} | {"rating": "rating + 0"}
    digests = (
        f"unhex(sha2({document_json(f'struct({expr} AS value)')}, 256)) AS {field}"
        for field, expr in field_exprs.items()
    )
    return f"struct({', '.join(digests)})"


def build_version_history(messages: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history from valid messages, collapsing consecutive duplicates per id.

    Only digests are sorted, never full documents, and a film with many messages spans many tasks.
    """
    digests = materialize(
        messages.selectExpr(
            "id", "sent_at", "message_id", f"{_field_digests_expr()} AS content"
        )
    )
    window = SlicedWindow(keys=["id"], order=["sent_at", "message_id"])
    with_previous = window.before(
        window.slice(digests), previous=("max", "struct(sent_at, message_id, content)")
    )
    diff_expr = f"if(previous IS NULL, array(), {differing_fields('previous.content', 'content')})"
    flagged = materialize(
        with_previous.selectExpr(
            "* EXCEPT (previous, content)",
            "NOT previous.content <=> content AS is_first",
            f"{diff_expr} AS changed_fields",
        )
    )
    versions = (
        window.before(flagged, earlier=("sum", "int(is_first)"))
        .groupBy("id", F.expr("earlier + int(is_first) AS version_no"))
        .agg(
            F.expr("min(struct(sent_at, message_id, changed_fields)) AS first"),
            F.expr("count(*) AS messages"),
        )
    )
    next_versions = versions.selectExpr(
        "id", "version_no - 1 AS version_no", "first AS next"
    )
    return versions.join(next_versions, ["id", "version_no"], "left").selectExpr(
        "id",
        "version_no",
        "first.message_id",
        "messages",
        "first.sent_at AS valid_from",
        "next.sent_at AS valid_to",
        "next IS NULL AS is_current",
        "first.changed_fields",
    )
