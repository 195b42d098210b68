"""Ingest raw JSON documents. Rejected messages are retained with their body and a reason."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelindex.model import DOCUMENT_FIELDS, DOCUMENT_SCHEMA
from reelindex.operators.validation import (
    conform,
    get_latest_per_document,
    with_rejection_reason,
    get_rejected_messages,
    get_valid_documents,
    validate,
)
from reelindex.sinks.journal import PublishedFolder
from reelindex.sinks.table import KeyedTable
from reelindex.workspace import materialize


def split_by_verdict(messages: DataFrame, output: PublishedFolder) -> DataFrame:
    """Write the messages to ``outcome=accepted`` or ``outcome=rejected``, and read them back."""
    outcome = "if(verdict = 'accepted', 'accepted', 'rejected') AS outcome"
    validated = validate(messages).selectExpr("*", outcome)
    with output.replace() as folder:
        validated.write.partitionBy("outcome").parquet(folder)
    return messages.sparkSession.read.schema(validated.schema).parquet(folder)


def conform_messages(messages: DataFrame, quarantine: KeyedTable) -> DataFrame:
    """Coerce well-formed messages to the schema, and quarantine those with type errors."""
    has_bad_fields = "size(bad_fields) > 0"
    conformed = materialize(
        conform(messages)
        .filter("verdict != 'malformed'")
        .withColumn("body", F.expr(f"if({has_bad_fields}, body, NULL)"))
    )
    quarantine.upsert(
        conformed.filter(has_bad_fields).selectExpr(*messages.columns, "bad_fields")
    )
    return conformed.selectExpr("message_id", *DOCUMENT_FIELDS, "bad_fields")


def ingest(
    messages: DataFrame, target: KeyedTable, quarantine: KeyedTable
) -> DataFrame:
    """Upsert each document from its latest valid message; return the ``(id, message_id)`` used.

    ``quarantine`` is keyed by ``message_id``, so reloading the same messages is idempotent.
    """
    validated = materialize(with_rejection_reason(messages))
    quarantine.upsert(get_rejected_messages(validated))
    documents = get_valid_documents(validated)
    target.create(DOCUMENT_SCHEMA)
    target.upsert(get_latest_per_document(documents).selectExpr(*DOCUMENT_FIELDS))
    latest = get_latest_per_document(documents.select("id", "sent_at", "message_id"))
    return latest.select("id", "message_id")
