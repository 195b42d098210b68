"""Queries that validate and ingest raw JSON documents from upstream producers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelindex.operators.history import build_version_history
from reelindex.operators.validation import (
    with_rejection_reason,
    profile_undeclared_fields,
    get_valid_documents,
)
from reelindex.plans.ingest import conform_messages, ingest, split_by_verdict
from reelindex.queries.scratch import (
    create_scratch_target,
    create_scratch_table,
    write_and_read_back,
)
from reelindex.sinks.journal import PublishedFolder
from reelindex.sources.parquet import ParquetTables
from reelindex.workspace import make_unique_path


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return ParquetTables(spark, data_dir).spread("incoming_docs")


def validate_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split messages into accepted and rejected sets and return each one's validation result."""
    output = PublishedFolder(spark, make_unique_path(spark, "validated"))
    results = split_by_verdict(_read_messages(spark, data_dir), output)
    return results.select("message_id", "verdict", "unknown_fields")


def conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each well-formed message to the index schema and list its nonconforming fields."""
    quarantine = create_scratch_table(spark, "quarantine", key=["message_id"])
    conformed = conform_messages(_read_messages(spark, data_dir), quarantine)
    return conformed.withColumn("rating", F.expr("float(rating)"))


def ingest_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load messages into the document table. ``message_id`` identifies the source message."""
    target = create_scratch_target(ParquetTables(spark, data_dir))
    quarantine = create_scratch_table(spark, "quarantine", key=["message_id"])
    lineage = ingest(_read_messages(spark, data_dir), target, quarantine)
    return target.read().join(lineage, "id", "left")


def document_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the version history of valid incoming documents, with validity periods and changes."""
    return write_and_read_back(
        build_version_history(
            get_valid_documents(with_rejection_reason(_read_messages(spark, data_dir)))
        ),
        "history",
    )


def mapping_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the undeclared fields in incoming messages to guide schema evolution."""
    return profile_undeclared_fields(_read_messages(spark, data_dir))
