"""Streaming jobs that consume raw JSON documents.

Per-document state is kept in Spark's state store, so a micro-batch touches only the documents it
contains and never reads the tables it writes to.
"""

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from reelindex.functions.times import micros_between
from reelindex.model import DOCUMENT_SCHEMA, FILTER_FIELDS
from reelindex.operators.frames import union_all
from reelindex.operators.postings import keywords
from reelindex.operators.validation import (
    get_latest_per_document,
    with_rejection_reason,
    get_rejected_messages,
    get_valid_documents,
)
from reelindex.sinks.journal import PublishedFolder
from reelindex.sinks.table import KeyedTable
from reelindex.streaming.batches import foreach_batch

KEYWORD_KEY = ["field", "value"]

# One version of a document's keywords, serialized as JSON. Later versions compare greater.
_VERSION_SCHEMA = "sent bigint, message_id bigint, keywords string"
_NEVER_SENT, _UNDATED = -(2**63) + 1, -(2**63) + 2

# A Python worker buffers two pandas DataFrames per document until it fills an Arrow output batch.
_ARROW_BATCH_SIZE_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
_MAX_DOCUMENTS_IN_MEMORY = 500


def ingest_stream(
    messages_df: DataFrame, target: KeyedTable, quarantine: KeyedTable
) -> DataStreamWriter:
    """Upsert the latest valid message per id into ``target``, with its ``accepted`` count."""
    target.create(
        f"{DOCUMENT_SCHEMA}, message_id bigint, sent_at timestamp_ntz, accepted bigint"
    )
    validated_df = with_rejection_reason(messages_df)
    latest_df = get_latest_per_document(get_valid_documents(validated_df))
    rejected_df = get_rejected_messages(validated_df)

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        if not quarantine.has_batch(batch_id):
            quarantine.append(get_rejected_messages(batch_df), batch_id)
        target.upsert(batch_df.where("reason IS NULL").select(*latest_df.columns))

    return foreach_batch(union_all([latest_df, rejected_df]), process_batch).outputMode(
        "update"
    )


def _keep_latest_versions(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Deduplicate each batch before the shuffle to avoid skew from frequently sent documents."""
    for pdf in batches:
        yield pdf.sort_values(["sent", "message_id"]).drop_duplicates("id", keep="last")


def _update_version_state(
    _: tuple, batches: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """If a document has a newer version, store it and yield the keywords to add and to retract.

    Otherwise yield a row of nulls: a worker only flushes state along with output rows, so a long
    run of stale messages would accumulate state in memory.
    """
    latest_version = max(
        max(zip(pdf["sent"], pdf["message_id"], pdf["keywords"])) for pdf in batches
    )
    stored_version = state.getOption
    if stored_version is None or latest_version > stored_version:
        state.update(latest_version)
        yield pd.DataFrame(
            {
                "added": [latest_version[-1]],
                "removed": [stored_version and stored_version[-1]],
            }
        )
    else:
        yield pd.DataFrame({"added": [None], "removed": [None]})


def count_keywords(
    messages_df: DataFrame,
    documents_df: DataFrame,
    baseline: PublishedFolder,
    counts_table: KeyedTable,
) -> DataStreamWriter:
    """Maintain document counts per genre and person in ``counts_table``, keyed by `KEYWORD_KEY`.

    On the first run, the keywords of ``documents_df`` are written to ``baseline``. The stream reads
    them from there as versions that predate every message.

    Caps the Arrow batch size in the session of ``messages_df`` to bound worker memory.
    """
    spark = messages_df.sparkSession
    if (
        not 0
        < int(spark.conf.get(_ARROW_BATCH_SIZE_SETTING))
        <= _MAX_DOCUMENTS_IN_MEMORY
    ):
        spark.conf.set(_ARROW_BATCH_SIZE_SETTING, _MAX_DOCUMENTS_IN_MEMORY)
    keywords_expr = f"to_json({keywords(FILTER_FIELDS)}) AS keywords"
    initial_df = documents_df.selectExpr(
        "id", f"{_NEVER_SENT}L AS sent", "0L AS message_id", keywords_expr
    )
    if not baseline.exists():
        with baseline.replace() as folder:
            initial_df.write.parquet(folder)
    counts_table.create("field string, value string, docs bigint")

    sent_micros = micros_between("TIMESTAMP_NTZ '1970-01-01'", "sent_at")
    incoming_df = get_valid_documents(with_rejection_reason(messages_df)).selectExpr(
        "id",
        f"coalesce({sent_micros}, {_UNDATED}L) AS sent",
        "message_id",
        keywords_expr,
    )
    totals_df = (
        spark.readStream.schema(initial_df.schema)
        .parquet(baseline.current())
        .union(
            incoming_df.mapInPandas(
                _keep_latest_versions, f"id string, {_VERSION_SCHEMA}"
            )
        )
        .groupBy("id")
        .applyInPandasWithState(
            _update_version_state,
            "added string, removed string",
            _VERSION_SCHEMA,
            "append",
            GroupStateTimeout.NoTimeout,
        )
        .selectExpr("stack(2, 1L, added, -1L, removed) AS (step, list)")
        .selectExpr(
            "inline(from_json(list, 'array<struct<field:string,value:string>>'))",
            "step",
        )
        .groupBy(*KEYWORD_KEY)
        .agg(F.expr("sum(step) AS docs"))
    )

    def process_batch(updates_df: DataFrame, _: str) -> None:
        counts_table.upsert(updates_df.where("docs > 0"), replacing=updates_df)

    return foreach_batch(totals_df, process_batch).outputMode("update")
