"""Queries on bulk export files, bulk requests and their responses."""

import json
from collections import Counter
from collections.abc import Sequence
from contextlib import suppress
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from reelindex.functions import literals
from reelindex.operators.feed import compute_load_lags
from reelindex.operators.frames import union_all
from reelindex.operators.responses import explode_response_items
from reelindex.plans.delivery import (
    export_changes,
    export_retries,
    load_changes,
    write_response_errors,
)
from reelindex.queries.changes import FILM_LINKS_SQL, SCAN_CHANGES_SQL
from reelindex.queries.scratch import create_scratch_watermarks, create_scratch_table
from reelindex.retry import RetryPolicy
from reelindex.sinks.bulk import BulkExport, BulkLoader
from reelindex.sinks.marks import WatermarkStore
from reelindex.sources.parquet import ParquetTables
from reelindex.sources.settings import read_sync_marks
from reelindex.workspace import make_unique_path

# Maximum length, in UTF-8 bytes, of a keyword value that the search service can index.
MAX_KEYWORD_BYTES = 32766

BACKLOG_SLICE_STARTS = tuple(datetime(2024, 6, day) for day in (10, 20, 25))
_MARK_COLUMNS = {
    "filmwork": "film_mark",
    "person": "person_mark",
    "genre": "genre_mark",
}


def bulk_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the changed documents to bulk files and return the files' contents."""
    tables = ParquetTables(spark, data_dir)
    export = BulkExport(spark, make_unique_path(spark, "export"))
    export_changes(tables, read_sync_marks(tables["sync_marks"]), export)
    return export.read()


@dataclass
class FakeSearchService:
    """Simulate a flaky search service so that loads can be tested without a network.

    Fails the first ``failures`` attempts for each request body and rejects oversized titles.
    """

    failures: int = 1
    refused: Counter[bytes] = field(default_factory=Counter)

    def __call__(self, body: bytes) -> str:
        if self.refused[body] < self.failures:
            self.refused[body] += 1
            raise ConnectionError("the rehearsal service is down")
        del self.refused[body]
        lines = [json.loads(line) for line in body.splitlines()]
        items = [
            self._verdict(*pair) for pair in zip(lines[::2], lines[1::2], strict=True)
        ]
        has_errors = any("error" in item for item in items)
        return json.dumps(
            {"took": 0, "errors": has_errors, "items": [{"index": i} for i in items]}
        )

    @staticmethod
    def _verdict(action: dict, document: dict) -> dict:
        if len((document["title"] or "").encode()) <= MAX_KEYWORD_BYTES:
            return {
                **action["index"],
                "status": 200,
                "_version": 1,
                "result": "updated",
            }
        error = {
            "type": "illegal_argument_exception",
            "reason": "title.raw is too long",
        }
        return {**action["index"], "status": 400, "error": error}


def bulk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send the changed documents to a `FakeSearchService` and return one result per document."""
    tables = ParquetTables(spark, data_dir)
    results = load_changes(
        tables,
        BulkLoader(FakeSearchService()),
        answers=create_scratch_table(spark, "answers"),
        rejects=create_scratch_table(spark, "rejects"),
        state=create_scratch_watermarks(tables),
    )
    return results.selectExpr(
        "id", "status", "error_type", "attempts", "body_id", "body_size"
    )


def load_backlog(
    spark: SparkSession,
    data_dir: str,
    slice_starts: Sequence[datetime] = BACKLOG_SLICE_STARTS,
    interrupted_slice: int = 3,
) -> DataFrame:
    """Simulate loading a backlog in slices during a long outage, then interrupting and resuming.

    Return one row per run, slice and document sent, with the watermarks saved before that slice.
    The two runs share only persisted state.
    """
    tables = ParquetTables(spark, data_dir)
    state_dir = create_scratch_watermarks(tables).path
    slice_results = []
    log_tables = create_scratch_table(spark, "answers"), create_scratch_table(
        spark, "rejects"
    )
    retry_policy = RetryPolicy(max_attempts=None, sleeps=False)
    loader = BulkLoader(FakeSearchService(failures=40), retry=retry_policy)

    def run_load(run_no: int, last_slice: int | None) -> None:
        state = WatermarkStore(spark, state_dir)

        def record_slice(slice_no: int, results: DataFrame) -> None:
            watermarks = {
                source: literals.timestamp(ts) for source, ts in state.load().items()
            }
            watermark_exprs = (
                f"cast({watermarks.get(source, 'NULL')} AS timestamp_ntz) AS {column}"
                for source, column in _MARK_COLUMNS.items()
            )
            slice_exprs = f"{run_no} AS run_no", f"{slice_no} AS slice_no"
            result_columns = "id", "status", "attempts", "waited_seconds"
            slice_results.append(
                results.selectExpr(*slice_exprs, *result_columns, *watermark_exprs)
            )
            if slice_no == last_slice:
                raise InterruptedError(
                    "stopped between sending a slice and saving its marks"
                )

        load_changes(
            tables,
            loader,
            *log_tables,
            state,
            slice_starts=slice_starts,
            on_sent=record_slice,
        )

    with suppress(InterruptedError):
        run_load(1, interrupted_slice)
    run_load(2, None)
    return union_all(slice_results)


LOAD_BACKLOG_SQL = f"""
WITH sliced AS (
    SELECT *, CASE WHEN updated_at < '2024-06-10' THEN 1 WHEN updated_at < '2024-06-20' THEN 2
                   WHEN updated_at < '2024-06-25' THEN 3 ELSE 4 END AS slice_no,
           max(updated_at) FILTER (slice_no < 3) OVER (PARTITION BY source) AS resumed_at
    FROM ({SCAN_CHANGES_SQL})
), taken AS (
    SELECT 1 AS run_no, slice_no, slice_no AS unsaved, source, id FROM sliced WHERE slice_no <= 3
    UNION ALL SELECT 2, slice_no, greatest(slice_no, 3), source, id FROM sliced
    WHERE resumed_at IS NULL OR updated_at >= resumed_at
), marks AS (
    SELECT unsaved, max(updated_at) FILTER (source = 'filmwork') AS film_mark,
           max(updated_at) FILTER (source = 'person') AS person_mark,
           max(updated_at) FILTER (source = 'genre') AS genre_mark
    FROM range(1, 5) AS slices (unsaved) LEFT JOIN (
        SELECT slice_no, source, updated_at FROM sliced
        UNION ALL SELECT 0, source, mark FROM sync_marks
    ) ON slice_no < unsaved GROUP BY unsaved
)
SELECT DISTINCT run_no, slice_no, film_id AS id,
       if(strlen(title) > {MAX_KEYWORD_BYTES}, 400, 200) AS status, 41 AS attempts,
       342.7::DOUBLE AS waited_seconds, film_mark, person_mark, genre_mark
FROM taken JOIN ({FILM_LINKS_SQL}) USING (source, id) JOIN marks USING (unsaved)
JOIN filmwork ON filmwork.id = film_id
"""

READABLE_RESPONSES_SQL = """
SELECT response_id, received_at, if(json_valid(body), body, NULL) AS answer FROM bulk_responses
WHERE json_type(answer, '$.items') = 'ARRAY'
"""

RESPONSE_ITEMS_SQL = f"""
SELECT response_id, (place - 1)::INT AS item_no, received_at,
       if(json_type(item, '$._id') = 'VARCHAR', item ->> '_id', NULL) AS id,
       if(json_type(item, '$.status') LIKE '%BIGINT', try_cast(item ->> 'status' AS INT), NULL)
           AS status,
       if(json_type(item, '$.error.type') = 'VARCHAR', item ->> '$.error.type', NULL) AS error_type,
       CASE 'VARCHAR' WHEN json_type(item, '$.error') THEN item ->> 'error'
           WHEN json_type(item, '$.error.reason') THEN item ->> '$.error.reason' END AS reason,
       coalesce(json_extract(item, '$.error')::VARCHAR
                NOT IN ('null', 'false', '0', '0.0', '""', '[]', '{{}}'), false) AS failed
FROM (
    SELECT response_id, received_at, json_extract(unnest(elements), '$.index') AS item,
           generate_subscripts(elements, 1) AS place
    FROM (SELECT *, json_extract(answer, '$.items[*]') AS elements FROM ({READABLE_RESPONSES_SQL}))
)
WHERE json_type(item) = 'OBJECT'
"""


def bulk_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the failed items of past responses to a reject table and return its rows."""
    rejects = create_scratch_table(spark, "rejects")
    responses = ParquetTables(spark, data_dir).spread("bulk_responses")
    write_response_errors(
        responses, rejects, create_scratch_table(spark, "unreadable-responses")
    )
    return rejects.read()


BULK_ERRORS_SQL = f"SELECT * EXCLUDE (failed) FROM ({RESPONSE_ITEMS_SQL}) WHERE failed"


def bulk_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triage each document whose latest load failed; ``title`` comes from the retry export."""
    tables = ParquetTables(spark, data_dir)
    export = BulkExport(spark, make_unique_path(spark, "resend"))
    responses = tables.spread("bulk_responses")
    failures = export_retries(
        tables, responses, export, create_scratch_table(spark, "review")
    )
    return failures.join(export.read().select("id", "title"), "id", "left")


BULK_RETRY_SQL = f"""
WITH loads AS (
    SELECT *, count(*) FILTER (NOT failed) OVER newest_first AS accepted_since,
           row_number() OVER newest_first AS age
    FROM ({RESPONSE_ITEMS_SQL}) WHERE id IS NOT NULL
    WINDOW newest_first
        AS (PARTITION BY id ORDER BY received_at DESC, response_id DESC, item_no DESC)
)
SELECT loads.id, status, error_type, received_at AS failed_at,
       count(*) OVER (PARTITION BY loads.id) AS failures,
       CASE WHEN filmwork.id IS NULL THEN 'drop'
            WHEN status = 429 OR status >= 500 THEN 'resend' ELSE 'review' END AS action,
       if(action = 'resend', title, NULL) AS title
FROM loads LEFT JOIN filmwork ON filmwork.id = loads.id WHERE accepted_since = 0 QUALIFY age = 1
"""


def delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure index freshness as the lag from each film update to its next successful load."""
    tables = ParquetTables(spark, data_dir)
    return compute_load_lags(
        tables["change_feed"], explode_response_items(tables.spread("bulk_responses"))
    )


DELIVERY_LAG_SQL = f"""
SELECT edits.id, updated_at, received_at AS confirmed_at,
       epoch_us(received_at) - epoch_us(updated_at) AS lag_micros
FROM (
    SELECT DISTINCT id, updated_at FROM change_feed
    WHERE source = 'filmwork' AND id IS NOT NULL AND updated_at IS NOT NULL
) AS edits
ASOF LEFT JOIN (SELECT id, received_at FROM ({RESPONSE_ITEMS_SQL}) WHERE NOT failed) AS loads
    ON loads.id = edits.id AND updated_at <= received_at
"""
