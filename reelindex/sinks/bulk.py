"""Export documents in a search service's bulk format, or send them from the executors."""

import hashlib
import json
import math
import urllib.request
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import partial
from http import HTTPStatus
from urllib.error import HTTPError

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from reelindex.functions import literals
from reelindex.functions.documents import document_json
from reelindex.model import DEFAULT_BATCH_SIZE, DEFAULT_INDEX_NAME, DOCUMENT_SCHEMA
from reelindex.retry import DEFAULT_RETRY, RetryPolicy
from reelindex.sinks.journal import PublishedFolder

# Takes a request body and returns the response body. Raises on a request-level failure.
Sender = Callable[[bytes], str]

# Prefix of every action line. It never occurs in a source line, as quotes in values are escaped.
_ACTION_PREFIX = '{"index":{"_index":'

_RESPONSE_ARROW_SCHEMA = pa.schema(
    {
        "body_id": pa.string(),
        "body_size": pa.int32(),
        "attempts": pa.int32(),
        "waited_seconds": pa.float64(),
        "received_at": pa.timestamp("us"),
        "body": pa.string(),
    }
)


def build_bulk_line_pairs(
    documents: DataFrame, index_name: str = DEFAULT_INDEX_NAME
) -> DataFrame:
    """Combine each document's action and source lines in one ``pair`` to keep them adjacent."""
    metadata = f"named_struct('_index', {literals.string(index_name)}, '_id', id)"
    action = f"to_json(named_struct('index', {metadata}))"
    return documents.selectExpr(f"concat({action}, '\\n', {document_json()}) AS pair")


class BulkExport:
    """A directory of newline-delimited JSON files; each export replaces the previous one.

    Previous exports are moved to ``archive`` (default ``PATH.earlier``), so that a loader scanning
    the directory recursively does not read duplicates.
    """

    def __init__(
        self, spark: SparkSession, path: str, archive: str | None = None
    ) -> None:
        self.spark = spark
        self.files = PublishedFolder(spark, path)
        self.archive = archive or f"{str(path).rstrip('/')}.earlier"

    def write(self, documents: DataFrame, index_name: str = DEFAULT_INDEX_NAME) -> str:
        """Export the documents and return the output directory."""
        with self.files.replace() as output_dir:
            build_bulk_line_pairs(documents, index_name).write.text(output_dir)
        self.files.archive_others(self.archive)
        return output_dir

    def read(self) -> DataFrame:
        """Read the exported documents, with ``index_name`` and the raw ``source_line``.

        The action line prefix is the record delimiter, so large files remain splittable and
        an input split never separates an action line from its source line.
        """
        records = self.spark.read.text(self.files.current(), lineSep=_ACTION_PREFIX)
        lines = records.where("value != ''").selectExpr("split(value, '\\n') AS lines")
        action = f"{literals.string(_ACTION_PREFIX)} || lines[0]"
        parsed = lines.selectExpr(
            f"from_json({action}, 'index struct<_index:string,_id:string>').index AS action",
            f"from_json(lines[1], '{DOCUMENT_SCHEMA}') AS document",
            "lines[1] AS source_line",
        )
        return parsed.selectExpr(
            "action._id AS id",
            "document.* EXCEPT (id)",
            "action._index AS index_name",
            "source_line",
        )


@dataclass(frozen=True)
class HttpSender:
    """Posts request bodies to the ``_bulk`` endpoint under ``url``. Raises on HTTP errors."""

    url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout: float = 60.0

    def __post_init__(self) -> None:
        if not self.url.startswith(("http://", "https://")):
            raise ValueError(
                "the search service's URL must start with http:// or https://"
            )

    def __call__(self, body: bytes) -> str:
        headers = {"Content-Type": "application/x-ndjson", **self.headers}
        request = urllib.request.Request(f"{self.url.rstrip('/')}/_bulk", body, headers)
        with urllib.request.urlopen(request, timeout=self.timeout) as response:
            return response.read().decode()


def _is_retryable(error: Exception) -> bool:
    """Return True for potentially transient failures: non-HTTP errors, 5xx, 408 and 429."""
    retryable_statuses = (HTTPStatus.REQUEST_TIMEOUT, HTTPStatus.TOO_MANY_REQUESTS)
    return (
        not isinstance(error, HTTPError)
        or error.code >= 500
        or error.code in retryable_statuses
    )


@dataclass(frozen=True)
class BulkLoader:
    """Sends bulk requests of at most ``batch_size`` documents and ``max_body_bytes``.

    A document that exceeds the byte limit is sent in its own request. Each task keeps up to
    ``requests_per_task`` requests in flight to avoid idling while waiting for responses, so the
    sender must be thread-safe. ``tasks`` sets the number of sending tasks, so that a
    large cluster does not overload the service.
    """

    sender: Sender
    index_name: str = DEFAULT_INDEX_NAME
    batch_size: int = DEFAULT_BATCH_SIZE
    max_body_bytes: int = 50 * 1024 * 1024
    requests_per_task: int = 4
    retry: RetryPolicy = DEFAULT_RETRY
    tasks: int | None = None

    def __post_init__(self) -> None:
        if self.batch_size < 1:
            raise ValueError("batch_size must be at least 1")

    def send(self, documents: DataFrame) -> DataFrame:
        """Lazily send the documents, returning one row per request with the response in ``body``.

        Requests are sent every time the result is evaluated, so materialize it before reading it.
        A retried task resends its documents, which is safe because indexing by id is idempotent.
        """
        schema = from_arrow_schema(_RESPONSE_ARROW_SCHEMA, prefer_timestamp_ntz=True)
        pairs = build_bulk_line_pairs(documents, self.index_name)
        if self.tasks:
            pairs = pairs.repartition(self.tasks, "pair")
        responses = pairs.mapInArrow(self._send_all, schema)
        return responses.selectExpr(
            "xxhash64(body_id, received_at) AS response_id", "*"
        )

    def _send_all(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = (
            f"{pair}\n".encode()
            for batch in batches
            for pair in batch["pair"].to_pylist()
        )
        with ThreadPoolExecutor(self.requests_per_task) as pool:
            in_flight = deque()
            for request_batch in self._groups(pairs):
                in_flight.append(pool.submit(self._send_one, request_batch))
                if len(in_flight) == self.requests_per_task:
                    yield in_flight.popleft().result()
            yield from (future.result() for future in in_flight)

    def _send_one(self, batch: list[bytes]) -> pa.RecordBatch:
        payload = b"".join(batch)
        response, retry_delays = self.retry.call(
            partial(self._exchange, payload, len(batch)), _is_retryable
        )
        received_at = datetime.now(timezone.utc).replace(tzinfo=None)
        body_id = hashlib.sha256(payload).hexdigest()
        row = [
            body_id,
            len(batch),
            len(retry_delays) + 1,
            math.fsum(retry_delays),
            received_at,
            response,
        ]
        return pa.record_batch(
            [[value] for value in row], schema=_RESPONSE_ARROW_SCHEMA
        )

    def _exchange(self, payload: bytes, document_count: int) -> str:
        """Send one request, and raise unless the response contains one item per document."""
        response = self.sender(payload)
        item_count = len(json.loads(response)["items"])
        if item_count != document_count:
            raise ValueError(
                f"sent {document_count} documents, but got answers for {item_count}"
            )
        return response

    def _groups(self, pairs: Iterable[bytes]) -> Iterator[list[bytes]]:
        batch, batch_bytes = [], 0
        for pair in pairs:
            if batch and (
                len(batch) == self.batch_size
                or batch_bytes + len(pair) > self.max_body_bytes
            ):
                yield batch
                batch, batch_bytes = [], 0
            batch.append(pair)
            batch_bytes += len(pair)
        if batch:
            yield batch
