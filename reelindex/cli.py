"""Command-line interface for the jobs. Run ``python -m reelindex --help``."""

import argparse
import logging
import os
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import SparkSession

from reelindex.model import (
    DEFAULT_BATCH_SIZE,
    DEFAULT_INDEX_NAME,
    TRACKED_TABLES,
    Catalogue,
)
from reelindex.operators.search import Searches, rank_by_bm25
from reelindex.plans.delivery import export_changes, export_retries, load_changes
from reelindex.plans.ingest import ingest
from reelindex.plans.repair import repair
from reelindex.plans.search_index import SearchIndex
from reelindex.plans.sync import ScanOptions, poll, rebuild, run_sync
from reelindex.retry import DEFAULT_RETRY, RetryPolicy
from reelindex.session import build_session
from reelindex.sinks.bulk import BulkExport, BulkLoader, HttpSender
from reelindex.sinks.marks import WatermarkStore, StateFiles
from reelindex.sinks.table import KeyedTable
from reelindex.sources.jdbc import JdbcTables, is_outage, uuid_split_points
from reelindex.sources.parquet import ParquetTables, read_table_stream, read_table
from reelindex.sources.settings import read_analyzer
from reelindex.streaming.batches import run_available_now
from reelindex.streaming.notices import sync_from_notices
from reelindex.workspace import scratch_scope

logger = logging.getLogger(__name__)

Arguments = argparse.Namespace

# Secrets come from the environment, which keeps them out of process lists and shell histories.
_DATABASE_SECRETS = {"user": "REELINDEX_DB_USER", "password": "REELINDEX_DB_PASSWORD"}
_SEARCH_SECRETS = {"Authorization": "REELINDEX_SEARCH_AUTHORIZATION"}

_OPTIONS = {
    "source": {"required": True, "help": "folder of Parquet tables, or a jdbc: URL"},
    "db-schema": {"default": "content", "help": "database schema of the tables"},
    "db-readers": {"type": int, "default": 8, "help": "connections per database table"},
    "max-attempts": {
        "type": int,
        "help": "tries before giving up on an outage; by default never",
    },
    "first-wait": {
        "type": float,
        "default": DEFAULT_RETRY.first_wait,
        "help": "seconds; doubles",
    },
    "longest-wait": {
        "type": float,
        "default": DEFAULT_RETRY.longest_wait,
        "help": "seconds",
    },
    "target": {"required": True, "help": "folder of the document table"},
    "state": {"required": True, "help": "folder of the saved marks"},
    "tables": {
        "nargs": "+",
        "choices": TRACKED_TABLES,
        "default": TRACKED_TABLES,
        "help": "whose edits to take",
    },
    "overlap": {
        "type": float,
        "default": 0,
        "help": "seconds before the marks to scan again",
    },
    "every": {
        "type": float,
        "help": "keep running, with this many seconds between runs",
    },
    "out": {"required": True, "help": "folder for the job's output"},
    "log": {
        "required": True,
        "help": "folder of the search service's answers and rejects",
    },
    "url": {"required": True, "help": "base URL of the search service"},
    "index-name": {
        "default": DEFAULT_INDEX_NAME,
        "help": "index that the documents are for",
    },
    "batch-size": {
        "type": int,
        "default": DEFAULT_BATCH_SIZE,
        "help": "documents per request",
    },
    "sending-tasks": {
        "type": int,
        "default": 8,
        "help": "tasks that send requests at once",
    },
    "slice-starts": {
        "type": datetime.fromisoformat,
        "nargs": "+",
        "default": (),
        "help": "edit times at which to cut a backlog; the marks are saved after each slice",
    },
    "feed": {
        "required": True,
        "help": "folder in which Parquet files of change notices arrive",
    },
    "checkpoint": {"required": True, "help": "folder of the stream's progress"},
    "max-files": {"type": int, "help": "files of notices per batch"},
    "messages": {"required": True, "help": "Parquet table of raw JSON documents"},
    "quarantine": {
        "required": True,
        "help": "folder of the messages that were turned away",
    },
    "stop-words": {"required": True, "help": "Parquet table of stop words"},
    "index": {"required": True, "help": "folder of the offline search index"},
    "texts": {"required": True, "nargs": "+", "help": "what to search for"},
    "state-files": {"required": True, "help": "folder of the TABLE_state.json files"},
    "conf": {
        "action": "append",
        "default": [],
        "metavar": "KEY=VALUE",
        "help": "a Spark setting",
    },
}
_SOURCE = "source db-schema db-readers max-attempts first-wait longest-wait"
_SCAN = "state tables overlap"


def _read_env_options(env_vars: dict[str, str]) -> dict[str, str]:
    return {
        key: os.environ[name] for key, name in env_vars.items() if name in os.environ
    }


def _build_retry_policy(args: Arguments) -> RetryPolicy:
    return RetryPolicy(
        args.max_attempts, args.first_wait, longest_wait=args.longest_wait
    )


def _open_catalogue(spark: SparkSession, args: Arguments) -> Catalogue:
    if not args.source.startswith("jdbc:"):
        return ParquetTables(spark, args.source)
    credentials = _read_env_options(_DATABASE_SECRETS)
    split_points = uuid_split_points(args.db_readers)
    retry = _build_retry_policy(args)
    return JdbcTables(
        spark, args.source, credentials, args.db_schema, split_points, retry=retry
    )


def _scan(args: Arguments) -> ScanOptions:
    return ScanOptions(args.tables, overlap=timedelta(seconds=args.overlap))


def _sync(spark: SparkSession, args: Arguments) -> None:
    """Sync changes since the saved watermarks into the document table."""
    sync_args = (
        _open_catalogue(spark, args),
        KeyedTable(spark, args.target),
        WatermarkStore(spark, args.state),
    )
    if args.every is None:
        versions = [
            _build_retry_policy(args).call(
                lambda: run_sync(*sync_args, _scan(args)), is_outage
            )[0]
        ]
    else:
        versions = poll(
            *sync_args,
            timedelta(seconds=args.every),
            _scan(args),
            _build_retry_policy(args),
        )
    for version in versions:
        logger.info("wrote version %d of %s", version, args.target)


def _rebuild(spark: SparkSession, args: Arguments) -> None:
    """Drop the document table, reset the watermarks and backfill."""
    rebuild(
        _open_catalogue(spark, args),
        KeyedTable(spark, args.target),
        WatermarkStore(spark, args.state),
    )


def _repair(spark: SparkSession, args: Arguments) -> None:
    """Reconcile the document table with the catalogue, writing the deleted ids to --out."""
    actions = repair(
        _open_catalogue(spark, args),
        KeyedTable(spark, args.target),
        KeyedTable(spark, args.out),
    )
    logger.info(
        "documents by action: %s", dict(actions.groupBy("action").count().collect())
    )


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the documents affected by change events since the last run."""
    feed = read_table_stream(spark, "change_feed", args.feed, args.max_files)
    job = sync_from_notices(
        feed, _open_catalogue(spark, args), KeyedTable(spark, args.target)
    )
    run_available_now(job, args.checkpoint)


def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Validate raw JSON documents and load them into the document table."""
    quarantine = KeyedTable(spark, args.quarantine, key=["message_id"])
    ingest(
        read_table(spark, "incoming_docs", args.messages),
        KeyedTable(spark, args.target),
        quarantine,
    )


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Compact the document table and print its obsolete directories."""
    target = KeyedTable(spark, args.target)
    target.compact()
    for folder in target.obsolete_folders():
        print(folder)


def _export(spark: SparkSession, args: Arguments) -> None:
    """Export changed documents as bulk files and print their directory. Watermarks are unchanged."""
    watermarks = WatermarkStore(spark, args.state).load()
    export = BulkExport(spark, args.out)
    print(
        export_changes(
            _open_catalogue(spark, args), watermarks, export, args.index_name
        )
    )


def _load(spark: SparkSession, args: Arguments) -> None:
    """Send changed documents to a search service, then advance the watermarks."""
    sender = HttpSender(args.url, _read_env_options(_SEARCH_SECRETS))
    loader_options = {"retry": _build_retry_policy(args), "tasks": args.sending_tasks}
    results = load_changes(
        _open_catalogue(spark, args),
        BulkLoader(sender, args.index_name, args.batch_size, **loader_options),
        answers=KeyedTable(spark, f"{args.log}/answers"),
        rejects=KeyedTable(spark, f"{args.log}/rejects"),
        state=WatermarkStore(spark, args.state),
        scan=_scan(args),
        slice_starts=args.slice_starts,
    )
    logger.info(
        "documents by status: %s", dict(results.groupBy("status").count().collect())
    )


def _retry(spark: SparkSession, args: Arguments) -> None:
    """Write bulk files for documents whose latest load failed with a transient error."""
    export = BulkExport(spark, args.out)
    responses = KeyedTable(spark, f"{args.log}/answers").read()
    review = KeyedTable(spark, f"{args.log}/review")
    export_retries(
        _open_catalogue(spark, args), responses, export, review, args.index_name
    )
    print(export.files.current())


def _index(spark: SparkSession, args: Arguments) -> None:
    """Build an offline search index of the document table."""
    analyzer = read_analyzer(read_table(spark, "stop_words", args.stop_words))
    SearchIndex(spark, args.index).build(
        KeyedTable(spark, args.target).read(), analyzer
    )


def _search(spark: SparkSession, args: Arguments) -> None:
    """Print the top ten hits for each query against an offline search index."""
    analyzer = read_analyzer(read_table(spark, "stop_words", args.stop_words))
    postings, lengths = SearchIndex(spark, args.index).read(
        "text_postings", "field_lengths"
    )
    hits = rank_by_bm25(
        postings, lengths, Searches.analyze(spark, args.texts, analyzer)
    )
    for hit in sorted(hits.collect()):
        print(hit.search_text, hit.hit_no, hit.id, f"{hit.score:.4f}", sep="\t")


def _import_marks(spark: SparkSession, args: Arguments) -> None:
    """Import watermarks from another loader's state files."""
    WatermarkStore(spark, args.state).save(StateFiles(spark, args.state_files).read())


def _export_marks(spark: SparkSession, args: Arguments) -> None:
    """Export watermarks as state files for another loader."""
    watermarks = WatermarkStore(spark, args.state).load()
    StateFiles(spark, args.state_files).write(
        {table: str(watermark) for table, watermark in watermarks.items()}
    )


_COMMANDS = {
    "sync": (_sync, f"{_SOURCE} target {_SCAN} every"),
    "rebuild": (_rebuild, f"{_SOURCE} target state"),
    "repair": (_repair, f"{_SOURCE} target out"),
    "stream": (_stream, f"{_SOURCE} target feed checkpoint max-files"),
    "ingest": (_ingest, "messages target quarantine"),
    "compact": (_compact, "target"),
    "export": (_export, f"{_SOURCE} state out index-name"),
    "load": (
        _load,
        f"{_SOURCE} {_SCAN} url log index-name batch-size sending-tasks slice-starts",
    ),
    "retry": (_retry, f"{_SOURCE} log out index-name"),
    "index": (_index, "target stop-words index"),
    "search": (_search, "index stop-words texts"),
    "import-marks": (_import_marks, "state-files state"),
    "export-marks": (_export_marks, "state state-files"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reelindex")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        command = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for option in [*options.split(), "conf"]:
            command.add_argument(f"--{option}", **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("reelindex").setLevel(logging.INFO)
    spark_conf = dict(setting.split("=", 1) for setting in args.conf)
    spark = SparkSession.getActiveSession() or build_session(spark_conf)
    with scratch_scope(spark):
        args.run(spark, args)
