"""Change data capture from the log of committed rows, including late commits that polling misses."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from reelindex.model import Catalogue
from reelindex.operators.documents import build_affected_documents, build_film_documents
from reelindex.sinks.replica import Replica, get_latest_edits
from reelindex.sinks.table import KeyedTable
from reelindex.streaming.batches import foreach_batch


def sync_from_commits(
    edits_df: DataFrame, catalogue: Catalogue, replica: Replica, target: KeyedTable
) -> DataStreamWriter:
    """Apply each batch of edits to ``replica`` and rebuild the affected documents.

    On the first run, the replica and ``target`` are bootstrapped from ``catalogue``. The state
    store holds the latest edit per record, so out-of-order and replayed edits are safe.
    """
    replica.start_from(catalogue)
    if not target.exists():
        target.overwrite(build_film_documents(replica))

    def process_batch(latest_edits_df: DataFrame, _: str) -> None:
        changes_df = replica.apply(latest_edits_df)
        target.upsert(build_affected_documents(replica, changes_df))

    return foreach_batch(get_latest_edits(edits_df), process_batch).outputMode("update")
