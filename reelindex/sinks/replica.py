"""A catalogue replica, kept up to date by applying committed edits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelindex.model import (
    LINK_TABLES,
    RECORD_KEY,
    ROOT_TABLE,
    TABLE_SCHEMAS,
    TRACKED_TABLES,
    Catalogue,
)
from reelindex.operators.feed import filter_tracked_events
from reelindex.operators.frames import union_all
from reelindex.operators.selection import prefilter_by_keys
from reelindex.sinks.table import KeyedTable

_TABLES = (*TRACKED_TABLES, "career", *(link.table for link in LINK_TABLES.values()))


def get_latest_edits(edits: DataFrame) -> DataFrame:
    """Return the latest committed edit for each tracked record. Supports streaming DataFrames."""
    latest_edit = F.expr("max_by(struct(*), struct(committed_at, edit_id)) AS edit")
    return (
        filter_tracked_events(edits)
        .groupBy(*RECORD_KEY)
        .agg(latest_edit)
        .select("edit.*")
    )


class Replica:
    """The six catalogue tables under one directory. Each access reads a table's current version."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._tables = {name: KeyedTable(spark, f"{path}/{name}") for name in _TABLES}

    def __getitem__(self, name: str) -> DataFrame:
        return self._tables[name].read()

    def candidates(self, name: str, keys: DataFrame) -> DataFrame:
        """Return a superset of the rows matching ``keys``. Only films are later joined on the raw key."""
        return (
            self._tables[name].candidates(keys)
            if name == ROOT_TABLE
            else prefilter_by_keys(self[name], keys)
        )

    def start_from(self, catalogue: Catalogue) -> None:
        """Bootstrap any missing replica tables from ``catalogue``."""
        for name, table in self._tables.items():
            if not table.exists():
                table.overwrite(catalogue[name])

    def apply(self, edits: DataFrame) -> DataFrame:
        """Upsert the output of `get_latest_edits` as full rows and return the change set.

        The change set is read from each table's new rows, so Spark can estimate its size per table.
        """
        changes = []
        for source in TRACKED_TABLES:
            table = self._tables[source]
            columns = StructType.fromDDL(TABLE_SCHEMAS[source]).names
            version = table.upsert(
                edits.filter(f"source = '{source}'").select(*columns)
            )
            changes.append(
                table.read(since=version).selectExpr(f"'{source}' AS source", "id")
            )
        return union_all(changes)
