"""Scratch tables and state in the shared workspace, so that queries never modify their input."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reelindex.sinks.marks import WatermarkStore
from reelindex.sinks.table import KeyedTable
from reelindex.sources.parquet import ParquetTables
from reelindex.sources.settings import read_sync_marks
from reelindex.workspace import make_unique_path


def create_scratch_table(
    spark: SparkSession, label: str, key: Sequence[str] = ("id",)
) -> KeyedTable:
    """Return a table handle at a unique path, without writing any data."""
    return KeyedTable(spark, make_unique_path(spark, label), key)


def write_and_read_back(df: DataFrame, label: str) -> DataFrame:
    """Write the DataFrame to a new scratch table and read it back."""
    table = create_scratch_table(df.sparkSession, label)
    table.overwrite(df)
    return table.read()


def create_scratch_target(tables: ParquetTables) -> KeyedTable:
    """Create a scratch target table seeded with the stored documents."""
    target = create_scratch_table(tables.spark, "documents")
    target.overwrite(tables["movies"])
    return target


def create_scratch_watermarks(tables: ParquetTables) -> WatermarkStore:
    """Create a scratch watermark store seeded with the saved watermarks."""
    state = WatermarkStore(tables.spark, make_unique_path(tables.spark, "marks"))
    state.save(read_sync_marks(tables["sync_marks"]))
    return state
