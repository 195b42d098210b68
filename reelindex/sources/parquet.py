"""Readers for tables stored as ``NAME.parquet`` (a file or a folder of files) in one folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reelindex.files import Folder
from reelindex.model import TABLE_SCHEMAS
from reelindex.operators.frames import repartition_to_cores

# Parquet cannot be split below a row group, and writers default to row groups of this size.
_ROW_GROUP_BYTES = 128 * 1024 * 1024


def read_table(spark: SparkSession, table_name: str, path: str) -> DataFrame:
    """Read the Parquet file or folder at ``path`` using the table's declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(path)


@dataclass(frozen=True)
class ParquetTables:
    """Reads tables with their declared schemas. Each access refreshes the file listing."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, name, f"{self.folder}/{name}.parquet")

    def size(self, name: str) -> int:
        """Return the table's size on disk in bytes."""
        return Folder(self.spark, self.folder).size(f"{name}.parquet")

    def spread(self, name: str) -> DataFrame:
        """Read a table and repartition it across all cores if it is too small for Spark to split."""
        is_large = (
            self.size(name)
            >= self.spark.sparkContext.defaultParallelism * _ROW_GROUP_BYTES
        )
        return self[name] if is_large else repartition_to_cores(self[name])


def read_table_stream(
    spark: SparkSession, table_name: str, folder: str, max_files: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive under ``folder`` using the table's declared schema."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name]).option(
        "recursiveFileLookup", "true"
    )
    return (
        reader.option("maxFilesPerTrigger", max_files) if max_files else reader
    ).parquet(folder)
