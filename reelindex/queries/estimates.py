"""Queries that estimate data sizes and workloads for capacity planning."""

from pyspark.sql import DataFrame, SparkSession

from reelindex.operators.estimates import (
    find_frequent_tokens,
    estimate_size_quantiles,
    estimate_vocabulary_sizes,
    estimate_weekly_rebuilds,
)
from reelindex.sources.parquet import ParquetTables
from reelindex.sources.settings import read_analyzer


def approx_weekly_rebuilds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct documents affected by changes per day and rolling seven-day window."""
    tables = ParquetTables(spark, data_dir)
    return estimate_weekly_rebuilds(tables["change_feed"], tables)


def approx_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct token count per field, to size the term dictionary."""
    return estimate_vocabulary_sizes(ParquetTables(spark, data_dir).spread("movies"))


def approx_document_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate document and cast size quantiles, to size batches and spot oversized documents."""
    return estimate_size_quantiles(ParquetTables(spark, data_dir)["movies"])


def approx_frequent_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent tokens in each text field as stop word candidates."""
    tables = ParquetTables(spark, data_dir)
    return find_frequent_tokens(
        tables.spread("movies"), read_analyzer(tables["stop_words"])
    )
