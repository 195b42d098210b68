"""Small DataFrame helpers shared across operators."""

from collections.abc import Iterable
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame, SparkSession


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def repartition_to_cores(df: DataFrame) -> DataFrame:
    """Repartition a file-backed DataFrame by its first column if it has fewer files than cores.

    The shuffle is worthwhile before expensive per-row work, such as text analysis.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if len(df.inputFiles()) >= num_cores
        else df.repartition(num_cores, df.columns[0])
    )


def get_task_count(spark: SparkSession, total: int, per_task: int) -> int:
    """Return enough tasks to use every core and cap each task's workload at ``per_task``."""
    return max(spark.sparkContext.defaultParallelism, ceil(total / per_task))


def with_computed_columns(df: DataFrame, **columns: str) -> DataFrame:
    """Add columns from SQL expressions, evaluating each only once per row.

    Predicate pushdown through a projection inlines the definition of every column the filter
    references, which would parse the same JSON repeatedly. Filters on a generator's output are
    not pushed down.
    """
    fields = ", ".join(f"'{name}', {expr}" for name, expr in columns.items())
    return df.selectExpr("*", f"inline(array(named_struct({fields})))")
