"""The shared scratch folder, and lineage truncation helpers that tolerate executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_paths: ContextVar[list[str]] = ContextVar("stored_in_scope")


def get_shared_root(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a session on a single machine may go without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not checkpoint_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="reelindex-"))
    return sc.getCheckpointDir()


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows``, so that it is computed once and every later use sees the same data."""
    get_shared_root(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to Parquet and read it back, using the ``spark`` session if given.

    This costs slightly more than `materialize` but gives Spark accurate size statistics, so it can
    broadcast a small result before it starts to shuffle the other side of a join.
    """
    spark = spark or rows.sparkSession
    path = make_unique_path(spark, "stored")
    rows.write.parquet(path)
    _scoped_paths.get([]).append(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the files `stored` wrote inside the block, so long-running jobs do not leak them."""
    scratch_paths: list[str] = []
    token = _scoped_paths.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        for path in map(
            getattr(spark._jvm, "org.apache.hadoop.fs.Path"), scratch_paths
        ):
            path.getFileSystem(hadoop_conf).delete(path, True)
