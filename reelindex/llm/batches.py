"""Helpers for running NumPy and Arrow code over a DataFrame in bounded batches."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Intermediate arrays are many times larger than the input text. This size keeps them in CPU cache.
SLICE_BYTES = 1 << 19


def temp_column_name() -> str:
    """Generate a temporary column name that cannot collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def iter_text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of up to ``max_bytes``, or one oversized text. Nulls become empty."""
    texts = texts.fill_null("")
    offsets = np.r_[0, np.cumsum(pc.binary_length(texts).to_numpy() + 1)]
    start = 0
    while start < len(texts):
        stop = max(
            start + 1, np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1
        )
        yield texts[start:stop]
        start = stop


def annotate(
    rows: DataFrame, column: str, describe: Callable[[pa.Array], Sequence], schema: str
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``describe`` to slices of a text column.

    Only that column is sent to Python, once, and there is no shuffle. The new columns replace
    existing columns of the same name; all others pass through unchanged.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    @F.arrow_udf(output_schema)
    def annotation(texts: pa.Array) -> pa.Array:
        slice_results = (
            list(describe(text_slice)) for text_slice in iter_text_slices(texts)
        )
        batches = (
            pa.record_batch(columns, schema=arrow_schema) for columns in slice_results
        )
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    temp_column = temp_column_name()
    annotated = rows.withColumn(
        temp_column, annotation(F.make_valid_utf8(column))
    ).drop(*output_schema.names)
    return annotated.selectExpr("*", f"inline(array({temp_column}))").drop(temp_column)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so that no group spans batches. Groups must be small."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        last_group_start = np.flatnonzero(run_start_mask(batch[key].to_numpy()))[-1]
        if last_group_start or (pending and pending[-1][key][-1] != batch[key][0]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)
