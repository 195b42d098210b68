"""Line-level deduplication that sorts line hashes rather than the text itself."""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from reelindex.functions.arrays import let
from reelindex.llm.batches import annotate, run_start_mask, temp_column_name
from reelindex.llm.corpus import document_key, join_document_attributes
from reelindex.operators.frames import union_all
from reelindex.workspace import stored

# Derive the runs of kept lines from the gaps between dropped positions.
_KEPT_RUNS = """filter(
    zip_with(
        array_prepend(dropped, -1),
        array_append(dropped, int(n_lines)),
        (before, after) -> named_struct('start', before + 1, 'length', after - before - 1)),
    run -> run.length > 0)"""


def _hash_lines(texts: pa.Array) -> tuple[list, list]:
    hashes = [
        [
            xxh3_128_digest(line) if line else None
            for line in map(bytes.strip, text.split(b"\n"))
        ]
        for text in map(bytes.lower, texts.cast(pa.large_binary()).to_pylist())
    ]
    return list(map(len, hashes)), hashes


def _scan_sorted_partition(
    batches: Iterable[pa.RecordBatch], min_documents: int, keep_first: bool
) -> Iterator[pa.RecordBatch]:
    """Yield a sorted partition's lines to drop, with null hashes, then its unresolved lines.

    Only the first and last hash can span partitions. If such a hash is already frequent, only its
    first occurrence is unresolved. Otherwise all its lines are, but they come from fewer than
    ``min_documents`` documents.
    """
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        lines = pa.concat_batches([*pending, batch])
        hashes = lines["hash"]
        digests = lines["doc"].field("digest").to_numpy()
        positions = lines["position"].to_numpy()
        is_run_start = np.r_[True, np.asarray(pc.not_equal(hashes[1:], hashes[:-1]))]
        starts = np.flatnonzero(is_run_start)
        run_ids = np.cumsum(is_run_start) - 1

        doc_counts = np.add.reduceat(is_run_start | run_start_mask(digests), starts)
        is_frequent = (
            (doc_counts >= min_documents) | np.asarray(lines["frequent"])[starts]
        )[run_ids]
        is_first = (digests == digests[starts][run_ids]) & (
            positions == positions[starts][run_ids]
        )
        is_pending = ((run_ids == 0) | (run_ids == run_ids[-1])) & (
            is_run_start | ~is_frequent
        )

        lines = lines.drop_columns("frequent").append_column(
            "frequent", pa.array(is_frequent)
        )
        lines = lines.cast(batch.schema)
        pending = [lines.filter(is_pending)]
        dropped = lines.filter(is_frequent & ~is_pending & ~(is_first & keep_first))
        yield dropped.set_column(0, "hash", pa.nulls(len(dropped), hashes.type))
    yield from pending


def _find_lines_to_drop(
    hashed_df: DataFrame, min_documents: int, keep_first: bool
) -> DataFrame:
    """Return ``(doc, position)`` for every line to drop."""
    lines_df = (
        hashed_df.selectExpr("doc", "posexplode(hashes) AS (position, hash)")
        .filter("hash IS NOT NULL")
        .selectExpr("hash", "doc", "position", "false AS frequent")
        .repartitionByRange("hash", "doc")
        .sortWithinPartitions("hash", "doc", "position")
    )
    scan = partial(
        _scan_sorted_partition, min_documents=min_documents, keep_first=keep_first
    )
    scanned_df = stored(lines_df.mapInArrow(scan, lines_df.schema))
    boundary_df = scanned_df.filter("hash IS NOT NULL").selectExpr(
        "doc",
        "position",
        "max(frequent) OVER (PARTITION BY hash) AS frequent",
        "size(collect_set(doc) OVER (PARTITION BY hash)) AS documents",
        "rank() OVER (PARTITION BY hash ORDER BY doc, position) AS occurrence",
    )
    drop_predicate = (
        f"(frequent OR documents >= {min_documents}) AND occurrence > {int(keep_first)}"
    )
    dropped_dfs = [
        scanned_df.filter("hash IS NULL"),
        boundary_df.filter(drop_predicate),
    ]
    return union_all(dropped_dfs).select("doc", "position")


def build_keep_bitmaps(
    docs: DataFrame, min_documents: int = 1, keep_first: bool = True
) -> DataFrame:
    """Return ``(doc, n_lines, n_dropped, keep)`` per document, marking the lines to keep.

    Lines are split on ``\\n`` and compared after ASCII whitespace trimming and ASCII lowercasing.
    A line that occurs in at least ``min_documents`` documents is dropped everywhere; ``keep_first``
    retains its first occurrence by ``doc_id`` and position. ``keep`` is a run-length encoded
    bitmap of kept lines, stored as zero-based ``(start, length)`` pairs.

    The 128-bit line hashes are range-partitioned by hash and document to avoid skew, so a very
    common line is spread over a proportional number of tasks.

    Blank lines are always kept, and null or empty text counts as one blank line. Texts are never
    truncated. Duplicate rows count as one document (see `document_key`), and null ids sort first.
    Columns other than ``doc_id`` and ``text`` are ignored, and empty input gives empty output.
    """
    texts = docs.select(document_key(), "text")
    hashed_df = stored(
        annotate(texts, "text", _hash_lines, "n_lines long, hashes array<binary>").drop(
            "text"
        )
    )
    return (
        union_all(
            [
                hashed_df.drop("hashes"),
                _find_lines_to_drop(hashed_df, min_documents, keep_first),
            ]
        )
        .groupBy("doc")
        .agg(
            F.expr("max(n_lines) AS n_lines"),
            F.expr("sort_array(collect_set(position)) AS dropped"),
        )
        .selectExpr(
            "doc",
            "n_lines",
            "bigint(size(dropped)) AS n_dropped",
            f"{_KEPT_RUNS} AS keep",
        )
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Remove dropped lines from ``text`` and add ``n_lines`` and ``n_dropped``, keeping all rows.

    Text with no dropped lines is unchanged, including null; text with all lines dropped becomes
    empty. Existing count columns are overwritten; other columns pass through.
    """
    bitmap_col = temp_column_name()
    runs_sql = (
        f"transform({bitmap_col}.keep, run -> slice(lines, run.start + 1, run.length))"
    )
    kept_text_sql = let(
        "lines", r"split(text, '\n')", rf"array_join(flatten({runs_sql}), '\n')"
    )
    output_cols = {
        "text": F.expr(f"if({bitmap_col}.n_dropped > 0, {kept_text_sql}, text)"),
        "n_lines": F.col(f"{bitmap_col}.n_lines"),
        "n_dropped": F.col(f"{bitmap_col}.n_dropped"),
    }
    return (
        join_document_attributes(docs, bitmaps, bitmap_col)
        .withColumns(output_cols)
        .drop(bitmap_col)
    )
