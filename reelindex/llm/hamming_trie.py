"""Link 64-bit fingerprints within a small Hamming distance using a self-join of binary tries.

If two fingerprints differ in at most ``k`` bits, they agree on one of any ``k + 1`` disjoint sets
of bits. A trie that branches on such a set first need not compare different nodes on those levels,
so Spark can partition by the subtries below them. Each task then traverses the node pairs of its
own subtries.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelindex.llm.batches import run_start_mask, rebatch_by_key
from reelindex.operators.frames import union_all
from reelindex.operators.graph import compute_component_labels
from reelindex.operators.skew import skew_join
from reelindex.workspace import stored

# Maximum node pairs expanded per step. The rest stay on a stack bounded by the trie's depth.
_PAIRS_PER_STEP = 1 << 16


def find_close_pairs(
    leaves: np.ndarray, roots: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of all same-trie leaf pairs within Hamming distance ``max_distance``.

    Each trie's distinct unsigned leaves are sorted ascending, starting at its offset in ``roots``.
    A node is then an index range, and its children are the subranges with a 0 and a 1 at its bit.
    """
    ends = np.r_[roots[1:], len(leaves)]
    stack = [
        (
            63,
            np.stack([roots, ends, roots, ends, np.zeros_like(roots)]).astype(np.int32),
        )
    ]
    prefix_sums_by_bit: dict[int, np.ndarray] = {}
    while stack:
        bit, pairs = stack.pop()
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        left = pairs[0, is_leaf_pair]
        right = pairs[2, is_leaf_pair]
        is_close = (left != right) & (
            np.bitwise_count(leaves[left] ^ leaves[right]) <= max_distance
        )
        if is_close.any():
            yield left[is_close], right[is_close]
        if is_leaf_pair.all():
            continue

        if bit not in prefix_sums_by_bit:
            prefix_sums_by_bit[bit] = np.cumsum(
                np.r_[False, (leaves >> bit) & 1 == 1], dtype=np.int32
            )
        prefix_sums = prefix_sums_by_bit[bit]
        a, a_end, b, b_end, distances = pairs[:, ~is_leaf_pair]
        a_split = a_end - (prefix_sums[a_end] - prefix_sums[a])
        b_split = b_end - (prefix_sums[b_end] - prefix_sums[b])
        children = np.hstack(
            [
                [a, a_split, b, b_split, distances],
                [a_split, a_end, b_split, b_end, distances],
                [a, a_split, b_split, b_end, distances + 1],
                [a_split, a_end, b, b_split, distances + 1],
            ]
        )
        a, a_end, b, b_end, distances = children
        children = children[
            :, (distances <= max_distance) & (a < a_end) & (b < b_end) & (a <= b)
        ]
        for offset in range(0, children.shape[1], _PAIRS_PER_STEP):
            stack.append((bit - 1, children[:, offset : offset + _PAIRS_PER_STEP]))


def _link_subtries(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield an edge from each linked leaf to the first leaf of its component within the subtrie."""
    for batch in rebatch_by_key(batches, "subtrie"):
        leaves = batch["fingerprint"].to_numpy()
        roots = np.flatnonzero(run_start_mask(batch["subtrie"].to_numpy()))
        labels = np.arange(len(leaves))
        for left, right in find_close_pairs(
            leaves.view(np.uint64), roots, max_distance
        ):
            labels = compute_component_labels(len(leaves), labels[left], labels[right])[
                labels
            ]
        is_linked = leaves[labels] != leaves
        yield pa.record_batch({"a": leaves[is_linked], "b": leaves[labels[is_linked]]})


def _extend_mask(mask: int, num_blocks: int) -> list[int]:
    """Extend ``mask`` by each of ``num_blocks`` disjoint sets of its free bits, as signed longs."""
    free_bits = [
        bit
        for bit in (-1 << 63, *(1 << shift for shift in range(63)))
        if not mask & bit
    ]
    return [mask + sum(free_bits[block::num_blocks]) for block in range(num_blocks)]


def _partition_into_subtries(
    fingerprints: DataFrame, max_distance: int, max_leaves: int
) -> DataFrame:
    """Return ``(subtrie, fingerprint)`` rows so that every close pair shares a small subtrie.

    Near-duplicates land in the same subtrie and cause skew. Oversized subtries are split again on
    their remaining bits. This terminates because ``r`` free bits allow only ``2 ** r`` distinct
    leaves.
    """
    pending, masks, parts = (
        fingerprints.selectExpr("fingerprint", "0L AS mask"),
        [0],
        [],
    )
    while masks:
        child_masks = {mask: _extend_mask(mask, max_distance + 1) for mask in masks}
        cases = (
            f"WHEN {parent}L THEN array({'L, '.join(map(str, children))}L)"
            for parent, children in child_masks.items()
        )
        leaves = pending.selectExpr(
            "fingerprint", f"explode(CASE mask {' '.join(cases)} END) AS mask"
        ).selectExpr("*", "xxhash64(mask, fingerprint & mask) AS subtrie")
        sizes = leaves.groupBy("subtrie", "mask").count()
        oversized = stored(
            sizes.filter(f"count > {max(max_leaves, 1 << max_distance)}")
        )
        if masks := oversized.agg(F.collect_set("mask")).first()[0]:
            pending = stored(skew_join(leaves, oversized, "subtrie", "left_semi"))
            leaves = skew_join(leaves, oversized, "subtrie", "left_anti")
        parts.append(leaves.select("subtrie", "fingerprint"))
    return union_all(parts)


def build_hamming_edges(
    fingerprints: DataFrame, max_distance: int, max_leaves: int
) -> DataFrame:
    """Build edges ``(a, b)`` with the same connected components as the graph of all close pairs.

    Edges link distinct fingerprints. No subtrie has more than ``max_leaves`` leaves, and none emits
    more edges than it has leaves.
    """
    return (
        _partition_into_subtries(fingerprints, max_distance, max_leaves)
        .repartition("subtrie")
        .distinct()
        .sortWithinPartitions("subtrie", F.expr("fingerprint < 0"), "fingerprint")
        .mapInArrow(
            partial(_link_subtries, max_distance=max_distance), "a long, b long"
        )
    )
