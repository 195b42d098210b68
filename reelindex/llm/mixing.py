"""Weighted source mixing using pivotal sampling (Deville and Tillé, 1998).

A source's target implies a fractional number of copies of each document. Independent Bernoulli
sampling would miss the target by a random amount. Instead, pairs of documents randomly exchange
fractional mass, preserving their combined word count, until one has an integer copy count. The
other is paired with the next unresolved document. Repeating this up a tree leaves a single
fraction per source to round.
"""

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelindex.llm.batches import (
    annotate,
    run_start_mask,
    temp_column_name,
    rebatch_by_key,
)
from reelindex.llm.corpus import document_key, join_document_attributes
from reelindex.operators.frames import union_all
from reelindex.operators.ordering import SlicedWindow
from reelindex.operators.skew import skew_join
from reelindex.workspace import stored

# Wrap the source in a struct to get a null-safe join and grouping key.
_SOURCE_KEY = "struct(source) AS origin"
_KEY_BITS = 63


def assign_round_robin_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)``, assigning weights from ``cycle`` in round-robin order.

    Sources are sorted by code point, with nulls last.
    """
    window = SlicedWindow(["everything"], ["is_null", "source"])
    sources_df = docs.selectExpr(
        "true AS everything", "source IS NULL AS is_null", "source"
    )
    ranked_df = window.before(window.slice(sources_df.distinct()), earlier=("sum", "1"))
    weight = F.lit([float(value) for value in cycle])[
        (F.col("earlier") % len(cycle)).cast("int")
    ]
    return ranked_df.select("source", weight.alias("weight"))


def _count_words(texts: pa.Array) -> tuple[list[int]]:
    return ([len(text.split()) for text in texts.cast(pa.large_binary()).to_pylist()],)


def _allocate_budget(
    sources_df: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Add each source's ``target`` word count using water-filling.

    The level (words per unit of weight) rises until the budget is spent or all sources are capped.
    """
    cap = max_epochs * F.col("source_size")
    level = 0.0
    converged = False
    while not converged:
        is_capped = F.col("weight") * level >= cap
        total_words, capped_words, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight").cast("decimal(38, 18)"))),
        ).first()
        new_level = (
            (budget * total_words - capped_words) / float(uncapped_weight)
            if uncapped_weight
            else level
        )
        level, converged = max(level, new_level), new_level <= level
    return sources_df.withColumn(
        "target", F.least(F.col("weight") * level, cap.cast("double"))
    )


def _hash_to_uniform(left_keys: np.ndarray, right_keys: np.ndarray) -> np.ndarray:
    """Hash each pair of keys to a uniform value in [0, 1) using the SplitMix64 mixing function."""
    mixed = left_keys * np.uint64(0x9E3779B97F4A7C15) + right_keys
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return (mixed >> 11) / 2.0**53


def _pivotal_sample_nodes(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Redistribute ``mass`` in each node until at most one document has ``0 < mass < words``."""
    for batch in rebatch_by_key(batches, "node"):
        node = batch["node"].to_numpy()
        words = batch["words"].to_numpy()
        key = batch["key"].to_numpy().view(np.uint64)
        mass = batch["mass"].to_numpy().copy()
        while True:
            fractional = np.flatnonzero((mass > 0) & (mass < words))
            is_node_start = run_start_mask(node[fractional])
            indices = np.arange(len(fractional))
            pair_ends = np.flatnonzero(
                (indices - np.maximum.accumulate(indices * is_node_start)) % 2
            )
            if not len(pair_ends):
                break
            left = fractional[pair_ends - 1]
            right = fractional[pair_ends]
            pair_mass = mass[left] + mass[right]
            left_max = np.minimum(pair_mass, words[left])
            right_max = np.minimum(pair_mass, words[right])
            left_min = pair_mass - right_max
            # This selection probability preserves each document's expected mass.
            select_left = (
                _hash_to_uniform(key[left], key[right]) * (left_max - left_min)
                < mass[left] - left_min
            )
            mass[left] = np.where(select_left, left_max, left_min)
            mass[right] = np.where(select_left, pair_mass - left_max, right_max)
        yield batch.set_column(
            batch.schema.get_field_index("mass"), "mass", pa.array(mass)
        )


def _pivotal_sample_tree(units_df: DataFrame, depth: int, step: int) -> DataFrame:
    """Run pivotal sampling by key prefix, shortened from ``depth`` bits to 0, ``step`` at a time."""
    resolved_dfs = []
    for bits in [*range(depth, 0, -step), 0]:
        nodes_df = (
            units_df.withColumn(
                "node", F.expr(f"xxhash64(origin, key >> {_KEY_BITS - bits})")
            )
            .repartition("node")
            .sortWithinPartitions("node", "key")
        )
        sampled_df = stored(nodes_df.mapInArrow(_pivotal_sample_nodes, nodes_df.schema))
        is_pending = F.expr("mass > 0 AND mass < words") & F.lit(bits > 0)
        units_df = sampled_df.filter(is_pending)
        resolved_dfs.append(sampled_df.filter(~is_pending))
    return union_all(resolved_dfs)


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 4,
    seed: int = 0,
    fan_in: int = 64,
) -> DataFrame:
    """Return a per-document sampling plan: ``(doc, rows, size, source_size, target, copies)``.

    Sizes are word counts, split on ASCII whitespace. ``budget`` times the corpus size is allocated
    across sources according to ``weights`` ``(source, weight)``. Each target is capped at
    ``max_epochs`` times the source size, and the excess is redistributed. Each document gets
    target / source_size copies, rounded up or down, and each source deviates from its target by
    at most half a document.

    The sampling tree is built from document hashes and ``seed``, with about ``fan_in`` children
    per node. This spreads a source of any size over all tasks and makes the result independent
    of partitioning and task retries.

    Null or empty texts have size 0 and are never sampled; long texts are not truncated. Null is a
    valid source, sources without a positive weight are not sampled, and duplicate weights are
    summed. Duplicates all count towards ``rows`` but are sampled together as one document, as are
    null ids with the same text and source. Other columns are ignored, and empty input gives empty
    output.
    """
    texts = docs.select(document_key("source"), F.expr(_SOURCE_KEY), "text")
    sizes_df = stored(
        annotate(texts, "text", _count_words, "size long")
        .groupBy("doc", "origin", "size")
        .agg(F.expr("count(*) AS rows"))
    )
    valid_weights_df = weights.filter("weight > 0").selectExpr(
        _SOURCE_KEY, "double(weight) AS weight"
    )
    sources_df = stored(
        union_all([sizes_df, valid_weights_df])
        .groupBy("origin")
        .agg(
            F.expr("count(doc) AS documents"),
            F.expr("sum(size * rows) AS source_size"),
            F.expr("coalesce(sum(weight), 0) AS weight"),
        )
        .filter("documents > 0")
    )
    rate_sql = "if(size > 0, target / source_size, 0)"
    units_df = skew_join(
        sizes_df, _allocate_budget(sources_df, budget, max_epochs), "origin"
    ).selectExpr(
        *sizes_df.columns,
        "source_size",
        "target",
        f"shiftrightunsigned(xxhash64({seed}, doc.digest), 1) AS key",
        f"floor({rate_sql}) AS sure_copies",
        "double(size * rows) AS words",
        f"({rate_sql} % 1) * size * rows AS mass",
    )
    max_source_docs = sources_df.agg(F.max("documents")).first()[0] or 1
    step = max(1, round(math.log2(fan_in)))
    return _pivotal_sample_tree(
        units_df, max_source_docs.bit_length() - step, step
    ).selectExpr(
        "doc",
        "rows",
        "size",
        "source_size",
        "target",
        "int(sure_copies) + int(2 * mass > words) AS copies",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row by its `plan_mix` copy count, numbering the copies from 1 in ``copy``.

    An existing ``copy`` column is overwritten; other columns pass through.
    """
    plan_col = temp_column_name()
    return (
        join_document_attributes(
            docs.drop("copy"), plan.select("doc", "copies"), plan_col, "source"
        )
        .filter(f"{plan_col}.copies > 0")
        .selectExpr("*", f"explode(sequence(1, {plan_col}.copies)) AS copy")
        .drop(plan_col)
    )
