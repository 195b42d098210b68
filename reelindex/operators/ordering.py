"""Running aggregates over ordered groups of any size.

A window partitioned by a skewed key, such as ``source`` or a film id, puts a whole group in one
task. Instead, rows are range-partitioned by key and sort order into evenly sized slices, so a large
group spans many slices. A window runs within each slice, and one row per slice boundary carries
over the aggregate of the preceding slices.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelindex.workspace import materialize

SLICE_COLUMN = "_slice"

# SQL templates that combine the carried-over aggregate with the aggregate within a slice.
_COMBINE_TEMPLATES = {
    "sum": "coalesce({}, 0) + coalesce({}, 0)",
    "max": "greatest({}, {})",
    "min": "least({}, {})",
}

# A function name from ``_COMBINE_TEMPLATES`` and the SQL expression to aggregate.
Aggregate = tuple[str, str]


@dataclass(frozen=True)
class SlicedWindow:
    """Skew-tolerant ``PARTITION BY keys ORDER BY order``, for non-null keys and ascending order."""

    keys: Sequence[str]
    order: Sequence[str]

    def slice(self, df: DataFrame) -> DataFrame:
        """Range-partition the rows and add the slice id required by `before` and `after`.

        Range boundaries are sampled, so the result is checkpointed to keep them stable. It is safe
        to filter rows or add columns afterwards.
        """
        partitioned = df.repartitionByRange(*self.keys, *self.order)
        return materialize(
            partitioned.selectExpr("*", f"spark_partition_id() AS {SLICE_COLUMN}")
        )

    def before(self, sliced: DataFrame, **aggregates: Aggregate) -> DataFrame:
        """Add aggregates over the preceding rows in each row's group. An empty sum is 0."""
        return self._run(sliced, aggregates, "ASC")

    def after(self, sliced: DataFrame, **aggregates: Aggregate) -> DataFrame:
        """Add aggregates over the following rows in each row's group. An empty sum is 0."""
        return self._run(sliced, aggregates, "DESC")

    def _run(
        self, sliced: DataFrame, aggregates: dict[str, Aggregate], direction: str
    ) -> DataFrame:
        def build_window(
            partition_cols: Sequence[str], order_cols: Sequence[str]
        ) -> str:
            return (
                f"OVER (PARTITION BY {', '.join(partition_cols)}"
                f" ORDER BY {', '.join(f'{column} {direction}' for column in order_cols)}"
                " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
            )

        slice_keys = [*self.keys, SLICE_COLUMN]
        across_slices = build_window(self.keys, [SLICE_COLUMN])
        within_slice = build_window(slice_keys, self.order)
        total_exprs = []
        carry_exprs = []
        result_exprs = []
        for name, (function, expr) in aggregates.items():
            total_exprs.append(F.expr(f"{function}({expr}) AS {name}"))
            carry_exprs.append(f"{function}({name}) {across_slices} AS _carried_{name}")
            local_expr = f"{function}({expr}) {within_slice}"
            result_exprs.append(
                f"{_COMBINE_TEMPLATES[function].format(f'_carried_{name}', local_expr)} AS {name}"
            )

        # Safe to broadcast: only one group can span each boundary, giving fewer rows than slices.
        carryover = (
            sliced.groupBy(*slice_keys)
            .agg(*total_exprs)
            .selectExpr(*slice_keys, *carry_exprs)
            .filter(" OR ".join(f"_carried_{name} IS NOT NULL" for name in aggregates))
        )
        with_carryover = sliced.join(F.broadcast(carryover), slice_keys, "left")
        return with_carryover.selectExpr(*sliced.columns, *result_exprs)
