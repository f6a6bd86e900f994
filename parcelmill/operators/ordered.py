"""Running sums and lag/lead values over ordered groups of any size.

A standard window sorts each group in a single task. Groups too large for that are range
partitioned into consecutive slices. The window is evaluated per slice, and a summary with one row
per slice propagates sums and boundary values between slices.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from parcelmill.operators.skew import (
    route_hot_keys,
    shuffle_partitions,
    repartition_by_groups,
)
from parcelmill.sources.workspace import checkpoint


class OrderedGroups:
    """Window operations for groups that each fit in a single task."""

    def __init__(self, keys: Sequence[str], order: Sequence[Column]):
        self._window = Window.partitionBy(*keys).orderBy(*order)

    def with_sums(self, df: DataFrame, amounts: Mapping[str, Column]) -> DataFrame:
        """Add `running_<name>`, which includes the current row, and the group's `total_<name>`."""
        sums = {}
        for name, amount in amounts.items():
            sums[f"running_{name}"] = F.sum(amount).over(
                _frame_up_to(self._window, Window.currentRow)
            )
            sums[f"total_{name}"] = F.sum(amount).over(_unbounded_frame(self._window))
        return df.withColumns(sums)

    def with_previous(self, df: DataFrame, column: str, output_col: str) -> DataFrame:
        """Add the previous row's value of `column`; null for the first row of a group."""
        return df.withColumn(output_col, lag(column).over(self._window))

    def with_next(self, df: DataFrame, column: str, output_col: str) -> DataFrame:
        """Add the next row's value of `column`; null for the last row of a group."""
        return df.withColumn(output_col, lead(column).over(self._window))


class _SlicedGroups(OrderedGroups):
    """Window operations for rows with `_slice` and `_position`. Amounts must be non-null."""

    def __init__(self, keys: Sequence[str]):
        super().__init__([*keys, "_slice"], [col("_position")])
        self._slice_keys = [*keys, "_slice"]
        self._across_slices = Window.partitionBy(*keys).orderBy("_slice")

    def with_sums(self, df: DataFrame, amounts: Mapping[str, Column]) -> DataFrame:
        slice_aggs, running_sums = {}, {}
        for name, amount in amounts.items():
            cross_slice_sum = F.sum(F.sum(amount))
            slice_aggs[f"_before_{name}"] = cross_slice_sum.over(
                _frame_up_to(self._across_slices, -1)
            )
            slice_aggs[f"total_{name}"] = cross_slice_sum.over(
                _unbounded_frame(self._across_slices)
            )
            local_sum = F.sum(amount).over(
                _frame_up_to(self._window, Window.currentRow)
            )
            running_sums[f"running_{name}"] = (
                coalesce(f"_before_{name}", lit(0)) + local_sum
            )
        sums_df = self._carry(df, slice_aggs).withColumns(running_sums)
        return sums_df.drop(*[f"_before_{name}" for name in amounts])

    def with_previous(self, df: DataFrame, column: str, output_col: str) -> DataFrame:
        return self._with_neighbour(df, column, output_col, lag, max_by)

    def with_next(self, df: DataFrame, column: str, output_col: str) -> DataFrame:
        return self._with_neighbour(df, column, output_col, lead, min_by)

    def _with_neighbour(
        self,
        df: DataFrame,
        column: str,
        output_col: str,
        offset_fn: Callable,
        boundary_agg: Callable,
    ) -> DataFrame:
        adjacent_slice_value = offset_fn(boundary_agg(column, "_position")).over(
            self._across_slices
        )
        is_boundary = offset_fn("_position").over(self._window).isNull()
        value = when(is_boundary, col(output_col)).otherwise(
            offset_fn(column).over(self._window)
        )
        return self._carry(df, {output_col: adjacent_slice_value}).withColumn(
            output_col, value
        )

    def _carry(self, df: DataFrame, slice_aggs: Mapping[str, Column]) -> DataFrame:
        """Join values computed from per-slice aggregates back to the rows of each slice."""
        agg_exprs = [expr.alias(name) for name, expr in slice_aggs.items()]
        summary_df = df.groupBy(*self._slice_keys).agg(*agg_exprs)
        # Wrap the keys in a struct to make the join null-safe.
        join_key = struct(*self._slice_keys).alias("_part")
        # Safe to broadcast: at most one row per shuffle partition plus one per hot key.
        summary_df = broadcast(summary_df.select(join_key, *slice_aggs))
        joined_df = df.select("*", join_key).join(summary_df, "_part").drop("_part")
        return repartition_by_groups(joined_df, *self._slice_keys)


def over_ordered_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    compute: Callable[[DataFrame, OrderedGroups], DataFrame],
) -> DataFrame:
    """Apply `compute(df, groups)` to all groups, range partitioning those too large for one task.

    `compute` may filter rows and add columns, but must preserve its input columns. If `keys` is
    empty, the whole table is treated as one group.
    """

    def compute_unsliced(input_df: DataFrame) -> DataFrame:
        return compute(input_df, OrderedGroups(keys, order))

    def compute_sliced(input_df: DataFrame) -> DataFrame:
        return compute(
            _slice_by_range(input_df, keys, order), _SlicedGroups(keys)
        ).drop("_slice", "_position")

    return (
        route_hot_keys(df, keys, compute_unsliced, compute_sliced)
        if keys
        else compute_sliced(df)
    )


def _slice_by_range(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    # Hot keys are large, so pin the partition count. A whole table may be small: let AQE coalesce.
    partition_count_arg = [shuffle_partitions(df)] if keys else []
    # Break ties by input partition so that large runs of identical rows are split too.
    partitioned_df = (
        df.withColumn("_source", spark_partition_id())
        .repartitionByRange(*partition_count_arg, *keys, *order, "_source")
        .sortWithinPartitions(*keys, *order)
        .drop("_source")
    )
    position_cols = {
        "_slice": spark_partition_id(),
        "_position": monotonically_increasing_id(),
    }
    # Range boundaries vary between evaluations, so checkpoint to keep the slices stable.
    return checkpoint(partitioned_df.withColumns(position_cols), "slices")


def _frame_up_to(window: WindowSpec, offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return _frame_up_to(window, Window.unboundedFollowing)
