"""Running totals, previous-row values and medians within groups of any size.

A window sorts a whole group in one task. Here each hot group is first range-partitioned into
slices. Each slice is windowed separately, then combined with the carry-over from earlier slices.

Grouped functions take ``hot``, the result of ``skew.hot_keys`` for the group columns. Pass
None if groups are known to be small. Group columns must not be null, and ``order_cols`` must
uniquely identify the rows of a group. The sort order is ascending with nulls first.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from airledger.functions.numbers import floor_div, coalesce_zero
from airledger.operators.skew import join_hot_keys
from airledger.scratch import materialize

_SLICE = "_slice"


@dataclass(frozen=True)
class WindowAggregate:
    """An aggregate over each row's preceding rows, or over its whole group.

    Attributes:
        combine: merges the carry-over from other slices (null if none) with a slice's local result.
    """

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    frame_end: int = -1

    def over(self, value: Column | str, window: WindowSpec) -> Column:
        frame = window.rowsBetween(Window.unboundedPreceding, self.frame_end)
        return self.aggregate(value).over(frame)


def sum_before(value: Column | str) -> WindowAggregate:
    """Define a sum over preceding rows, which is 0 for the first row."""
    return WindowAggregate(
        value, F.sum, lambda carry, local: coalesce_zero(carry) + coalesce_zero(local)
    )


def max_before(value: Column | str) -> WindowAggregate:
    """Define a maximum over preceding rows, which is null for the first row."""
    return WindowAggregate(value, F.max, F.greatest)


def group_sum(value: Column | str) -> WindowAggregate:
    """Define a sum over the whole group."""
    return WindowAggregate(value, F.sum, F.coalesce, Window.unboundedFollowing)


def add_group_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    aggregates: Mapping[str, WindowAggregate],
    *,
    hot: DataFrame | None,
) -> DataFrame:
    """Add one column per window aggregate, computed within each group."""
    if hot is None:
        window = Window.partitionBy(*group_cols).orderBy(*order_cols)
        return df.withColumns(
            {
                name: agg.combine(F.lit(None), agg.over(agg.value, window))
                for name, agg in aggregates.items()
            }
        )

    sliced_df = _range_partition(
        join_hot_keys(df, group_cols, hot, "left_semi"), [*group_cols, *order_cols]
    )
    unsliced_df = join_hot_keys(df, group_cols, hot, "left_anti").withColumn(
        _SLICE, F.lit(0)
    )
    aggregated_df = _aggregate_slices(
        sliced_df.unionByName(unsliced_df),
        sliced_df,
        group_cols,
        order_cols,
        aggregates,
    )
    return aggregated_df.select(*df.columns, *aggregates)


def add_global_aggregates(
    df: DataFrame,
    order_cols: Sequence[Column | str],
    aggregates: Mapping[str, WindowAggregate],
) -> DataFrame:
    """Add one column per aggregate, treating all rows as one group. Sampling reads ``df`` twice."""
    sliced_df = _range_partition(df, order_cols)
    return _aggregate_slices(sliced_df, sliced_df, [], order_cols, aggregates).select(
        *df.columns, *aggregates
    )


def _range_partition(df: DataFrame, order_cols: Sequence[Column | str]) -> DataFrame:
    # Range boundaries come from a sample, so materialize the slices before reading them twice.
    partitioned_df = df.repartitionByRange(*order_cols).withColumn(
        _SLICE, F.spark_partition_id()
    )
    return materialize(partitioned_df, "slices")


def _aggregate_slices(
    df: DataFrame,
    sliced_df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    aggregates: Mapping[str, WindowAggregate],
) -> DataFrame:
    window = Window.partitionBy(*group_cols, _SLICE).orderBy(*order_cols)
    local_cols = {
        f"_own_{name}": agg.over(agg.value, window) for name, agg in aggregates.items()
    }
    combined_cols = {
        name: agg.combine(F.col(name), F.col(f"_own_{name}"))
        for name, agg in aggregates.items()
    }
    carry_df = F.broadcast(_compute_slice_carries(sliced_df, group_cols, aggregates))
    return (
        df.withColumns(local_cols)
        .join(carry_df, [*group_cols, _SLICE], "left")
        .withColumns(combined_cols)
    )


def _compute_slice_carries(
    sliced_df: DataFrame,
    group_cols: Sequence[str],
    aggregates: Mapping[str, WindowAggregate],
) -> DataFrame:
    """Return one carry-over row per hot group and slice, so only a few per shuffle partition."""
    window = Window.partitionBy(*group_cols).orderBy(_SLICE)
    return (
        sliced_df.groupBy(*group_cols, _SLICE)
        .agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
        )
        .withColumns({name: agg.over(name, window) for name, agg in aggregates.items()})
    )


def with_previous_row(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    *,
    hot: DataFrame | None,
) -> DataFrame:
    """Add ``previous``, a struct of the prior row's order and value columns (null on the first)."""
    previous = max_before(F.struct(*order_cols, *value_cols))
    return add_group_aggregates(
        df, group_cols, order_cols, {"previous": previous}, hot=hot
    )


def compute_median_stats(
    df: DataFrame, group_cols: Sequence[str], value_col: str, *, hot: DataFrame | None
) -> DataFrame:
    """Compute each group's ``size``, ``mean`` and exact ``lower_median`` and ``upper_median``.

    The medians are derived from the cumulative count of each distinct value, so no task ever holds
    a group's values in memory. Rows with a null value are excluded.
    """
    counts = (
        df.dropna(subset=[value_col])
        .groupBy(*group_cols, value_col)
        .agg(F.count("*").alias("_rows"))
    )
    aggregates = {"_before": sum_before("_rows"), "_size": group_sum("_rows")}
    cumulative_count = F.col("_before") + F.col("_rows")

    def value_at(position: Column) -> Column:
        return F.min(F.when(cumulative_count >= position, F.col(value_col)))

    return (
        add_group_aggregates(counts, group_cols, [value_col], aggregates, hot=hot)
        .groupBy(*group_cols)
        .agg(
            F.sum("_rows").alias("size"),
            (F.sum(F.col(value_col) * F.col("_rows")) / F.sum("_rows")).alias("mean"),
            value_at(floor_div(F.col("_size") + 1, 2)).alias("lower_median"),
            value_at(floor_div("_size", 2) + 1).alias("upper_median"),
        )
    )
