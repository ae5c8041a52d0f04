"""Skew-resistant operations on ordered rows that never send a whole group to one task.

A plain window sends all rows for a key to one task, and one author or topic partition can
account for a third of the data. These operators split each group into blocks of consecutive rows,
run windows per block, and pass each block the little data it needs from the others.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodwire.workspace import truncate_lineage

# Decimal type for score sums, so that running totals can be subtracted without rounding error.
EXACT_SUM_TYPE = "decimal(28, 16)"

_VALUES_PER_BLOCK = 4096


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate of ``value`` whose partial results for two row ranges can be merged."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def total(value: Column | str) -> MergeableAggregate:
    """Return a mergeable sum that is 0 for empty input."""
    return MergeableAggregate(
        value, F.sum, lambda left, right: F.zeroifnull(left) + F.zeroifnull(right)
    )


def greatest(value: Column | str) -> MergeableAggregate:
    """Return a mergeable max, null for empty input. On the sort column it acts like ``lag``."""
    return MergeableAggregate(value, F.max, F.greatest)


def with_preceding_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    block: str,
    order: Sequence[Column | str],
    **aggregates: MergeableAggregate,
) -> DataFrame:
    """Add each named aggregate, computed over all preceding rows with the same non-null keys.

    The ``block`` column must be non-decreasing along ``order``. Each window partition holds
    either the rows of one block or one summary row per block of a key.
    """
    block_summaries = rows.groupBy(*keys, block).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
    )
    preceding_frame = Window.rowsBetween(Window.unboundedPreceding, -1)
    across_blocks = preceding_frame.partitionBy(*keys).orderBy(block)
    within_block = preceding_frame.partitionBy(*keys, block).orderBy(*order)
    prefix_aggregates = F.struct(
        *(
            agg.aggregate(name).over(across_blocks).alias(name)
            for name, agg in aggregates.items()
        )
    )
    result_columns = {
        name: agg.combine(
            F.col("_carried")[name], agg.aggregate(agg.value).over(within_block)
        )
        for name, agg in aggregates.items()
    }
    block_prefixes = block_summaries.select(
        *keys, block, prefix_aggregates.alias("_carried")
    )
    return (
        rows.join(block_prefixes, [*keys, block])
        .withColumns(result_columns)
        .drop("_carried")
    )


def assign_range_blocks(
    rows: DataFrame, order: Sequence[Column | str], block: str
) -> DataFrame:
    """Range-partition rows with no natural block key into numbered blocks of similar size.

    The range boundaries are sampled, so the result is materialized to keep them stable.
    """
    return truncate_lineage(
        rows.repartitionByRange(*order).withColumn(block, F.spark_partition_id())
    )


def with_trailing_sums(
    rows: DataFrame,
    keys: Sequence[str],
    position_col: str,
    lookback: int,
    block: str = "block",
    **sums: str,
) -> DataFrame:
    """Add column sums over rows with the same keys that are 1 to ``lookback`` positions earlier.

    ``position_col`` holds integers, and the summed columns are integers or decimals. Each result
    is the exact difference of two running totals, which takes one pass regardless of window size.
    Blocks are ``lookback`` wide, and each row is also replicated into the next block.
    The result keeps the ``block`` column and is partitioned by it and the keys.
    """
    position = F.col(position_col)
    block_start = position - F.pmod(position, F.lit(lookback))
    window = Window.partitionBy(*keys, block).orderBy(position)

    def running_sum(column: str, offset: int) -> Column:
        frame = window.rangeBetween(Window.unboundedPreceding, -offset)
        return F.zeroifnull(F.sum(column).over(frame))

    return (
        rows.withColumn(block, F.explode(F.array(block_start, block_start + lookback)))
        .withColumns(
            {
                name: running_sum(col, 1) - running_sum(col, lookback + 1)
                for name, col in sums.items()
            }
        )
        .filter(F.col(block) == block_start)
    )


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], *more: Column
) -> DataFrame:
    """Return the latest row per key by ``order``, plus any per-key aggregates in ``more``.

    Unlike a ranking window, this partially aggregates hot keys before the shuffle.
    """
    value_columns = [name for name in rows.columns if name not in keys]
    latest_row = F.max_by(F.struct(*value_columns), F.struct(*order)).alias("_winner")
    grouped = rows.groupBy(*keys).agg(latest_row, *more)
    return grouped.select(*keys, "_winner.*", *grouped.columns[len(keys) + 1 :])


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the first ``count`` rows of each group, with their 1-based ``position``.

    Spark applies the limit within each task before the shuffle, so large groups cause no skew.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("position", position).filter(F.col("position") <= count)


def compute_exact_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value: str,
    weight: str,
    *more: Column,
    **quantiles: float,
) -> DataFrame:
    """Compute linearly interpolated percentiles of integers, plus ``more`` aggregates, per group.

    ``histogram`` has one row per non-null keys and ``value``, with its frequency in ``weight``.
    Spark's built-in ``percentile`` would hold all of a group's values in the memory of one task.
    """
    # A non-nullable join key avoids an inferred null filter, so both sides reuse one histogram.
    block = F.zeroifnull(F.floor(F.col(value) / _VALUES_PER_BLOCK))
    with_block = histogram.withColumn("_block", block)
    group_window = Window.partitionBy(*keys)
    block_summaries = (
        with_block.groupBy(*keys, "_block")
        .agg(F.sum(weight).alias("_size"))
        .withColumn(
            "_below",
            F.sum("_size").over(group_window.orderBy("_block")) - F.col("_size"),
        )
        .withColumn("_last_rank", F.sum("_size").over(group_window) - 1)
    )
    running_weight = F.sum(weight).over(
        Window.partitionBy(*keys, "_block").orderBy(value)
    )
    ranked = with_block.join(block_summaries, [*keys, "_block"]).withColumn(
        "_upto", F.col("_below") + running_weight
    )

    def value_at_rank(rank: Column) -> Column:
        return F.min(F.when(F.col("_upto") > rank, F.col(value)))

    def percentile(quantile: float) -> Column:
        rank = F.col("_last_rank") * quantile
        low = value_at_rank(F.floor(rank))
        high = value_at_rank(F.ceil(rank))
        return low + (high - low) * F.max(rank - F.floor(rank))

    percentile_columns = (
        percentile(quantile).alias(name) for name, quantile in quantiles.items()
    )
    return ranked.groupBy(*keys).agg(*percentile_columns, *more)


def explode_range(bounds: DataFrame, output_col: str) -> DataFrame:
    """Generate one row per integer from column ``first`` through ``last``, for a time spine."""
    step = F.lit(_VALUES_PER_BLOCK)
    blocks = bounds.withColumn("first", F.explode(F.sequence("first", "last", step)))
    block_values = F.sequence("first", F.least("last", F.col("first") + step - 1))
    return blocks.select(F.explode(block_values).alias(output_col))
