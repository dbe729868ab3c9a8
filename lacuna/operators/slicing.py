"""Ordered window operations on groups that are too large for a single task.

A window function processes each group in one task. :func:`slice_groups` measures group sizes first and
range-partitions oversized groups into consecutive *slices* at sampled boundaries. Windows then run per slice,
and the only data that crosses a boundary is a small table of totals (:func:`running_totals`) or a few
replicated rows (``overlap``). Results never depend on the choice of boundaries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lacuna.functions.columns import column, projection_barrier, alias_columns
from lacuna.operators.joins import join_lookup, join_null_safe
from lacuna.sources.workspace import materialize

SLICE_ROWS_SETTING = "spark.lacuna.sliceRows"
MIN_SLICE_ROWS = 50_000
MAX_SLICE_ROWS = 2_000_000
SLICES_PER_CORE = 4
MAX_SLICES = 1 << 16
MIN_SAMPLES_PER_SLICE = 32
SAMPLES_PER_OVERLAP_ROW = 16
DISTINCT_COUNT_ERROR = 0.2

SLICE = "_slice"
_IS_COPY = "_is_copy"


class GroupSizes(NamedTuple):
    """Total row count, size of the largest group and target number of rows per task."""

    total: int
    largest: int
    slice_rows: int

    @property
    def fit(self) -> bool:
        return self.largest <= self.slice_rows


@dataclass(frozen=True)
class Slices:
    """Grouped rows prepared for per-slice windows. If ``cut`` is true, ``_slice`` is set in the split groups."""

    rows: DataFrame
    by: Sequence[str]
    order: Sequence[str]
    cut: bool
    unmerged: DataFrame | None = None

    @property
    def keys(self) -> list[str]:
        """The key columns that identify a slice."""
        return [*self.by, SLICE] if self.cut else list(self.by)

    @property
    def window(self) -> WindowSpec:
        """An ordered window whose partitions each fit in one task."""
        return Window.partitionBy(*self.keys).orderBy(*self.order)

    def with_window_columns(self, columns: Mapping[str, Column]) -> DataFrame:
        """Evaluate expressions over :attr:`window`, then drop the replicated overlap rows."""
        df = self.rows.withColumns(dict(columns))
        return (
            df.filter(~F.col(_IS_COPY)).drop(_IS_COPY) if _IS_COPY in df.columns else df
        )

    def collapse_ties(self, measures: Mapping[str, Column]) -> Slices:
        """Sum ``measures`` per group and sort key. Ties are pre-aggregated before the shuffle, however many."""
        unmerged = self.rows.select(*self.keys, *self.order, *alias_columns(measures))
        merged = unmerged.groupBy(*self.keys, *self.order).agg(
            *(F.sum(name).alias(name) for name in measures)
        )
        return replace(self, rows=merged, unmerged=unmerged)

    def slice_totals(self, measures: Mapping[str, Column]) -> DataFrame:
        """Sum ``measures`` per slice of the split groups, returning at most about ``MAX_SLICES`` rows."""
        sum_exprs = {name: F.sum(measure) for name, measure in measures.items()}
        # The unmerged rows give the same sums and avoid the shuffle needed to collapse ties.
        df = self.rows if self.unmerged is None else self.unmerged
        return (
            df.filter(F.isnotnull(SLICE))
            .groupBy(*self.keys)
            .agg(*alias_columns(sum_exprs))
        )

    def sum_before(self, name: str) -> Column:
        """Sum a column of :meth:`slice_totals` over the group's preceding slices."""
        return F.sum(name).over(Window.partitionBy(*self.by).orderBy(SLICE)) - F.col(
            name
        )


def measure_groups(
    df: DataFrame, by: Sequence[str], distinct: str | None = None
) -> GroupSizes:
    """Measure group sizes in one pre-aggregated pass, by row count or by a column's approximate distinct count.

    ``spark.lacuna.sliceRows`` overrides the slice size.
    """
    spark, row_count = df.sparkSession, F.count("*")
    size = (
        F.least(row_count, F.approx_count_distinct(distinct, DISTINCT_COUNT_ERROR))
        if distinct
        else row_count
    )
    group_counts = df.groupBy(*by).agg(row_count.alias("_rows"), size.alias("_size"))
    total, largest = (
        value or 0 for value in group_counts.agg(F.sum("_rows"), F.max("_size")).first()
    )
    rows_per_task = total // (SLICES_PER_CORE * spark.sparkContext.defaultParallelism)
    slice_rows = spark.conf.get(SLICE_ROWS_SETTING, None) or min(
        max(rows_per_task, MIN_SLICE_ROWS), MAX_SLICE_ROWS
    )
    return GroupSizes(total, largest, int(slice_rows))


def slice_groups(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    overlap: int = 0,
    max_rows: int = MAX_SLICE_ROWS,
) -> Slices:
    """Split each oversized ``by`` group into slices by ``order`` (ascending, nulls first).

    With ``overlap``, each slice also gets copies of at least that many rows from both adjacent slices, and
    ``order`` must be unique within a group. Reduce ``max_rows`` when individual rows are large.
    """
    sizes = measure_groups(df, by)
    sizes = sizes._replace(slice_rows=min(sizes.slice_rows, max_rows))
    return (
        Slices(df, by, order, cut=False)
        if sizes.fit
        else _split_large_groups(df, by, order, sizes, overlap)
    )


def slice_values(
    df: DataFrame, by: Sequence[str], value_col: str, finer: int = 1
) -> Slices:
    """Like :func:`slice_groups`, but size groups by distinct count, for callers that aggregate equal values.

    If splitting is needed, the target slice size is divided by ``finer``.
    """
    sizes = measure_groups(df, by, distinct=value_col)
    if sizes.fit:
        return Slices(df, by, [value_col], cut=False)
    return _split_large_groups(
        df,
        by,
        [value_col],
        sizes._replace(slice_rows=sizes.slice_rows // finer),
        overlap=0,
    )


def running_totals(slices: Slices, measures: Mapping[str, Column]) -> DataFrame:
    """Add the cumulative sum of each measure within its group, including the current row."""
    cumulative_window = slices.window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    partial_sums = slices.rows.withColumns(
        {
            name: F.sum(measure).over(cumulative_window)
            for name, measure in measures.items()
        }
    )
    if not slices.cut:
        return partial_sums
    preceding_sums = F.struct(
        *alias_columns({name: slices.sum_before(name) for name in measures})
    )
    offsets = slices.slice_totals(measures).select(
        *slices.keys, preceding_sums.alias("_before")
    )
    totals = {
        name: F.col(name) + F.coalesce(F.col("_before")[name], F.lit(0))
        for name in measures
    }
    return (
        join_null_safe(partial_sums, F.broadcast(offsets), slices.keys, "left")
        .withColumns(totals)
        .drop("_before", SLICE)
    )


def with_row_id(
    df: DataFrame, order: Sequence[str], name: str = "row_id", by: Sequence[str] = ()
) -> DataFrame:
    """Add consecutive row IDs starting at 1, globally or per group. ``order`` should be unique."""
    return running_totals(slice_groups(df, by, order), {name: F.lit(1)})


def with_group_totals(
    df: DataFrame, by: Sequence[str], agg_exprs: Mapping[str, Column]
) -> DataFrame:
    """Add group aggregates to each row, using a window if every group fits in a task and a join otherwise."""
    if measure_groups(df, by).fit:
        return df.withColumns(
            {
                name: expr.over(Window.partitionBy(*by))
                for name, expr in agg_exprs.items()
            }
        )
    return join_lookup(df, df.groupBy(*by).agg(*alias_columns(agg_exprs)), by)


def repartition_for_parallelism(
    df: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    """Repartition if there are fewer partitions than cores. Use before expensive per-row work."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, *partition_cols)
        if df.rdd.getNumPartitions() < num_cores
        else df
    )


def _split_large_groups(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    sizes: GroupSizes,
    overlap: int,
) -> Slices:
    sort_key = F.struct(*order)
    slice_rows = max(sizes.slice_rows, sizes.total // MAX_SLICES, 1)
    boundaries = materialize(
        _sample_boundaries(
            df.select(*by, sort_key.alias("_mark")), by, slice_rows, overlap
        )
    )
    max_boundaries = boundaries.agg(F.max(F.size("_marks"))).first()[0] or 0
    sliced_df = _search_boundaries(
        join_null_safe(df, F.broadcast(boundaries), by, "left"),
        sort_key,
        max_boundaries,
    )
    if overlap:
        # Boundaries come in triples: overlap start, split point, overlap end.
        first_slice, primary_slice, last_slice = (
            F.floor((F.col("_passed") + shift) / 3) for shift in range(3)
        )
        sliced_df = sliced_df.withColumn(
            SLICE, F.explode_outer(F.sequence(first_slice, last_slice))
        )
        sliced_df = sliced_df.withColumn(
            _IS_COPY, ~primary_slice.eqNullSafe(F.col(SLICE))
        ).drop("_passed")
    return Slices(sliced_df.withColumnRenamed("_passed", SLICE), by, order, cut=True)


def _sample_boundaries(
    sort_keys_df: DataFrame, by: Sequence[str], slice_rows: int, overlap: int
) -> DataFrame:
    """Sample sorted slice boundaries for each large group.

    There are at most about ``MAX_SLICES`` split points, so the result is safe to broadcast. The sample is a
    subset of the input, so ``overlap`` sampled rows span at least that many rows of the group.
    """
    stride = max(MIN_SAMPLES_PER_SLICE, SAMPLES_PER_OVERLAP_ROW * overlap)
    sample = sort_keys_df.sample(min(1.0, stride / slice_rows), seed=0)
    ranked = sample.withColumn(
        "_rank", F.row_number().over(Window.partitionBy(*by).orderBy("_mark"))
    )
    boundaries = ranked.filter(
        (F.col("_rank") > overlap)
        & (F.col("_rank") % stride).isin(stride - overlap, 0, overlap)
    )
    return boundaries.groupBy(*by).agg(
        F.sort_array(F.collect_list("_mark")).alias("_marks")
    )


def _search_boundaries(
    df: DataFrame, sort_key: Column, max_boundaries: int
) -> DataFrame:
    """Replace ``_marks`` with ``_passed``, the number of boundaries at or before the row's sort key.

    Uses a binary search, unrolled to stay in codegen.
    """
    df = df.withColumn("_passed", F.when(F.isnotnull("_marks"), 0))
    for bit in reversed(range(max_boundaries.bit_length())):
        candidate_count = F.col("_passed") + (1 << bit)
        boundary_reached = F.get("_marks", candidate_count - 1) <= sort_key
        df = df.withColumn(
            "_passed",
            F.when(boundary_reached, candidate_count).otherwise(F.col("_passed")),
        )
    # Each step references the previous one three times, so inlining them into a filter would grow it exponentially.
    return df.select(
        *map(column, df.drop("_marks", "_passed").columns),
        projection_barrier(_passed=F.col("_passed")),
    )
