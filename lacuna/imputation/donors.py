"""Exact k-nearest-neighbour join for rows with missing values, without an all-pairs comparison.

1. Collect a *pilot* set of bounded size: the rows with the lowest keys, which win all ties, a uniform sample,
   and some rows with an observed value for each feature, however sparse.
2. Partition the remaining rows into *zones* using k-d trees built on the sample (:mod:`lacuna.kernels.zones`): slabs
   along one axis if donors are close, otherwise by missingness pattern. Spark computes each zone's bounding box.
3. Find the nearest donors in the pilot for each target cell (a *query*), with no shuffle. The k-th donor sets an upper
   bound, and the query is routed only to zones whose bounding box could improve on it. If none can, it is resolved.
4. Search the zones in tasks of bounded size: a large zone is split into blocks, and a hot zone is replicated for each
   shard of its queries. Tasks run in *waves*, each of which releases its shuffle files before the next starts.
   The top ``k`` candidates per cell are its donors, and the rest are pruned early so that they do not accumulate.

With millions of cells, the last two steps run in batches. Once a batch completes, only its donors, or the caller's
summary of them, remain on disk.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lacuna.kernels.arrays import to_matrix, to_vector
from lacuna.kernels.kdtree import UNBOUNDED, Box, Donors, Requests
from lacuna.kernels.neighbours import OFFER_COLUMNS, DonorBlock, route, search, zones_of
from lacuna.kernels.zones import SlabMap, ZoneMap
from lacuna.operators.ordering import first_per_group
from lacuna.operators.quantiles import contains_rank, rank_distinct_values
from lacuna.session import run_concurrently
from lacuna.sources.tables import create_literal_table, stage
from lacuna.sources.workspace import release_shuffles, scratch_folder

BLOCK_ROWS_SETTING = "spark.lacuna.donorBlockRows"
MIN_BLOCK_ROWS = 2_000
MAX_BLOCK_VALUES = 500_000
INDEX_VALUES = 4_000_000
MAX_WAVE_VALUES = 400_000_000
MIN_BATCH_CELLS = 2_500_000
BATCH_WIDTH = 8
MAX_PILOT_VALUES = 1_000_000
PILOT_FRACTION = 1 / 16
SAMPLES_PER_ZONE = 16
MIN_SAMPLE_ROWS = 256
TRIAL_CELLS = 2_048
MIN_QUERIES_PER_TASK = 32_768
PARTITIONS_PER_CORE = 4

_CELL_KEY = ["key", "axis", "fold"]
_CANDIDATES_SCHEMA = f"key bigint, axis int, fold int, offer struct<{OFFER_COLUMNS}>"


def search_donors(
    df: DataFrame,
    width: int,
    axes: Sequence[int],
    folds: Sequence[int],
    k: int,
    probes: int | None = None,
    summarise: Callable[[DataFrame], DataFrame] = lambda donors_df: donors_df,
) -> DataFrame:
    """Find the ``k`` nearest donors for every cell whose axis is in ``axes`` and whose fold is in ``folds``.

    ``df`` has a unique ``key`` and three arrays of length ``width``: the standardised ``point`` and its raw
    ``values``, both with NaN for missing values, and ``folds``. The result has one row per cell (``key``, ``axis``,
    ``fold``) and ``donor_rank``, with ``donor_key``, ``distance`` and ``donor_value``.

    Setting ``probes`` makes the search approximate. Distance depends on which features a donor is missing, so each
    cell still searches every missingness pattern, but at most ``probes`` zones per pattern. The number of zones
    searched is therefore bounded by the number of patterns, regardless of the row count.

    ``summarise`` receives all donors for one batch of cells at a time, and its result is stored instead of them.
    """
    with scratch_folder(df.sparkSession, "donors") as scratch_dir:
        return _search(
            stage(df, within=scratch_dir),
            width,
            axes,
            folds,
            k,
            probes,
            summarise,
            scratch_dir,
        )


def _search(
    df: DataFrame,
    width: int,
    axes: Sequence[int],
    folds: Sequence[int],
    k: int,
    probes: int | None,
    summarise: Callable[[DataFrame], DataFrame],
    scratch_dir: str,
) -> DataFrame:
    spark = df.sparkSession
    cutoff_rank = F.least(
        F.floor(F.col("n") * PILOT_FRACTION), F.lit(MAX_PILOT_VALUES // width)
    )
    target_counts = F.array(
        *(F.count_if(F.get("folds", axis).isin(*folds)) for axis in axes)
    )
    cutoff, (cells_by_axis, *observed_counts) = run_concurrently(
        spark,
        lambda: rank_distinct_values(df, "key", [], contains_rank(cutoff_rank)).first(),
        df.agg(
            target_counts, *(F.count_if(F.get("folds", axis) > 0) for axis in axes)
        ).first,
    )
    if cutoff is None:
        return summarise(
            _top_k_candidates(create_literal_table(spark, [], _CANDIDATES_SCHEMA), k)
        )

    cores = spark.sparkContext.defaultParallelism
    configured_rows = spark.conf.get(BLOCK_ROWS_SETTING, None)
    index_rows = int(
        configured_rows
        or min(max(cutoff.n // cores, MIN_BLOCK_ROWS), INDEX_VALUES // width)
    )
    block_rows = int(configured_rows or min(index_rows, MAX_BLOCK_VALUES // width))
    pilot, remaining_df = _split_pilot(
        df, cutoff, dict(zip(axes, observed_counts)), block_rows
    )
    pilot_block = DonorBlock(pilot)
    observed_axes = [axis for axis, count in zip(axes, observed_counts) if count]
    sample, zone_samples = _sample_pilot(pilot, block_rows / cutoff.n)
    slabs = (
        None
        if probes
        else _plan_slabs(
            pilot_block, sample, observed_axes, folds, k, zone_samples, cutoff.key
        )
    )
    zones = slabs or ZoneMap(sample, axes, folds, zone_samples, index_rows / block_rows)
    zoned_df = _assign_zones(remaining_df, zones, scratch_dir)
    zone_sizes, boxes = _compute_zone_stats(zoned_df, width)

    batch_size = max(cutoff.n / 2, MIN_BATCH_CELLS) * min(BATCH_WIDTH / width, 1)
    num_batches = max(math.ceil(sum(cells_by_axis) / batch_size), 1)
    partitions_per_core = min(cutoff.n // (cores * block_rows), PARTITIONS_PER_CORE)

    def search_batch(batch: int) -> DataFrame:
        cells_df = df.select(
            "key", F.posexplode("folds").alias("axis", "fold"), "point"
        )
        queries_df = cells_df.filter(
            F.col("axis").isin(observed_axes)
            & F.col("fold").isin(*folds)
            & (_assign_batch(slabs, num_batches) == batch)
        )
        queries_df = (
            queries_df.repartition(cores * partitions_per_core, "key")
            if partitions_per_core > 1
            else queries_df
        )
        with scratch_folder(spark, "offers") as batch_dir:
            routed_df = stage(
                _route_requests(queries_df, pilot_block, zones, boxes, k, probes),
                within=batch_dir,
            )
            pilot_candidates_df = routed_df.filter(F.size("zones") > 0).select(
                *_CELL_KEY, F.explode("offers").alias("offer")
            )
            zone_candidates_df = _search_zones(
                routed_df, zoned_df, zone_sizes, block_rows, k, width, batch_dir
            )
            return stage(
                summarise(
                    _top_k_candidates(
                        pilot_candidates_df.unionByName(zone_candidates_df), k
                    ).unionByName(_get_resolved_donors(routed_df))
                )
            )

    batch_results = []
    for batch in range(num_batches):
        batch_results.append(search_batch(batch))
        if num_batches > 1:
            release_shuffles(spark)
    return reduce(DataFrame.unionByName, batch_results)


def _split_pilot(
    df: DataFrame, cutoff: Row, observed_counts: dict[int, int], block_rows: int
) -> tuple[pa.Table, DataFrame]:
    """Split rows into the pilot and the remainder. Each part of the pilot has at most about ``MAX_PILOT_VALUES`` values."""
    sample_size = min(
        max(SAMPLES_PER_ZONE * cutoff.n // block_rows, MIN_SAMPLE_ROWS), cutoff.before
    )
    key_hash = F.xxhash64("key")
    in_sample = F.pmod(key_hash, F.lit(cutoff.n)) < sample_size
    min_observed_count = F.array_min(
        F.array(
            *(
                F.when(F.get("folds", axis) > 0, max(n, 1))
                for axis, n in observed_counts.items()
            )
        )
    )
    in_sparse_sample = F.coalesce(
        F.pmod(key_hash, min_observed_count) < sample_size / len(observed_counts),
        F.lit(False),
    )
    in_pilot = (F.col("key") <= cutoff.key) | in_sample | in_sparse_sample
    return df.filter(in_pilot).withColumn("sampled", in_sample).toArrow(), df.filter(
        ~in_pilot
    )


def _sample_pilot(pilot: pa.Table, block_fraction: float) -> tuple[Donors, int]:
    """Return the uniform sample and the maximum samples per zone, set so that halving gives zones of 1-2 blocks."""
    in_sample = to_vector(pilot["sampled"])
    sample = Donors(
        to_vector(pilot["key"])[in_sample],
        to_matrix(pilot["point"])[in_sample],
        to_matrix(pilot["folds"])[in_sample],
    )
    return sample, max(int(2 * block_fraction * len(sample.keys)), SAMPLES_PER_ZONE)


def _plan_slabs(
    pilot: DonorBlock,
    sample: Donors,
    axes: Sequence[int],
    folds: Sequence[int],
    k: int,
    zone_samples: int,
    cutoff_key: int,
) -> SlabMap | None:
    """Return a slab partitioning if the distance bounds of sampled queries make it worthwhile, otherwise None.

    A query is already resolved if all its donors are exact matches with keys up to ``cutoff_key``.
    """
    target_cells = np.argwhere(
        np.isin(sample.folds, list(folds))
        & np.isin(np.arange(sample.folds.shape[1]), axes)
    )
    if not len(target_cells):
        return None
    rows, query_axes = (
        np.random.default_rng(0).permutation(target_cells)[:TRIAL_CELLS].T
    )
    points = np.where(
        np.arange(sample.points.shape[1]) == query_axes[:, None],
        np.nan,
        sample.points[rows],
    )
    queries = Requests(
        points,
        query_axes,
        sample.folds[rows, query_axes],
        np.full(len(rows), UNBOUNDED),
        np.zeros_like(rows),
    )
    pilot.index.nearest(queries, k)
    unresolved = (queries.limit_ticks > 0) | (queries.limit_keys > cutoff_key)
    slabs = SlabMap(
        sample,
        queries,
        np.flatnonzero(unresolved),
        zone_samples,
        len(target_cells) / len(rows),
    )
    return slabs if slabs.pays else None


def _assign_batch(slabs: SlabMap | None, num_batches: int) -> Column:
    """Assign each cell to a batch by hashing its key.

    Cells with no value on the slabs' first axis go last, so that few batches need the donors replicated for them.
    """
    position = F.shiftrightunsigned(F.xxhash64(F.lit("lot"), "key"), 32) / 2**32
    if slabs:
        has_slab_axis = (F.col("axis") != slabs.axis) & ~F.isnan(
            F.get("point", slabs.axis)
        )
        fraction = slabs.asking_share
        position = F.when(has_slab_axis, position * fraction).otherwise(
            fraction + position * (1 - fraction)
        )
    return F.least(F.floor(position * num_batches), F.lit(num_batches - 1))


def _assign_zones(
    df: DataFrame, zones: ZoneMap | SlabMap, scratch_dir: str
) -> DataFrame:
    """Explode each row by the ``zone`` IDs it belongs to. Rows are staged once and replicated only to queried zones."""

    @F.arrow_udf("array<int>")
    def get_zone_ids(keys: pa.Array, points: pa.Array) -> pa.Array:
        return zones_of(zones, keys, points)

    staged_df = stage(
        df.withColumn("zone", get_zone_ids("key", "point")), within=scratch_dir
    )
    return staged_df.withColumn("zone", F.explode("zone"))


def _compute_zone_stats(
    zoned_df: DataFrame, width: int
) -> tuple[dict[int, int], dict[int, Box]]:
    """Collect each zone's row count and bounding box.

    The result is small because an index has fewer zones than sampled pilot rows.
    """

    def aggregate_per_axis(aggregate: str) -> Column:
        values = (f"nanvl(point[{axis}], null)" for axis in range(width))
        return F.expr(
            f"array({', '.join(f'{aggregate}({value})' for value in values)})"
        )

    stats_df = zoned_df.groupBy("zone").agg(
        F.count("*"), *map(aggregate_per_axis, ("min", "max", "count")), F.min("key")
    )
    sizes, boxes = {}, {}
    for zone, count, low, high, observed_counts, min_key in stats_df.collect():
        sizes[zone] = count
        boxes[zone] = Box(
            np.array(low, float),
            np.array(high, float),
            np.array(observed_counts) == count,
            min_key,
        )
    return sizes, boxes


def _route_requests(
    queries_df: DataFrame,
    pilot: DonorBlock,
    zones: ZoneMap | SlabMap,
    boxes: dict[int, Box],
    k: int,
    probes: int | None,
) -> DataFrame:
    regions = zones.enclose(boxes)
    unbounded_df = queries_df.withColumns(
        {"limit_ticks": F.lit(UNBOUNDED), "limit_key": F.lit(0).cast("bigint")}
    )
    result_fields = StructType.fromDDL(
        f"offers array<struct<{OFFER_COLUMNS}>>, zones array<int>"
    )
    schema = StructType([*unbounded_df.schema.toNullable(), *result_fields])
    routed_df = unbounded_df.mapInArrow(
        lambda batches: route(batches, pilot, zones, regions, k, probes), schema
    )
    return routed_df.withColumn("point", F.when(F.size("zones") > 0, F.col("point")))


def _get_resolved_donors(routed_df: DataFrame) -> DataFrame:
    """Return donors for cells resolved by the pilot. A cell's candidates are in one row, so ranking needs no shuffle."""
    candidates = F.posexplode(F.sort_array("offers")).alias("place", "offer")
    ranked_df = routed_df.filter(F.size("zones") == 0).select(*_CELL_KEY, candidates)
    return ranked_df.select(
        *_CELL_KEY, "offer.*", (F.col("place") + 1).alias("donor_rank")
    ).drop("ticks")


def _search_zones(
    routed_df: DataFrame,
    zoned_df: DataFrame,
    zone_sizes: dict[int, int],
    block_rows: int,
    k: int,
    width: int,
    scratch_dir: str,
) -> DataFrame:
    """Search each zone for candidates, with one task per donor block and query shard (the ``share`` column).

    The broadcast task layout has one row per zone. Tasks are assigned to waves by shard first, so a cell searches all
    hot zones within a few waves, each of which stores only ``k`` candidates for it.
    """
    spark = routed_df.sparkSession
    queries_df = routed_df.withColumn("zone", F.explode("zones")).drop(
        "zones", "offers"
    )
    layout, num_tasks, shuffled_values = [], 0, 0
    for zone, num_queries in sorted(queries_df.groupBy("zone").count().collect()):
        num_blocks = math.ceil(zone_sizes[zone] / (2 * block_rows))
        num_shards = math.ceil(num_queries / max(2 * block_rows, MIN_QUERIES_PER_TASK))
        layout.append((zone, num_tasks, num_blocks, num_shards))
        num_tasks += num_blocks * num_shards
        shuffled_values += (
            num_queries * num_blocks * (width + 4 * k)
            + zone_sizes[zone] * num_shards * 3 * width
        )
    if not num_tasks:
        return create_literal_table(spark, [], _CANDIDATES_SCHEMA)
    layout_df = F.broadcast(
        create_literal_table(
            spark, layout, "zone int, first_task bigint, blocks bigint, shares bigint"
        )
    )
    num_waves = min(math.ceil(shuffled_values / MAX_WAVE_VALUES), num_tasks)
    num_partitions = min(
        num_tasks, PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism
    )

    def group_by_task(
        df: DataFrame, split_by: str, replicate_by: str, wave: int
    ) -> GroupedData:
        key_hash = F.shiftrightunsigned(F.xxhash64(F.lit(split_by), "key"), 32)
        assigned_df = df.join(layout_df, "zone").withColumn(
            split_by, F.shiftright(key_hash * F.col(f"{split_by}s"), 32)
        )
        assigned_df = assigned_df.withColumn(
            replicate_by, F.explode(F.sequence(F.lit(0), F.col(f"{replicate_by}s") - 1))
        )
        assigned_df = assigned_df.withColumn(
            "task",
            F.col("first_task") + F.col("block") * F.col("shares") + F.col("share"),
        )
        wave_df = assigned_df.filter(
            F.expr(
                f"(share * {num_waves} + task * {num_waves} div {num_tasks}) div shares"
            )
            == wave
        )
        keyed_df = wave_df.select(
            *df.columns,
            "task",
            (F.col("task") % num_partitions).cast("int").alias("partition"),
        )
        return keyed_df.repartitionById(num_partitions, "partition").groupBy(
            "partition", "task"
        )

    def search_wave(wave: int) -> DataFrame:
        cogrouped = group_by_task(queries_df, "share", "block", wave).cogroup(
            group_by_task(zoned_df, "block", "share", wave)
        )
        return cogrouped.applyInArrow(
            lambda queries, donors: search(queries, donors, k), _CANDIDATES_SCHEMA
        )

    if num_waves == 1:
        return search_wave(0)
    return _top_k_across_waves(
        spark,
        search_wave,
        num_waves,
        routed_df.filter(F.size("zones") > 0).count(),
        k,
        scratch_dir,
    )


def _top_k_across_waves(
    spark: SparkSession,
    search_wave: Callable[[int], DataFrame],
    num_waves: int,
    num_cells: int,
    k: int,
    scratch_dir: str,
) -> DataFrame:
    """Return the top ``k`` candidates per cell across all waves.

    Once more than ``k * num_cells`` candidates are staged, they are compacted into the next wave's result.
    """

    def stage_top_k(candidate_dfs: Sequence[DataFrame], staging_dir: str) -> DataFrame:
        combined_df = reduce(DataFrame.unionByName, candidate_dfs)
        return stage(
            first_per_group(
                combined_df, _CELL_KEY, ["offer.ticks", "offer.donor_key"], k
            ),
            within=staging_dir,
        )

    with ExitStack() as active_dirs:
        staged_dfs, staged_count = [], 0
        for wave in range(num_waves - 1):
            with ExitStack() as compacted_dirs:
                dfs_to_compact = []
                if staged_count > k * num_cells:
                    compacted_dirs.push(active_dirs.pop_all())
                    dfs_to_compact, staged_dfs, staged_count = staged_dfs, [], 0
                staged_dfs.append(
                    stage_top_k(
                        [*dfs_to_compact, search_wave(wave)],
                        active_dirs.enter_context(scratch_folder(spark, "wave")),
                    )
                )
            staged_count += staged_dfs[-1].count()
            release_shuffles(spark)
        top_k_df = stage_top_k([*staged_dfs, search_wave(num_waves - 1)], scratch_dir)
    release_shuffles(spark)
    return top_k_df


def _top_k_candidates(candidates_df: DataFrame, k: int) -> DataFrame:
    ranked_df = first_per_group(
        candidates_df.select(*_CELL_KEY, "offer.*"),
        _CELL_KEY,
        ["ticks", "donor_key"],
        k,
        "donor_rank",
    )
    return ranked_df.drop("ticks")
