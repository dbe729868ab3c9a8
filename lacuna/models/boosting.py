"""Train gradient-boosted trees for many models at once. For a single model, see :mod:`lacuna.models.mllib_trees`.

Validating an imputer requires one ensemble per column, fold and class-code bit. MLlib would fit them sequentially,
with a Spark job for every level of every tree. Here each model's binned examples are partitioned once into blocks of
bounded size, and all ensembles then share one pass per tree: histograms are computed per block and summed per ensemble
to choose the next splits. Up to ``EXACT_SUM_ROWS`` rows the sums are exact, so the result is independent of the
partitioning and aggregation order. Beyond that, their least significant digits may vary.

If the models need more than ``MAX_GROUP_SCORES`` scores in total, they are trained in groups so that only one group's
scores are stored at a time.
"""

from __future__ import annotations

import gc
import math
import operator
import pickle
from bisect import bisect_left
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.accumulators import AddingAccumulatorParam
from pyspark.serializers import BatchedSerializer, CPickleSerializer
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lacuna.functions.columns import alias_columns
from lacuna.kernels.ensemble import (
    PREDICTION_COLUMNS,
    Ensemble,
    Model,
    Trainer,
    predict,
)
from lacuna.kernels.trees import BoostingSettings, add_histograms, merge_histograms
from lacuna.models.binning import PredictorBins
from lacuna.models.inputs import MODEL, Predictors, mask_unused_predictor
from lacuna.operators.joins import Lookup
from lacuna.operators.slicing import with_row_id
from lacuna.session import run_concurrently
from lacuna.sources.files import resolve_hadoop_path
from lacuna.sources.workspace import materialize, release_shuffles

FOLD, NUMBER, TEXT = "_fold", "_number", "_text"

BLOCK_ROWS_SETTING = "spark.lacuna.boostingBlockRows"
SCORES_PER_TASK = 8_000_000
MAX_GROUP_SCORES = 64_000_000
SHUFFLE_BATCH_VALUES = 1_500_000
MAX_BLOCK_SCORES = 1_000_000
MAX_BLOCK_ROWS = 100_000
MAX_BLOCK_COPIES = 500_000
MIN_BLOCKS = 2
MAX_FAN_IN = 64
MAX_COLLECTED_BYTES = 64 << 20
MAX_TREE_BYTES = 2 << 30
CHECKPOINT_INTERVAL = 20
EXACT_SUM_ROWS = 1 << 24

DEFAULT_SETTINGS = BoostingSettings()


@dataclass(frozen=True)
class BoostedModels:
    """Fitted models by ID. Splits store one bit per category; ``classes`` and the category codes are lookup tables."""

    models: Mapping[int, Model]
    bins: PredictorBins
    classes: Lookup

    def predict(self, df: DataFrame) -> DataFrame:
        """Score each row with its ``_model``, trained with its ``_fold`` held out. Text predictors are not preserved.

        Adds ``predicted_number``, or ``predicted_text`` and ``confidence``; null if there were no training examples.
        """
        models = self.models

        @F.arrow_udf(PREDICTION_COLUMNS)
        def predict_udf(inputs: pa.Array) -> pa.Array:
            return predict(models, pa.Table.from_struct_array(inputs))

        encoded_df, features = self.bins.encode(df)
        inputs = {"model": F.col(MODEL), "fold": F.col(FOLD)}
        inputs |= {
            name: F.coalesce(value, F.lit(-1)) for name, value in features.items()
        }
        # Sort within partitions so that each Arrow batch spans few models and is scored in long vectors.
        sorted_df = encoded_df.sortWithinPartitions(MODEL, FOLD)
        predicted_df = sorted_df.withColumn(
            "_prediction", predict_udf(F.struct(*alias_columns(inputs)))
        )
        labels = self.classes.narrowed(
            lambda table: table.toDF(MODEL, FOLD, "predicted_text", "predicted_code")
        )
        decoded_df = labels.attach_to(
            predicted_df.select("*", "_prediction.*"), [MODEL, FOLD, "predicted_code"]
        )
        return decoded_df.drop("_prediction", "predicted_code")


def fit_boosted(
    examples: DataFrame,
    predictors: Predictors,
    bins: PredictorBins,
    held_out: Sequence[int],
    settings: BoostingSettings = DEFAULT_SETTINGS,
) -> BoostedModels:
    """Fit each ``_model`` once per held-out fold, using its examples from every other ``_fold``.

    A model fits ``_number`` with squared error, or ``_text`` (any number of classes) with logistic loss. Text
    predictors are unordered and may have any cardinality. Predictor names must start with ``_``.
    """
    spark = examples.sparkSession
    encoded_df, features = bins.encode(examples)
    base_cols = {
        "model": F.col(MODEL),
        "fold": F.col(FOLD),
        "number": F.col(NUMBER),
        "text": F.col(TEXT),
    }
    inputs = {
        name: mask_unused_predictor(value, name, predictors, blank=-1)
        for name, value in features.items()
    }
    df = encoded_df.select(*alias_columns(base_cols | inputs), F.lit(1).alias("count"))

    classes, stats = run_concurrently(
        spark, lambda: _index_classes(df, held_out), lambda: _collect_fold_stats(df)
    )
    train_df = _with_class_codes(df, classes, held_out)
    ensembles = _init_regression_ensembles(
        stats, held_out
    ) + _init_classification_ensembles(classes.table)
    models = {
        model_id: Model(
            {name: bins.of(model_id, name) for name in predictors[model_id]},
            [ensemble for owner_id, ensemble in ensembles if owner_id == model_id],
        )
        for model_id, _ in ensembles
    }
    trainable_ids = [
        model_id for model_id, model in sorted(models.items()) if model.binnings
    ]
    n_distinct = {
        model_id: sum(row.distinct for row in stats if row.model == model_id)
        for model_id in trainable_ids
    }
    n_rows = {
        model_id: sum(row.rows for row in stats if row.model == model_id)
        for model_id in trainable_ids
    }
    n_scores = {
        model_id: count * len(models[model_id].ensembles)
        for model_id, count in n_distinct.items()
    }
    for group in _group_models(n_scores):
        trainer = Trainer({model_id: models[model_id] for model_id in group}, settings)
        serialized_blocks = _build_blocks(train_df, trainer, n_distinct, n_rows)
        if sum(n_scores.values()) > SCORES_PER_TASK:
            release_shuffles(spark)
        models |= _train(spark, serialized_blocks, trainer)
    return BoostedModels(
        models, bins, classes.narrowed(lambda table: table.drop("members"))
    )


def _group_models(n_scores: Mapping[int, int]) -> list[list[int]]:
    """Bin-pack models into groups of at most ``MAX_GROUP_SCORES`` scores. An oversized model gets its own group."""
    groups: list[list[int]] = []
    for model in sorted(n_scores, key=n_scores.get, reverse=True):
        if eligible := [
            group
            for group in groups
            if sum(map(n_scores.get, group)) + n_scores[model] <= MAX_GROUP_SCORES
        ]:
            eligible[0].append(model)
        else:
            groups.append([model])
    return list(map(sorted, groups))


def _index_classes(examples: DataFrame, held_out: Sequence[int]) -> Lookup:
    """Assign each class a zero-based ``code`` by descending frequency, per model and held-out fold."""
    group_cols = ["model", "fold"]
    other_folds = F.explode(F.array_remove(F.lit(list(held_out)), F.col("fold")))
    train_df = examples.where(F.isnotnull("text")).withColumn("fold", other_folds)
    counts_df = materialize(
        train_df.groupBy(*group_cols, "text").agg((-F.sum("count")).alias("rarity"))
    )
    ranked_df = with_row_id(counts_df, ["rarity", "text"], "rank", group_cols)
    return Lookup.of(
        ranked_df.selectExpr(
            *group_cols, "text", "rank - 1 AS code", "-rarity AS members"
        )
    )


def _with_class_codes(
    examples: DataFrame, classes: Lookup, held_out: Sequence[int]
) -> DataFrame:
    """Replace ``text`` with one class code column per held-out fold."""
    code_cols = {
        f"code{fold}": F.max(F.when(F.col("fold") == fold, F.col("code")))
        for fold in held_out
    }
    code_lookup = classes.narrowed(
        lambda table: table.groupBy("model", "text").agg(*alias_columns(code_cols))
    )
    return (
        code_lookup.attach_to(examples, ["model", "text"])
        .fillna(0, list(code_cols))
        .drop("text")
    )


def _collect_fold_stats(examples: DataFrame) -> list[Row]:
    """Collect the approximate distinct count, row count and numeric target sum, min and max per model and fold."""
    aggregations = {
        "distinct": F.least(F.approx_count_distinct(F.xxhash64("*")), F.count("*")),
        "rows": F.sum("count"),
        "total": F.sum(F.col("number") * F.col("count")),
        "low": F.min("number"),
        "high": F.max("number"),
    }
    return examples.groupBy("model", "fold").agg(*alias_columns(aggregations)).collect()


def _init_regression_ensembles(
    stats: Sequence[Row], held_out: Sequence[int]
) -> list[tuple[int, Ensemble]]:
    """Return (model ID, empty ensemble) pairs for numeric targets."""
    ensembles = []
    for model_id in sorted({row.model for row in stats if row.total is not None}):
        for fold in held_out:
            if train := [
                row for row in stats if row.model == model_id and row.fold != fold
            ]:
                n_rows = sum(row.rows for row in train)
                spread = max(r.high for r in train) - min(r.low for r in train)
                # Round the mean: the last digits of a distributed sum are nondeterministic and could change a split.
                mean = float(f"{sum(row.total for row in train) / n_rows:.12g}")
                ensembles.append(
                    (
                        model_id,
                        Ensemble(
                            fold,
                            None,
                            0,
                            mean,
                            _gradient_quantization_step(n_rows, spread),
                        ),
                    )
                )
    return ensembles


def _init_classification_ensembles(classes: DataFrame) -> list[tuple[int, Ensemble]]:
    """Return (model ID, empty ensemble) pairs for text targets. A single-class target needs no ensemble."""
    class_counts_df = (
        classes.groupBy("model", "fold")
        .agg(F.count("*").alias("classes"))
        .where("classes > 1")
    )
    levels_df = class_counts_df.selectExpr(
        "*", "explode(sequence(0, length(bin(classes - 1)) - 1)) AS level"
    )
    bits_df = classes.join(F.broadcast(levels_df), ["model", "fold"]).selectExpr(
        "*", "shiftleft(1L, level) AS bit"
    )
    by_level = bits_df.where("code % bit + bit < classes").groupBy(
        "model", "fold", "level", "classes"
    )
    label_counts_df = by_level.agg(
        F.sum("members"), F.expr("sum(members) FILTER (WHERE code & bit > 0)")
    )
    return [
        (
            model_id,
            Ensemble(
                fold,
                level,
                n_classes,
                math.log(n_pos / (n - n_pos)),
                _gradient_quantization_step(n, 1),
            ),
        )
        for model_id, fold, level, n_classes, n, n_pos in sorted(
            label_counts_df.collect()
        )
    ]


def _gradient_quantization_step(n_rows: int, spread: float) -> float:
    """Return the smallest step at which ``n_rows`` gradients of magnitude about ``spread`` sum exactly in a double."""
    return math.ldexp(1, math.frexp(min(n_rows, EXACT_SUM_ROWS) * spread)[1] - 51)


def _build_blocks(
    df: DataFrame,
    trainer: Trainer,
    n_distinct: Mapping[int, int],
    n_rows: Mapping[int, int],
) -> RDD:
    """Build an RDD of pickled blocks of binned examples. A row's cost is the number of ensembles that score it.

    Examples are binned before the shuffle, so each takes only a few bytes, and duplicates are collapsed into one row.
    Tasks process blocks sequentially, so worker memory depends on the block size rather than the block count.
    ``n_distinct`` counts each model's distinct examples. ``n_rows`` includes duplicates, which may not be collapsed
    until they reach the block.
    """
    spark, models = df.sparkSession, trainer.models
    scores_per_task = int(spark.conf.get(BLOCK_ROWS_SETTING, str(SCORES_PER_TASK)))
    parallelism = spark.sparkContext.defaultParallelism
    costs = [
        n_distinct[i] * len(models[i].ensembles) if i in models else 0
        for i in range(max(models) + 1)
    ]
    block_size = min(scores_per_task, MAX_BLOCK_SCORES, sum(costs) / parallelism)
    n_blocks = [
        cost
        and math.ceil(
            max(
                cost / block_size,
                n_distinct[i] / MAX_BLOCK_ROWS,
                n_rows[i] / MAX_BLOCK_COPIES,
                MIN_BLOCKS,
            )
        )
        for i, cost in enumerate(costs)
    ]
    n_tasks = min(
        sum(n_blocks),
        parallelism * math.ceil(sum(costs) / (parallelism * scores_per_task)),
    )

    block_ranges = {
        i: range(stop - n_blocks[i], stop)
        for i, stop in enumerate(accumulate(n_blocks))
    }
    batch_size = SHUFFLE_BATCH_VALUES // len(df.columns)
    chunks_df = df.where(F.col("model").isin(*models)).mapInArrow(
        lambda batches: trainer.deal(batches, block_ranges, batch_size),
        "model int, block int, records binary",
    )
    task_id = (
        F.size(
            F.filter(
                F.lit(_task_block_offsets(costs, n_blocks, n_tasks)),
                lambda x: x <= F.col("block"),
            )
        )
        - 1
    )
    chunks_df = chunks_df.withColumn("task", task_id).repartitionById(n_tasks, "task")

    def serialize_block(chunks: pa.Table) -> pa.Table:
        block = trainer.gather(
            chunks["model"][0].as_py(), chunks["records"].to_pylist()
        )
        return pa.table({"rows": [pickle.dumps(block)]})

    blocks_df = chunks_df.groupBy("task", "block").applyInArrow(
        serialize_block, "rows binary"
    )
    # Spark doubles the batch size it sends to a worker while batches stay under 1 MiB. A run of small blocks would
    # therefore cause many large ones to arrive in a single batch, so sort the largest first.
    return materialize(blocks_df.sortWithinPartitions(F.length("rows").desc())).rdd


def _task_block_offsets(
    costs: Sequence[int], n_blocks: Sequence[int], n_tasks: int
) -> list[int]:
    """Return each task's first block index. Ranges are balanced by cost and span few models, to send few histograms."""
    block_costs = [
        cost / count for cost, count in zip(costs, n_blocks) for _ in range(count)
    ]
    midpoints = [
        end - cost / 2 for end, cost in zip(accumulate(block_costs), block_costs)
    ]
    return [
        bisect_left(midpoints, sum(costs) * task_id / n_tasks)
        for task_id in range(n_tasks)
    ]


def _train(
    spark: SparkSession, serialized_blocks: RDD, trainer: Trainer
) -> dict[int, Model]:
    """Train the models, caching the binned blocks once and only the per-row nodes and scores on each pass.

    If an executor is lost, its blocks are re-read and their scores rebuilt by replaying the steps since the latest
    checkpoint. Older checkpoints are deleted.

    Histograms that fit on the driver are computed by the task that updates the rows and sent through an accumulator,
    so each pass reads a block once. Reports from retried tasks are deduplicated; a missing report triggers a re-read.
    """
    if trainer.tree_bytes > MAX_TREE_BYTES:
        raise ValueError(
            f"The trees could take {trainer.tree_bytes >> 20} MiB. Leave out text such as ids."
        )
    trainer_bc = serialized_blocks.context.broadcast(_WorkerCachedValue(trainer))
    n_tasks = serialized_blocks.getNumPartitions()
    acc = serialized_blocks.context.accumulator([], AddingAccumulatorParam([]))
    fits_on_driver = trainer.histogram_bytes(n_tasks) <= MAX_COLLECTED_BYTES

    def choose_splits(block_states: RDD, pass_idx: int) -> dict[int, tuple]:
        histograms = block_states.flatMap(
            lambda pair: trainer_bc.value.histograms(*pair)
        )
        if fits_on_driver:
            _materialize(block_states)
            sums_by_task, acc.value = {
                task_id: sums for idx, task_id, sums in acc.value if idx == pass_idx
            }, []
            if len(sums_by_task) == n_tasks:
                totals = merge_histograms(
                    {},
                    (
                        kv
                        for task_id in range(n_tasks)
                        for kv in sums_by_task[task_id].items()
                    ),
                )
            else:
                totals = histograms.reduceByKeyLocally(add_histograms)
            return dict(trainer.choose(pass_idx, *kv) for kv in totals.items())
        sums = _sum_by_key(histograms, len(trainer.binnings))
        steps = sums.map(
            lambda kv: trainer_bc.value.choose(pass_idx, *kv)
        ).collectAsMap()
        sums.cleanShuffleDependencies()
        return steps

    def apply_splits(block_states: RDD, steps: dict[int, tuple], pass_idx: int) -> RDD:
        def update_partition(
            task_id: int, pairs: Iterator[tuple]
        ) -> Iterator[list[tuple]]:
            sums = {}
            for block, state in pairs:
                new_state = trainer_bc.value.advance(steps, block, state)
                if fits_on_driver:
                    merge_histograms(
                        sums, trainer_bc.value.histograms(block, new_state)
                    )
                yield new_state
            if fits_on_driver:
                acc.add([(pass_idx, task_id, sums)])

        return _cache_unbatched(block_states.mapPartitionsWithIndex(update_partition))

    blocks = _cache_unbatched(serialized_blocks.map(lambda row: pickle.loads(row.rows)))
    passes = []
    prev_states = None
    states = _cache_unbatched(blocks.map(lambda block: trainer_bc.value.start(block)))
    checkpoints = []
    for pass_idx in range(trainer.settings.passes):
        if (pass_idx + 1) % CHECKPOINT_INTERVAL == 0:
            states.checkpoint()
            checkpoints.append(states)
        block_states = blocks.zip(states)
        passes.append(choose_splits(block_states, pass_idx))
        if prev_states is not None:
            prev_states.unpersist()
        if len(checkpoints) > 1:
            _remove_checkpoint(spark, checkpoints.pop(0))
        prev_states = states
        states = apply_splits(block_states, passes[-1], pass_idx + 1)
    for cached in (blocks, prev_states, states, trainer_bc):
        cached.unpersist()
    for checkpoint in checkpoints:
        _remove_checkpoint(spark, checkpoint)
    return trainer.finish(passes)


def _remove_checkpoint(spark: SparkSession, rdd: RDD) -> None:
    """Delete the checkpoint directory that this training run created for the RDD."""
    if checkpoint_dir := rdd.getCheckpointFile():
        file_system, path = resolve_hadoop_path(spark, checkpoint_dir)
        file_system.delete(path, True)


def _materialize(rdd: RDD) -> None:
    """Populate the caches in the RDD's lineage. Counts in the JVM, as ``RDD.count`` sends every row through Python."""
    rdd._jrdd.count()


def _cache_unbatched(rdd: RDD) -> RDD:
    """Cache with a batch size of 1. Otherwise ``zip`` would reserialize both sides in Python to align batches."""
    return rdd._reserialize(BatchedSerializer(CPickleSerializer(), 1)).persist(
        StorageLevel.MEMORY_AND_DISK
    )


class _WorkerCachedValue:
    """Wrapper that unpickles to its value, code included. When broadcast, a worker unpickles it once, not per pass.

    Workers run garbage collection after every task, which takes longer than a small pass with NumPy and pandas loaded.
    All objects alive at unpickling time are therefore frozen to exclude them from those collections.
    """

    def __init__(self, value: object) -> None:
        def load_and_freeze_gc() -> object:
            gc.unfreeze()
            gc.collect()
            gc.freeze()
            return value

        self.pickled = cloudpickle.dumps(_CallOnUnpickle(load_and_freeze_gc))

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.pickled,)


@dataclass(frozen=True)
class _CallOnUnpickle:
    """Wrapper that unpickles to the result of calling ``function``."""

    function: Callable[[], object]

    def __reduce__(self) -> tuple:
        return self.function, ()


def _sum_by_key(histograms: RDD, n_keys: int) -> RDD:
    """Sum histograms by key, using tree aggregation when a single task's fan-in would be too high."""
    while (n_partitions := histograms.getNumPartitions()) > MAX_FAN_IN * n_keys:
        grouped = histograms.mapPartitionsWithIndex(
            lambda index, pairs: (
                ((key, index // MAX_FAN_IN), sums) for key, sums in pairs
            )
        )
        subtotals = grouped.reduceByKey(
            add_histograms, math.ceil(n_partitions / MAX_FAN_IN), operator.itemgetter(1)
        )
        histograms = subtotals.map(lambda pair: (pair[0][0], pair[1]))
    return histograms.reduceByKey(
        add_histograms, min(n_keys, histograms.context.defaultParallelism)
    )
