"""Gradient-boosted trees with a leaf limit, regularization and patience-based early stopping, which MLlib lacks.

Features are binned once, and each row stores its margin (log-odds). Each round searches for splits on the current
residuals. One pass over the full table then sums the residuals by leaf, and those sums are used to prune the tree and
set its leaf weights. The table is never shuffled, and multiple models, such as cross-fitting folds, share the passes.
"""

import logging
import math
import operator
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import asdict, dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.ml.evaluation import Evaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldsmith.functions.labels import is_labelled, probability
from foldsmith.models.blocks import (
    BLOCK_ROWS,
    BLOCK_SCHEMA,
    Block,
    StoredBlocks,
    coalesce_blocks,
    to_blocks,
)
from foldsmith.models.curves import evaluate_stages
from foldsmith.models.features import Binning, FeatureSpace
from foldsmith.models.residuals import BinnedTree, Residuals, seeded_hash
from foldsmith.models.stopping import best_step, remaining_patience
from foldsmith.models.task_code import preserialize
from foldsmith.models.training import block_partitions
from foldsmith.models.training_log import TrainingProgress, TrainingLog
from foldsmith.models.tree_search import (
    BINS,
    ROWS_PER_SEARCH_TASK,
    SearchSample,
    SearchGuide,
    UnexpandedLeaf,
    TreeSettings,
    depth_of,
    select_best_splits,
    compute_node_sums,
    search_tree,
    compute_split_gains,
    build_pruned_tree,
)
from foldsmith.models.trees import Node, Tree, TreeModels
from foldsmith.operators.folds import FOLDS, out_of_fold_value
from foldsmith.session import (
    ConcurrentRunner,
    create_job_thread_pool,
    side_by_side_steps,
)
from foldsmith.sources.folders import RollingTable, materialize

log = logging.getLogger(__name__)

# Each pass reapplies the trees added since the last checkpoint. After this many, rewrite the table's margins.
_ROUNDS_PER_CHECKPOINT = 20
# Maximum number of rounds sampled in one pass. The samples stay in its shuffle files until needed.
_ROUNDS_PER_DRAW = 5
# Added to each category's hessian when sorting the categories, so rare ones end up in the middle.
_CATEGORY_SMOOTHING = 10.0
# Extra levels initially searched beyond the deepest recent tree, and the lookback window. Affects performance only.
_SPARE_LEVELS, _LATEST_TREES = 3, 5
# A sample only estimates gains, so its search initially expands this many splits per leaf. Affects performance only.
_FOLLOWED_PER_LEAF = 4
# The search width doubles when repeatedly too narrow, then decays by this factor after each search that is wide enough.
_SEARCH_WIDTH_DECAY = 0.97
# Above this many partitions, partial sums are aggregated on the executors first.
_MAX_COLLECTED_SUMS = 64


@dataclass(frozen=True)
class TrainingMonitor:
    """Options for monitoring a training run.

    `training_curve` also computes the metric on the training rows. An `evaluator` evaluates the held-out rows' `label`
    and probability `score` after every round, and replaces the metric for early stopping. A `log` records each
    completed round, and training resumes from its contents. `last_round` interrupts training after that round.
    """

    training_curve: bool = False
    evaluator: Evaluator | None = None
    log: TrainingLog | None = None
    last_round: float = math.inf


@dataclass(frozen=True)
class BoostedTrees:
    """The trees up to the best round, and the evaluation history of all trained rounds.

    The two curves track the configured metric, and `ratings` holds the evaluator's results. Each is empty unless
    requested, and holds None where the value is undefined for its rows.
    """

    trees: Mapping[int, Tree]
    training_curve: Sequence[float | None]
    held_out_curve: Sequence[float | None]
    ratings: Sequence[float | None]

    @property
    def held_out_quality(self) -> float | None:
        """The held-out metric at the best round."""
        return self.held_out_curve[len(self.trees) - 1]


def fit_boosted_trees(
    rows: DataFrame,
    held_out: Column,
    settings: TreeSettings,
    monitor: TrainingMonitor = TrainingMonitor(),
) -> BoostedTrees:
    """Fit on the labelled rows of a materialized, assembled table, reserving the `held_out` rows for early stopping.

    Rows are sampled by a hash of all columns except `label` and `features`, so those columns must include a key.
    """
    return fit_multiple_models(rows, [(held_out, settings)], monitor)[0]


def cross_fit_trees(
    rows: DataFrame,
    settings: TreeSettings,
    monitor: TrainingMonitor = TrainingMonitor(),
    folds: int = FOLDS,
) -> list[BoostedTrees]:
    """Fit one model per `fold` of a materialized, assembled table, holding that fold out for early stopping."""
    return fit_multiple_models(
        rows, [(F.col("fold") == fold, settings) for fold in range(folds)], monitor
    )


def to_tree_models(rows: DataFrame, fits: Sequence[BoostedTrees]) -> TreeModels:
    """Bundle the trees fitted on `rows` for scoring and saving, using each fit's index as its fold number."""
    return TreeModels(
        FeatureSpace.of_column(rows).names,
        {fold: fit.trees for fold, fit in enumerate(fits)},
    )


def cross_fitted_scores(rows: DataFrame, models: TreeModels) -> DataFrame:
    """Materialize the rows with `score` replacing `features`: the out-of-fold probability, or else the models' mean."""
    return materialize(
        rows.withColumn(
            "score", out_of_fold_value(models.probabilities(F.col("features")))
        ).drop("features")
    )


def fit_multiple_models(
    rows: DataFrame,
    model_specs: Sequence[tuple[Column, TreeSettings]],
    monitor: TrainingMonitor = TrainingMonitor(),
    inputs: Sequence[Sequence[str]] | None = None,
) -> list[BoostedTrees]:
    """Like `fit_boosted_trees`, for multiple `(held_out, settings)` pairs that share `metric` and `search_rows`.

    `inputs` optionally lists each model's features. The model is then fitted as if the table had only those, in order.
    """
    if (
        len({(settings.metric, settings.search_rows) for _, settings in model_specs})
        != 1
    ):
        raise ValueError(
            "models that are fitted together must share their metric and search_rows"
        )
    if inputs is not None and len(inputs) != len(model_specs):
        raise ValueError("inputs must name the features of every model")
    labelled = rows.filter(is_labelled()).select(
        F.col("label").cast("int"),
        F.xxhash64(*rows.drop("label", "features").columns).alias("draw"),
        F.array(*[held_out for held_out, _ in model_specs]).alias("held_out"),
        "features",
    )
    fits = _init_fits(
        labelled, [settings for _, settings in model_specs], monitor, inputs
    )
    binning = Binning.fit(labelled, fits[0].labelled, BINS)
    spark = rows.sparkSession
    num_partitions = block_partitions(
        spark, fits[0].labelled * (len(binning.space.names) + 8 * len(fits))
    )

    def log_progress() -> None:
        if monitor.log:
            monitor.log.append(
                [fit.progress for fit in fits], [fit.best_round for fit in fits]
            )

    with RollingTable(spark) as table, StoredBlocks(
        table, num_partitions
    ) as state, side_by_side_steps(spark, len(fits)) as run:
        state.replace(to_blocks(labelled, binning, len(fits)))
        while True:
            _update_curves(state.table, fits, binning, monitor)
            log_progress()
            active_fits = [fit for fit in fits if fit.rounds_wanted > 0]
            if not active_fits:
                return [fit.result() for fit in fits]
            if any(
                len(fit.progress.trees) - fit.carried >= _ROUNDS_PER_CHECKPOINT
                for fit in active_fits
            ):
                state.replace(_update_margins(state.table, fits, binning))
            with create_job_thread_pool(spark, 1) as prefetch_pool:
                samples = _RoundSamples(
                    state.blocks,
                    active_fits,
                    min(fit.rounds_wanted for fit in active_fits),
                    prefetch_pool,
                )
                _grow(state.blocks, active_fits, samples, binning, run, log_progress)


@dataclass
class _FitState:
    """Training state of one model. `negatives` and `positives` count the `labelled` rows that are not held out.

    `columns` holds the indices of the model's features.
    The stored margins include the first `carried` trees, and `newest` holds the later trees in binned form.
    `breadth` scales how many splits a search expands; `short_round` is the last round whose search was too narrow.
    """

    number: int
    settings: TreeSettings
    monitor: TrainingMonitor
    progress: TrainingProgress
    columns: Sequence[int]
    labelled: int
    negatives: int
    positives: int
    carried: int = 0
    newest: list[BinnedTree] = field(default_factory=list)
    breadth: float = 1.0
    short_round: float = -math.inf

    @property
    def class_weights(self) -> tuple[float, float]:
        majority_count = max(self.negatives, self.positives)
        is_balanced = self.settings.balanced and self.negatives and self.positives
        return (
            (majority_count / self.negatives, majority_count / self.positives)
            if is_balanced
            else (1.0, 1.0)
        )

    @property
    def prior(self) -> float:
        """The initial log-odds, or 0 once they are included in the first tree."""
        negatives, positives = np.multiply(
            self.class_weights, (self.negatives, self.positives)
        )
        return (
            0.0 if self.progress.trees else math.log((positives + 1) / (negatives + 1))
        )

    @property
    def deciding_curve(self) -> Sequence[float | None]:
        if not self.monitor.evaluator:
            return self.progress.held_out_curve
        sign = 1 if self.monitor.evaluator.isLargerBetter() else -1
        return [
            None if metric is None else sign * metric
            for metric in self.progress.ratings
        ]

    @property
    def best_round(self) -> int:
        return best_step(self.deciding_curve, self.settings.patience) + 1

    @property
    def rounds_wanted(self) -> int:
        """The number of rounds that are certain to be needed and can be trained before the next evaluation."""
        curve = self.deciding_curve
        if not curve:
            return 1
        patience_left = (
            0 if curve[0] is None else remaining_patience(curve, self.settings.patience)
        )
        rounds_left = min(self.settings.num_trees, self.monitor.last_round) - len(curve)
        return min(
            patience_left,
            rounds_left,
            1 if self.monitor.evaluator else _ROUNDS_PER_CHECKPOINT,
        )

    @property
    def likely_depth(self) -> int:
        """An estimated upper bound on the next tree's depth."""
        recent_max_depth = max(
            map(depth_of, self.progress.trees[-_LATEST_TREES:]),
            default=self.settings.reach,
        )
        return min(recent_max_depth + _SPARE_LEVELS, self.settings.reach)

    @property
    def search_seed(self) -> int:
        return self.settings.seed + len(self.progress.trees)

    @property
    def searched_rows(self) -> int:
        return min(self.settings.search_rows, self.labelled)

    @property
    def first_guide(self) -> SearchGuide:
        splits_per_leaf = (
            1 if self.searched_rows == self.labelled else _FOLLOWED_PER_LEAF
        )
        return SearchGuide(
            self.breadth * splits_per_leaf * self.settings.num_leaves,
            self.labelled / max(self.searched_rows, 1),
        )

    def adjust_breadth(self, is_too_narrow: bool) -> None:
        if not is_too_narrow:
            self.breadth = max(self.breadth * _SEARCH_WIDTH_DECAY, 1.0)
            return
        if len(self.progress.trees) - self.short_round <= _LATEST_TREES:
            self.breadth *= 2
        self.short_round = len(self.progress.trees)

    def residuals(self, binning: Binning) -> Residuals:
        trees = self.progress.trees
        settings = self.settings
        self.newest = self.newest + [
            BinnedTree.of(tree, binning)
            for tree in trees[self.carried + len(self.newest) :]
        ]
        bagging_args = settings.row_share, (settings.seed, len(trees))
        return Residuals(
            self.number,
            self.newest,
            self.prior,
            self.class_weights,
            *bagging_args,
            self.columns,
        )

    def result(self) -> BoostedTrees:
        trees, *curves = self.progress
        log.info(
            "model %d keeps %d of %d trees", self.number, self.best_round, len(trees)
        )
        return BoostedTrees(dict(enumerate(trees[: self.best_round])), *curves)


class _RoundSamples:
    """Row samples for the split searches in each of the fits' next `rounds`.

    Sampling depends on a seed and not on the trees. This lets several rounds share a pass and models share samples,
    while a background thread prefetches the next pass during the current searches.
    """

    def __init__(
        self,
        blocks: RDD,
        fits: Sequence[_FitState],
        num_rounds: int,
        prefetch_pool: ThreadPoolExecutor,
    ) -> None:
        uses_all_rows = fits[0].searched_rows == fits[0].labelled
        self.rounds = num_rounds
        self._blocks = blocks
        self._fit = fits[0]
        self._ahead = prefetch_pool
        self._per_pass = num_rounds if uses_all_rows else _ROUNDS_PER_DRAW
        self._seeds = [
            [0 if uses_all_rows else fit.search_seed + step for fit in fits]
            for step in range(num_rounds)
        ]
        self._passes: dict[int, Future] = {}

    def of(self, place: int, step: int) -> SearchSample:
        """Return the sample for the fit at index `place` after it has completed `step` of the rounds."""
        pass_start = step - step % self._per_pass
        for start in (pass_start, pass_start + self._per_pass):
            if start < self.rounds and start not in self._passes:
                self._passes[start] = self._ahead.submit(self._make_pass, start)
        sampled, seeds = self._passes[pass_start].result()
        return SearchSample(sampled, seeds.index(self._seeds[step][place]))

    def release(self, completed_rounds: int) -> None:
        """Clean up the shuffle files that are no longer needed once every fit has reached `completed_rounds`."""
        for start in [
            start
            for start in self._passes
            if min(start + self._per_pass, self.rounds) <= completed_rounds
        ]:
            self._passes.pop(start).result()[0].cleanShuffleDependencies()

    def _make_pass(self, start: int) -> tuple[RDD, list[int]]:
        seeds = sorted(
            {
                seed
                for round_seeds in self._seeds[start : start + self._per_pass]
                for seed in round_seeds
            }
        )
        sampled = _draw(self._blocks, seeds, self._fit)
        if start and sampled.partitioner:
            sampled.context.runJob(sampled, list, [len(seeds)])
        return sampled, seeds


def _init_fits(
    labelled: DataFrame,
    all_settings: Sequence[TreeSettings],
    monitor: TrainingMonitor,
    inputs: Sequence[Sequence[str]] | None,
) -> list[_FitState]:
    """Initialize each fit with its class counts and any progress restored from the training log."""
    names = FeatureSpace.of_column(labelled).names
    columns = (
        [list(map(names.index, features)) for features in inputs]
        if inputs
        else [range(len(names))] * len(all_settings)
    )
    training_masks = [~F.col("held_out")[index] for index in range(len(all_settings))]
    class_counts = [
        F.struct(*[F.count_if(mask & (F.col("label") == label)) for label in (0, 1)])
        for mask in training_masks
    ]
    checksum = F.bit_xor(F.xxhash64(*labelled.columns)) if monitor.log else F.lit(0)
    num_rows, checksum, *class_counts = labelled.agg(
        F.count("*"), checksum, *class_counts
    ).first()
    all_progress = [TrainingProgress.none() for _ in all_settings]
    if monitor.log:
        metadata = {
            "rows": num_rows,
            "checksum": checksum,
            "rated_by": type(monitor.evaluator).__name__,
        }
        all_progress = monitor.log.resume(
            names,
            list(map(asdict, all_settings)),
            **metadata,
            inputs=columns if inputs else None,
        )
    return [
        _FitState(
            index, settings, monitor, progress, feature_indices, num_rows, *counts
        )
        for index, (settings, progress, feature_indices, counts) in enumerate(
            zip(all_settings, all_progress, columns, class_counts)
        )
    ]


def _grow(
    blocks: RDD,
    fits: Sequence[_FitState],
    samples: _RoundSamples,
    binning: Binning,
    run: ConcurrentRunner,
    log_progress: Callable[[], None],
) -> None:
    """Train each fit for `samples.rounds` more rounds, calling `log_progress` as they complete.

    Pruning discards most of the splits that a full search finds. The search is therefore limited to the tree's expected
    depth, and only expands splits that are likely to be retained. If pruning reaches a leaf that might also have been
    split, the search is extended while the other fits proceed to their next round. Either way, the resulting tree
    matches that of a full search.
    """
    pending, models, completed_rounds = {}, {}, [0] * len(fits)
    while min(completed_rounds) < samples.rounds:
        started = {
            n: fit.residuals(binning)
            for n, fit in enumerate(fits)
            if n not in pending and completed_rounds[n] < samples.rounds
        }
        models |= started
        for n, orders in zip(
            started, _category_orders(blocks, list(started.values()), binning.space)
        ):
            sample = replace(
                samples.of(n, completed_rounds[n]),
                orders=orders,
                guide=fits[n].first_guide,
                unpack=started[n].searched,
            )
            pending[n] = sample, fits[n].likely_depth
        candidates = run(
            [
                partial(_search_splits, fits[n], binning, *request)
                for n, request in pending.items()
            ]
        )
        all_leaf_sums = _leaf_sums(
            blocks,
            [models[n] for n in pending],
            [BinnedTree.of(tree, binning) for tree in candidates],
        )
        for n, candidate, leaf_sums in zip(list(pending), candidates, all_leaf_sums):
            if retry_request := _prune(fits[n], candidate, leaf_sums, *pending.pop(n)):
                pending[n] = retry_request
            else:
                completed_rounds[n] += 1
        log_progress()
        samples.release(min(completed_rounds))


def _prune(
    fit: _FitState,
    candidate: Tree,
    leaf_sums: np.ndarray,
    draw: SearchSample,
    depth: int,
) -> tuple[SearchSample, int] | None:
    """Add the pruned candidate to the fit, or return a sample and depth to retry a too shallow or narrow search."""
    settings = fit.settings
    sums = compute_node_sums(candidate, leaf_sums)
    gains = compute_split_gains(sums, settings)
    best_splits = select_best_splits(gains, settings.num_leaves)
    tree = build_pruned_tree(candidate, best_splits, sums, settings, fit.prior)
    # The children of the split that reaches the leaf limit cannot be split anyway.
    children = [
        candidate[2 * node_id + side]
        for node_id in best_splits[: settings.num_leaves - 2]
        for side in (0, 1)
    ]
    is_too_shallow = depth_of(tree) == depth < settings.reach
    is_too_narrow = any(isinstance(node, UnexpandedLeaf) for node in children)
    fit.adjust_breadth(is_too_narrow)
    if is_too_shallow or is_too_narrow:
        guide = replace(
            draw.guide,
            followed=2 * draw.guide.followed,
            gains={**draw.guide.gains, **gains},
        )
        return replace(draw, guide=guide), settings.reach if is_too_shallow else depth
    fit.progress.trees.append(tree)
    return None


def _sum_blocks(
    blocks: RDD, summarise: Callable[[Block], np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """Sum `summarise(block)` over all blocks, returning zeros if there are none."""
    summaries = blocks.mapPartitions(preserialize(partial(map, summarise)))
    if blocks.getNumPartitions() > _MAX_COLLECTED_SUMS:
        return np.zeros(shape) + summaries.treeAggregate(0, operator.add, operator.add)
    return np.zeros(shape) + summaries.fold(0, operator.add)


def _leaf_sums(
    blocks: RDD, models: Sequence[Residuals], trees: Sequence[BinnedTree]
) -> np.ndarray:
    """Sum the residuals, hessians and row counts per leaf of each model's candidate tree, over the full table."""
    max_leaves = max(len(tree.leaves) for tree in trees)
    return _sum_blocks(
        blocks,
        partial(_sum_by_leaf, models, trees, max_leaves),
        (len(models), max_leaves, 3),
    )


def _sum_by_leaf(
    models: Sequence[Residuals],
    trees: Sequence[BinnedTree],
    most_leaves: int,
    block: Block,
) -> np.ndarray:
    leaves = (tree.outputs(block.bins) for tree in trees)
    return np.concatenate(
        [
            model.sums(block, [leaf_ids], most_leaves)
            for model, leaf_ids in zip(models, leaves)
        ]
    )


def _draw(blocks: RDD, seeds: Sequence[int], fit: _FitState) -> RDD:
    """Sample rows for each seed, returning block arrays keyed by the seed's index in `seeds`.

    A shuffled result has an empty last partition: reading it triggers the shuffle write without fetching any data.
    """
    num_rows = fit.labelled
    sample_size = fit.searched_rows

    def sample_block(block: Block) -> Iterator[tuple]:
        for index, seed in enumerate(seeds):
            yield index, tuple(
                block.take(
                    np.flatnonzero(
                        seeded_hash(block.draw, seed) % num_rows < sample_size
                    )
                )
            )

    sampled = blocks.flatMap(sample_block)
    return (
        sampled
        if fit.settings.search_rows > ROWS_PER_SEARCH_TASK
        else sampled.partitionBy(len(seeds) + 1, int)
    )


def _category_orders(
    blocks: RDD, models: Sequence[Residuals], space: FeatureSpace
) -> list[dict[int, np.ndarray]]:
    """Return each model's smoothed mean residual per category, keyed by the feature's index within that model.

    The optimal binary split of a categorical feature is a threshold in this ordering (Fisher, 1958).
    """
    positions = [space.names.index(name) for name in space.categories]
    if not (positions and models):
        return [{} for _ in models]
    size = max(space.categories.values())
    sums = _sum_blocks(
        blocks,
        partial(_sum_by_category, models, positions, size),
        (len(models), len(positions), size, 3),
    )
    orders_by_model = [
        {
            position: means[:count]
            for position, means, count in zip(
                positions, feature_means, space.categories.values()
            )
        }
        for feature_means in sums[..., 0] / (sums[..., 1] + _CATEGORY_SMOOTHING)
    ]
    return [
        {
            local_index: orders[position]
            for local_index, position in enumerate(model.columns)
            if position in orders
        }
        for model, orders in zip(models, orders_by_model)
    ]


def _sum_by_category(
    models: Sequence[Residuals], positions: list[int], size: int, block: Block
) -> np.ndarray:
    return np.array(
        [model.sums(block, block.bins[positions], size) for model in models]
    )


def _search_splits(
    fit: _FitState, binning: Binning, draw: SearchSample, depth: int
) -> Tree:
    """Find the splits for a model's next round, expressed as feature names and unbinned values."""

    def decode_split(node: Node) -> Node:
        if node.feature is None:
            return node
        position = fit.columns[node.feature]
        name = binning.space.names[position]
        if node.feature in draw.orders:
            codes = np.flatnonzero(draw.orders[node.feature] <= node.threshold)
            return Node(name, left_categories=codes.astype(float).tolist())
        return Node(name, float(binning.edges[position][math.floor(node.threshold)]))

    is_splittable = fit.negatives + fit.positives >= 2 * fit.settings.min_rows_per_leaf
    if not (fit.negatives and fit.positives and is_splittable):
        return {1: Node(leaf_value=0)}
    min_sampled_per_leaf = math.ceil(
        fit.settings.min_rows_per_leaf * fit.searched_rows / fit.labelled
    )
    settings = replace(
        fit.settings, max_depth=depth, min_rows_per_leaf=min_sampled_per_leaf
    )
    candidate = search_tree(draw, settings, fit.search_seed)
    return {node_id: decode_split(node) for node_id, node in candidate.items()}


def _update_curves(
    state: DataFrame,
    fits: Sequence[_FitState],
    binning: Binning,
    monitor: TrainingMonitor,
) -> None:
    """Evaluate each fit's new rounds and append the results to its learning curves."""
    pending = [
        (fit, num_new)
        for fit in fits
        if (num_new := len(fit.progress.trees) - len(fit.progress.held_out_curve))
    ]
    if not pending:
        return
    held_out_flags = (True, False) if monitor.training_curve else (True,)
    models = [(fit.residuals(binning), num_new) for fit, num_new in pending]

    def predict_stages(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        block = Block.of_batch(batch)
        return (
            stage
            for model, num_new in models
            for flag in held_out_flags
            for stage in model.stages(block, flag, num_new)
        )

    num_stages = len(held_out_flags) * sum(num_new for _, num_new in pending)
    metrics = iter(
        evaluate_stages(
            state, predict_stages, num_stages, fits[0].settings.metric, BLOCK_ROWS
        )
    )
    for (fit, num_new), (model, _) in zip(pending, models):
        progress = fit.progress
        for curve in (progress.held_out_curve, progress.training_curve)[
            : len(held_out_flags)
        ]:
            curve.extend(next(metrics) for _ in range(num_new))
        if monitor.evaluator:
            progress.ratings.extend(
                _rate(state, model, age, monitor.evaluator)
                for age in range(num_new, 0, -1)
            )
        latest_metrics = dict(
            zip(
                [fit.settings.metric, "rating"],
                progress.held_out_curve[-1:] + progress.ratings[-1:],
            )
        )
        log.info(
            "model %d after round %d, on the held-out rows: %s",
            fit.number,
            len(progress.trees),
            latest_metrics,
        )


def _rate(
    state: DataFrame, model: Residuals, age: int, evaluator: Evaluator
) -> float | None:
    def predict_held_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in map(Block.of_batch, batches):
            yield pa.record_batch(
                list(next(model.stages(block, True, age))), ["label", "margin"]
            )

    margins = state.mapInArrow(predict_held_out, "label int, margin double")
    metric = evaluator.evaluate(
        margins.select("label", probability(F.col("margin")).alias("score"))
    )
    return None if math.isnan(metric) else metric


def _update_margins(
    state: DataFrame, fits: Sequence[_FitState], binning: Binning
) -> DataFrame:
    """Return the block table with its margins updated to include all trees trained so far."""
    models = [fit.residuals(binning) for fit in fits]
    for fit in fits:
        fit.carried, fit.newest = len(fit.progress.trees), []

    def apply_new_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            Block.of_record(record) for batch in batches for record in batch.to_pylist()
        )
        for block in coalesce_blocks(blocks):
            yield block._replace(
                margins=np.array([model.margins(block) for model in models])
            ).to_batch()

    return state.mapInArrow(apply_new_trees, BLOCK_SCHEMA)
