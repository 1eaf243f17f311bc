"""Fit any number of models in shared passes over sharded training data.

Models only need aggregates of the rows: histograms for each tree level, and derivatives for other models.
In each pass, every task aggregates its shards for all unfinished fits, so the longest fit determines the number of
passes regardless of how many fits there are. That can be thousands, so a pass is a single stage over cached rows,
with no query planning or shuffle. Only when the partial aggregates are too large to collect does Spark merge them by
fit. The task that holds a total then reduces it to a model update, such as the best split of each node.

Work is parallelised along two dimensions: rows are split into shards, and fits into groups (*lanes*). Each group has
its own replica of every shard (a *tile*), which also holds the per-row state of its fits. Data with a single shard
needs no merging, so all its passes run in one job. The aggregates, and so the models, are the same either way.

Forests need a few long passes, while boosted models need thousands of short ones. Each fit type therefore gets its
own groups and passes, sized to use all cores, and the types run concurrently.

A deep tree would need one pass per level, however few rows remain. Once each of its open nodes is small enough for
one task, a single job instead shuffles the rows by subtree root (*bud*), and tasks grow the subtrees locally.
"""

from __future__ import annotations

import gc
import heapq
import io
import math
import pickle
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cache, partial
from itertools import count, groupby
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame

from matchcast.runtime import map_concurrently, get_shared_dir, task_count, union_all

TASKS_PER_CORE = 2
# A pass runs a single task per core, up to this many shard replicas per core.
MAX_SHARDS_PER_TASK = 16
# Limits on state values per replica row, and on values aggregated per group and per pass. Excess fits are deferred.
MAX_COLUMNS_PER_FIT_GROUP = 32
MAX_AGGREGATES_PER_FIT_GROUP = 1 << 23
MAX_AGGREGATES_PER_PASS = 1 << 24
# Maximum number of values collected directly to the driver in one pass, across all tasks.
FETCHED_SUMS = 1 << 22
# Interval, in passes, for caching per-row fit state. In between, tasks recompute it from the cached version.
STORE_EVERY = 16
# Checkpoint every Nth cached state to the shared directory, which bounds recomputation after an executor is lost.
CHECKPOINT_EVERY = 8
# Maximum number of partial aggregates that one task merges into a sum.
FAN_IN = 64
# Capacity of each shard's LRU cache of arrays shared by the fits in a task.
SHARED_ARRAYS = 320
# Rows per block, sized to fit in the CPU cache. Shards are split only at block boundaries.
BLOCK_ROWS = 512
# Maximum rows shuffled by one subtree job across all fits, and the minimum rows that justify a task in that job.
SHUFFLED_ROWS = 1 << 20
SUBTREE_ROWS_PER_TASK = 1 << 14

_VALUE_SCHEMA = "fit int, value binary"
_ALIGNMENT = 64
# A process with more long-lived objects than this has imported modules since the last ``gc.freeze()``.
_MODULE_OBJECTS = 10_000

# A fit's task-local state for one shard. Across tasks, a fit can rely only on the entries returned by ``Fit.keep``.
ShardState = dict[str, Any]
# For each group, its fits keyed by fit ID.
_FitsByGroup = Sequence[dict[int, "Fit"]]
# ((fit ID, task ID), the task's partial sums for that fit).
_PartialAggregate = tuple[tuple[int, int], np.ndarray]
# For each group and shard, the IDs of the tasks that each receive one slice of the shard.
_PartitionAssignments = Sequence[Sequence[Sequence[int]]]
# (group ID, fit ID, subtree ID).
_SubtreeKey = tuple[int, int, int]


@dataclass(frozen=True)
class Shard:
    """A size-limited batch of training rows. ``values`` has one row per feature."""

    game_ids: np.ndarray
    labels: np.ndarray
    folds: np.ndarray
    values: np.ndarray
    _known: dict[Hashable, np.ndarray] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def rows_in(self, folds: Sequence[int]) -> np.ndarray:
        """Return the indices of the rows in the given folds."""
        return self.once(("rows", *folds), lambda: np.flatnonzero(self.is_in(folds)))

    def is_in(self, folds: Sequence[int]) -> np.ndarray:
        """Return a boolean mask of the rows in the given folds."""
        fold_ids = np.array(folds, self.folds.dtype)[:, None]
        return self.once(
            ("is_in", *folds), lambda: (self.folds == fold_ids).any(axis=0)
        )

    def once(self, key: Hashable, compute: Callable[[], np.ndarray]) -> np.ndarray:
        """Return a cached array, computing it on a miss. The fits in a task share it and must not modify it."""
        if (cached := self._known.pop(key, None)) is None:
            cached = compute()
            if len(self._known) >= SHARED_ARRAYS:
                del self._known[next(iter(self._known))]
        self._known[key] = cached
        return cached

    def piece(self, number: int, pieces: int) -> Shard:
        """Return slice ``number`` out of ``pieces`` block-aligned slices. It may be empty."""
        num_blocks = math.ceil(len(self.labels) / BLOCK_ROWS)
        rows = slice(
            *(
                BLOCK_ROWS * (num_blocks * bound // pieces)
                for bound in (number, number + 1)
            )
        )
        return Shard(
            self.game_ids[rows],
            self.labels[rows],
            self.folds[rows],
            self.values[:, rows].copy("K"),
        )

    def pack(self) -> bytes:
        """Serialize the shard as a header followed by the raw array buffers."""
        buffers = []
        arrays = (self.game_ids, self.labels, self.folds, self.values)
        header = pickle.dumps(
            arrays, 5, buffer_callback=lambda buffer: buffers.append(buffer.raw())
        )
        parts = [pickle.dumps((header, list(map(len, buffers)))), *buffers]
        return b"".join(
            chunk for part in parts for chunk in (part, bytes(-len(part) % _ALIGNMENT))
        )

    @classmethod
    def unpack(cls, shard_bytes: bytes) -> Shard:
        """Deserialize a shard as zero-copy views. Copying the arrays every pass would cost as much as a cheap fit."""
        (header, sizes), buffers = pickle.loads(shard_bytes), []
        offset = len(shard_bytes) - sum(size + -size % _ALIGNMENT for size in sizes)
        for size in sizes:
            buffers.append(memoryview(shard_bytes)[offset : offset + size])
            offset += size + -size % _ALIGNMENT
        return cls(*pickle.loads(header, buffers=buffers))


@dataclass(frozen=True, eq=False)
class ShardTable:
    """A DataFrame of at most ``count`` rows, each with a shard ID (``number``) and a serialized ``shard``."""

    table: DataFrame
    count: int


class Fit(ABC):
    """Models in training. A pass calls :meth:`sums` per shard, :meth:`decide` on the total, then :meth:`advance`."""

    # Relative cost per row over all passes, and the number of values per row that :meth:`keep` returns.
    effort: float = 1.0
    kept_columns: int = 0
    # Co-location key. Fits with the same key need the same shard arrays, so they share a group and its passes.
    kin: Hashable | None = None
    # Whether the aggregates of a shard's slices add up to those of the full shard.
    divisible: bool = True
    # Maximum rows in a subtree grown by one task. A fit that sets this must be a :class:`SubtreeFit`.
    bud_rows: int = 0

    @property
    @abstractmethod
    def wanted(self) -> int:
        """The number of values to aggregate in the next pass; 0 once the fit is finished."""

    @abstractmethod
    def sums(self, shard: Shard, state: ShardState) -> np.ndarray:
        """Compute the partial aggregates for one shard."""

    def compact(self, sums: np.ndarray) -> np.ndarray:
        """Return the aggregates in their smallest lossless representation for transfer out of a task."""
        return sums

    def decide(self, totals: np.ndarray) -> np.ndarray:
        """Reduce the totals over all shards to the update that :meth:`advance` needs."""
        return totals

    @abstractmethod
    def advance(self, update: np.ndarray) -> None:
        """Apply the update and advance to the next pass."""

    @abstractmethod
    def outcome(self) -> list:
        """Return each trained model as plain data."""

    def for_one_pass(self) -> Fit:
        """Return the part of the fit that a task needs for one call to :meth:`sums`, :meth:`decide` or :meth:`keep`."""
        return self

    def keep(self, shard: Shard, state: ShardState) -> ShardState:
        """Return the updated state to persist with a shard."""
        return {}

    def stored(self) -> None:
        """Notify the fit that the result of :meth:`keep` has been persisted for all shards."""


class SubtreeFit(Fit):
    """A fit that can skip passes by growing whole subtrees within tasks.

    :meth:`rows_by_bud` runs per shard, :meth:`branch` per subtree, and then :meth:`graft` attaches the results.
    """

    @abstractmethod
    def buds(self) -> dict[int, int]:
        """Return the row count of each subtree, or an empty dict while a regular pass is preferable."""

    @abstractmethod
    def rows_by_bud(
        self, shard: Shard, state: ShardState
    ) -> Iterator[tuple[int, tuple]]:
        """Yield one shard's rows, grouped by subtree."""

    @abstractmethod
    def branch(self, bud: int, parts: Sequence[tuple]) -> np.ndarray:
        """Grow the subtree that further passes would produce below node ``bud``."""

    @abstractmethod
    def graft(self, branches: Mapping[int, np.ndarray]) -> None:
        """Advance the fit by attaching all grown subtrees."""


@dataclass
class _FitGroup:
    shards: ShardTable
    fits: dict[int, Fit]
    effort: float = 0.0


class _SerializedCode:
    """Caches the pickled functions and classes used by passes, because serializing code by value is slow."""

    def __init__(self):
        self.numbers, self.packed = {}, b""

    def summing(
        self, by_lane: _FitsByGroup
    ) -> Callable[[int, Iterable[tuple]], Iterator[_PartialAggregate]]:
        """Return the partition function that computes the partial aggregates of a pass."""
        return self.running(_aggregate_partition, by_lane)

    def running(
        self, step: Callable, by_lane: _FitsByGroup
    ) -> Callable[[int, Iterable[tuple]], Iterator[tuple]]:
        """Wrap ``step`` as a partition function. Each task deserializes only the fits of its own groups."""
        code_ids = self.numbers
        num_cached = len(self.numbers)
        code_ids.setdefault(step, num_cached)

        class FitPickler(pickle.Pickler):
            def persistent_id(self, part: object) -> int | None:
                return (
                    code_ids.setdefault(part, len(code_ids))
                    if isinstance(part, type)
                    else None
                )

        buffers = [io.BytesIO() for _ in by_lane]
        for buffer, fits in zip(buffers, by_lane):
            FitPickler(buffer).dump(fits)
        if len(code_ids) > num_cached:
            self.packed = cloudpickle.dumps(list(code_ids))
        return partial(
            _deserialize_and_run,
            self.packed,
            code_ids[step],
            [buffer.getvalue() for buffer in buffers],
        )


def run(fits: Sequence[tuple[ShardTable, Fit]]) -> list[list]:
    """Run every fit to completion on its shards and return the results in input order."""
    single_shard, by_type = {}, defaultdict(dict)
    for fit_id, (shards, fit) in enumerate(fits):
        (single_shard if shards.count == 1 else by_type[type(fit), fit.bud_rows > 0])[
            fit_id
        ] = (shards, fit)
    workloads, results = [
        _assign_fit_groups(subset)
        for subset in (single_shard, *by_type.values())
        if subset
    ], {}
    for workload_results in (
        map_concurrently(fits[0][0].table.sparkSession, _run_fit_groups, workloads)
        if fits
        else []
    ):
        results |= workload_results
    return [results[fit_id] for fit_id in range(len(fits))]


def _run_fit_groups(lanes: Sequence[_FitGroup]) -> dict[int, list]:
    """Run fit groups to completion. They must be either all single-shard or all multi-shard."""
    if lanes[0].shards.count > 1:
        _run_passes(lanes)
        return {
            fit_id: fit.outcome()
            for group in lanes
            for fit_id, fit in group.fits.items()
        }
    replicas_df = _replicate_shards(lanes, [[[task]] for task in range(len(lanes))])
    results_df = replicas_df.mapInArrow(
        partial(_fit_partition, [group.fits for group in lanes]), _VALUE_SCHEMA
    )
    return {
        fit_id: pickle.loads(value)
        for fit_id, value in iter_rows(results_df.toArrow().to_batches())
    }


def _assign_fit_groups(fits: Mapping[int, tuple[ShardTable, Fit]]) -> list[_FitGroup]:
    """Assign each table's fits, costliest first, to enough groups to use all cores and bound the state per replica."""
    by_table = defaultdict(dict)
    for fit_id, (shards, fit) in fits.items():
        by_table[shards][fit_id] = fit
    total_cost = sum(shards.count * fit.effort for shards, fit in fits.values())
    all_groups = []
    for shards, table_fits in by_table.items():
        num_tasks = (
            TASKS_PER_CORE * shards.table.sparkSession.sparkContext.defaultParallelism
        )
        min_for_cores = (
            num_tasks * sum(fit.effort for fit in table_fits.values()) / total_cost
        )
        min_for_memory = (
            sum(fit.kept_columns for fit in table_fits.values())
            / MAX_COLUMNS_PER_FIT_GROUP
        )
        by_key = defaultdict(dict)
        for fit_id, fit in table_fits.items():
            by_key[fit_id if fit.kin is None or shards.count == 1 else (fit.kin,)][
                fit_id
            ] = fit
        groups = [
            _FitGroup(shards, {})
            for _ in range(
                min(len(by_key), math.ceil(max(1, min_for_cores, min_for_memory)))
            )
        ]
        costs = {
            key: sum(fit.effort for fit in colocated_fits.values())
            for key, colocated_fits in by_key.items()
        }
        for key in sorted(by_key, key=lambda key: -costs[key]):
            least_loaded = min(groups, key=lambda lane: lane.effort)
            least_loaded.fits |= by_key[key]
            least_loaded.effort += costs[key]
        all_groups += groups
    return sorted(all_groups, key=lambda lane: -lane.effort)


def _replicate_shards(
    lanes: Sequence[_FitGroup], places: _PartitionAssignments
) -> DataFrame:
    """Replicate each group's shards to the partitions in ``places``, tagging each replica with its assigned slice."""
    structs_by_table = defaultdict(list)
    for group_id, (group, assignments) in enumerate(zip(lanes, places)):
        task_arrays_sql = ", ".join(
            f"array({', '.join(map(str, tasks))})" for tasks in assignments
        )
        structs_by_table[group.shards].append(
            f"({group_id} AS lane, array({task_arrays_sql})[number] AS tasks)"
        )
    replicas_df = union_all(
        shards.table.selectExpr(
            f"inline(array({', '.join(structs)}))", "number", "shard"
        )
        for shards, structs in structs_by_table.items()
    ).selectExpr(
        "lane",
        "number",
        "shard",
        "posexplode(tasks) AS (piece, task)",
        "size(tasks) AS pieces",
    )
    max_task = max(
        task for assignments in places for tasks in assignments for task in tasks
    )
    partitioned_df = replicas_df.repartitionById(
        1 + max_task, "task"
    ).sortWithinPartitions("lane", "number", "piece")
    return partitioned_df.select("lane", "shard", "piece", "pieces")


def _places(
    lanes: Sequence[_FitGroup], cores: int, most_tasks: int
) -> _PartitionAssignments:
    """Balance shard replicas across tasks. A pass waits for its slowest task, so leftover shards are split."""
    num_replicas = sum(group.shards.count for group in lanes)
    num_tasks = min(
        num_replicas,
        most_tasks,
        cores * math.ceil(num_replicas / (cores * MAX_SHARDS_PER_TASK)),
    )
    loads = [(0.0, task) for task in range(num_tasks)]

    def assign_to_least_loaded(cost: float) -> int:
        load, task = loads[0]
        heapq.heapreplace(loads, (load + cost, task))
        return task

    def assign_shards(lane: _FitGroup) -> list[list[int]]:
        num_shards = lane.shards.count
        remainder = (
            num_shards % num_tasks
            if num_shards > num_tasks
            and all(fit.divisible for fit in lane.fits.values())
            else 0
        )
        slice_counts = [
            1 if i < num_shards - remainder else num_tasks // remainder
            for i in range(num_shards)
        ]
        return [
            [assign_to_least_loaded(lane.effort / slices) for _ in range(slices)]
            for slices in slice_counts
        ]

    return list(map(assign_shards, lanes))


def _run_passes(lanes: Sequence[_FitGroup]) -> None:
    fits = {fit_id: fit for group in lanes for fit_id, fit in group.fits.items()}
    spark = lanes[0].shards.table.sparkSession
    assignments = _places(
        lanes, spark.sparkContext.defaultParallelism, task_count(spark)
    )
    tasks_by_group = [
        [task for tasks in tasks_by_shard for task in tasks]
        for tasks_by_shard in assignments
    ]
    replicas_rdd = _replicate_shards(lanes, assignments).rdd.mapPartitions(_cut)
    code = _SerializedCode()
    try:
        for pass_index in count():
            if not (active_fits := [fit for fit in fits.values() if fit.wanted]):
                return
            cache_cycle, cycle_offset = divmod(pass_index, STORE_EVERY)
            if cycle_offset == 0 and (
                cache_cycle <= 1 or any(fit.kept_columns for fit in active_fits)
            ):
                updated_rdd = replicas_rdd.mapPartitions(
                    partial(_update_shard_state, list(map(_get_stateful_fits, lanes)))
                )
                stale_rdd, replicas_rdd = replicas_rdd, updated_rdd.persist(
                    StorageLevel.MEMORY_AND_DISK_DESER
                )
                # Checkpoint early to truncate the lineage. Until then, every task is sent the replication query.
                if (cache_cycle - 1) % CHECKPOINT_EVERY == 0:
                    get_shared_dir(spark)
                    replicas_rdd.checkpoint()
                replicas_rdd.count()
                stale_rdd.unpersist()
                for fit in active_fits:
                    fit.stored()
            if subtree_sizes := _get_ready_subtrees(lanes, active_fits):
                for fit_id, subtrees in _branches(
                    replicas_rdd, lanes, subtree_sizes, code
                ).items():
                    fits[fit_id].graft(subtrees)
                continue
            pending_fits = [
                _select_pending_fits(
                    group,
                    min(
                        MAX_AGGREGATES_PER_FIT_GROUP,
                        MAX_AGGREGATES_PER_PASS / len(lanes),
                    ),
                )
                for group in lanes
            ]
            for fit_id, update in _decisions(
                replicas_rdd, tasks_by_group, pending_fits, code
            ):
                fits[fit_id].advance(update)
    finally:
        replicas_rdd.unpersist()


def _get_stateful_fits(lane: _FitGroup) -> dict[int, Fit] | None:
    """Return a group's unfinished fits that persist state, or ``None`` once its replicas are no longer needed."""
    if not any(fit.wanted for fit in lane.fits.values()):
        return None
    return {
        fit_id: fit.for_one_pass()
        for fit_id, fit in lane.fits.items()
        if fit.kept_columns and fit.wanted
    }


def _select_pending_fits(lane: _FitGroup, budget: float) -> dict[int, Fit]:
    """Select a group's unfinished fits until their aggregates exhaust ``budget``."""
    selected = {}
    for fit_id, fit in lane.fits.items():
        if budget > 0 and fit.wanted:
            selected[fit_id], budget = fit.for_one_pass(), budget - fit.wanted
    return selected


def _decisions(
    tiles: RDD, places: list[list[int]], by_lane: _FitsByGroup, code: _SerializedCode
) -> list[tuple[int, np.ndarray]]:
    """Run one pass and return each fit's update. ``places`` lists the tasks of each group.

    Partial aggregates that are too large or numerous to collect are merged by fit in a tree with bounded fan-in.
    """
    fits = {fit_id: fit for group_fits in by_lane for fit_id, fit in group_fits.items()}
    active_tasks = [
        set(tasks) if group_fits else set()
        for tasks, group_fits in zip(places, by_lane)
    ]
    sums_rdd = tiles.mapPartitionsWithIndex(code.summing(by_lane))
    num_values = sum(
        len(tasks) * fit.wanted
        for tasks, group_fits in zip(active_tasks, by_lane)
        for fit in group_fits.values()
    )
    if num_values <= FETCHED_SUMS and max(map(len, active_tasks)) <= FAN_IN:
        totals = dict.fromkeys(fits, np.float64())
        for (fit_id, _), partial_sums in _collect_aggregates(
            sums_rdd, set().union(*active_tasks)
        ):
            totals[fit_id] += partial_sums
        return [
            (fit_id, fits[fit_id].decide(total)) for fit_id, total in totals.items()
        ]
    num_tasks = num_partials = tiles.getNumPartitions()
    while num_partials > 1:
        sums_rdd = sums_rdd.groupBy(_get_merge_key, num_tasks).mapValues(_total)
        num_partials = math.ceil(num_partials / FAN_IN)
    updates_rdd = sums_rdd.map(partial(_compute_fit_update, fits))
    updates = updates_rdd.collect()
    updates_rdd.cleanShuffleDependencies()
    return updates


def _collect_aggregates(sums: RDD, tasks: set[int]) -> list[_PartialAggregate]:
    """Collect the partial aggregates of the given tasks without launching the others."""
    return (
        sums.collect()
        if len(tasks) == sums.getNumPartitions()
        else sums.context.runJob(sums, iter, sorted(tasks))
    )


def _get_ready_subtrees(
    lanes: Sequence[_FitGroup], active_fits: Sequence[Fit]
) -> dict[_SubtreeKey, int]:
    """Return the row counts of the subtrees to grow now. Other fits idle during that job, so most must be ready."""
    ready = {}
    row_budget = SHUFFLED_ROWS / len(active_fits)
    for group_id, group in enumerate(lanes):
        for fit_id, fit in group.fits.items():
            if (
                fit.bud_rows
                and fit.wanted
                and 0 < sum((sizes := fit.buds()).values()) <= row_budget
            ):
                ready[group_id, fit_id] = sizes
    if 2 * len(ready) <= len(active_fits):
        return {}
    return {
        (*fit_key, subtree_id): size
        for fit_key, sizes in ready.items()
        for subtree_id, size in sizes.items()
    }


def _branches(
    tiles: RDD,
    lanes: Sequence[_FitGroup],
    buds: Mapping[_SubtreeKey, int],
    code: _SerializedCode,
) -> dict[int, dict]:
    """Balance the subtrees across tasks, grow them in one job, and return them by fit ID and subtree ID."""
    fits_by_group = [{} for _ in lanes]
    task_by_subtree = {}
    subtrees_by_fit = defaultdict(dict)
    for group_id, fit_id in sorted({key[:2] for key in buds}):
        fits_by_group[group_id][fit_id] = lanes[group_id].fits[fit_id].for_one_pass()
    num_tasks = min(
        len(buds),
        tiles.context.defaultParallelism,
        math.ceil(sum(buds.values()) / SUBTREE_ROWS_PER_TASK),
    )
    loads = [(0, task) for task in range(num_tasks)]
    for key in sorted(buds, key=buds.get, reverse=True):
        load, task_by_subtree[key] = loads[0]
        heapq.heapreplace(loads, (load + buds[key], task_by_subtree[key]))
    rows_rdd = tiles.mapPartitionsWithIndex(
        code.running(_emit_subtree_rows, fits_by_group)
    ).partitionBy(num_tasks, task_by_subtree.get)
    subtrees_rdd = rows_rdd.mapPartitionsWithIndex(
        code.running(_grow_subtrees, fits_by_group)
    )
    for (_, fit_id, key), subtree in subtrees_rdd.collect():
        subtrees_by_fit[fit_id][key] = subtree
    subtrees_rdd.cleanShuffleDependencies()
    return subtrees_by_fit


def fit_on_single_shard(fit: Fit, shard: Shard) -> list:
    """Run a single-shard fit to completion within the current task and return its result."""
    _init_worker()
    state = {}
    while fit.wanted:
        fit.advance(fit.decide(fit.sums(shard, state)))
    return fit.outcome()


def _fit_partition(
    by_lane: _FitsByGroup, tiles: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for group_id, shard_bytes, *_ in iter_rows(tiles):
        shard = Shard.unpack(shard_bytes)
        fits = by_lane[group_id]
        while fits:
            fit_id, fit = fits.popitem()
            yield make_single_row_batch(
                fit=np.int32(fit_id),
                value=pickle.dumps(fit_on_single_shard(fit, shard)),
            )


def _cut(copies: Iterable[tuple]) -> Iterator[tuple]:
    for group_id, shard_bytes, slice_index, num_slices in copies:
        if len(
            (
                shard_slice := Shard.unpack(shard_bytes).piece(slice_index, num_slices)
            ).labels
        ):
            yield group_id, shard_slice.pack(), pickle.dumps({})


def _update_shard_state(
    by_lane: Sequence[dict[int, Fit] | None], tiles: Iterable[tuple]
) -> Iterator[tuple]:
    _init_worker()
    for group_id, shard_bytes, state_bytes in tiles:
        if (fits := by_lane[group_id]) is not None:
            shard, states = Shard.unpack(shard_bytes), pickle.loads(state_bytes)
            updated_states = {
                fit_id: fit.keep(shard, states.get(fit_id, {}))
                for fit_id, fit in fits.items()
            }
            yield group_id, shard_bytes, pickle.dumps(
                updated_states, pickle.HIGHEST_PROTOCOL
            )


def _deserialize_and_run(
    code: bytes, step: int, parcels: Sequence[bytes], task: int, rows: Iterable
) -> Iterator[tuple]:
    definitions = pickle.loads(code)

    class FitUnpickler(pickle.Unpickler):
        def persistent_load(self, number: int) -> type:
            return definitions[number]

    return definitions[step](
        lambda lane: FitUnpickler(io.BytesIO(parcels[lane])).load(), task, rows
    )


def _aggregate_partition(
    fits_of: Callable[[int], dict[int, Fit]], task: int, tiles: Iterable[tuple]
) -> Iterator[_PartialAggregate]:
    _init_worker()
    for group_id, replicas in groupby(tiles, key=itemgetter(0)):
        if fits := fits_of(group_id):
            totals = dict.fromkeys(fits, 0.0)
            for _, shard_bytes, state_bytes in replicas:
                shard = Shard.unpack(shard_bytes)
                states = pickle.loads(state_bytes)
                for fit_id, fit in fits.items():
                    totals[fit_id] += fit.sums(shard, states.pop(fit_id, {}))
            yield from (
                ((fit_id, task), fits[fit_id].compact(total))
                for fit_id, total in totals.items()
            )


def _emit_subtree_rows(
    fits_of: Callable[[int], dict[int, SubtreeFit]], _: int, tiles: Iterable[tuple]
) -> Iterator[tuple]:
    _init_worker()
    for group_id, shard_bytes, state_bytes in tiles:
        if fits := fits_of(group_id):
            shard, states = Shard.unpack(shard_bytes), pickle.loads(state_bytes)
            for fit_id, fit in fits.items():
                yield from (
                    ((group_id, fit_id, subtree_id), part)
                    for subtree_id, part in fit.rows_by_bud(
                        shard, states.pop(fit_id, {})
                    )
                )


def _grow_subtrees(
    fits_of: Callable[[int], dict[int, SubtreeFit]], _: int, rows: Iterable[tuple]
) -> Iterator[tuple]:
    _init_worker()
    parts_by_subtree = defaultdict(list)
    fits_of = cache(fits_of)
    for key, part in rows:
        parts_by_subtree[key].append(part)
    for (group_id, fit_id, key), parts in parts_by_subtree.items():
        yield (group_id, fit_id, key), fits_of(group_id)[fit_id].branch(key, parts)


def _init_worker() -> None:
    """Prepare a worker process to run thousands of short tasks."""
    # Garbage collection runs after every task, and scanning the imported modules takes longer than a pass.
    if len(gc.get_objects(2)) > _MODULE_OBJECTS:
        gc.freeze()
    # The C allocator retains up to twice its largest freed block. Beyond that, each temporary array needs new pages.
    np.empty(30 << 20, np.uint8)


def _get_merge_key(part: _PartialAggregate) -> tuple[int, int]:
    (fit_id, task), _ = part
    return fit_id, task // FAN_IN


def _total(parts: Iterable[_PartialAggregate]) -> np.ndarray:
    return sum((sums for _, sums in sorted(parts, key=itemgetter(0))), np.float64())


def _compute_fit_update(
    fits: dict[int, Fit], whole: _PartialAggregate
) -> tuple[int, np.ndarray]:
    (fit_id, _), total = whole
    return fit_id, fits[fit_id].decide(total)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as tuples, converting one at a time since each may be large."""
    for batch in batches:
        for row in zip(*batch.columns):
            yield tuple(value.as_py() for value in row)


def make_single_row_batch(**cells: Any) -> pa.RecordBatch:
    """Build a single-row Arrow batch from the given column values."""
    return pa.record_batch({name: [value] for name, value in cells.items()})
