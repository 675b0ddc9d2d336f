"""Class-weighted random forest, grown level by level by Spark.

The training rows are cut to bins once and stay on the executors in blocks.
Per level, tasks count their rows by node, feature, bin and tier, Spark adds
the counts up per tree and picks each node's best split from the sums.  Rows
of nodes that are already pure are left out, so deep levels cost little.
Only the splits reach the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowtier.schema import N_TIERS, SEED
from flowtier.session import ship_package

BIN_ROWS = 16_384  # rows sampled to place the bins
BLOCK_ROWS = 4_096  # rows stored together
SHARD_ROWS = 262_144  # rows that a task counts at a time
NODES_AT_ONCE = 256  # nodes of a tree whose counts are added up together
TINY = 1e-12  # shares of a node's weight below this are rounding errors

_BLOCK = "id long, x binary, y binary, w binary"
_COUNTS = "tree int, part int, n_nodes int, cells binary, weights binary, n_rows binary"
_SPLITS = "tree int, slot int, choice int, cut int, gain double, votes array<double>, left_votes array<double>"


@dataclass
class Forest:
    """Trees as one list of nodes; the first ``n_trees`` are the roots.

    A node sends rows whose bin of ``feature`` is above ``cut`` to the node
    after ``left``, others to ``left``.  Leaves lead to themselves.
    """

    n_trees: int
    bounds: list[np.ndarray]  # per feature, the highest value of each bin but the last
    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    gain: np.ndarray  # decrease in impurity times weight; 0 in leaves
    votes: np.ndarray  # weight of each tier's training rows

    @property
    def n_nodes(self) -> int:
        return len(self.left)

    def probabilities(self, vectors: np.ndarray) -> np.ndarray:
        """The mean of the trees' tier shares for each row."""
        x = _binned(vectors, self.bounds)
        share = self.votes / self.votes.sum(axis=1, keepdims=True)
        total = np.zeros((len(x), self.votes.shape[1]))
        for tree in range(self.n_trees):
            rows, node = np.arange(len(x)), np.full(len(x), tree)
            while len(rows):
                node = _step(self, x, rows, node)
                done = self.left[node] == node
                total[rows[done]] += share[node[done]]
                rows, node = rows[~done], node[~done]
        return total / self.n_trees


def _binned(vectors: np.ndarray, bounds: list[np.ndarray]) -> np.ndarray:
    x = np.empty(vectors.shape, np.uint8)
    for i, b in enumerate(bounds):
        x[:, i] = np.searchsorted(b, vectors[:, i])
    return x


def _step(forest, x: np.ndarray, rows: np.ndarray, node: np.ndarray) -> np.ndarray:
    """The nodes that rows reach from ``node``."""
    value = x.ravel().take(rows * x.shape[1] + forest.feature.take(node, mode="clip"), mode="clip")
    return forest.left.take(node, mode="clip") + (value > forest.cut.take(node, mode="clip"))


def _towards(forest: Forest, nodes: np.ndarray) -> np.ndarray:
    """Which nodes are among ``nodes`` or lead to one of them."""
    marked = np.zeros(forest.n_nodes, bool)
    marked[nodes] = True
    inner = np.flatnonzero(forest.left != np.arange(forest.n_nodes))
    parent = np.arange(forest.n_nodes)
    parent[forest.left[inner]] = parent[forest.left[inner] + 1] = inner
    while len(nodes):
        nodes = np.unique(parent[nodes])
        nodes = nodes[~marked[nodes]]
        marked[nodes] = True
    return marked


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _bounds(values: np.ndarray, bins: int) -> np.ndarray:
    """Bounds halfway between single values if these are few, else between quantiles."""
    found = np.unique(values)
    if len(found) > bins:
        found = np.unique(np.sort(values)[np.arange(bins) * len(values) // bins])
    return found[:-1] / 2 + found[1:] / 2


def _blocks(bounds: list[np.ndarray]):
    """Rows cut to bins, in numbered blocks."""

    def run(batches):
        first = TaskContext.get().partitionId() << 32
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                x = _binned(_matrix(part.column(0)), bounds)
                y, w = (part.column(i).to_numpy(zero_copy_only=False) for i in (1, 2))
                yield pa.RecordBatch.from_arrays([
                    pa.array([first]), *(pa.array([a.tobytes()], pa.binary()) for a in (x, y.astype(np.uint8), w))], names=["id", "x", "y", "w"])
                first += 1

    return run


def _shards(batches, n_features: int, seed: int):
    """Blocks put together: bins, tiers, weights and a random number per row, the same at every level."""

    def joined(blocks):
        x, y, w, draw = zip(*blocks)
        return np.concatenate(x).reshape(-1, n_features), np.concatenate(y), np.concatenate(w), np.concatenate(draw)

    held, size = [], 0
    for batch in batches:
        for b in batch.to_pylist():
            y = np.frombuffer(b["y"], np.uint8)
            draw = np.random.default_rng([seed, b["id"]]).integers(0, 2**64, len(y), np.uint64)
            held.append((np.frombuffer(b["x"], np.uint8), y, np.frombuffer(b["w"]), draw))
            size += len(y)
            if size >= SHARD_ROWS:
                yield joined(held)
                held, size = [], 0
    if held:
        yield joined(held)


def _bootstrap(n_trees: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """A factor per tree, and how often a row is drawn for each value of the product's top 16 bits (Poisson, mean 1)."""
    factors = np.random.default_rng(seed).integers(0, 2**63, n_trees, np.uint64) * np.uint64(2) + np.uint64(1)
    up_to = np.cumsum([math.exp(-1) / math.factorial(i) for i in range(12)])
    return factors, np.searchsorted(up_to, (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.float64)


def _counts(forest: Forest, level: int, slots: np.ndarray, open_nodes: np.ndarray, choices: np.ndarray,
            starts: np.ndarray, bins: int, seed: int):
    """Weights by node, chosen feature, bin and tier, of the nodes that are to be split."""
    factors, times = _bootstrap(forest.n_trees, seed)
    tiers = forest.votes.shape[1]
    cell_of = np.arange(bins) * tiers

    def run(batches):
        for x, y, w, draw in _shards(batches, len(forest.bounds), seed):
            flat = x.ravel()
            for tree in np.flatnonzero(np.diff(starts)):
                drawn = times.take((draw * factors[tree] >> np.uint64(48)).view(np.int64), mode="clip")
                rows = np.flatnonzero(drawn)
                node = np.full(len(rows), tree)
                for _ in range(level):
                    node = _step(forest, x, rows, node)
                    keep = np.flatnonzero(open_nodes.take(node))
                    rows, node = rows.take(keep), node.take(keep)
                slot = slots.take(node)
                for part in range(0, starts[tree + 1] - starts[tree], NODES_AT_ONCE):
                    n = min(NODES_AT_ONCE, starts[tree + 1] - starts[tree] - part)
                    r, s = rows, slot
                    if starts[tree + 1] - starts[tree] > NODES_AT_ONCE:
                        here = (slot >= part) & (slot < part + n)
                        r, s = rows[here], slot[here] - part
                    if not len(r):
                        continue
                    times_here = drawn.take(r)
                    weight = times_here * w.take(r)
                    row_at, cell = r * x.shape[1], s * (bins * tiers) + y.take(r)
                    chosen = choices[starts[tree] + part:starts[tree] + part + n]
                    cells, weights = [], []
                    for feature in chosen.T.copy():
                        # One node has one feature, and needs no look-up by row.
                        value = flat.take(row_at + (feature.take(s) if n > 1 else feature[0]), mode="clip")
                        sums = np.bincount(cell + cell_of.take(value, mode="clip"), weight, n * bins * tiers)
                        filled = np.flatnonzero(sums)
                        cells.append((filled + len(cells) * len(sums)).astype(np.int32))
                        weights.append(sums[filled])
                    yield pa.RecordBatch.from_arrays([
                        *(pa.array([int(v)], pa.int32()) for v in (tree, part, n)),
                        *(pa.array([a.tobytes()], pa.binary()) for a in (
                            np.concatenate(cells), np.concatenate(weights), np.bincount(s, times_here, n)))],
                        names=["tree", "part", "n_nodes", "cells", "weights", "n_rows"])

    return run


def _best_splits(n_choices: int, bins: int, tiers: int, min_rows: int):
    """Each node's split with the largest decrease in Gini impurity, from the sums over all rows."""

    def run(table: pa.Table) -> pa.Table:
        n = table["n_nodes"][0].as_py()
        sums, n_rows = np.zeros(n_choices * n * bins * tiers), np.zeros(n)
        for cells, weights, rows in zip(*(table[c].to_pylist() for c in ("cells", "weights", "n_rows"))):
            sums[np.frombuffer(cells, np.int32)] += np.frombuffer(weights)
            n_rows += np.frombuffer(rows)
        below = sums.reshape(n_choices, n, bins, tiers).cumsum(axis=2)
        votes = below[0, :, -1]
        above = below[:, :, -1:] - below
        all_below, all_above, everything = below.sum(3), above.sum(3), votes.sum(1)
        least = TINY * everything[None, :, None]
        parted = (all_below > least) & (all_above > least)
        purity = np.where(parted, (below**2).sum(3) / np.where(parted, all_below, 1) + (above**2).sum(3) / np.where(parted, all_above, 1), 0)
        flat = purity.transpose(1, 0, 2).reshape(n, -1)
        best = flat.argmax(axis=1)
        gain = flat[np.arange(n), best] - (votes**2).sum(1) / np.where(everything > 0, everything, 1)
        gain = np.where((gain > TINY * everything) & (n_rows >= min_rows), gain, 0.0)
        choice, cut = np.divmod(best, bins)
        left = below[choice, np.arange(n), cut]
        part = table["part"][0].as_py()
        lists = (pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * tiers, a.ravel()) for a in (votes, left))
        return pa.Table.from_arrays([
            pa.array(np.full(n, table["tree"][0].as_py(), np.int32)), pa.array(np.arange(part, part + n, dtype=np.int32)),
            pa.array(choice.astype(np.int32)), pa.array(cut.astype(np.int32)), pa.array(gain), *lists],
            names=["tree", "slot", "choice", "cut", "gain", "votes", "left_votes"])

    return run


def fit_forest(
    train: DataFrame, vec_col: str = "scaled", label_col: str = "risk_tier",
    weight_col: str | None = "weight", trees: int = 200, max_depth: int = 20,
    min_rows: int = 5, max_bins: int = 128, seed: int = SEED,
) -> Forest:
    """Fit a forest: Gini splits, bootstrap rows, √d candidate features per split.

    Nodes of fewer than ``min_rows`` rows are not split.  Up to 128 bins per
    feature resolve single port values; they are placed by a sample of rows,
    while every row counts for the splits.
    """
    spark = train.sparkSession
    ship_package(spark)
    data = train.select(F.col(vec_col).cast("array<double>").alias("x"), F.col(label_col).cast("int").alias("y"),
                        (F.col(weight_col) if weight_col else F.lit(1.0)).cast("double").alias("w"))
    share = min(1.0, BIN_ROWS / max(1, data.count()))
    sample = (data.sample(share, seed) if share < 1 else data).select("x").toArrow()["x"].combine_chunks()
    bounds = [_bounds(column, max_bins) for column in _matrix(sample).T]
    d = len(bounds)
    n_choices = math.ceil(math.sqrt(d))
    blocks = data.mapInArrow(_blocks(bounds), _BLOCK).repartition(2 * spark.sparkContext.defaultParallelism).persist()
    forest = Forest(trees, bounds, np.zeros(trees, np.int64), np.full(trees, 255, np.uint8), np.arange(trees),
                    np.zeros(trees), np.zeros((trees, N_TIERS)))
    growing, tree_of = np.arange(trees), np.arange(trees)  # the nodes to split, tree by tree
    try:
        for level in range(max_depth):
            if not len(growing):
                break
            starts = np.searchsorted(tree_of, np.arange(trees + 1))
            slots = np.zeros(forest.n_nodes, np.int64)
            slots[growing] = np.arange(len(growing)) - starts[tree_of]
            open_nodes = _towards(forest, growing)
            random = np.random.default_rng([seed, level]).random((len(growing), d), np.float32)
            choices = np.argpartition(random, n_choices - 1, axis=1)[:, :n_choices]
            counts = blocks.mapInArrow(
                _counts(forest, level, slots, open_nodes, choices, starts, max_bins, seed), _COUNTS)
            found = counts.groupBy("tree", "part").applyInArrow(
                _best_splits(n_choices, max_bins, N_TIERS, min_rows), _SPLITS).toArrow().combine_chunks()
            if not found.num_rows:
                break
            tree, slot, choice, cut, gain = (found[c].to_numpy() for c in ("tree", "slot", "choice", "cut", "gain"))
            votes, left_votes = (_matrix(found[c].combine_chunks()) for c in ("votes", "left_votes"))
            at = starts[tree] + slot
            forest.votes[growing[at]] = votes
            order = np.argsort(at)
            order = order[gain[order] > 0]
            at, parents = at[order], growing[at[order]]
            forest.feature[parents], forest.cut[parents] = choices[at, choice[order]], cut[order]
            forest.gain[parents] = gain[order]
            forest.left[parents] = forest.n_nodes + 2 * np.arange(len(parents))
            children = np.stack([left_votes[order], votes[order] - left_votes[order]], axis=1).reshape(-1, N_TIERS)
            children[children < TINY * children.sum(axis=1, keepdims=True)] = 0
            new = forest.n_nodes + np.arange(len(children))
            forest = Forest(
                trees, bounds, np.append(forest.feature, np.zeros(len(new), np.int64)),
                np.append(forest.cut, np.full(len(new), 255, np.uint8)), np.append(forest.left, new),
                np.append(forest.gain, np.zeros(len(new))), np.concatenate([forest.votes, children]))
            mixed = (children > 0).sum(axis=1) > 1
            growing, tree_of = new[mixed], np.repeat(tree_of[at], 2)[mixed]
    finally:
        blocks.unpersist()
    drawn = forest.votes[:trees].sum(axis=1) > 0
    forest.votes[:trees][~drawn] = forest.votes[:trees].sum(axis=0) if drawn.any() else 1.0  # trees that drew no row
    return forest


def predict_proba(model: Forest, df: DataFrame, vec_col: str) -> DataFrame:
    """Add ``probability`` (array<double>, one entry per tier)."""
    ship_package(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(model)
    schema = T.StructType(df.schema.fields + [T.StructField("probability", T.ArrayType(T.DoubleType()))])

    def run(batches):
        for batch in batches:
            p = shared.value.probabilities(_matrix(batch.column(vec_col))) if batch.num_rows else np.empty((0, N_TIERS))
            column = pa.ListArray.from_arrays(np.arange(len(p) + 1, dtype=np.int32) * N_TIERS, p.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, column], names=[*batch.schema.names, "probability"])

    return df.mapInArrow(run, schema)


def importances(model: Forest, names: list[str]) -> list[tuple[str, float]]:
    """Mean decrease in impurity per feature, summing to one."""
    tree = np.arange(model.n_nodes)
    for node in np.flatnonzero(model.gain):  # parents come before their children
        tree[model.left[node]:model.left[node] + 2] = tree[node]
    sums = np.bincount(tree * len(names) + model.feature, model.gain, model.n_trees * len(names)).reshape(-1, len(names))
    whole = sums.sum(axis=1, keepdims=True)
    mean = (sums / np.where(whole > 0, whole, 1)).sum(axis=0)
    return [(n, float(v)) for n, v in zip(names, mean / (mean.sum() or 1))]


def save_forest(spark: SparkSession, model: Forest, path: str) -> None:
    nodes = pa.table({
        "node": np.arange(model.n_nodes), "feature": model.feature, "cut": model.cut.astype(np.int32), "left": model.left,
        "gain": model.gain, "votes": pa.ListArray.from_arrays(
            np.arange(model.n_nodes + 1, dtype=np.int32) * N_TIERS, model.votes.ravel())})
    spark.createDataFrame(nodes).write.mode("overwrite").parquet(f"{path}/nodes")
    rows = [(i, model.n_trees, b.tolist()) for i, b in enumerate(model.bounds)]
    spark.createDataFrame(rows, "feature int, n_trees int, bounds array<double>").coalesce(1).write.mode(
        "overwrite").parquet(f"{path}/bins")


def load_forest(spark: SparkSession, path: str) -> Forest:
    bins = spark.read.parquet(f"{path}/bins").orderBy("feature").collect()  # one row per feature
    nodes = spark.read.parquet(f"{path}/nodes").orderBy("node").toArrow().combine_chunks()
    feature, cut, left, gain = (nodes[c].to_numpy() for c in ("feature", "cut", "left", "gain"))
    return Forest(bins[0]["n_trees"], [np.asarray(b["bounds"], dtype=np.float64) for b in bins], feature,
                  cut.astype(np.uint8), left, gain, _matrix(nodes["votes"].combine_chunks()))
