"""A random forest for two classes that Spark grows level by level.

Every feature is cut into at most 32 ranges, so a loan takes one byte for each
feature. For each level of all trees, every task counts its loans by tree,
node, range and class; Spark adds the counts up for each tree and chooses the
best split of every node. Only splits come back, never loans.

Each tree is complete: a node that finds no split sends all its loans to its
left child, which may split by other features.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.ml.linalg import DenseVector, Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.session import checkpoint_dir

RANGES = 32
# Loans that are counted together, and least and most loans in one task of each pass.
BLOCK_ROWS = 65_536
LEAST_ROWS_PER_TASK, ROWS_PER_TASK = 20_000, 2_000_000
# How often a bootstrap of n loans draws a loan is Poisson with mean 1 for large
# n. The table gives that number for 16 random bits. They are made once for each
# block; every tree begins at a place of its own in them.
DRAWS = np.searchsorted(np.cumsum([math.exp(-1) / math.factorial(k) for k in range(9)]),
                        (np.arange(65_536) + 0.5) / 65_536).astype(np.uint8)


def range_limits(train: DataFrame, features) -> list[np.ndarray]:
    """For each feature the ascending upper limits of its ranges but the last:
    all values, if they are few, otherwise evenly spaced quantiles."""
    fine = train.approxQuantile(list(features), [i / 256 for i in range(257)], 0.001)
    limits = []
    for values in fine:
        distinct = np.unique(values)
        limits.append((distinct if len(distinct) <= RANGES else np.unique(values[8:-1:8]))[:RANGES - 1])
    return limits


def to_ranges(values: pd.DataFrame, limits: list[np.ndarray]) -> np.ndarray:
    """One row of bytes for each loan: the range of each feature."""
    given = values.to_numpy(dtype=float)
    if np.isnan(given).any():
        raise ValueError("the forest needs a value for every feature")
    return np.stack([np.searchsorted(at, given[:, i]) for i, at in enumerate(limits)], axis=1).astype(np.uint8)


def descend(cells: np.ndarray, starts: np.ndarray, feature: np.ndarray, cut: np.ndarray, levels: int) -> np.ndarray:
    """The node that each loan reaches after ``levels`` splits of one tree.
    ``starts`` are the places of the loans in the flat array ``cells``."""
    node, at = np.zeros(len(starts), np.intp), np.empty(len(starts), np.intp)
    value, most = np.empty(len(starts), np.uint8), np.empty(len(starts), np.uint8)
    for level in range(levels):
        nodes = slice(2**level - 1, 2**(level + 1) - 1)
        np.take(feature[nodes], node, out=at, mode="clip")
        at += starts
        np.take(cells, at, out=value, mode="clip")
        np.take(cut[nodes], node, out=most, mode="clip")
        node += node
        node += value > most
    return node


def count_classes(cells: np.ndarray, starts: np.ndarray, label: int, times: np.ndarray, node: np.ndarray,
                  tried: np.ndarray, total: np.ndarray) -> None:
    """Add loans, each counted ``times`` times, to ``total`` (candidate, then
    node, range and class in one). Their class stands ``label`` places after
    their start."""
    at, value = starts + label, np.empty(len(starts), np.uint8)
    place = node * (RANGES * 2) + cells.take(at)
    for i in range(len(total)):
        np.take(tried[i], node, out=at, mode="clip")
        at += starts
        np.take(cells, at, out=value, mode="clip")
        value += value
        np.add(place, value, out=at)
        total[i] += np.bincount(at, times, total.shape[1])


def candidates(seed: int, tree: int, level: int, n_features: int, per_split: int) -> np.ndarray:
    """The features that each node of a level may split by."""
    order = np.random.default_rng([seed, tree, level]).random((2**level, n_features)).argsort(axis=1)
    return order[:, :per_split].astype(np.intp)


def with_draws(cells: np.ndarray, size: int, n_trees: int, seed: list[int]) -> tuple[np.ndarray, ...]:
    """The block ``cells``, the loan at which the draws of each tree begin, and
    the places and numbers of the loans drawn from the first one on."""
    n = len(cells) // size
    random = np.random.Generator(np.random.SFC64(seed))
    drawn = DRAWS[np.frombuffer(random.bytes(2 * n), np.uint16)]
    rows = np.flatnonzero(drawn)
    return cells, random.integers(0, n, n_trees), rows * size, drawn[rows].astype(float)


def turned(starts: np.ndarray, times: np.ndarray, first: int, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The same draws for loans ``first`` places further on, going round at ``end``."""
    split = np.searchsorted(starts, end - first)
    return (np.concatenate([starts[split:] + (first - end), starts[:split] + first]),
            np.concatenate([times[split:], times[:split]]))


def pack(train: DataFrame, features, label_col: str, limits: list[np.ndarray], block_rows: int) -> DataFrame:
    """Blocks of loans as bytes: the range of each feature, then the class."""
    columns = list(features)

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, made, kept, rows = TaskContext.get().partitionId(), 0, [], 0
        for batch in batches:
            kept.append(np.column_stack([to_ranges(batch[columns], limits), batch[label_col].to_numpy(np.uint8)]))
            rows += len(batch)
            if rows >= block_rows:
                yield pd.DataFrame({"part": [part], "block": [made], "cells": [np.concatenate(kept).tobytes()]})
                made, kept, rows = made + 1, [], 0
        if rows:
            yield pd.DataFrame({"part": [part], "block": [made], "cells": [np.concatenate(kept).tobytes()]})

    return train.select(*columns, label_col).mapInPandas(blocks, "part int, block int, cells binary")


def best_splits(counts: np.ndarray, min_leaf: int) -> tuple[np.ndarray, ...]:
    """For each node of ``counts`` (node, candidate, range, class): the chosen
    candidate, the last range that goes left, the fall in Gini impurity times
    rows, and the share of class 1 in the left and the right child."""
    left = counts.cumsum(axis=2)
    whole = left[:, :, -1:]
    right = whole - left

    def impurity(rows: np.ndarray) -> np.ndarray:
        return 2.0 * rows[..., 0] * rows[..., 1] / np.maximum(rows.sum(axis=-1), 1)

    gain = impurity(whole) - impurity(left) - impurity(right)
    gain[np.minimum(left.sum(axis=-1), right.sum(axis=-1)) < max(min_leaf, 1)] = 0
    node = np.arange(len(counts))
    candidate, cut = np.divmod(gain.reshape(len(counts), -1).argmax(axis=1), RANGES)
    gain = gain[node, candidate, cut]
    useless = gain <= 1e-9 * whole[:, 0, 0].sum(axis=-1)
    cut[useless], gain[useless] = RANGES - 1, 0
    children = np.stack([left[node, candidate, cut], right[node, candidate, cut]], axis=1)
    return candidate, cut, gain, (children[..., 1] / np.maximum(children.sum(axis=-1), 1)).ravel()


@dataclass
class Forest:
    """``feature`` and ``cut`` have a row for each tree and a column for each
    node, level by level; ``chance`` has a column for each node below the last
    split: its share of class 1."""

    limits: list[np.ndarray]
    feature: np.ndarray
    cut: np.ndarray
    chance: np.ndarray
    importance: np.ndarray

    @property
    def featureImportances(self) -> DenseVector:
        """Fall in impurity by feature: the mean over trees, summing to 1."""
        total = self.importance.sum(axis=1, keepdims=True)
        mean = (self.importance / np.where(total > 0, total, 1)).sum(axis=0)
        return Vectors.dense(mean / (mean.sum() or 1))

    def probability(self, features):
        """Column: the mean over all trees of the chance of class 1."""
        limits, feature, cut, chance = self.limits, self.feature, self.cut, self.chance
        levels = int(math.log2(chance.shape[1]))

        @F.pandas_udf("double")
        def score(values: pd.DataFrame) -> pd.Series:
            cells = to_ranges(values, limits)
            starts = np.arange(len(cells)) * cells.shape[1]
            total = np.zeros(len(cells))
            for tree in range(len(chance)):
                total += chance[tree].take(descend(cells.ravel(), starts, feature[tree].astype(np.intp), cut[tree], levels))
            return pd.Series(total / len(chance))

        return score(F.struct(*[F.col(c).cast("double").alias(c) for c in features]))

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame([(i, at.tolist()) for i, at in enumerate(self.limits)],
                              "feature int, limits array<double>").coalesce(1).write.parquet(path + "/ranges")
        trees = [(i, *(a[i].tolist() for a in (self.feature, self.cut, self.chance, self.importance)))
                 for i in range(len(self.chance))]
        spark.createDataFrame(trees, "tree int, feature array<int>, cut array<int>, chance array<double>, "
                                     "importance array<double>").coalesce(1).write.parquet(path + "/trees")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Forest:
        ranges = spark.read.parquet(path + "/ranges").orderBy("feature").collect()
        trees = spark.read.parquet(path + "/trees").orderBy("tree").collect()
        return cls([np.array(r["limits"], float) for r in ranges],
                   *(np.array([t[c] for t in trees], kind) for c, kind in
                     (("feature", np.uint8), ("cut", np.uint8), ("chance", float), ("importance", float))))


def grow_forest(train: DataFrame, n_rows: int, features, label_col: str, n_trees: int, max_depth: int,
                min_leaf: int, per_split: int, seed: int) -> Forest:
    """Fit on all ``n_rows`` rows of ``train``, whose label is 0 or 1."""
    checkpoint_dir(train.sparkSession)
    width = len(features)
    cores = train.sparkSession.sparkContext.defaultParallelism
    parts = min(math.ceil(n_rows / LEAST_ROWS_PER_TASK), math.ceil(n_rows / ROWS_PER_TASK / cores) * cores)
    limits = range_limits(train, features)
    # The blocks stay the same for all levels, and so do the draws made for them.
    blocks = pack(train.repartition(parts), features, label_col, limits, BLOCK_ROWS).checkpoint()
    feature, cut = (np.zeros((n_trees, 2**max_depth - 1), np.uint8) for _ in range(2))
    chance, importance = np.zeros((n_trees, 2**max_depth)), np.zeros((n_trees, width))

    def level_counts(level: int):
        def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            held = [with_draws(np.frombuffer(c, np.uint8), width + 1, n_trees, [seed, p, b]) for batch in batches
                    for p, b, c in zip(batch["part"], batch["block"], batch["cells"])]
            for tree in range(n_trees) if held else ():
                splits = feature[tree].astype(np.intp)
                tried = np.ascontiguousarray(candidates(seed, tree, level, width, per_split).T)
                total = np.zeros((per_split, 2**level * RANGES * 2))
                for cells, firsts, starts, times in held:
                    starts, times = turned(starts, times, firsts[tree] * (width + 1), len(cells))
                    node = descend(cells, starts, splits, cut[tree], level)
                    count_classes(cells, starts, width, times, node, tried, total)
                yield pd.DataFrame({"tree": [tree], "counts": [total.astype(np.int32).tobytes()]})
        return count

    def level_splits(level: int):
        def choose(parts: pd.DataFrame) -> pd.DataFrame:
            tree = int(parts["tree"].iloc[0])
            total = sum(np.frombuffer(c, np.int32).astype(np.int64) for c in parts["counts"])
            counts = total.reshape(per_split, 2**level, RANGES, 2).transpose(1, 0, 2, 3)
            candidate, last, gain, share = best_splits(counts, min_leaf)
            by = candidates(seed, tree, level, width, per_split)[np.arange(2**level), candidate]
            return pd.DataFrame({"tree": [tree], "feature": [by], "cut": [last], "share": [share],
                                 "gain": [np.bincount(by, gain, width)]})
        return choose

    for level in range(max_depth):
        found = (blocks.mapInPandas(level_counts(level), "tree int, counts binary").groupBy("tree")
                 .applyInPandas(level_splits(level), "tree int, feature array<int>, cut array<int>, "
                                                     "share array<double>, gain array<double>"))
        nodes = slice(2**level - 1, 2**(level + 1) - 1)
        for row in found.collect():
            feature[row["tree"], nodes], cut[row["tree"], nodes] = row["feature"], row["cut"]
            importance[row["tree"]] += row["gain"]
            if level == max_depth - 1:
                chance[row["tree"]] = row["share"]
    return Forest(limits, feature, cut, chance, importance)
