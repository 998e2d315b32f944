"""Hard negatives: vectors of other labels that are nearly as close to an anchor as its positives.

Scores are inner products of whole-number vectors. All candidates are dealt over shards, and every
shard gets a cover tree. To search by inner product in a metric tree, each vector gets one more
component that makes all of them equally long; the product with an anchor then depends only on the
angle between them. Nodes of the tree know the angle that covers all vectors below them, which
bounds their products. The search goes down level by level without the nodes that lie outside all
wanted windows of scores, then visits the remaining leaves from the highest bound on until nothing
better can follow. Scores in the leaves are exact.

Rows without a label, without a vector, or with null or non-finite components take no part. Of rows
that repeat an id the smallest by label and vector counts. Vectors of another length than the
anchor's have no score with it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linetally.llm.tables import pin
from linetally.llm.whole_vectors import whole_vectors

SHARD_ROWS = 8192            # candidates that share a tree
WAVE_ROWS = 16384            # anchors that search a tree in one task
NODE_ROWS = 16               # candidates in a leaf, on average
NARROWING = 1.25             # of the covering angle from one level to the next
ROUNDING = 1e-6              # radians, far above the error of an angle
FIRST_LEAVES = 8
ANY_SCORE = 1 << 60


class CoverTree:
    """Nested nets over the rows of a matrix of whole numbers."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        squares = np.einsum("ij,ij->i", vectors, vectors)
        self.length = np.sqrt(squares.max())
        even = np.column_stack((vectors, np.sqrt(squares.max() - squares))) / (self.length or 1)
        # Each new centre is the row farthest from all earlier ones, so any first centres are a net of their own.
        centres, owner, near = [0], np.zeros(len(even), int), even @ even[0]
        nets, limit = [], self._angle(near.min()) / NARROWING
        while len(centres) < len(even) / NODE_ROWS and self._angle(near.min()) > ROUNDING:
            if self._angle(near.min()) <= limit:
                nets.append((len(centres), owner.copy()))
                limit = self._angle(near.min()) / NARROWING
            centres.append(int(near.argmin()))
            cosine = even @ even[centres[-1]]
            cosine[centres[-1]] = 1
            owner[cosine > near] = len(centres) - 1
            near = np.maximum(near, cosine)
        self.centres = np.array(centres)
        nets.append((len(centres), owner))
        self.levels = []                         # from the top down: size, the parent of each centre, covering angle
        below = owner
        for level in range(len(nets) - 1, -1, -1):
            size, _ = nets[level]
            angle = np.zeros(size)
            np.maximum.at(angle, below, self._angle(np.einsum("ij,ij->i", even, even[self.centres[below]])))
            parents = nets[level - 1][1][self.centres[:size]] if level else np.zeros(size, int)
            self.levels.insert(0, (size, parents, angle + ROUNDING))
            below = parents[below]
        order = np.argsort(owner, kind="stable")
        self.members = np.split(order, np.searchsorted(owner[order], np.arange(1, len(centres))))

    @staticmethod
    def _angle(cosine: np.ndarray) -> np.ndarray:
        return np.arccos(np.clip(cosine, -1, 1))

    def _leaves(self, queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which leaves may hold scores from ``low`` to ``high`` for each query, and the highest score possible there."""
        scale = self.length * np.sqrt(np.einsum("ij,ij->i", queries, queries))[:, None]
        products = queries @ self.vectors[self.centres].T
        angles = self._angle(products / np.where(scale > 0, scale, 1))
        alive = np.ones((len(queries), 1), bool)
        for size, parents, covered in self.levels:
            most = np.cos(np.maximum(angles[:, :size] - covered, 0)) * scale + ROUNDING * scale
            least = np.cos(np.minimum(angles[:, :size] + covered, np.pi)) * scale - ROUNDING * scale
            alive = alive[:, parents] & (most >= low[:, None]) & (least <= high[:, None])
        return alive, most

    def search(self, queries: np.ndarray, allowed, low: np.ndarray, high: np.ndarray, most: int):
        """The best ``most`` allowed rows in each of a query's windows, as (query, window, row, score).

        ``allowed(query, rows)`` tells which rows count. Of equal scores the first rows come first.
        """
        filled = low <= high
        alive, bound = self._leaves(queries, np.where(filled, low, ANY_SCORE).min(1), np.where(filled, high, -ANY_SCORE).max(1))
        for query in np.flatnonzero(filled.any(1)):
            leaves = np.flatnonzero(alive[query])
            leaves = leaves[np.argsort(-bound[query, leaves], kind="stable")]
            rows, scores = np.zeros(0, int), np.zeros(0)
            windows = [n for n in range(low.shape[1]) if filled[query, n]]
            at, step = 0, FIRST_LEAVES
            while at < len(leaves):
                found = np.concatenate([self.members[leaf] for leaf in leaves[at:at + step]])
                found = found[allowed(query, found)]
                rows, scores = np.concatenate((rows, found)), np.concatenate((scores, self.vectors[found] @ queries[query]))
                at, step = at + step, 2 * step
                if at < len(leaves) and all(
                        np.count_nonzero((scores <= high[query, n]) & (scores >= low[query, n]) & (scores > bound[query, leaves[at]])) >= most
                        for n in windows):
                    break
            order = np.lexsort((rows, -scores))
            rows, scores = rows[order], scores[order]
            for n in windows:
                for place in np.flatnonzero((scores >= low[query, n]) & (scores <= high[query, n]))[:most]:
                    yield query, n, rows[place], int(scores[place])


def best_in_windows(candidates: DataFrame, anchors: DataFrame, same_label: bool, most: int) -> DataFrame:
    """The best ``most`` candidates (vec_id, label, vector) in each score window of every anchor.

    Anchors have the same columns and ``windows``, an array of (low, high). Candidates are of the anchor's own
    label, without itself, or of all other labels. Every block of anchors meets every shard of candidates once.
    """
    shards = max(1, -(-candidates.count() // SHARD_ROWS))
    waves = max(1, -(-anchors.count() // WAVE_ROWS))

    def search(key: tuple, asking: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        found = []
        for length, own in shard.groupby(shard["vector"].map(len)):
            wanted = asking[asking["anchor"].map(len) == length]
            if not len(wanted):
                continue
            own = own.sort_values("vec_id")
            ids, labels = own["vec_id"].to_numpy(), own["label"].to_numpy()
            anchor_ids, anchor_labels = wanted["anchor_id"].to_numpy(), wanted["anchor_label"].to_numpy()
            allowed = (lambda query, rows: (labels[rows] == anchor_labels[query]) & (ids[rows] != anchor_ids[query])) if same_label \
                else (lambda query, rows: labels[rows] != anchor_labels[query])
            tree = CoverTree(np.stack(own["vector"]).astype(np.float64))
            # Anchors with fewer windows than others get NaN, which lets no score in.
            low, high = (pd.DataFrame(wanted[name].tolist()).to_numpy(np.float64) for name in ("low", "high"))
            for at in range(0, len(wanted), 512):
                part = slice(at, at + 512)
                found += [(anchor_ids[at + query], window, ids[row], score) for query, window, row, score in tree.search(
                    np.stack(wanted["anchor"][part]).astype(np.float64), lambda query, rows: allowed(at + query, rows),
                    low[part], high[part], most)]
        return pd.DataFrame(found, columns=["anchor_id", "window", "vec_id", "score"])

    numbers = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    asking = anchors.select(F.col("vec_id").alias("anchor_id"), F.col("label").alias("anchor_label"), F.col("vector").alias("anchor"),
                            F.col("windows.low").alias("low"), F.col("windows.high").alias("high"),
                            F.pmod(F.xxhash64("vec_id"), F.lit(waves)).cast("int").alias("wave"), numbers(shards).alias("shard"))
    dealt = candidates.select("vec_id", "label", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"),
                              numbers(waves).alias("wave"))
    found = asking.groupBy("shard", "wave").cogroup(dealt.groupBy("shard", "wave")).applyInPandas(
        search, "anchor_id long, window int, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "window").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)


def mine_negatives(vectors: DataFrame, is_anchor: Column, most_positives: int = 5, most_negatives: int = 5,
                   least_share: float = 0.8) -> DataFrame:
    """For each anchor among ``vectors`` (vec_id, embedding, label) and each of its best positives, the best negatives
    that score at most as high as the positive and at least ``least_share`` (in whole percent) of it."""
    row = whole_vectors(vectors.filter("label is not null and vec_id is not null")).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
    candidates = pin(row.select("vec_id", "row.*"), "candidates")
    anchors = candidates.filter(is_anchor)
    window = lambda low, high: F.struct(low.cast("long").alias("low"), high.cast("long").alias("high"))
    anywhere = anchors.withColumn("windows", F.array(window(F.lit(-ANY_SCORE), F.lit(ANY_SCORE))))
    positives = pin(best_in_windows(candidates, anywhere, True, most_positives)
                    .select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"),
                            (F.col("rank") - 1).alias("window")), "positives")
    percent = round(100 * least_share)
    lowest = F.expr(f"({percent} * positive_score + 99) div 100")       # for negative scores above the highest: an empty window
    windows = (positives.groupBy(F.col("anchor_id").alias("vec_id"))
               .agg(F.sort_array(F.collect_list(F.struct("window", window(lowest, F.col("positive_score")).alias("of")))).alias("windows"))
               .select("vec_id", F.col("windows.of").alias("windows")))
    negatives = best_in_windows(candidates, anchors.join(windows, "vec_id"), False, most_negatives)
    return (negatives.join(positives, ["anchor_id", "window"])
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
