"""Near-duplicate vectors by hierarchical navigable small-world graphs.

Vectors are compared within their label. Equal vectors are first counted as one. Each label's
vectors are spread over shards of bounded size, and each shard gets a graph of layers. Every
vector is looked up in every shard of its label. The search beam is widened for a vector whose
beam holds nothing but hits, and for a whole shard until an audit against exact comparison
passes. All links are verified by cosine in double precision.

Null vectors, zero vectors and those with null or non-finite components link with nothing, nor
do vectors without a label or of different lengths. Repeated rows count as vectors of their own.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.components import connected
from linetally.llm.tables import pin, read_table

SIMILARITY = 0.93
SHARD_ROWS = 8192
LINKS = 24                   # of a vector in a layer
LAYER_RATIO = 16
BATCH = 512                  # vectors inserted or looked up at a time
BEAM = 32
AUDITED, LEAST_RECALL = 128, 0.99


class LayeredGraph:
    """A navigable graph over unit vectors, the upper layers holding fewer and fewer of them."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors                   # double precision, for verification
        self.short = vectors.astype(np.float32)
        self.beam = BEAM
        order = np.random.default_rng(len(vectors)).permutation(len(vectors))
        sizes = [len(vectors)]
        while sizes[-1] > BATCH:
            sizes.append(max(BATCH, sizes[-1] // LAYER_RATIO))
        self.top = order[:sizes[-1]]
        self.layers: list[np.ndarray] = []       # from the top down: links of each vector, padded with -1
        for size in reversed(sizes):
            links = np.full((len(vectors), LINKS), -1, np.int32)
            self.layers.append(links)
            for at in range(0, size, BATCH):
                new = order[at:min(at + BATCH, size)]
                if at:
                    near = self._descend(self.short[new], self.beam)[0]
                    self._link(links, np.repeat(new, near.shape[1]), near.reshape(-1))
                self._link(links, np.repeat(new, len(new)), np.tile(new, len(new)))
        self._audit()

    def _link(self, links: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
        """Offer links in both directions; every vector keeps its nearest."""
        offered = (a != b) & (a >= 0) & (b >= 0)
        a, b = np.concatenate((a[offered], b[offered])), np.concatenate((b[offered], a[offered]))
        touched = np.unique(a)
        kept = links[touched]
        a = np.concatenate((a, np.repeat(touched, LINKS)[kept.reshape(-1) >= 0]))
        b = np.concatenate((b, kept[kept >= 0]))
        a, b = np.divmod(np.unique(a.astype(np.int64) * len(links) + b), len(links))
        near = np.concatenate([np.einsum("ij,ij->i", self.short[a[i:i + 65536]], self.short[b[i:i + 65536]])
                               for i in range(0, len(a), 65536)] or [np.zeros(0)])
        order = np.lexsort((-near, a))
        a, b = a[order], b[order]
        rank = np.arange(len(a)) - np.searchsorted(a, a)
        links[touched] = -1
        links[a[rank < LINKS], rank[rank < LINKS]] = b[rank < LINKS]

    def _descend(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The nearest vectors found for each query, as positions (-1: none) and similarities."""
        near = queries @ self.short[self.top].T
        starts = min(8, len(self.top))
        found = self.top[np.argpartition(-near, starts - 1, axis=1)[:, :starts]]
        for layer in self.layers[1:] or self.layers:
            found, similar = self._search(queries, layer, found[:, :max(starts, 1)], beam)
        return found, similar

    def _search(self, queries: np.ndarray, links: np.ndarray, starts: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        rows = np.arange(len(queries))[:, None]
        seen = np.zeros((len(queries), len(links) + 1), bool)    # the last column stands for no vector
        seen[:, -1] = True
        found = np.full((len(queries), beam), -1, np.int64)
        similar = np.full((len(queries), beam), -np.inf, np.float32)
        waiting = np.zeros((len(queries), beam), bool)
        new = starts
        while True:
            new = np.sort(new, axis=1)
            fresh = ~seen[rows, new] & np.concatenate((np.ones((len(new), 1), bool), new[:, 1:] != new[:, :-1]), axis=1)
            seen[rows, new] = True
            near = np.where(fresh, np.einsum("qd,qnd->qn", queries, self.short[new]), -np.inf)
            found, similar = np.concatenate((found, new), axis=1), np.concatenate((similar, near), axis=1)
            waiting = np.concatenate((waiting, fresh), axis=1)
            best = np.argsort(-similar, axis=1, kind="stable")[:, :beam]
            found, similar, waiting = found[rows, best], similar[rows, best], waiting[rows, best]
            if not waiting.any():
                return np.where(similar > -np.inf, found, -1), similar
            # Go on from the two nearest that were not followed yet.
            onward = np.argsort(~waiting, axis=1, kind="stable")[:, :2]
            follow = np.where(waiting[rows, onward], found[rows, onward], -1)
            waiting[rows, onward] = False
            new = np.where(follow[:, :, None] >= 0, links[follow], -1).reshape(len(queries), -1)

    def _exact(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.nonzero(queries @ self.vectors.T >= SIMILARITY)

    def links_of(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All found pairs of a query and a vector that are similar enough, as positions."""
        pairs = []
        for at in range(0, len(queries), BATCH):
            left, beam = np.arange(at, min(at + BATCH, len(queries))), self.beam
            while len(left):
                if beam >= len(self.vectors):
                    query, hit = self._exact(queries[left])
                    pairs.append((left[query], hit))
                    break
                found, similar = self._descend(queries[left].astype(np.float32), beam)
                full = similar[:, -1] >= SIMILARITY - 1e-4       # there may be more hits than the beam holds
                query, place = np.nonzero((similar >= SIMILARITY - 1e-4) & ~full[:, None])
                pairs.append((left[query], found[query, place]))
                left, beam = left[full], 4 * beam
        query, hit = (np.concatenate(part) for part in zip(*pairs)) if pairs else (np.zeros(0, int),) * 2
        cosine = np.concatenate([np.einsum("ij,ij->i", queries[query[i:i + 65536]], self.vectors[hit[i:i + 65536]])
                                 for i in range(0, len(query), 65536)] or [np.zeros(0)])
        return query[cosine >= SIMILARITY], hit[cosine >= SIMILARITY]

    def _audit(self) -> None:
        """Widen the beam until sampled vectors find nearly all that exact comparison finds."""
        sample = self.vectors[:: max(1, len(self.vectors) // AUDITED)]
        wanted = len(self._exact(sample)[0])
        while self.beam < len(self.vectors) and len(self.links_of(sample)[0]) < LEAST_RECALL * wanted:
            self.beam *= 2


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _own_links(graph: LayeredGraph, ids: np.ndarray, copies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per vector of a shard its number of links within it, and the smallest id that it reaches there."""
    query, hit = graph.links_of(graph.vectors)
    others = query != hit
    query, hit = np.concatenate((query[others], hit[others])), np.concatenate((hit[others], query[others]))
    query, hit = np.divmod(np.unique(query * len(ids) + hit), len(ids))
    links = np.bincount(query, copies[hit], len(ids)).astype(np.int64) + copies - 1
    reached = ids.copy()
    while True:
        nearer = reached.copy()
        np.minimum.at(nearer, query, reached[hit])
        if (nearer == reached).all():
            return links, reached
        reached = nearer


def _build_shard(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("node")
    ids, copies = rows["node"].to_numpy(np.int64), rows["copies"].to_numpy(np.int64)
    graph = LayeredGraph(_unit(np.stack(rows["embedding"]).astype(np.float64)))
    links, reached = _own_links(graph, ids, copies)
    return pd.DataFrame({"label": [key[0]], "length": [key[1]], "shard": [key[2]],
                         "index": [pickle.dumps((graph, ids, copies, links, reached))]})


def _own_results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for index in batch.column(0):
            _, ids, _, links, reached = pickle.loads(index.as_py())
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(links), pa.array(reached)], names=["node", "links", "other"])


def _other_results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Look one shard's vectors up in another: links of each, and one link to each of the groups that it reaches."""
    for batch in batches:
        for index, asking in zip(batch.column(0), batch.column(1)):
            graph, _, copies, _, reached = pickle.loads(index.as_py())
            queries, ids, *_ = pickle.loads(asking.as_py())
            query, hit = graph.links_of(queries.vectors)
            links = np.bincount(query, copies[hit], len(ids)).astype(np.int64)
            touched = np.unique(np.stack((ids[query], reached[hit])), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate((ids, touched[0]))),
                                              pa.array(np.concatenate((links, np.zeros(touched.shape[1], np.int64)))),
                                              pa.array(np.concatenate((ids, touched[1])))], names=["node", "links", "other"])


def link_vectors(vectors: DataFrame) -> DataFrame:
    """Per row of ``vectors`` (vec_id, embedding, label): its number of links and its component's smallest id."""
    whole = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & F.coalesce(whole, F.lit(False)) & F.exists("embedding", lambda x: x != 0)
    vectors = vectors.select("vec_id", "label", "embedding", F.coalesce(usable, F.lit(False)).alias("usable"))
    distinct = pin(vectors.filter("usable").groupBy("label", "embedding")
                   .agg(F.min("vec_id").cast("long").alias("node"), F.count("*").alias("copies"))
                   .withColumn("length", F.size("embedding")), "distinct-vectors")
    shards = distinct.groupBy("label", "length").agg(F.ceil(F.count("*") / SHARD_ROWS).alias("shards"))
    label_type = vectors.schema["label"].dataType.simpleString()
    indexes = pin(distinct.join(shards, ["label", "length"])
                  .withColumn("shard", F.pmod(F.xxhash64("embedding"), F.col("shards")))
                  .repartition("label", "length", "shard")       # else all shards of a label share a task
                  .groupBy("label", "length", "shard")
                  .applyInPandas(_build_shard, f"label {label_type}, length int, shard long, index binary"), "vector-graphs")
    asking = indexes.select("label", "length", F.col("shard").alias("from"), F.col("index").alias("asking"))
    results = "node long, links long, other long"
    found = pin(indexes.select("index").mapInArrow(_own_results, results)
                .union(indexes.join(asking, ["label", "length"]).filter("shard != from").select("index", "asking")
                       .mapInArrow(_other_results, results)), "vector-links")
    groups = connected(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    nodes = found.groupBy("node").agg(F.sum("links").alias("n_links")).join(groups, "node", "left")
    of_vector = (distinct.select("label", "embedding", "node").join(nodes, "node")
                 .select(F.col("label").alias("own_label"), F.col("embedding").alias("own"), "node", "n_links", "component"))
    return (vectors.join(of_vector, F.col("usable") & (F.col("label") == F.col("own_label")) & (F.col("embedding") == F.col("own")), "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "node", "vec_id").alias("component_id")))


def vector_links(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's links and component, and whether it is the one to keep."""
    return (link_vectors(read_table(spark, folder, "embeddings"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
