"""Short codes for vectors: product quantisation with exact, whole-number codebooks.

Vectors are cut into equal parts, and each part is replaced by the number of the nearest entry
of its codebook. Codebooks start from the vectors with the smallest ids and are refined by
rounds of assigning all parts and averaging. The nearest entry is found through a geometric
near-neighbour access tree: a few entries are split points, every other entry belongs to the
nearest of them, and each split point knows the range of its distances to the entries of every
subtree. A query's own distances to the split points then rule out whole subtrees.

Null vectors and those with null or non-finite components get no code, nor do vectors of another
length than that of the smallest id, or of a length that the number of parts doesn't divide.
Repeated rows are coded as often as they occur. Fewer vectors than entries give fewer entries.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.tables import pin, read_table
from linetally.llm.whole_vectors import as_matrix, whole_vectors

PARTS, ENTRIES, ROUNDS = 16, 64, 2
SPLITS = 8                   # split points of a tree node
ROUNDING = 1e-12             # relative error allowed for in square roots


class SplitTree:
    """Nearest entries of one codebook; of equally near ones the first."""

    def __init__(self, entries: np.ndarray, numbers: np.ndarray | None = None):
        numbers = np.arange(len(entries)) if numbers is None else numbers
        own = entries[numbers]
        splits = [0]
        nearest = _squares(own, own[0])
        while len(splits) < min(SPLITS, len(own)):
            nearest[splits] = -1                     # repeated entries may still become split points
            splits.append(int(nearest.argmax()))
            nearest = np.minimum(nearest, _squares(own, own[splits[-1]]))
        self.numbers, self.points = numbers[splits], own[splits]
        others = np.setdiff1d(np.arange(len(own)), splits)
        distances = np.sqrt(np.stack([_squares(own[others], point) for point in self.points]))
        owner = distances.argmin(0) if len(others) else others
        self.children = []                           # subtree, and its least and greatest distance to each split point
        for split in np.unique(owner):
            inside = distances[:, owner == split]
            self.children.append((SplitTree(entries, numbers[others[owner == split]]), inside.min(1), inside.max(1)))

    def nearest(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of each query's nearest entry and its squared distance."""
        best = np.full((2, len(queries)), np.iinfo(np.int64).max)
        self._search(queries, np.arange(len(queries)), best)
        return best[1], best[0]

    def _search(self, queries: np.ndarray, rows: np.ndarray, best: np.ndarray) -> None:
        own = queries[rows]
        squares = np.stack([_squares(own, point) for point in self.points])
        for number, square in zip(self.numbers, squares):
            nearer = (square < best[0, rows]) | (square == best[0, rows]) & (number < best[1, rows])
            best[:, rows[nearer]] = square[nearer], np.full(nearer.sum(), number)
        distances = np.sqrt(squares)
        for child, least, greatest in self.children:
            # No entry of the child is nearer to the query than this, for any of the split points.
            gap = np.maximum(distances - greatest[:, None], least[:, None] - distances)
            slack = ROUNDING * (distances + greatest[:, None])
            inside = ((gap - slack).max(0) <= np.sqrt(best[0, rows]) * (1 + ROUNDING))
            if inside.any():
                child._search(queries, rows[inside], best)


def _squares(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    return ((vectors - point) ** 2).sum(1)


def _assign(vectors: np.ndarray, trees: list[SplitTree]) -> tuple[np.ndarray, np.ndarray]:
    """Entry number of every part of every vector, and the squared distances summed over the parts."""
    parts = np.split(vectors, len(trees), axis=1)
    codes, errors = zip(*(tree.nearest(part) for tree, part in zip(trees, parts)))
    return np.stack(codes, axis=1), np.sum(errors, axis=0)


def _averaged(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Codebooks (part, entry, position) whose entries are the floored means of the parts assigned to them.

    Each task adds up its own vectors, so what is shuffled and collected depends on the size of the codebooks alone.
    """
    parts, entries, width = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [SplitTree(book) for book in codebooks if len(book)]
        sums = np.zeros((parts, entries, width + 1), np.int64)       # the last position counts
        for batch in batches:
            rows = as_matrix(batch.column(0))
            codes, _ = _assign(rows, trees)
            for part, own in enumerate(np.split(rows, parts, axis=1)):
                np.add.at(sums[part], codes[:, part], np.column_stack((own, np.ones(len(own), np.int64))))
        flat = sums.reshape(-1)
        used = np.flatnonzero(flat)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(flat[used])], names=["place", "total"])

    totals = (vectors.select("vector").mapInArrow(add_up, "place long, total long")
              .groupBy("place").agg(F.sum("total").alias("total")).collect())
    sums = np.zeros(parts * entries * (width + 1), np.int64)
    for place, total in totals:
        sums[place] = total
    sums = sums.reshape(parts, entries, width + 1)
    counts = sums[..., -1:]
    return np.where(counts > 0, sums[..., :-1] // np.maximum(counts, 1), codebooks)


def learn_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part, entry, position) for whole-number vectors (vec_id, vector); without entries if there are none."""
    first = vectors.select("vec_id", "vector").orderBy("vec_id", "vector").limit(entries).collect()
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    width = len(first[0].vector) // parts
    rows = np.array([row.vector for row in first if len(row.vector) == width * parts], np.int64)
    codebooks = rows.reshape(len(rows), parts, width).transpose(1, 0, 2)
    for _ in range(rounds):
        codebooks = _averaged(vectors, codebooks)
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Whole-number vectors as ``code``, a byte for each part, with the summed squared ``error``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [SplitTree(book) for book in codebooks if len(book)]
        for batch in batches:
            codes, errors = _assign(as_matrix(batch.column(2)), trees)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([code.tobytes() for code in codes.astype(np.uint8)], pa.binary()),
                 pa.array(errors)], names=["vec_id", "label", "code", "error"])

    kinds = [f"{name} {vectors.schema[name].dataType.simpleString()}" for name in ("vec_id", "label")]
    return vectors.select("vec_id", "label", "vector").mapInArrow(encode, ", ".join([*kinds, "code binary", "error long"]))


def compress(vectors: DataFrame, parts: int = PARTS) -> tuple[DataFrame, np.ndarray]:
    """Codes of all ``vectors`` (vec_id, embedding, label), and the codebooks to read them with."""
    whole = pin(whole_vectors(vectors).filter(F.size("vector") % parts == 0), "whole-vectors")
    first = whole.select("vec_id", F.size("vector").alias("length")).orderBy("vec_id", "length").first()
    whole = whole.filter(F.size("vector") == (first.length if first else 0))
    codebooks = learn_codebooks(whole, parts)
    return pin(encode_vectors(whole, codebooks), "vector-codes"), codebooks


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Code and error of every vector, its label's whole error, and a digest of the codebooks."""
    codes, codebooks = compress(read_table(spark, folder, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, codebooks.reshape(-1).tolist())).encode()).hexdigest()
    totals = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return (codes.join(totals, F.col("label").eqNullSafe(F.col("of_label")))
            .select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
