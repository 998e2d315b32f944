"""Near-duplicate documents by BagMinHash over multisets of word shingles.

A document is the multiset of its five-word shingles; two documents are near-duplicates when
the weighted Jaccard similarity of their multisets is at least 0.8. Signatures come from
Poisson processes over discretised weights: each shingle has one process per dyadic weight
interval, whose points are generated in order of time and only as long as they can still
change the signature. Points above the shingle's weight are left out, so equal shingles give
equal points up to the smaller of two weights, and registers agree with a probability equal
to the similarity.

Documents with the same words are one text from then on. Texts that agree on a band of
registers meet in a bucket and are first compared with the bucket's most central text, which
links most copies of a text. In buckets that still hold texts of different groups, those outside
the largest group are compared with all others in blocks of bounded size, first register by
register and then, where registers promise enough similarity, on the multisets themselves.

Documents of fewer than five words have one shingle of all their words; documents without
words are duplicates of none. Repeated rows of a document id are grouped like other copies.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from linetally.llm.components import connected
from linetally.llm.hashing import blocks, mix, uniform, word_hashes
from linetally.llm.tables import pin, read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 32, 6     # at similarity 0.8, all bands miss with a probability of 0.00006
REGISTERS = BANDS * BAND_ROWS
PROMISING = 0.68             # share of equal registers; at similarity 0.8, fewer are equal with a probability of 0.00004
TEXT_BYTES = 1_000_000       # texts whose shingles are in memory at a time; these take about forty times as much
BLOCK_TEXTS = 512            # texts of a bucket compared with as many others at a time


def _shingles(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Shingle hashes with the text of each, and all word hashes with the texts' first words."""
    words, firsts = word_hashes(texts)
    sizes = np.diff(firsts)
    padded = np.concatenate((words, np.zeros(SHINGLE_WORDS, np.uint64)))
    of_text = np.repeat(np.arange(len(texts)), np.maximum(sizes - SHINGLE_WORDS + 1, np.minimum(sizes, 1)))
    at = np.arange(len(of_text)) - np.searchsorted(of_text, of_text) + firsts[:-1][of_text]
    shingles = np.zeros(len(at), np.uint64)
    for n in range(SHINGLE_WORDS):
        inside = n < sizes[of_text]
        shingles = mix(shingles, 1) + np.where(inside, padded[at + n], np.uint64(0))
    return mix(shingles), of_text, words, firsts


def signatures(shingles: np.ndarray, of_text: np.ndarray, texts: int) -> np.ndarray:
    """BagMinHash registers of all texts, as times at which points arrive."""
    _, index, weight = np.unique(mix(shingles ^ mix(of_text.astype(np.uint64), 2)), return_index=True, return_counts=True)
    shingles, of_text = shingles[index], of_text[index]
    # Weight intervals [0, 1), [1, 2), [2, 4), [4, 8) and so on, as far as each shingle's weight reaches.
    levels = np.frexp(weight - 0.5)[1].clip(0) + 1
    which = np.repeat(np.arange(len(weight)), levels)
    level = np.arange(len(which)) - np.repeat(np.cumsum(levels) - levels, levels)
    low = np.where(level > 0, 2.0 ** (level - 1), 0.0)
    width = np.where(level > 0, low, 1.0)
    inside = weight[which] - low                 # part of the interval below the weight
    state = mix(shingles[which] ^ mix(level.astype(np.uint64), 3))
    owner, time = of_text[which], np.zeros(len(which))
    registers = np.full((texts, REGISTERS), np.inf)
    while len(state):
        state = mix(state, 1)
        time = time - np.log(uniform(state)) / (width * REGISTERS)
        point = mix(state, 2)
        register = (point % np.uint64(REGISTERS)).astype(np.int64)
        counts = uniform(mix(point, 3)) * width < inside
        np.minimum.at(registers.reshape(-1), owner[counts] * REGISTERS + register[counts], time[counts])
        active = time < registers.max(1)[owner]
        state, time, owner, width, inside = state[active], time[active], owner[active], width[active], inside[active]
    return registers


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in blocks(batch.column(1), TEXT_BYTES):
            shingles, of_text, words, firsts = _shingles(texts)
            short = mix(signatures(shingles, of_text, len(texts)).view(np.uint64), 7).astype(np.uint8)
            digests = [hashlib.blake2b(words[a:b].tobytes(), digest_size=16).digest() if b > a else None
                       for a, b in zip(firsts[:-1], firsts[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(texts)), pa.array(digests, pa.binary()),
                                              pa.array([row.tobytes() for row in short], pa.binary())],
                                             names=["doc_id", "words", "registers"])


def sketch(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document a digest of its words (null without any) and a byte of each register, band by band."""
    return (documents.select(F.col(id_col).cast("long"), text_col)
            .mapInArrow(_sketch_batches, "doc_id long, words binary, registers binary"))


def _multisets(documents: DataFrame) -> DataFrame:
    """Each document's shingles, packed; the n-th copy of a shingle has a value of its own.

    Values have 32 bits, so about n / 2**32 of a text's n shingles meet an equal value by chance:
    one in 4,000 in a text of a million words.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in blocks(batch.column(1), TEXT_BYTES):
                shingles, of_text, _, _ = _shingles(texts)
                order = np.lexsort((shingles, of_text))
                shingles, of_text = shingles[order], of_text[order]
                new = np.flatnonzero((np.diff(shingles, prepend=~shingles[:1]) != 0) | (np.diff(of_text, prepend=-1) != 0))
                copy = np.arange(len(shingles)) - np.repeat(new, np.diff(new, append=len(shingles)))
                values = mix(shingles ^ mix(copy.astype(np.uint64), 5)).astype(np.uint32)
                cuts = np.searchsorted(of_text, np.arange(len(texts) + 1))
                packed = [values[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(texts)), pa.array(packed, pa.binary())],
                                                 names=["node", "shingles"])

    return documents.mapInArrow(pack, "node long, shingles binary")


@F.pandas_udf(DoubleType())
def similarity(left: pd.Series, right: pd.Series) -> pd.Series:
    """Weighted Jaccard similarity of two packed multisets."""
    def compare(a: bytes, b: bytes) -> float:
        a, b = np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32)
        shared = len(np.intersect1d(a, b, assume_unique=True))
        return shared / (len(a) + len(b) - shared)

    return pd.Series([compare(a, b) for a, b in zip(left, right)])


def _multisets_of(nodes: DataFrame, documents: DataFrame, repeated: DataFrame) -> DataFrame:
    """The packed shingles of the documents that ``nodes`` (node) name.

    These ids and ``repeated`` ones are tables of known size; while they are small, Spark broadcasts
    them and texts stay where they are read. Only texts of repeated ids are shuffled to take one.
    """
    wanted = documents.join(pin(nodes.select(F.col("node").alias("doc_id")).distinct(), "candidates"), "doc_id", "left_semi")
    once = wanted.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return pin(_multisets(wanted.join(repeated, "doc_id", "left_anti").union(once)), "multisets")


def _confirmed(pairs: DataFrame, documents: DataFrame, repeated: DataFrame) -> DataFrame:
    """The pairs (a, b) of documents that are similar enough."""
    multisets = _multisets_of(pairs.select(F.col("a").alias("node")).union(pairs.select("b")), documents, repeated)
    left = multisets.select(F.col("node").alias("a"), F.col("shingles").alias("left"))
    right = multisets.select(F.col("node").alias("b"), F.col("shingles").alias("right"))
    return (pairs.join(left, "a").join(right, "b")
            .filter(similarity("left", "right") >= SIMILARITY).select("a", "b"))


def _promising_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs (a, b) of texts of different groups, in each row's list of texts, that agree on enough registers.

    Where texts are marked as outsiders, at least one of the two is such. A pair that shares several
    bands is given for the first of them only.
    """
    for batch in batches:
        for texts, band in zip(batch.column(0), batch.column(1).to_pylist()):
            node, group, registers, outside = texts.values.flatten()
            node, group, outside = node.to_numpy(), group.to_numpy(), outside.cast(pa.bool_()).to_numpy(zero_copy_only=False)
            registers = np.frombuffer(b"".join(registers.to_pylist()), np.uint8).reshape(len(node), REGISTERS)
            compared = outside if outside.any() else ~outside
            outsiders, found = np.flatnonzero(compared), [np.zeros((2, 0), np.int64)]
            for at in range(0, len(outsiders), 32):
                part = outsiders[at:at + 32]
                equal = (registers[part, None] == registers).sum(2, dtype=np.int16)
                left, right = np.nonzero((equal >= PROMISING * REGISTERS) & (group[part, None] != group))
                left = part[left]
                once = (left < right) | ~compared[right]
                left, right = left[once], right[once]
                earlier = slice(0, band * BAND_ROWS)
                shared = (registers[left, earlier] == registers[right, earlier]).reshape(len(left), band, BAND_ROWS).all(2).any(1)
                found.append(np.sort(np.stack((node[left[~shared]], node[right[~shared]])), axis=0))
            a, b = np.concatenate(found, axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])


def _promising_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of each block that are in one of its :func:`_promising_pairs`; blocks without outsiders have none."""
    for batch in batches:
        for row, (block, texts) in enumerate(zip(batch.column(0).to_pylist(), batch.column(2))):
            node, group, _, outside = texts.values.flatten()
            if not outside.true_count:
                continue
            pairs = next(_promising_pairs([batch.slice(row, 1).select(["texts", "band"])]))
            at = np.flatnonzero(np.isin(node.to_numpy(), np.concatenate(pairs.columns)))
            yield pa.RecordBatch.from_arrays([pa.array([block] * len(at), pa.string()), node.take(at), group.take(at), outside.take(at)],
                                             names=["block", "node", "component", "outside"])


def _links_between(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links from each outsider of a block to every other group that it is similar enough to a text of, one for each."""
    for batch in batches:
        for texts in batch.column(0):
            node, group, outside, shingles = texts.values.flatten()
            node, group, outside = node.to_numpy(), group.to_numpy(), outside.to_numpy(zero_copy_only=False)
            shingles = [np.frombuffer(packed, np.uint32) for packed in shingles.to_pylist()]
            sizes = np.array([len(own) for own in shingles])
            starts = np.cumsum(sizes) - sizes
            distinct, values = np.unique(np.concatenate(shingles), return_inverse=True)
            links = []
            for text in np.flatnonzero(outside):
                own = np.zeros(len(distinct), np.int32)
                own[values[starts[text]:starts[text] + sizes[text]]] = 1
                shared = np.add.reduceat(own[values], starts)
                near = np.flatnonzero((shared >= SIMILARITY * (sizes + sizes[text] - shared)) & (group != group[text]))
                links += [(node[text], node[near[first]]) for first in np.unique(group[near], return_index=True)[1]]
            a, b = np.array(links, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])


def shared_buckets(texts: DataFrame) -> DataFrame:
    """The buckets of each text, one for every band, that hold other texts too, with their ``size``.

    Spark takes the exploded rows for as few as the texts and would broadcast them all, so the join is a merge.
    """
    band = F.substring("registers", F.col("band") * BAND_ROWS + 1, F.lit(BAND_ROWS))
    in_buckets = (texts.select("node", "registers", F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1))).alias("band"))
                  .select("node", "band", F.xxhash64("band", band).alias("bucket")))
    sizes = in_buckets.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    return in_buckets.hint("merge").join(sizes, "bucket")


def mixed_blocks(members: DataFrame, groups: DataFrame, texts: DataFrame) -> DataFrame:
    """The buckets that hold texts of different groups, as blocks of texts to compare.

    The texts outside a bucket's largest group, the outsiders, meet all others: every block has a part of the
    outsiders and a part of all texts, so few outsiders make few blocks, however large the bucket is.
    """
    known = members.join(groups, "node", "left").select("bucket", "band", "node", F.coalesce("component", "node").alias("component"))
    mixed = (known.groupBy("bucket", "component").agg(F.count("*").alias("n")).groupBy("bucket")
             .agg(F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("n"))
             .filter("n > main.n and n > 2")
             .select("bucket", F.col("main.component").alias("main"),
                     F.ceil((F.col("n") - F.col("main.n")) / BLOCK_TEXTS).cast("int").alias("outer_blocks"),
                     F.ceil(F.col("n") / BLOCK_TEXTS).cast("int").alias("inner_blocks")))
    dealt = (known.join(mixed, "bucket").join(texts.select("node", "registers"), "node")
             .select("bucket", "band", "node", "component", "registers", "outer_blocks", "inner_blocks", (F.col("component") != F.col("main")).alias("outside")))
    own = lambda blocks: F.pmod(F.xxhash64("node"), F.col(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))
    text = lambda outside: F.struct("node", "component", "registers", F.lit(outside).alias("outside")).alias("text")
    blocks = (dealt.select("bucket", "band", text(False), own("inner_blocks").alias("inner"), every("outer_blocks").alias("outer"))
              .unionByName(dealt.filter("outside").select("bucket", "band", text(True), own("outer_blocks").alias("outer"), every("inner_blocks").alias("inner"))))
    return (blocks.groupBy("bucket", "band", "outer", "inner").agg(F.collect_list("text").alias("texts"))
            .select(F.concat_ws(":", "bucket", "outer", "inner").alias("block"), "band", "texts"))


def _links_of_blocks(blocks: DataFrame, documents: DataFrame, repeated: DataFrame) -> DataFrame:
    """Links (a, b) between texts of different groups that meet in one of the :func:`mixed_blocks`.

    Texts are compared by registers, which leaves few of them, and then by their shingles. Pairs never leave their block.
    """
    promising = pin(blocks.mapInArrow(_promising_texts, "block string, node long, component long, outside boolean"), "promising")
    multisets = _multisets_of(promising, documents, repeated)
    return (promising.join(multisets, "node").groupBy("block")
            .agg(F.collect_list(F.struct("node", "component", "outside", "shingles")).alias("texts"))
            .select("texts").mapInArrow(_links_between, "a long, b long"))


def group_duplicates(documents: DataFrame) -> DataFrame:
    """One row per document: ``doc_id`` and ``group_id``, the smallest id among its near-duplicates."""
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = pin(sketch(documents), "sketches")
    repeated = pin(sketches.groupBy("doc_id").count().filter("count > 1").select("doc_id"), "repeated-ids")
    texts = pin(sketches.filter("words is not null").groupBy("words")
                .agg(F.min("doc_id").alias("node"), F.any_value("registers").alias("registers")), "distinct-texts")
    members = pin(shared_buckets(texts), "buckets")
    central = members.groupBy("node").agg(F.sum("size").alias("central"))
    centres = (members.join(central, "node").groupBy("bucket").agg(F.max(F.struct("central", "node")).alias("best"))
               .select("bucket", F.col("best.node").alias("centre")))
    stars = pin(members.join(centres, "bucket").filter("node != centre")
                .select(F.least("centre", "node").alias("a"), F.greatest("centre", "node").alias("b")).distinct(), "stars")
    links = pin(_confirmed(stars, documents, repeated), "similar")
    blocks = mixed_blocks(members, connected(links), texts)
    groups = connected(links.union(pin(_links_of_blocks(blocks, documents, repeated), "similar")))
    return (sketches.select("doc_id", "words").join(texts.select("words", "node"), "words", "left").join(groups, "node", "left")
            .select("doc_id", F.coalesce("component", "node", "doc_id").alias("group_id")))


def keep_one(documents: DataFrame) -> DataFrame:
    """The documents without those that are near-duplicates of one with a smaller id.

    Of rows that repeat a document's id and text one is kept. An id that comes with several texts
    is left out only if all of them are such near-duplicates.
    """
    found = pin(group_duplicates(documents).groupBy("doc_id").agg(F.max("group_id").alias("group_id"), F.count("*").alias("times"))
                .filter("doc_id != group_id or times > 1"), "copies")
    repeated = found.filter("doc_id = group_id").select("doc_id")
    return (documents.join(found.select("doc_id"), "doc_id", "left_anti")
            .unionByName(documents.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]))
            .select(documents.columns))


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near-duplicates, and whether it is the one to keep."""
    return (group_duplicates(read_table(spark, folder, "documents"))
            .select("doc_id", "group_id", (F.col("doc_id") == F.col("group_id")).alias("kept")))
