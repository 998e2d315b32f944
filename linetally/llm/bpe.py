"""Byte-level BPE encoding and decoding by replaying merges over a whole vocabulary.

Texts are cut into pieces by the tokenizer's split pattern. The distinct new pieces of a
block of texts are laid out as one sequence of byte tokens, with an inverted index from
merge rank to the positions where that merge applies. Merges are then replayed in rank
order, each on all its positions at once, and only the two neighbours of a merged pair are
looked up again. A piece is encoded once per task, however often it occurs.

Null texts count as empty and give no tokens. Every whole text is encoded, of any length.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.tables import read_table

# The split pattern published with the rank files.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                 r"""|\s+(?!\S)|\s+""")
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
BLOCK_CHARS = 3_000_000      # text whose words are encoded together
KNOWN_WORDS = 150_000        # encoded words that a task remembers
BORDER = NONE = -1           # in place of an id: between pieces, and where no token is
LONE_SPACES = regex.compile(r" (?:\s|$)")


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a ``.tiktoken`` file; the rank is the token's id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class MergeReplay:
    """Encodes sets of pieces with one table of ranks from BPE training.

    In such a table a token ranks above the tokens it was put together from, so a merge
    never makes an earlier merge possible.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.split = regex.compile(pattern)
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        # Every way to put a token together from two others, sorted for binary search.
        merges = sorted((ranks[token[:cut]] << 32 | ranks[token[cut:]], rank)
                        for token, rank in ranks.items() for cut in range(1, len(token))
                        if token[:cut] in ranks and token[cut:] in ranks)
        self.pairs, self.merged = np.array(merges + [(1 << 62, NONE)], np.int64).T.copy()
        self.known: dict[str, bytes] = {}

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ids of the merged pairs, negative where the vocabulary has no such token."""
        pairs = left.astype(np.int64) << 32 | right
        found = self.pairs.searchsorted(pairs)
        return np.where(self.pairs[found] == pairs, self.merged[found], NONE)

    def encode(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each piece, packed as little-endian unsigned 32-bit integers."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces)) + 1
        text = np.frombuffer(b"\0".join(pieces) + b"\0", np.uint8)
        starts = np.concatenate(([0], np.cumsum(sizes)))
        ids = self.byte_ids[text]
        ids[starts[1:] - 1] = BORDER
        after = np.arange(1, len(ids) + 1, dtype=np.int32)
        before = np.arange(-1, len(ids) - 1, dtype=np.int32)
        merge_at = np.full(len(ids), NONE, np.int32)     # the merge that a token and its follower allow
        first = np.flatnonzero((ids[:-1] >= 0) & (ids[1:] >= 0))
        merge_at[first] = self._merged(ids[first], ids[first + 1])

        index: dict[int, list[np.ndarray]] = {}
        queue: list[int] = []

        def add(places: np.ndarray) -> None:
            merges = merge_at[places]
            order = merges.argsort(kind="stable")
            merges, places = merges[order], places[order]
            cuts = [0, *(np.flatnonzero(merges[1:] != merges[:-1]) + 1).tolist(), len(merges)]
            for rank, a, b in zip(merges[cuts[:-1]].tolist(), cuts, cuts[1:]):
                if rank in index:
                    index[rank].append(places[a:b])
                else:
                    index[rank] = [places[a:b]]
                    heapq.heappush(queue, rank)

        if (merge_at >= 0).any():
            add(np.flatnonzero(merge_at >= 0))
        while queue:
            rank = heapq.heappop(queue)
            found = index.pop(rank)
            at = found[0] if len(found) == 1 else np.unique(np.concatenate(found))
            at = at[merge_at[at] == rank]        # elsewhere a neighbour was merged meanwhile
            if not len(at):
                continue
            right = after[at]
            if len(at) > 1 and (right[:-1] == at[1:]).any():
                at = _from_left(at, right)       # as in "aaa", where only one of two pairs can merge
                right = after[at]
            follower = after[right]
            ids[at] = rank
            ids[right] = merge_at[right] = NONE
            after[at] = follower
            before[follower] = at
            touched = np.concatenate((at, before[at]))
            touched = touched[(touched >= 0) & (ids[touched] >= 0)]
            merges = self._merged(ids[touched], ids[after[touched]])
            merge_at[touched] = merges
            touched = touched[merges >= 0]
            if len(touched):
                add(touched)
        kept = ids >= 0
        ends = (np.concatenate(([0], np.cumsum(kept)))[starts] * 4).tolist()
        data = ids[kept].astype("<u4").tobytes()
        return [data[a:b] for a, b in zip(ends, ends[1:])]

    def cut(self, text: str) -> list[str]:
        """The text in parts that hold whole pieces.

        No piece crosses a space that stands before a character other than white space, so most
        texts fall into words, which are split and encoded once; others are split as a whole.
        """
        if LONE_SPACES.search(text):
            return self.split.findall(text)
        first, *others = text.split(" ")
        return [first, *map(" ".__add__, others)]

    def encode_texts(self, texts: list[str]) -> Iterator[bytes]:
        """Packed ids of whole texts, after one replay over all their new words."""
        new: set[str] = set()
        for text in texts:
            new.update(self.cut(text))
        if len(new) + len(self.known) > KNOWN_WORDS:
            self.known.clear()
        words = list(new.difference(self.known))
        pieces = [self.split.findall(word) for word in words]
        distinct = list(set().union(*pieces))
        ids = dict(zip(distinct, self.encode([piece.encode() for piece in distinct])))
        self.known.update((word, ids[own[0]] if len(own) == 1 else b"".join([ids[p] for p in own]))
                          for word, own in zip(words, pieces))
        for text in texts:
            yield b"".join(map(self.known.__getitem__, self.cut(text)))

    def encode_batches(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Ids of documents and their packed token ids, a block at a time: those of a whole batch may take more memory than its texts."""
        for batch in batches:
            for first, texts in _blocks(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(texts)), pa.array(self.encode_texts(texts), pa.binary())],
                                                 names=[batch.schema.names[0], "token_ids"])


def _from_left(at: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Of pairs that overlap, the leftmost and then every one that is still whole."""
    taken, last = [], NONE
    for left, end in zip(at.tolist(), right.tolist()):
        if left != last:
            taken.append(left)
            last = end
    return np.array(taken)


def _blocks(texts: pa.StringArray) -> Iterator[tuple[int, list[str]]]:
    """Texts in blocks of bounded size, each with its first row."""
    first, block, chars = 0, [], 0
    for n, text in enumerate(texts):
        block.append(text.as_py() or "")
        chars += len(block[-1])
        if chars >= BLOCK_CHARS:
            yield first, block
            first, block, chars = n + 1, [], 0
    if block:
        yield first, block


def encode(documents: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN,
           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and ``token_ids``, packed as little-endian uint32."""
    shared = documents.sparkSession.sparkContext.broadcast(ranks)   # as large as the vocabulary

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return MergeReplay(shared.value, pattern).encode_batches(batches)

    id_type = documents.schema[id_col].dataType.simpleString()
    return (documents.select(id_col, text_col)
            .mapInArrow(encode_batches, f"`{id_col}` {id_type}, token_ids binary"))


def decode(token_ids: Column, spark: SparkSession, ranks: dict[bytes, int]) -> Column:
    """Bytes of the text behind packed token ids."""
    shared = spark.sparkContext.broadcast(ranks)

    @F.pandas_udf("binary")
    def join_tokens(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens = [token for token, _ in sorted(shared.value.items(), key=lambda item: item[1])]
        for packed in columns:
            yield packed.map(lambda ids: b"".join(map(tokens.__getitem__, memoryview(ids).cast("I"))))

    return join_tokens(token_ids)


def token_digests(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and SHA-256 digests of the ids and of the decoded text of every document."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    ranks = load_ranks(os.path.join(directory, RANK_FILE))
    return (encode(read_table(spark, folder, "documents"), ranks)
            .select("doc_id",
                    F.expr("cast(octet_length(token_ids) div 4 as bigint)").alias("n_tokens"),
                    F.sha2("token_ids", 256).alias("ids_sha256"),
                    F.sha2(decode(F.col("token_ids"), spark, ranks), 256).alias("decoded_sha256")))
